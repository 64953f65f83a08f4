"""Tables derived from the company feed."""
