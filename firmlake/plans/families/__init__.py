"""Tables derived from the family-tree feed."""
