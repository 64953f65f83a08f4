"""The control log, which ensures that each unit of work is processed only once."""
