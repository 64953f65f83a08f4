"""Warehouse layer: flatten valid documents into tables and quarantine invalid ones."""
