"""Checks on uploaded files before they are staged."""
