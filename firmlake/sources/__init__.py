"""Readers and writers for lake tables and landing folders."""
