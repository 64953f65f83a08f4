"""Layered ingestion of company and corporate-family documents on Spark."""

__version__ = "0.1.0"
