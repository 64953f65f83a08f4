"""The staging layer: ingestion of uploads as documents with provenance, and table maintenance."""
