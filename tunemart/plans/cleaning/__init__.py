"""Ingest track deliveries, deduplicate them and fill in missing values."""
