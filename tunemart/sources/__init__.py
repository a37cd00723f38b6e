"""Readers and writers for Parquet tables, JSON, XML and CSV files, and SQL databases."""
