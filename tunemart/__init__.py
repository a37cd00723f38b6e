"""Spark pipelines that build a dimensional warehouse and reports from raw music catalogue data."""
