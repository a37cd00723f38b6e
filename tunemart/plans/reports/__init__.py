"""Materialized business reports on artists, regions and trending songs."""
