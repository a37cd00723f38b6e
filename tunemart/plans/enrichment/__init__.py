"""Enrich raw artist records using an encyclopedia, a gazetteer and the artist descriptions."""
