"""Profile raw data deliveries before cleaning."""
