"""Readers and writers: dump files, Parquet tables, the warehouse, CSV exports and databases."""
