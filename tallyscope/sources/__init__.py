"""Readers and writers: Parquet tables, CSV exchange, reports, the shared workspace."""
