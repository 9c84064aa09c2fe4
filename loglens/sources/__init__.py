"""Readers and writers: line files, Parquet, CSV, zip archives and JSON records."""
