"""Readers and writers: Parquet tables, CSV dumps and JSON response documents."""
