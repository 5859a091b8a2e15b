"""Readers and writers: Parquet tables, CSV files, the raw sale feed, models."""
