"""Readers and writers: Parquet tables with explicit schemas, and CSV files."""
