"""Readers for the raw clinical feeds: declared schemas, CSV, Parquet and tables."""
