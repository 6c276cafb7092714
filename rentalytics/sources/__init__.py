"""Readers and writers: raw tables, CSV landing zones, published Parquet."""
