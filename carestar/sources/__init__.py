"""Readers of raw exports (Parquet or CSV) with their declared all-text schemas."""
