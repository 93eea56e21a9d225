"""Readers and writers for CSV files, Parquet layers, JSON lines and serving tables."""
