"""Readers and writers: Parquet tables, CSV files, JSON stage files and versioned outputs."""
