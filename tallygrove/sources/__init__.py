"""Readers and writers for text files, Parquet tables, reports and incremental tables."""
