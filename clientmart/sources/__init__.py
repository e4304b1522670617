"""Readers and writers for source files, Parquet tables, the published warehouse and CSV exports."""
