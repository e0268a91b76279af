"""Readers and writers for raw log files, CSV, Parquet tables and tables that support upserts."""
