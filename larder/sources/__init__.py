"""Data sources: CSV exports, raw Parquet tables and feed landing folders."""
