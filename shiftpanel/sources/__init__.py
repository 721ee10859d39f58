"""Readers: the landed Parquet tables and raw yearly files of mixed formats."""
