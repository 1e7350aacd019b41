"""Readers and writers for Parquet, catalog tables, CSV exports and relational databases."""
