"""Readers and writers for landing tables, CSV files, the Parquet store and relational databases."""
