"""Readers and writers for Parquet tables, Feather shards, CSV files and relational databases."""
