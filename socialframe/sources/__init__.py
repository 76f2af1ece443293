"""Readers for the tables: Parquet tables, raw comma-separated files and landed lines."""
