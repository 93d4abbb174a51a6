"""Readers and writers for input tables, the landing area and stored Parquet tables."""
