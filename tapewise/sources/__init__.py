"""Readers and writers for Parquet tables, line feeds and relational databases."""
