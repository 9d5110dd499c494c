"""Readers and writers for the marketplace tables: Parquet tables, CSV exports, checkpoints."""
