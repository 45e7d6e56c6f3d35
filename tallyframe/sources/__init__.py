"""Readers and writers for declarative text layouts, Parquet tables and persisted results."""
