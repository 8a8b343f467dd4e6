"""Readers and writers for Parquet tables, named datasets, databases, landing directories, CSV and JSON."""
