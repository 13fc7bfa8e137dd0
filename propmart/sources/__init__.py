"""Readers and writers for CSV files, Parquet namespaces, SQL databases and scratch space."""
