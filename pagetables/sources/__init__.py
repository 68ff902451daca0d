"""Readers and writers: Parquet inputs, JSON, CSV and catalog tables."""
