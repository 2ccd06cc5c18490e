"""Readers for the raw inputs: Parquet tables, landed files, JSON bodies and CSV."""
