"""Spark jobs that turn raw JSON and CSV feeds into clean, validated, analysis-ready tables."""
