"""Crawled places: cleaning, ranking, validation, history and deduplication."""
