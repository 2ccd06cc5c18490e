"""Flatten place reviews into staging CSV files and load them into a table."""
