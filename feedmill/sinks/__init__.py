"""Data sinks: CSV exports, atomic table overwrites and merges, and the data lake layout."""
