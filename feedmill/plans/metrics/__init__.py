"""Daily rating metrics: one row per date, maintained by upserts."""
