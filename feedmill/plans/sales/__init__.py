"""The sales star schema: typed orders, a customer dimension, a sales fact and data quality checks."""
