"""Readers and writers: Parquet tables, CSV deliveries, submissions and stored results."""
