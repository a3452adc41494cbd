"""Readers and writers for Parquet, CSV, SQL databases and the Spark catalog."""
