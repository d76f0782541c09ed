"""Predefined queries. Each takes a SparkSession and the directory containing the tables in `sources.tables`."""
