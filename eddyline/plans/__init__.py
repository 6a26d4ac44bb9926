"""Ready-to-run jobs. Each takes a SparkSession and the feed directory, and returns its result.

Each ``*_sql`` module holds the DuckDB reference queries used to test the matching job module.
"""
