"""The study's standard queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``. Where a query can be
expressed in SQL, the sibling ``<name>_sql`` module provides a DuckDB reference that the tests compare against.
"""
