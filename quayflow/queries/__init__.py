"""Predefined queries. Each takes a SparkSession and an extract directory and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``.
"""
