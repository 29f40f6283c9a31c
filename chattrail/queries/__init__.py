"""Predefined queries over a log archive. Each takes a SparkSession and the archive directory.

Queries that wrap a job run it in a new directory under ``spark.checkpoint.dir`` and return its
output. The ``sql`` directory specifies the query results in plain SQL.
"""
