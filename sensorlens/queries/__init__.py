"""Predefined queries, each taking a SparkSession and a folder of pump tables.

Queries that write output use a new folder under `spark.checkpoint.dir`. The `*_sql` modules provide
equivalent DuckDB SQL, which the tests use as reference implementations.
"""
