"""Named queries over a data directory.

Each query takes a Spark session and a directory containing the tables as ``<name>.parquet``.
Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``.

Where possible, a companion ``<module>_sql`` module provides reference implementations in plain
DuckDB SQL. The SQL is written for clarity, not scale, and the tests validate the queries against it.
"""
