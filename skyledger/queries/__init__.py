"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the input tables described in :mod:`skyledger.sources.datasets`. Queries that
write data use a temporary folder under ``spark.checkpoint.dir`` that exists for the lifetime of the
application; use :mod:`skyledger.plans` or the CLI to persist the output.

Each query module has a matching ``*_sql`` module with a DuckDB SQL reference implementation,
written for clarity rather than scale. The tests compare the two.
"""
