"""Spark jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that reads the named tables in ``data_dir`` and returns
its result. Jobs that write data also take ``output_dir``, the data lake root; if omitted, a new
lake is created in the shared directory. Most jobs have a matching transformation that takes DataFrames.

Each domain's ``sql`` module provides equivalent DuckDB reference queries for the tests.
"""
