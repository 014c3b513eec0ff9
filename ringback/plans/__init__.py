"""Batch jobs, grouped by domain.

A job is a function ``job(spark, tables_dir, **options)`` that reads the input tables in
``tables_dir`` and returns its result as a DataFrame. Jobs that also write output take the target
directory as an option, defaulting to a new directory under ``spark.checkpoint.dir``.

Each package's ``sql`` module provides DuckDB reference queries for the tests.
"""
