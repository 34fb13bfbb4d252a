"""Predefined jobs for the property, wage, feed and classifier tables in a data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables or models
accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Reports are
written to the ``tablewright`` logger. Most modules have a companion ``*_sql`` module with equivalent
DuckDB queries, which the tests use as a reference.
"""
