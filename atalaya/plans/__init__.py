"""Batch jobs.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A job module's ``*_sql`` counterpart holds the equivalent DuckDB reference queries used by the tests.
"""
