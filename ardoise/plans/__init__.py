"""Batch jobs.

Every job is a function ``(spark, data_dir, store_dir=None, **options)`` that returns a DataFrame.
``data_dir`` holds the read-only input tables. ``store_dir`` holds job output; reuse it to build on
earlier runs. If it is omitted, a job that writes output creates a new store in the shared directory
configured by ``spark.checkpoint.dir``.
"""
