"""Predefined queries over a directory of the standard tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. A query that runs a job gives it a new
output directory under ``spark.checkpoint.dir``. The ``sql`` package holds equivalent queries in
plain SQL, which serve as a readable specification and as an independent check.
"""
