"""Predefined queries with default settings.

Each query takes a SparkSession and a directory of input tables, and returns a DataFrame. Queries that run a job
write to scratch storage, which lasts until the application ends. To persist a job's output, call it from
`wickline.plans` or `wickline.streaming` with your own output directory.
"""
