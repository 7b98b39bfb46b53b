"""Batch jobs that write tables.

Functions that take ``(spark, data_dir)`` run a job on the tables in a data directory and return the written
data. If ``output`` is omitted, they write to a scratch directory that is deleted when the application exits.
"""
