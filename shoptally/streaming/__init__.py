"""Streaming jobs that incrementally update tables as files arrive.

After every micro-batch, a stream's table holds the result for all input so far, including open windows and
visits. Functions that take ``(spark, data_dir)`` replay an archived table through a stream and return
the final result.
"""
