"""Read-only reports. Each is a function of ``(spark, data_dir)`` that returns a DataFrame."""
