"""Runnable jobs: each takes ``(spark, data_dir)`` plus keyword parameters,
reads the input tables from ``data_dir`` and returns a DataFrame."""
