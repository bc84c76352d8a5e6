"""End-to-end jobs: each reads its tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters, reads the
Parquet tables it needs from ``data_dir`` and returns the result lazily.
"""
