"""End-to-end jobs over a folder of input tables.

Every public job takes ``(spark, base_dir)``, where ``base_dir`` holds the
input tables as ``<name>.parquet``, and returns a DataFrame.
"""
