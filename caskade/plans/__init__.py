"""Jobs: bind the operators to the tables stored under one directory.

Every job takes ``(spark, tables_dir, ...)``, reads whole tables with
``spark.read.parquet`` and returns a DataFrame. Jobs that record results
take an optional tracking-store root and append to it idempotently.
"""
