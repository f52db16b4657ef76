"""caskade: Spark-native data work around tabular regression models.

The package validates and profiles measurement tables, splits them
reproducibly, fits and tunes tree-ensemble pipelines with MLlib, scores
request tables and streams, measures error, detects distribution drift in
arriving files, and keeps and queries a tracking store of runs, metrics,
datasets, lineage, model versions, task outcomes and notifications.

Every operator takes and returns DataFrames; the ``plans`` modules bind
operators to tables stored as Parquet under one directory.
"""

__version__ = "0.1.0"
