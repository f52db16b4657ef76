"""Schemas of frames that get further columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by ``columns``, given as DDL."""
    return StructType([*df.schema, *StructType.fromDDL(columns)])
