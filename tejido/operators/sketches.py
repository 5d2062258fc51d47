"""Frequent items and distinct counts per group, exact on skewed inputs.

Both count with aggregations that combine inside each task, so a value that
fills a large share of the rows costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Items of ``column`` (nulls ignored) that hold at least ``support`` of the
    non-null rows, with their row count ``est_rows``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows").alias("_n"))
    return counts.join(F.broadcast(total), F.col("est_rows") >= support * F.col("_n")).drop("_n")


def distinct_per_group(df: DataFrame, group: str, column: str, name: str) -> DataFrame:
    """Per non-null ``group``, the number of distinct non-null ``column`` values."""
    pairs = df.where(F.col(group).isNotNull()).select(group, column).distinct()
    return pairs.groupBy(group).agg(F.count(column).alias(name))
