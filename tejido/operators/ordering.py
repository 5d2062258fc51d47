"""Global orderings that stay distributed.

``global_positions`` numbers rows 1..n in a total order without a
single-partition window: rows are range-partitioned and sorted, the sorted
result is checkpointed (so every later use sees the same split and the
numbering survives a lost executor), each partition's size is counted, and a
partition's first number is the sum of the sizes before it. The offset table
has one row per partition, so broadcasting it is bounded by the partition
count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejido.storage import ensure_checkpoint_dir


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` (BIGINT), numbering rows 1..n by ``order``.

    ``order`` must be a total order (end it with a unique key); then the
    numbering does not depend on how the data is split. The rows are cut into
    ``num_partitions`` ranges (default ``spark.sql.shuffle.partitions``, which
    is sized for the cluster), all sorted in parallel.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort_keys = list(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return ordered.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias(name),
    )


def max_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among all rows with a lower ``order`` (a unique key).

    Rows are cut into ranges of ``order``. Each range starts from the maximum of
    the ranges before it, one number per range, so no task sees all rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(ranges, order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tops = ranged.groupBy("_part").agg(F.max(value).alias("_top")).select("_part", F.max("_top").over(earlier).alias("_top"))
    inside = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(tops), "_part").select(
        *df.columns, F.greatest(F.col("_top"), F.max(value).over(inside)).alias(name)
    )


def rank_with_ties(
    df: DataFrame,
    measure: str,
    tie_key: str,
    name: str = "ranking",
    descending: bool = True,
) -> DataFrame:
    """SQL ``RANK()`` by ``measure`` over the whole table, distributed.

    Equal measures share a rank and the next rank skips; nulls come last and
    share one rank. Rows are first numbered in a total order (``tie_key``
    breaks ties), then every row takes the smallest number among rows with its
    measure, which is exactly 1 + the number of rows ranked strictly ahead.
    """
    m = F.col(measure)
    key = m.desc_nulls_last() if descending else m.asc_nulls_last()
    numbered = global_positions(df, [key, F.col(tie_key).asc()], "_pos")
    firsts = numbered.groupBy(F.col(measure).alias("_m")).agg(F.min("_pos").alias("_first_pos"))
    joined = numbered.join(firsts, F.col(measure).eqNullSafe(F.col("_m")))
    return joined.select(*df.columns, F.col("_first_pos").cast("int").alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``name`` = 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its k
    best, one task merges them), so at most ``k`` rows per task move; the
    numbering runs over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))
