"""An upsert table kept as a log of micro-batch outputs.

Streaming aggregations in update mode emit, per micro-batch, the new totals
of the groups that changed. ``write_changes`` stores them under
``batch_id=<id>``, replacing that folder if the same batch runs again after a
failure, so a replay never doubles rows. Every ``compact_every`` batches the
current rows are written as a snapshot under ``_snapshots/upto=<id>``; readers
take the latest snapshot plus the batches after it, so reading stays bounded
however long the stream runs (folder names starting with ``_`` are skipped
when the change folders are read).

``current_rows`` returns the table as of the last batch: for each key, the row
of the latest batch that touched it, chosen with an aggregation that combines
map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_changes(
    changes: DataFrame, batch_id: int, path: str, keys: Sequence[str] = (), compact_every: int = 0
) -> None:
    """Store one micro-batch's changed rows under ``batch_id=<id>`` and, every
    ``compact_every`` batches, a snapshot of the current rows."""
    (
        changes.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
    if compact_every and keys and batch_id > 0 and batch_id % compact_every == 0:
        snapshot = current_rows(changes.sparkSession, path, keys, upto=batch_id)
        snapshot.write.mode("overwrite").parquet(f"{path}/_snapshots/upto={batch_id}")


def _latest_snapshot(spark: SparkSession, path: str, upto: int | None) -> int | None:
    try:
        snaps = spark.read.parquet(f"{path}/_snapshots")
    except AnalysisException:
        return None
    if upto is not None:
        snaps = snaps.where(F.col("upto") < upto)
    return snaps.agg(F.max("upto")).first()[0]


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """The latest stored row of every key (as of batch ``upto`` when given)."""
    log = spark.read.parquet(path)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    snap = _latest_snapshot(spark, path, upto)
    if snap is not None:
        base = spark.read.parquet(f"{path}/_snapshots/upto={snap}").select(
            *keys, *values, F.lit(snap).cast("bigint").alias("batch_id")
        )
        log = base.unionByName(log.where(F.col("batch_id") > snap).select(*keys, *values, "batch_id"))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col("_row").getField(c).alias(c) for c in values])
