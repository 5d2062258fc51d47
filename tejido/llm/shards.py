"""Cutting a corpus into contiguous shards of near equal size.

The documents are not shuffled. A first pass adds up the bytes within each partition; the
totals of the partitions before it tell every row its place on the line of all bytes, which
is cut at equal distances. A document belongs to the shard that holds its middle byte, so shard
sizes differ from the target by at most one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejido.llm.words import free_name
from tejido.storage import job_dir, measured

SHARDS = 24
#: Bytes a document takes besides its text.
OVERHEAD = 8


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of the text, none for null, and ``OVERHEAD``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def assign_shards(docs: DataFrame, size: str, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in
    each shard), which replace columns of these names.

    ``size`` names a column of positive integers. The rows are read once and written to the
    shared folder with their places in their partitions; how Spark splits them later does
    not matter. Repeated rows are placed one by one, so equal texts may lie in different
    shards. A shard stays empty where one document is larger than a whole shard's share.
    """
    spark, docs = docs.sparkSession, docs.drop("shard", "slot")
    part, end, row = (free_name(docs.columns, n) for n in ("part", "end", "row"))
    placed = docs.withColumn(part, F.spark_partition_id())
    schema = T.StructType([*placed.schema.fields, T.StructField(end, T.LongType()), T.StructField(row, T.LongType())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far, rows = 0, 0
        for batch in batches:
            if batch.num_rows:
                sizes = batch.column(batch.schema.get_field_index(size)).to_numpy(zero_copy_only=False).astype(np.int64)
                ends = so_far + np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends), pa.array(rows + np.arange(len(sizes)))], names=schema.names)
                so_far, rows = int(ends[-1]), rows + len(sizes)

    path = job_dir(spark, "shards", fresh=True)
    placed.mapInArrow(add_up, schema).write.parquet(path)
    placed = spark.read.schema(schema).parquet(path)
    # One row per partition.
    sums = placed.groupBy(part).agg(F.max(end).alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    total = sums.agg(F.sum("bytes")).first()[0] or 0
    starts = measured(sums.select(part, before("bytes").alias("shard"), before("rows").alias("slot")), "shard_starts")
    middle = F.col("shard") + F.col(end) - F.col(size) / 2
    numbered = placed.join(F.broadcast(starts), part).withColumns({
        "shard": F.least(F.floor(middle / max(total / shards, 1.0)), F.lit(shards - 1)).cast("int"), "slot": F.col("slot") + F.col(row),
    })
    first = {r["shard"]: r["first"] for r in numbered.groupBy("shard").agg(F.min("slot").alias("first")).collect()}
    starts = F.array(*(F.lit(first.get(s, 0)).cast("long") for s in range(shards)))
    return numbered.withColumn("slot", F.col("slot") - F.get(starts, F.col("shard"))).select(*docs.columns, "shard", "slot")


def shard_plan(docs: DataFrame) -> DataFrame:
    """The shard and slot of each document, with its stored size and text checksum."""
    sized = docs.select("doc_id", stored_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(sized, "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, ready to be written one folder per shard."""
    size = free_name(docs.columns, "size")
    return assign_shards(docs.withColumn(size, stored_size(F.col("text"))), size, shards).drop(size)
