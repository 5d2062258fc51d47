"""Ingest batch files once each as they arrive.

Every arriving file brings all of its lines together. The layout is validated
before the stream starts. Each micro-batch drops files already recorded in
the ledger of done files, parses the rest (header, trailer and blank records
are dropped per file, exactly as in the batch job), appends their rows to the
parsed table and records the files as done. Both writes go under
``batch_id=<id>`` and replace that folder if the batch is replayed, and the
ledger check ignores the batch's own entries, so a replay gives the same
result. A file that shows up again under a name already done adds nothing, also
when both arrive in one batch: the first to arrive counts, with all its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tejido.functions.text import DEFAULT_NULL_TOKENS
from tejido.plans.fixed_width import Leaf, collect_leaves, parse_records
from tejido.sources.batch_lines import BATCH_LINES_SCHEMA
from tejido.storage import measured


def read_lines_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BATCH_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arrived = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("arrived")
    return reader.parquet(landing).select("*", arrived)


def _done_files(spark: SparkSession, ledger: str, batch_id: int) -> DataFrame | None:
    try:
        done = spark.read.parquet(ledger)
    except AnalysisException:
        return None
    return done.where(F.col("batch_id") != batch_id).select("file_name")


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def ingest_batch(
    batch: DataFrame, batch_id: int, leaves: list[Leaf], table: str, ledger: str, tokens=DEFAULT_NULL_TOKENS
) -> None:
    """Parse the new files of one micro-batch and record them as done."""
    spark = batch.sparkSession
    first = measured(batch.groupBy("file_name").agg(F.min("arrived").alias("arrived")), "first_arrivals")
    lines = batch.join(first, ["file_name", "arrived"]).drop("arrived").dropDuplicates(["file_name", "line_no"])
    done = _done_files(spark, ledger, batch_id)
    if done is not None:
        lines = lines.join(done, "file_name", "left_anti")
    lines = lines.persist()
    _write_batch(parse_records(lines, leaves, tokens), batch_id, table)
    _write_batch(lines.select("file_name").distinct(), batch_id, ledger)
    lines.unpersist()


def fixed_width_file_stream(
    spark: SparkSession,
    landing: str,
    layout: DataFrame,
    table: str,
    ledger: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Ingest every batch file landed so far (resuming from ``checkpoint``) and
    return the parsed table. The layout is validated before the stream starts;
    an unusable layout raises ``LayoutError`` and nothing is read."""
    leaves = collect_leaves(layout)
    query = (
        read_lines_stream(spark, landing, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, leaves, table, ledger))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table).select("file_name", "line_no", "fields")
