"""Exact duplicates, found by a stream that remembers every text it has seen.

New files of documents run through a streaming aggregation whose state lives on disk
(RocksDB) and never expires: per digest of a text, the largest document id, where that
document's content lies, and the number of documents. A later run on the same state
folder reads only new files. Copies are combined before they are shuffled, so one text
that fills a third of the corpus is no more work than any other.

A digest seen twice is a hit, not yet a duplicate: the texts behind all hits are then
compared byte by byte, and texts that differ are kept apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.storage import job_dir, settings

# State on disk. Its many small stores take only the space they fill, none in advance.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Bitmaps of 32,768 bits (4 KB) that tell which digests may be hits.
BITMAPS = 2048


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def ingest(spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take in the document files under ``path`` that ``state`` has not seen, and return all
    groups seen so far: ``digest, keep_id, location, n``."""
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    # A stream reads single files, as well as folders, through a pattern only.
    pattern = f"{path[:-1]}[{path[-1]}]"
    arriving = spark.readStream.schema(schema).parquet(pattern).select(
        digest(_text()).alias("digest"), "doc_id", F.col("_metadata.file_path").alias("location")
    )
    seen = arriving.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.max_by("location", "doc_id").alias("location"), F.count("*").alias("n")
    )
    groups = f"{state}/groups"

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{groups}/batch={batch}")

    with settings(spark, DISK_STATE):
        query = (
            seen.writeStream.outputMode("update").foreachBatch(save)
            .option("checkpointLocation", f"{state}/progress").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    saved = "digest string, keep_id long, location string, n long, batch int"
    latest = F.max_by(F.struct("keep_id", "location", "n"), "batch").alias("g")
    return spark.read.schema(saved).parquet(groups).groupBy("digest").agg(latest).select("digest", "g.*")


def _may_be_hits(texts: DataFrame, hits: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``texts`` without nearly all of those whose digest is not among ``hits``.

    Each hit sets one bit of a few broadcast megabytes. Texts whose bit is not set stay
    where they are; only the others move to be matched by their whole digest.
    """
    place = lambda d: F.pmod(F.xxhash64(d), F.lit(BITMAPS * 32768))
    bits = (
        hits.select(place(F.col("hit")).alias("at")).groupBy(F.expr("at div 32768").alias("bitmap"))
        .agg(F.bitmap_construct_agg(F.col("at") % 32768).alias("bits"))
    )
    byte = F.conv(F.hex(F.substring("bits", F.expr("cast(at % 32768 div 8 + 1 as int)"), F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, cast(at % 8 as int))")) != 0
    placed = texts.withColumn("at", place(digest(F.col("text"))))
    return placed.join(F.broadcast(bits), F.expr("at div 32768") == F.col("bitmap")).where(is_set).select(*texts.columns)


def compare_hits(docs: DataFrame, groups: DataFrame, state: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Groups of equal texts among the documents whose digest was seen more than once:
    ``digest, checksum, keep_id, n``. Equal digests of different texts give a row each."""
    spark = docs.sparkSession
    run = f"{state}/hits"
    groups.where("n > 1").select(F.col("digest").alias("hit")).write.mode("overwrite").parquet(run)
    hits = spark.read.parquet(run)
    texts = docs.select("doc_id", _text().alias("text"))
    # Each hit is there once. A semi-join would be moved ahead of the bits, and with it all texts.
    suspects = _may_be_hits(texts, hits, digest).join(hits, digest(F.col("text")) == F.col("hit"))
    equal = suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    return equal.select(digest(F.col("text")).alias("digest"), sha256(F.col("text")).alias("checksum"), "keep_id", "n")


def exact_duplicates(spark: SparkSession, path: str, state: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document under ``path``: ``doc_id``, ``keep_id`` (the largest id with the
    same text), ``group_size``, ``kept``, ``text_sha256`` and ``location`` of the kept text.

    Texts are equal if all their bytes are; null counts as the empty text. Rows that repeat
    the kept id are all marked as kept. ``state`` is a folder to go on from at the next run;
    without it the run starts afresh.
    """
    state = state or job_dir(spark, "exact_dedup", fresh=True)
    docs = spark.read.parquet(path)
    groups = ingest(spark, path, state, digest)
    compared = f"{state}/compared"
    compare_hits(docs, groups, state, digest).write.mode("overwrite").parquet(compared)
    equal = spark.read.parquet(compared)
    once = groups.where("n = 1").select("digest", F.lit(None).cast("string").alias("checksum"), "keep_id", "n")
    texts = once.unionByName(equal).select(F.col("digest").alias("d"), "checksum", "keep_id", F.col("n").alias("group_size"))
    where = groups.select(F.col("digest").alias("w"), "location")
    rows = docs.select("doc_id", digest(_text()).alias("digest"), sha256(_text()).alias("text_sha256"))
    same = (F.col("digest") == F.col("d")) & (F.coalesce("checksum", "text_sha256") == F.col("text_sha256"))
    return (
        rows.join(texts.join(where, F.col("d") == F.col("w")), same)
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "location")
    )
