"""Bounded samples of labelled documents to train classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that a document belongs to for good."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds))


def sample_per_class(labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id, label`` of at most ``most`` documents of each class, the same at each run.

    Rows without an id or a label are left out; a repeated id counts once. The documents
    with the smallest hashes are taken. Those above a ceiling that leaves about twice as
    many as wanted are dropped first, so that no task sorts a whole class.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label is not null")
    once = known.groupBy("doc_id").agg(F.max("label").alias("label")).withColumn("hash", F.xxhash64("doc_id"))
    # One row per class.
    ceilings = once.groupBy("label").agg(((2 * most + 100) / F.count("*")).alias("ceiling"))
    low = once.join(F.broadcast(ceilings), "label").where(F.col("hash") / 2.0**64 + 0.5 <= F.col("ceiling"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("hash", "doc_id"))
    return low.withColumn("place", place).where(F.col("place") <= most).select("doc_id", "label")
