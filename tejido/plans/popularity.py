"""Popularity of tracks over time, from every landed search page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejido.sources.search_pages import parse_pages


def popularity_seen(pages: DataFrame) -> DataFrame:
    """``track_id, fetched_at, popularity``: the highest value of each track at each instant.

    Items count if their id is a JSON text and their popularity a whole number.
    """
    items = parse_pages(pages).select("fetched_at", F.explode("items").alias("item"))
    entries = items.select("fetched_at", F.try_parse_json("item").alias("item"))
    kind = lambda path: F.schema_of_variant(F.try_variant_get("item", path, "variant"))
    typed = entries.where((kind("$.id") == "STRING") & (kind("$.popularity") == "BIGINT")).select(
        F.try_variant_get("item", "$.id", "string").alias("track_id"), "fetched_at",
        F.try_variant_get("item", "$.popularity", "bigint").alias("popularity"),
    )
    return typed.groupBy("track_id", "fetched_at").agg(F.max("popularity").alias("popularity"))


def track_popularity_history(pages: DataFrame) -> DataFrame:
    """Periods of unchanged popularity per track, without gaps; the last one is open."""
    in_time = Window.partitionBy("track_id").orderBy("fetched_at")
    before = F.lag("popularity").over(in_time)
    changes = popularity_seen(pages).withColumn("_before", before).where("_before is null or _before != popularity")
    return changes.select("track_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"), "popularity")
