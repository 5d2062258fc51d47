"""Landed track-search response pages.

Each landed row records one request (genre, market, offset), when it landed
(``fetched_at``) and the raw JSON ``body``. The envelope is declared, never
inferred, so a malformed batch cannot change the column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.functions.catalog import BODY_SCHEMA, is_json_object

ENVELOPE_SCHEMA = "genre string, market string, offset bigint, fetched_at timestamp, body string"


def read_search_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed pages from Parquet or JSON lines under the declared envelope."""
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each body once: request columns plus ``parsed``, ``total``,
    ``n_items`` and ``items`` (each entry as JSON text, a null entry as null).

    ``parsed`` is true only for a JSON object. ``total`` is null when the body is
    not parsed or has no ``tracks.total``. ``items`` is empty when the body has
    no list at ``tracks.items``. ``has_items`` tells a list (even empty) from a
    missing one.
    """
    first = pages.select(
        "genre",
        "market",
        "offset",
        "fetched_at",
        is_json_object("body").alias("parsed"),
        F.from_json("body", BODY_SCHEMA).getField("tracks").alias("_tracks"),
    )
    parsed = F.col("parsed")
    raw_items = F.when(parsed, F.col("_tracks").getField("items"))
    return first.select(
        "genre",
        "market",
        "offset",
        "fetched_at",
        "parsed",
        F.when(parsed, F.col("_tracks").getField("total")).alias("total"),
        raw_items.isNotNull().alias("has_items"),
        F.when(raw_items.isNotNull(), F.size(raw_items)).otherwise(F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce(raw_items, F.array().cast("array<string>")).alias("items"),
    )


def scan_search_pages(pages: DataFrame) -> DataFrame:
    """Every landed row, copies included, with its parsed total and item list."""
    return parse_pages(pages).select(
        "genre", "market", "offset", "fetched_at", "parsed", "total", "n_items", "items"
    )
