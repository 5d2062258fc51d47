"""Runnable catalog jobs over a folder holding the ``search_pages`` table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.functions.catalog import DEFAULT_LIMIT, DEFAULT_MARKET
from tejido.functions.text import safe_key_name
from tejido.plans import catalog as C
from tejido.plans import estimates as E
from tejido.plans import network as N
from tejido.plans import popularity, tracks
from tejido.sinks import csv as csv_sink
from tejido.sources.search_pages import read_search_pages, scan_search_pages
from tejido.sources.tables import table_path
from tejido.storage import ensure_checkpoint_dir, job_dir

log = logging.getLogger(__name__)

OUTPUT_SCHEMA = (
    "track_name string, artist string, album string, popularity bigint, duration_ms bigint, "
    "genre string, country string, position int, market string, genre_key string"
)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_search_pages(spark, table_path(tables_dir, "search_pages"))


def _landed(spark: SparkSession, tables_dir: str, pages_path: str | None, fmt: str) -> DataFrame:
    """The ``search_pages`` table, or landed pages at ``pages_path`` in ``fmt``."""
    return read_search_pages(spark, pages_path, fmt) if pages_path else _pages(spark, tables_dir)


def _defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected pages for the default genres and market."""
    return C.select_pages(_pages(spark, tables_dir))


def write_top_songs(top: DataFrame, path: str) -> DataFrame:
    """Write top songs as ``market=<country>/genre_key=<key>/`` CSV folders,
    replacing only the folders written, and the report of each written
    (country, genre) with its row count as a table in ``<path>/_manifest``
    (readers of the folders skip names starting with ``_``)."""
    keyed = top.withColumn("market", F.col("country")).withColumn("genre_key", safe_key_name("genre"))
    csv_sink.write_csv_per_key(keyed, path, ["market", "genre_key"], ["position"])
    manifest_path = f"{path}/_manifest"
    C.output_manifest(top).write.mode("overwrite").parquet(manifest_path)
    log.info("wrote track lists to %s; report in %s", path, manifest_path)
    return top.sparkSession.read.parquet(manifest_path)


def top_songs_by_genre(
    spark: SparkSession,
    tables_dir: str,
    genres: Sequence[str] | None = None,
    market: str | None = DEFAULT_MARKET,
    limit: int = DEFAULT_LIMIT,
    out_dir: str | None = None,
    all_genres: bool = False,
    pages_path: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Build the per-market, per-genre track lists, write them as CSV folders
    and return the rows written.

    Pages come from the ``search_pages`` table, or from ``pages_path`` (Parquet
    or JSON lines, see ``read_search_pages``). The result is checkpointed
    before the write, so the write and the returned rows come from one
    computation that survives a lost executor.
    """
    ensure_checkpoint_dir(spark)
    pages = _landed(spark, tables_dir, pages_path, fmt)
    top = C.top_songs_by_genre(pages, genres, market, limit, all_genres)
    top = top.checkpoint(eager=True)
    write_top_songs(top, out_dir or job_dir(spark, "top_songs_by_genre", fresh=True))
    return top


def write_csv_per_key(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every market's and genre's track list, read the folders back and
    count the rows of each (country, genre_key) folder."""
    path = out_dir or job_dir(spark, "catalog_csv", fresh=True)
    ensure_checkpoint_dir(spark)
    top = C.top_songs_by_genre(_pages(spark, tables_dir), market=None, all_genres=True)
    write_top_songs(top.checkpoint(eager=True), path)
    back = csv_sink.read_csv(spark, path, OUTPUT_SCHEMA)
    return back.groupBy(F.col("market").alias("country"), "genre_key").agg(
        F.count(F.lit(1)).alias("rows")
    )


def scan_search_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_search_pages(_pages(spark, tables_dir))


def select_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _defaults(spark, tables_dir)


def page_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.page_cutoff(_defaults(spark, tables_dir))


def explode_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.explode_tracks(C.used_pages(_defaults(spark, tables_dir)))


def project_track_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.project_track_fields(C.explode_tracks(C.used_pages(_defaults(spark, tables_dir))))


def tag_genre_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.tag_genre_country(project_track_fields(spark, tables_dir))


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = C.dedupe_keep_first(tag_genre_country(spark, tables_dir))
    return kept.select(
        "country", "genre", "offset", "pos", "track_name", "artist", "album", "popularity", "duration_ms"
    )


def sort_within_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    numbered = C.sort_within_group(C.dedupe_keep_first(tag_genre_country(spark, tables_dir)))
    return numbered.select(
        "country", "genre", F.col("position").cast("int"), "offset", "pos", "popularity"
    )


def join_artist_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.artist_names(C.explode_tracks(C.used_pages(_defaults(spark, tables_dir))))


def safe_key_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.safe_key_names(_pages(spark, tables_dir))


def output_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.output_manifest(C.top_songs_by_genre(_pages(spark, tables_dir)))


def search_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.search_page_audit(_pages(spark, tables_dir))


def _all_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.top_songs_by_genre(_pages(spark, tables_dir), market=None, all_genres=True)


def track_genre_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.track_genre_overlap(_all_top(spark, tables_dir))


def catalog_market_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_market_overlap(_all_top(spark, tables_dir))


def market_genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.market_genre_summary(_all_top(spark, tables_dir))


def artist_track_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.artist_track_counts(C.kept_items(_pages(spark, tables_dir)))


def _all_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of every search's used pages (all genres and markets)."""
    selected = C.select_pages(_pages(spark, tables_dir), market=None, all_genres=True)
    return C.explode_tracks(C.used_pages(selected))


def artist_collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.artist_collaboration_components(_all_items(spark, tables_dir))


def artist_collaboration_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.artist_collaboration_rank(_all_items(spark, tables_dir))


def approx_distinct_tracks_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_distinct_tracks_by_market(_all_top(spark, tables_dir))


def approx_popularity_quantiles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_popularity_quantiles_by_genre(_all_top(spark, tables_dir))


def search_page_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.search_page_copies(_pages(spark, tables_dir))


def track_popularity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.track_popularity_history(_pages(spark, tables_dir))


def track_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.track_catalog(_pages(spark, tables_dir))


def song_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.song_versions(_pages(spark, tables_dir))


def top_songs_changes(
    spark: SparkSession, tables_dir: str, old: datetime | None = None, new: datetime | None = None
) -> DataFrame:
    """Changes in the top-song lists from ``old`` to ``new``: by default over the seven days
    before the latest landing."""
    pages = _pages(spark, tables_dir)
    latest = pages.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
    week = 7 * 24 * 3600 * 1_000_000
    at = lambda given, micros: F.lit(given) if given else F.timestamp_micros(F.lit(micros).cast("bigint"))
    return tracks.top_songs_changes(pages, at(old, latest and latest - week), at(new, latest))
