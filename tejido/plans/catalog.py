"""Top songs per market and genre from landed track-search pages.

A search is one (market, genre). Its pages were requested at offsets 0, 10,
20, ... below a limit, and the first page that is missing, unparsable, empty
or past the reported total ends the search along with every later page. Items
of the used pages become track rows; within a search the first arrival of each
exact (track name, artist string) pair is kept and the kept rows are numbered
by popularity, highest first, ties in arrival order.

Shuffle plan: one aggregation keeps the latest copy of each page (partial
aggregation first, so a search landed many times is combined map-side); after
it every search has at most ``limit / 10`` pages, and all later steps (cut-off,
de-duplication, numbering) are windows over the same (market, genre)
partitioning, so no further exchange of the items is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejido.functions.catalog import (
    DEFAULT_GENRES,
    DEFAULT_LIMIT,
    DEFAULT_MARKET,
    ITEM_SCHEMA,
    PAGE_SIZE,
    has_key,
    join_artist_names,
)
from tejido.functions.text import safe_key_name
from tejido.sources.search_pages import parse_pages

SEARCH = ["market", "genre"]

TRACK_COLUMNS = ["track_name", "artist", "album", "popularity", "duration_ms", "genre", "country"]


def select_pages(
    pages: DataFrame,
    genres: Sequence[str] | None = None,
    market: str | None = DEFAULT_MARKET,
    limit: int = DEFAULT_LIMIT,
    all_genres: bool = False,
) -> DataFrame:
    """Latest copy of each requested page.

    Keeps rows whose genre is one of ``genres`` exactly (the default genres
    when none are given; every genre with ``all_genres``), whose market is
    ``market`` (every market when None) and whose offset is below ``limit``.
    Of rows equal in (market, genre, offset) the one with the latest
    ``fetched_at`` remains.
    """
    cond = F.col("offset") < F.lit(limit)
    if not all_genres:
        cond = cond & F.col("genre").isin(list(genres or DEFAULT_GENRES))
    if market is not None:
        cond = cond & (F.col("market") == F.lit(market))
    latest = (
        pages.where(cond)
        .groupBy("market", "genre", "offset")
        .agg(F.max(F.struct("fetched_at", "body")).alias("_latest"))
    )
    return latest.select(
        "genre", "market", "offset", "_latest.fetched_at", "_latest.body"
    )


def _classified_pages(selected: DataFrame, limit: int) -> DataFrame:
    """Parsed pages with their place in the search and the reason, if any,
    that the search stops at them."""
    parsed = parse_pages(selected.where((F.col("offset") >= 0) & (F.col("offset") % PAGE_SIZE == 0)))
    by_offset = Window.partitionBy(*SEARCH).orderBy("offset")
    expected = (F.row_number().over(by_offset) - 1) * PAGE_SIZE
    invalid = ~F.col("parsed") | ~F.col("has_items")
    empty = F.col("n_items") == 0
    past = F.col("offset") >= F.coalesce(F.col("total"), F.lit(0))
    reason = (
        F.when(F.col("offset") != F.col("_expected"), "gap")
        .when(invalid, "invalid")
        .when(empty, "empty")
        .when(past, "past_total")
    )
    stop_at = F.when(F.col("offset") != F.col("_expected"), F.col("_expected")).when(
        reason.isNotNull(), F.col("offset")
    )
    return (
        parsed.withColumn("_expected", expected.cast("bigint"))
        .withColumn("_reason", reason)
        .withColumn("_stop_at", stop_at)
        .withColumn("_first_stop", F.min("_stop_at").over(Window.partitionBy(*SEARCH)))
    )


def used_pages(selected: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Pages of each search up to, not including, the first missing, invalid,
    empty or past-total offset. A short page, or one of only null items, does
    not end the search."""
    c = _classified_pages(selected, limit)
    return c.where(F.col("_first_stop").isNull() | (F.col("offset") < F.col("_first_stop"))).select(
        "market", "genre", "offset", "fetched_at", "total", "n_items", "items"
    )


def page_cutoff(selected: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """One row per used page: ``market, genre, offset, total, n_items``."""
    return used_pages(selected, limit).select("market", "genre", "offset", "total", "n_items")


def explode_tracks(used: DataFrame) -> DataFrame:
    """One row per real item of the used pages, with its 0-based position in
    the page (skipped entries still count). Null and ``{}`` entries are skipped;
    an object whose keys are all null is kept."""
    return (
        used.select("market", "genre", "offset", F.posexplode("items").alias("pos", "item"))
        .where(F.col("item").isNotNull() & (F.col("item") != "{}"))
        .select("market", "genre", "offset", F.col("pos").cast("int").alias("pos"), "item")
    )


def project_track_fields(items: DataFrame, keep_item: bool = False) -> DataFrame:
    """The five track fields of each item.

    An absent key takes its default (``""`` for text, 0 for numbers); an
    explicit null stays null. The album name is ``""`` when the album is
    absent, null, not an object or has no name key. With ``keep_item`` the
    item's JSON text is carried along as ``item``.
    """
    parsed = items.select(
        "market",
        "genre",
        "offset",
        "pos",
        "item",
        F.from_json("item", ITEM_SCHEMA).alias("_p"),
        F.json_object_keys("item").alias("_keys"),
    )
    p, keys = F.col("_p"), F.col("_keys")
    with_album = parsed.select(
        "*",
        F.json_object_keys(p.getField("album")).alias("_album_keys"),
        F.from_json(p.getField("album"), "name string").getField("name").alias("_album_name"),
    )
    return with_album.select(
        "market",
        "genre",
        "offset",
        "pos",
        F.when(has_key(keys, "name"), p.getField("name")).otherwise(F.lit("")).alias("track_name"),
        join_artist_names(p.getField("artists")).alias("artist"),
        F.when(has_key(F.col("_album_keys"), "name"), F.col("_album_name"))
        .otherwise(F.lit(""))
        .alias("album"),
        F.when(has_key(keys, "popularity"), p.getField("popularity"))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("popularity"),
        F.when(has_key(keys, "duration_ms"), p.getField("duration_ms"))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("duration_ms"),
        *(["item"] if keep_item else []),
    )


def tag_genre_country(tracks: DataFrame) -> DataFrame:
    """Name the request's market ``country``; genre stays the requested text."""
    return tracks.select(
        "offset",
        "pos",
        "track_name",
        "artist",
        "album",
        "popularity",
        "duration_ms",
        "genre",
        F.col("market").alias("country"),
        *(["item"] if "item" in tracks.columns else []),
    )


def dedupe_keep_first(tagged: DataFrame) -> DataFrame:
    """Within a (country, genre), the first arrival (smallest offset, then pos)
    of each exact (track_name, artist); nulls are equal to nulls."""
    first = Window.partitionBy("country", "genre", "track_name", "artist").orderBy("offset", "pos")
    return (
        tagged.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def sort_within_group(kept: DataFrame) -> DataFrame:
    """Number each (country, genre) by popularity, highest first, nulls last,
    ties in arrival order."""
    order = Window.partitionBy("country", "genre").orderBy(
        F.col("popularity").desc_nulls_last(), "offset", "pos"
    )
    return kept.withColumn("position", F.row_number().over(order))


def catalog_tracks(
    pages: DataFrame,
    genres: Sequence[str] | None = None,
    market: str | None = DEFAULT_MARKET,
    limit: int = DEFAULT_LIMIT,
    all_genres: bool = False,
) -> DataFrame:
    """The whole chain up to numbered rows, keeping ``offset`` and ``pos``."""
    selected = select_pages(pages, genres, market, limit, all_genres)
    tracks = project_track_fields(explode_tracks(used_pages(selected, limit)))
    return sort_within_group(dedupe_keep_first(tag_genre_country(tracks)))


def top_songs_by_genre(
    pages: DataFrame,
    genres: Sequence[str] | None = None,
    market: str | None = DEFAULT_MARKET,
    limit: int = DEFAULT_LIMIT,
    all_genres: bool = False,
) -> DataFrame:
    """Per market and genre the de-duplicated tracks numbered by popularity."""
    return catalog_tracks(pages, genres, market, limit, all_genres).select(
        *TRACK_COLUMNS, "position"
    )


def search_page_audit(pages: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per search: rows landed, repeated copies, pages used and why it ended.

    ``stop`` is ``gap``, ``invalid``, ``empty``, ``past_total`` or ``limit``;
    ``stop_offset`` is the offset that ended it (null for ``limit``).
    """
    landed = pages.groupBy(*SEARCH).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_distinct("offset").alias("_offsets"),
    )
    c = _classified_pages(select_pages(pages, market=None, limit=limit, all_genres=True), limit)
    per_search = c.groupBy(*SEARCH).agg(
        F.count(F.lit(1)).alias("_present"),
        F.count(
            F.when(F.col("_first_stop").isNull() | (F.col("offset") < F.col("_first_stop")), 1)
        ).alias("_used"),
        F.min(F.when(F.col("_stop_at").isNotNull(), F.struct("_stop_at", "_reason"))).alias("_stop"),
    )
    n_pages = -(-limit // PAGE_SIZE)
    joined = landed.join(per_search, SEARCH, "left")
    present = F.coalesce(F.col("_present"), F.lit(0))
    stop = (
        F.when(F.col("_stop").isNotNull(), F.col("_stop._reason"))
        .when(present < n_pages, F.lit("gap"))
        .otherwise(F.lit("limit"))
    )
    stop_offset = F.when(F.col("_stop").isNotNull(), F.col("_stop._stop_at")).when(
        present < n_pages, present * PAGE_SIZE
    )
    return joined.select(
        "market",
        "genre",
        "landed",
        (F.col("landed") - F.col("_offsets")).alias("copies"),
        F.coalesce(F.col("_used"), F.lit(0)).cast("bigint").alias("used"),
        stop.alias("stop"),
        stop_offset.cast("bigint").alias("stop_offset"),
    )


def output_manifest(top: DataFrame) -> DataFrame:
    """Each output (country, genre) with its file-safe key and row count."""
    return top.groupBy("country", "genre").agg(F.count(F.lit(1)).alias("rows")).select(
        "country", "genre", safe_key_name("genre").alias("genre_key"), "rows"
    )


def safe_key_names(pages: DataFrame) -> DataFrame:
    """Every distinct landed genre with its file-safe key."""
    return pages.select("genre").distinct().select("genre", safe_key_name("genre").alias("genre_key"))


def artist_names(tracks: DataFrame) -> DataFrame:
    """The artist string of each exploded item (see ``join_artist_names``)."""
    return project_track_fields(tracks).select("market", "genre", "offset", "pos", "artist")


def track_genre_overlap(top: DataFrame) -> DataFrame:
    """Tracks (exact name and artist string) listed by two or more genres of one market."""
    return (
        top.groupBy("country", "track_name", "artist")
        .agg(F.array_sort(F.collect_set("genre")).alias("genres"))
        .where(F.size("genres") >= 2)
        .select("country", "track_name", "artist", F.size("genres").cast("bigint").alias("n_genres"), "genres")
    )


def catalog_market_overlap(top: DataFrame) -> DataFrame:
    """Per genre, tracks listed in two or more markets."""
    return (
        top.groupBy("genre", "track_name", "artist")
        .agg(F.array_sort(F.collect_set("country")).alias("markets"))
        .where(F.size("markets") >= 2)
        .select("genre", "track_name", "artist", F.size("markets").cast("bigint").alias("n_markets"), "markets")
    )


def market_genre_summary(top: DataFrame) -> DataFrame:
    """Per market and genre: tracks, mean and largest popularity, null popularities."""
    return top.groupBy("country", "genre").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg("popularity").alias("avg_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.count(F.when(F.col("popularity").isNull(), 1)).alias("null_popularity"),
    )


def artist_credits(rows: DataFrame) -> DataFrame:
    """One row per (output row, credited artist name): the non-null, non-empty
    entries of the item's artists, exact text.

    ``rows`` must carry the output's ``country, genre, offset, pos`` and the
    item's JSON; each item credits a bounded list of artists.
    """
    artists = F.from_json("item", "artists array<struct<name string>>").getField("artists")
    names = F.filter(artists.getField("name"), lambda n: n.isNotNull() & (n != ""))
    return rows.select("*", F.explode(names).alias("artist_name"))


def artist_track_counts(kept: DataFrame) -> DataFrame:
    """Per market and credited artist: distinct track names (null counted as
    one value) and distinct genres listing them."""
    credits = artist_credits(kept)
    return credits.groupBy("country", "artist_name").agg(
        (
            F.count_distinct("track_name")
            + F.max(F.col("track_name").isNull().cast("int"))
        ).cast("bigint").alias("tracks"),
        F.count_distinct("genre").cast("bigint").alias("genres"),
    )


def kept_items(pages: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The de-duplicated output rows of every search (all genres and markets),
    each with the JSON text of the item it came from."""
    selected = select_pages(pages, market=None, limit=limit, all_genres=True)
    tracks = project_track_fields(explode_tracks(used_pages(selected, limit)), keep_item=True)
    return dedupe_keep_first(tag_genre_country(tracks))


def search_page_copies(pages: DataFrame) -> DataFrame:
    """Pages landed more than once: how many copies, how many different bodies,
    the first and last landing, and whether the latest copy holds fewer items
    than an earlier one (an older, shorter copy landing late)."""
    parsed = pages.select(
        "market", "genre", "offset", "fetched_at", F.xxhash64("body").alias("_h"),
        F.size(F.from_json("body", "tracks struct<items array<string>>").getField("tracks").getField("items")).alias("_n"),
    )
    n_items = F.when(F.col("_n") >= 0, F.col("_n")).otherwise(F.lit(0))
    per_page = parsed.groupBy("market", "genre", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_h").alias("distinct_bodies"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.max_by(n_items, F.col("fetched_at")).alias("latest_items"),
        F.max(n_items).alias("max_items"),
    )
    return per_page.where(F.col("copies") >= 2).withColumn(
        "latest_shorter", F.col("latest_items") < F.col("max_items")
    )
