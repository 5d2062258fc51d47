"""The artist collaboration network of the catalog.

Artists are the non-null, non-empty names credited on track items; two
artists are linked when they are credited on the same item. Items come from
every search's used pages (all genres and markets, offsets below the limit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejido.operators.graph import connected_components, pagerank


def credited_names(items: DataFrame) -> DataFrame:
    """Each item's credited artist names as an array column ``names``."""
    artists = F.from_json("item", "artists array<struct<name string>>").getField("artists")
    names = F.filter(artists.getField("name"), lambda n: n.isNotNull() & (n != ""))
    return items.select(F.array_distinct(names).alias("names"))


def artist_vertices(credits: DataFrame) -> DataFrame:
    """Every credited artist name once, as ``vertex``."""
    return credits.select(F.explode("names").alias("vertex")).distinct()


def star_links(credits: DataFrame) -> DataFrame:
    """Links from every credited artist to the item's smallest name: enough to
    connect each item's artists, with one link per artist instead of all pairs."""
    return credits.where(F.size("names") >= 2).select(
        F.explode("names").alias("u"), F.array_min("names").alias("v")
    ).where(F.col("u") != F.col("v"))


def pair_links(credits: DataFrame) -> DataFrame:
    """Every distinct linked pair (u > v). The pairs of one item are formed from
    that item's own credit list, whose length is fixed by the item."""
    pairs = F.flatten(
        F.transform(
            "names",
            lambda a: F.transform(
                F.filter("names", lambda b: b < a), lambda b: F.struct(a.alias("u"), b.alias("v"))
            ),
        )
    )
    return (
        credits.where(F.size("names") >= 2)
        .select(F.explode(pairs).alias("p"))
        .select("p.u", "p.v")
        .distinct()
    )


def artist_collaboration_components(items: DataFrame) -> DataFrame:
    """``artist_name, component``: the smallest name (by code point) reachable
    through shared items."""
    credits = credited_names(items).checkpoint(eager=True)
    comps = connected_components(artist_vertices(credits), star_links(credits))
    return comps.select(F.col("vertex").alias("artist_name"), "component")


def artist_collaboration_rank(items: DataFrame, damping: float = 0.85) -> DataFrame:
    """``artist_name, score``: PageRank over the collaboration network."""
    credits = credited_names(items).checkpoint(eager=True)
    ranks = pagerank(artist_vertices(credits), pair_links(credits), damping)
    return ranks.select(F.col("vertex").alias("artist_name"), "score")
