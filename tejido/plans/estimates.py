"""Distinct counts, quantiles and frequent items that stay cheap on skewed keys.

Tracks per market and popularity quartiles come from sketches with the error
stated there; the others are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejido.operators.sketches import distinct_per_group, heavy_hitters


def approx_distinct_buyers_by_product(ventas: DataFrame) -> DataFrame:
    """Distinct buyers per product, exact at every size."""
    return distinct_per_group(ventas, "id_producto", "id_cliente", "buyers")


def approx_top_products_heavy_hitters(ventas: DataFrame, support: float = 0.01) -> DataFrame:
    """Products with at least ``support`` of the sale rows, in one pass."""
    return heavy_hitters(ventas, "id_producto", support)


def approx_distinct_tracks_by_market(top: DataFrame) -> DataFrame:
    """Distinct exact (track_name, artist) pairs per market, null equal to null.

    The pair is sketched as its JSON text, which keeps ``null`` and ``""`` apart
    and never confuses the two fields.
    """
    pair = F.to_json(F.struct("track_name", "artist"))
    return top.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, 14)).cast("bigint").alias("tracks")
    )


def approx_popularity_quantiles_by_genre(top: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Popularity quartiles per genre (all markets), each an observed value with
    rank error at most ``1 / accuracy`` of the genre's rows."""
    q = F.percentile_approx("popularity", [0.25, 0.5, 0.75], accuracy)
    return (
        top.where(F.col("popularity").isNotNull())
        .groupBy("genre")
        .agg(q.alias("_q"))
        .select(
            "genre",
            F.col("_q")[0].cast("bigint").alias("q25"),
            F.col("_q")[1].cast("bigint").alias("q50"),
            F.col("_q")[2].cast("bigint").alias("q75"),
        )
    )
