"""How many units of each product will sell in the coming months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tejido.functions.dates import iso_date

YEAR = 12


def _sum(entries: Column, value) -> Column:
    return F.aggregate(entries, F.lit(0.0), lambda total, e: total + value(e))


def demand_forecast(productos: DataFrame, ventas: DataFrame, months: int = 3) -> DataFrame:
    """``id_producto, mes, unidades`` for the ``months`` months after the last sale of any product.

    A forecast lies between the product's monthly mean and its usual demand in that month of
    the year. It leans to the season as far as last year's months foretold this year's better
    than the mean did: a demand that repeats each year is repeated, one without a season gets
    its mean. Months without sales count as 0, returns are taken off, and no forecast is negative.

    Sales are first added up per product and month. What remains of a product is one number
    for each month in which it sold, bounded by the calendar.
    """
    day = iso_date("fecha")
    month = F.year(day) * YEAR + F.month(day) - 1
    sold = ventas.where("cantidad is not null").select("id_producto", month.alias("month"), "cantidad").where("month is not null")
    monthly = (
        sold.groupBy("id_producto", "month").agg(F.sum("cantidad").cast("double").alias("units"))
        .join(productos.select("id_producto"), "id_producto")
    )
    products = monthly.groupBy("id_producto").agg(
        F.collect_list(F.struct("month", "units")).alias("entries"), F.min("month").alias("first"), F.max("month").alias("last")
    )
    first, last = products.agg(F.min("first"), F.max("last")).first()
    if first is None:
        return products.select("id_producto", F.lit("").alias("mes"), F.lit(0.0).alias("unidades"))
    length = last - first + 1
    entries, mean = F.col("entries"), F.col("mean")
    by_month = F.map_from_entries(entries)
    units_in = lambda m: F.coalesce(F.try_element_at(by_month, m), F.lit(0.0))
    later = F.filter(entries, lambda e: e["month"] >= first + YEAR)
    # Squared errors over the months that have one a year before: of the mean, and of that month.
    # Months without sales are not listed, so each sum adds those that only one side lists.
    of_mean = _sum(later, lambda e: (e["units"] - mean) * (e["units"] - mean)) + (max(length - YEAR, 0) - F.size(later)) * mean * mean
    unsold_next = F.filter(entries, lambda e: (e["month"] + YEAR <= last) & ~F.map_contains_key(by_month, e["month"] + YEAR))
    of_year = _sum(later, lambda e: F.pow(e["units"] - units_in(e["month"] - YEAR), F.lit(2.0))) + _sum(unsold_next, lambda e: e["units"] * e["units"])
    weight = F.when(of_mean > 0, F.greatest(F.lit(0.0), 1 - of_year / of_mean)).otherwise(0.0)
    target = F.col("target")
    same_month = F.filter(entries, lambda e: (target - e["month"]) % YEAR == 0)
    season = _sum(same_month, lambda e: e["units"]) / F.floor((target - first) / YEAR)
    weighed = (
        products.withColumn("mean", _sum(entries, lambda e: e["units"]) / length)
        .withColumn("weight", weight).withColumn("target", F.explode(F.sequence(F.lit(last + 1), F.lit(last + months))))
    )
    forecast = F.when(F.col("weight") > 0, mean + F.col("weight") * (season - mean)).otherwise(mean)
    return weighed.select(
        "id_producto", F.format_string("%04d-%02d", F.floor(target / YEAR), target % YEAR + 1).alias("mes"),
        F.greatest(F.lit(0.0), forecast).alias("unidades"),
    )
