"""How customers buy: which products together, and whether they come back."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejido.functions.dates import month_bucket
from tejido.storage import ensure_checkpoint_dir

#: Least share of all buying customers that bought both products of a pair.
MIN_SHARE = "0.005"


def products_bought_together(clientes: DataFrame, productos: DataFrame, ventas: DataFrame, min_share: str = MIN_SHARE) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all buying customers bought, and
    how much more often than chance (``lift``).

    A product of such a pair has as many buyers itself, so only frequent products are
    paired. There are at most (products per customer) / ``min_share`` of them however
    large the shop, which also bounds the pairs of a customer who bought everything.
    """
    ensure_checkpoint_dir(ventas.sparkSession)
    bought = (
        ventas.select("id_cliente", "id_producto").distinct()
        .join(clientes.select("id_cliente"), "id_cliente", "left_semi")
        .join(productos.select("id_producto"), "id_producto", "left_semi")
        .checkpoint()
    )
    customers = bought.select("id_cliente").distinct().count()
    least = max(ceil(Fraction(min_share) * customers), 1)
    buyers = bought.groupBy("id_producto").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= least)
    frequent = bought.join(buyers, "id_producto")
    one, other = (frequent.select("id_cliente", F.col("id_producto").alias(f"id_{x}"), F.col("buyers").alias(f"n_{x}")) for x in "ab")
    pairs = one.join(other, "id_cliente").where("id_a < id_b").groupBy("id_a", "id_b", "n_a", "n_b").agg(F.count("*").alias("clientes"))
    both = F.col("clientes")
    return pairs.where(both >= least).select(
        "id_a", "id_b", "clientes", (both / customers).alias("soporte"),
        (both / F.col("n_a")).alias("confianza_ab"), (both / F.col("n_b")).alias("confianza_ba"),
        (both * customers / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def customer_cohort_retention(clientes: DataFrame, ventas: DataFrame) -> DataFrame:
    """Per month of first purchase (``cohorte``) and months since (``mes_n``): how many of
    those customers bought, and their share of the cohort.

    Sales are first reduced to the set of months of each customer, which the calendar
    bounds, not the number of sales.
    """
    months = ventas.select("id_cliente", month_bucket("fecha").alias("mes")).where("mes is not null")
    active = months.groupBy("id_cliente").agg(F.collect_set("mes").alias("meses")).join(clientes.select("id_cliente"), "id_cliente", "left_semi")
    number = lambda mes: F.substring(mes, 1, 4).cast("int") * 12 + F.substring(mes, 6, 2).cast("int")
    each = active.select(F.array_min("meses").alias("cohorte"), F.explode("meses").alias("mes"))
    counts = each.groupBy("cohorte", (number("mes") - number("cohorte")).alias("mes_n")).agg(F.count("*").alias("activos"))
    # All customers of a cohort are active in its first month.
    total = F.max("activos").over(Window.partitionBy("cohorte"))
    return counts.withColumn("total", total).withColumn("retencion", F.col("activos") / F.col("total"))
