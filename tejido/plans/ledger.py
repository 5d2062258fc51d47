"""The sales ledger: every sale with typed date and exact amount, and what is wrong with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejido.functions.dates import iso_date
from tejido.functions.money import exact_money, shortest_decimal
from tejido.plans.sales import lookup, repeated_entries


def clean_sales_ledger(clientes: DataFrame, productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """One row per sale, with its problems in ``problemas``; a clean sale has none.

    Of repeated entries the first is not ``repeated``. Zero and negative units are
    returns and corrections, not problems. The small sides are joined to the sales
    from the right and held in memory, so that the sales need no sorting and a customer
    with very many of them can be split over tasks.
    """
    again = repeated_entries(ventas)
    customers = clientes.select(F.col("id_cliente").alias("_c"))
    products = productos.select(F.col("id_producto").alias("_p"), shortest_decimal("precio").alias("_price"), F.col("precio").isNull().alias("_unpriced"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ("id_cliente", "id_producto", "fecha", "cantidad")]
    joined = (
        ventas.join(lookup(again), same, "left")
        .join(lookup(customers), F.col("id_cliente") == F.col("_c"), "left")
        .join(lookup(products), F.col("id_producto") == F.col("_p"), "left")
    )
    no_text = F.col("fecha").isNull() | (F.btrim("fecha", F.lit(" ")) == "")
    problems = F.array(
        F.when(F.col("id_venta") != F.col("first_id"), "repeated"),
        F.when(F.col("id_cliente").isNull(), "null_cliente").when(F.col("_c").isNull(), "unknown_cliente"),
        F.when(F.col("id_producto").isNull(), "null_producto").when(F.col("_p").isNull(), "unknown_producto"),
        F.when(no_text, "missing_fecha").when(iso_date("fecha").isNull(), "invalid_fecha"),
        F.when(F.col("cantidad").isNull(), "null_cantidad"),
        F.when(F.col("_unpriced"), "null_precio"),
    )
    return joined.select(
        "id_venta", "id_cliente", "id_producto", iso_date("fecha").alias("fecha"), "cantidad",
        exact_money("cantidad", "_price").alias("importe"), F.filter(problems, F.isnotnull).alias("problemas"),
    )
