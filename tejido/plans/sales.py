"""Questions over the customers / products / sales star.

Design for a large, skewed fact table (one customer may hold a tenth of all
sale rows, one product several percent):

* Aggregations that only need sums first combine the sale rows per
  (customer, product) or per (key, month) before any join, so the wide fact
  table is reduced map-side and the hot customer contributes one row per
  product, not millions of sale rows, to the joins that follow.
  ``sum(cantidad * precio)`` over a group with one price equals
  ``precio * sum(cantidad)`` with the same null rules (a null factor adds
  nothing; all-null terms give null).
* Where sale rows or their totals meet a dimension, only the dimension is held in
  memory (``lookup``); the sales stream past it unsorted, so a customer or product
  with very many of them needs no more memory than any other.
* Aggregations with nearly as many groups as sale rows get tasks of a bounded
  number of rows (``dealt``).
* Each query drops exactly the orphans its join drops: a sale of an unknown
  product still counts where only the customer is joined, and vice versa.
* Text is used as stored: ``"Madrid"``, ``"MADRID"`` and ``"Madrid "`` are three
  cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejido.functions.dates import iso_date, month_bucket, year_text
from tejido.functions.money import exact_money, money, round_half_up, safe_ratio, shortest_decimal
from tejido.operators.ordering import max_before, global_positions, rank_with_ties, top_k


# Sale rows that one task groups.
ROWS_PER_TASK = 500_000


def _n() -> F.Column:
    return F.count(F.lit(1))


def lookup(dimension: DataFrame) -> DataFrame:
    """``dimension`` as the side of a join that is held in memory, a part in each task."""
    return dimension.hint("shuffle_hash")


def dealt(rows: DataFrame, *keys: str, source: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` to tasks of about ``ROWS_PER_TASK`` rows, so that grouping
    them by these keys takes the same memory in each task however many rows there are.
    Counted instead of them is their ``source``, where that is quicker and has no fewer rows."""
    tasks = -(-(source or rows).count() // ROWS_PER_TASK)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def pair_totals(ventas: DataFrame, *extra: str) -> DataFrame:
    """Sale rows combined per (customer, product[, extra keys]): ``n`` rows and
    ``units`` = sum of ``cantidad`` (null when all are null)."""
    keys = ["id_cliente", "id_producto", *extra]
    return dealt(ventas, *keys).groupBy(*keys).agg(_n().alias("n"), F.sum("cantidad").alias("units"))


def priced(totals: DataFrame, productos: DataFrame) -> DataFrame:
    """Attach the product's current price; ``amount`` is ``units * precio``."""
    return totals.join(lookup(productos.select("id_producto", "nombre_producto", "precio")), "id_producto").withColumn(
        "amount", money("units", "precio")
    )


# ---------------------------------------------------------------- row-level joins


def join_fact_dimension(ventas: DataFrame, productos: DataFrame) -> DataFrame:
    """Each sale with its product's name and current price (inner join)."""
    return ventas.join(lookup(productos.select("id_producto", "nombre_producto", "precio")), "id_producto").select(
        "id_venta", "id_cliente", "id_producto", "fecha", "cantidad", "nombre_producto", "precio"
    )


def join_star(clientes: DataFrame, productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Each sale whose customer and product both exist, with their attributes."""
    return (
        ventas.join(lookup(clientes.select("id_cliente", "nombre", "ciudad")), "id_cliente")
        .join(lookup(productos.select("id_producto", "nombre_producto", "precio")), "id_producto")
        .select(
            "id_venta", "id_cliente", "nombre", "ciudad", "id_producto",
            "nombre_producto", "precio", "fecha", "cantidad",
        )
    )


def join_anti(productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Products that no sale names (``NOT EXISTS``; null sale ids have no effect)."""
    return productos.join(ventas.select("id_producto").distinct(), "id_producto", "left_anti").select(
        "id_producto", "nombre_producto", "precio"
    )


def customers_without_sales(clientes: DataFrame, ventas: DataFrame) -> DataFrame:
    """Customers that no sale row names."""
    return clientes.join(ventas.select("id_cliente").distinct(), "id_cliente", "left_anti").select(
        "id_cliente", "nombre", "ciudad"
    )


def round_money(productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Each joined sale's amount in exact decimal cents, halves away from zero."""
    prices = productos.select("id_producto", shortest_decimal("precio").alias("_price"))
    return ventas.join(lookup(prices), "id_producto").select("id_venta", exact_money("cantidad", "_price").alias("importe"))


def month_of_sale(ventas: DataFrame) -> DataFrame:
    """``YYYY-MM`` of each sale's valid date, else null."""
    return ventas.select("id_venta", month_bucket("fecha").alias("mes"))


# ---------------------------------------------------------------- aggregations


def group_count_sum(ventas: DataFrame) -> DataFrame:
    """Per customer id named in sales (null is a group): rows and units."""
    return ventas.groupBy("id_cliente").agg(
        F.count("id_venta").alias("num_compras"), F.sum("cantidad").alias("unidades")
    )


def group_revenue(productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Money taken per product with at least one joined sale."""
    per_product = ventas.groupBy("id_producto").agg(F.sum("cantidad").alias("units"))
    return priced(per_product, productos).select(
        "id_producto", "nombre_producto", F.col("amount").alias("monto")
    )


def group_by_expression(ventas: DataFrame) -> DataFrame:
    """Rows and units per product and year of sale (null groups kept)."""
    return ventas.groupBy("id_producto", year_text("fecha").alias("anio")).agg(
        _n().alias("transacciones"), F.sum("cantidad").alias("unidades")
    )


def customer_amounts(clientes: DataFrame, productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Per joined customer: rows, units and money (the star join, pre-combined)."""
    pairs = priced(pair_totals(ventas), productos)
    per_customer = pairs.groupBy("id_cliente").agg(
        F.sum("n").alias("num_compras"),
        F.sum("units").alias("unidades_totales"),
        F.sum("amount").alias("monto_total"),
    )
    return per_customer.join(clientes.select("id_cliente", "nombre", "ciudad"), "id_cliente")


def customer_spend(clientes: DataFrame, productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Per buying customer: name, city, rows, units and money, by money descending."""
    return (
        customer_amounts(clientes, productos, ventas)
        .orderBy(F.col("monto_total").desc_nulls_last(), "id_cliente")
        .select("nombre", "ciudad", "num_compras", "unidades_totales", "monto_total")
    )


def derived_aggregate(clientes: DataFrame, productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Per city: buying customers and the largest money total of one customer."""
    return customer_amounts(clientes, productos, ventas).groupBy("ciudad").agg(
        _n().alias("compradores"), F.max("monto_total").alias("max_monto")
    )


def city_amounts(clientes: DataFrame, productos: DataFrame, ventas: DataFrame, *extra: str) -> DataFrame:
    """Per city[, extra sale columns]: joined rows, units and money."""
    pairs = priced(pair_totals(ventas, *extra), productos)
    with_city = pairs.join(clientes.select("id_cliente", "ciudad"), "id_cliente")
    return with_city.groupBy("ciudad", *extra).agg(
        F.sum("n").alias("transacciones"),
        F.sum("units").alias("unidades"),
        F.sum("amount").alias("monto"),
    )


def city_ticket_ranking(clientes: DataFrame, productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Per city: rows, money, money per row (2 decimals) and rank by money.

    One row per city reaches the window, so ranking in one partition is
    bounded by the number of cities.
    """
    cities = city_amounts(clientes, productos, ventas).select(
        "ciudad",
        F.col("transacciones").alias("total_compras"),
        F.col("monto").alias("monto_total"),
    )
    by_amount = Window.orderBy(F.col("monto_total").desc_nulls_last())
    return (
        cities.withColumn(
            "ticket_promedio", round_half_up(safe_ratio("monto_total", "total_compras"), 2)
        )
        .withColumn("ranking", F.rank().over(by_amount))
        .orderBy("ranking")
        .select("ciudad", "total_compras", "monto_total", "ticket_promedio", "ranking")
    )


def city_month_activity(clientes: DataFrame, ventas: DataFrame) -> DataFrame:
    """Rows and units per customer city and month (product not checked)."""
    per_month = ventas.groupBy("id_cliente", month_bucket("fecha").alias("mes")).agg(
        _n().alias("n"), F.sum("cantidad").alias("units")
    )
    return (
        per_month.join(clientes.select("id_cliente", "ciudad"), "id_cliente")
        .groupBy("ciudad", "mes")
        .agg(F.sum("n").alias("transacciones"), F.sum("units").alias("unidades"))
        .orderBy(F.col("ciudad").asc_nulls_first(), F.col("mes").asc_nulls_first())
    )


def city_month_revenue(clientes: DataFrame, productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Rows, units and money per customer city and month (star join)."""
    return city_amounts(clientes, productos, ventas.withColumn("mes", month_bucket("fecha")), "mes").select(
        "ciudad", "mes", "transacciones", "unidades", "monto"
    )


def city_revenue_share(clientes: DataFrame, productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Each city's share of all money; the total is a window over one row per city."""
    cities = city_amounts(clientes, productos, ventas).select("ciudad", "monto")
    total = F.sum("monto").over(Window.partitionBy())
    return cities.select("ciudad", "monto", F.try_divide(F.col("monto"), total).alias("share"))


def customer_monthly_running_spend(
    clientes: DataFrame, productos: DataFrame, ventas: DataFrame
) -> DataFrame:
    """Per customer and month with valid dates: money that month and cumulative."""
    totals = pair_totals(ventas.withColumn("mes", month_bucket("fecha")), "mes").where(F.col("mes").isNotNull())
    pairs = priced(totals, productos)
    by_customer = dealt(pairs, "id_cliente", source=ventas)
    months = by_customer.join(lookup(clientes.select("id_cliente")), "id_cliente").groupBy("id_cliente", "mes").agg(
        F.sum("amount").alias("monto")
    )
    upto = Window.partitionBy("id_cliente").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("acumulado", F.sum(F.coalesce(F.col("monto"), F.lit(0.0))).over(upto))


def customer_first_last_purchase(clientes: DataFrame, ventas: DataFrame) -> DataFrame:
    """First and last valid sale date and distinct buying days per customer."""
    days = (
        ventas.select("id_cliente", iso_date("fecha").alias("dia"))
        .where(F.col("dia").isNotNull())
        .distinct()
    )
    per_customer = days.groupBy("id_cliente").agg(
        F.min("dia").alias("primera"), F.max("dia").alias("ultima"), _n().alias("dias")
    )
    return per_customer.join(clientes.select("id_cliente"), "id_cliente", "left_semi")


# ---------------------------------------------------------------- rankings


def top_products(productos: DataFrame, ventas: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the most units, ties by the smaller id."""
    per_product = ventas.groupBy("id_producto").agg(
        F.sum("cantidad").alias("unidades_vendidas"), _n().alias("num_transacciones")
    )
    joined = per_product.join(productos.select("id_producto", "nombre_producto"), "id_producto")
    best = top_k(joined, [F.col("unidades_vendidas").desc_nulls_last(), F.col("id_producto").asc()], k)
    return best.select(
        F.col("rank").cast("int"), "nombre_producto", "unidades_vendidas", "num_transacciones"
    )


def top_customers_by_units(clientes: DataFrame, ventas: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most units bought, ties by the smaller id."""
    per_customer = ventas.groupBy("id_cliente").agg(F.sum("cantidad").alias("unidades"))
    joined = per_customer.join(clientes.select("id_cliente", "nombre"), "id_cliente")
    best = top_k(joined, [F.col("unidades").desc_nulls_last(), F.col("id_cliente").asc()], k)
    return best.select(F.col("rank").cast("int"), "id_cliente", "nombre", "unidades")


def top_products_per_city(
    clientes: DataFrame, productos: DataFrame, ventas: DataFrame, k: int = 3
) -> DataFrame:
    """Per city the k products with the most units (ties by the smaller id).

    The window sees one row per (city, product) and keeps k per city; Spark
    plans it with a per-task group limit before the shuffle.
    """
    pairs = pair_totals(ventas).join(productos.select("id_producto", "nombre_producto"), "id_producto")
    per_city = (
        pairs.join(clientes.select("id_cliente", "ciudad"), "id_cliente")
        .groupBy("ciudad", "id_producto", "nombre_producto")
        .agg(F.sum("units").alias("unidades"))
    )
    order = Window.partitionBy("ciudad").orderBy(F.col("unidades").desc_nulls_last(), "id_producto")
    return (
        per_city.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("ciudad", F.col("rank").cast("int"), "id_producto", "nombre_producto", "unidades")
    )


def rank_by_measure(productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Products ranked by money taken (SQL ``RANK``), without a one-partition window."""
    revenue = group_revenue(productos, ventas).select("id_producto", "monto")
    return rank_with_ties(revenue, "monto", "id_producto", "ranking").select(
        "id_producto", "monto", "ranking"
    )


def top_customer_product(clientes: DataFrame, productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """The (customer, product) pair with the largest money total."""
    pairs = priced(pair_totals(ventas), productos).where(F.col("amount").isNotNull())
    named = pairs.join(clientes.select("id_cliente", "nombre"), "id_cliente")
    return (
        named.orderBy(F.col("amount").desc(), "id_cliente", "id_producto")
        .limit(1)
        .select("id_cliente", "nombre", "id_producto", "nombre_producto", F.col("amount").alias("monto_total"))
    )


def products_sold_once(productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Products with exactly one joined sale row."""
    once = ventas.groupBy("id_producto").agg(_n().alias("n")).where(F.col("n") == 1)
    return once.join(productos.select("id_producto", "nombre_producto"), "id_producto").select(
        "id_producto", "nombre_producto"
    )


def safe_ratio_per_product(productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Money, units and average price per unit; null instead of dividing by 0."""
    per_product = ventas.groupBy("id_producto").agg(F.sum("cantidad").alias("units"))
    return priced(per_product, productos).select(
        "id_producto",
        F.col("amount").alias("monto"),
        F.col("units").alias("unidades"),
        safe_ratio("amount", "units").alias("precio_medio"),
    )


def order_by_date(ventas: DataFrame) -> DataFrame:
    """Every sale by valid date (nulls first), then id descending, numbered 1..n."""
    keyed = ventas.select("id_venta", "fecha", iso_date("fecha").alias("_d"))
    numbered = global_positions(
        keyed, [F.col("_d").asc_nulls_first(), F.col("id_venta").desc()], "position"
    )
    return numbered.select("position", "id_venta", "fecha")


def assign_row_ids(ventas: DataFrame) -> DataFrame:
    """Dense ids 1..n by valid date (nulls last), then id ascending."""
    keyed = ventas.select("id_venta", iso_date("fecha").alias("_d"))
    numbered = global_positions(
        keyed, [F.col("_d").asc_nulls_last(), F.col("id_venta").asc()], "row_id"
    )
    return numbered.select("id_venta", "row_id")


# ---------------------------------------------------------------- data quality


def sales_orphan_report(clientes: DataFrame, productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """One row per (sale, problem): null or unknown customer, null or unknown product."""
    known_c = clientes.select("id_cliente", F.lit(True).alias("_c"))
    known_p = productos.select("id_producto", F.lit(True).alias("_p"))
    flagged = (
        ventas.select("id_venta", "id_cliente", "id_producto")
        .join(lookup(known_c), "id_cliente", "left")
        .join(lookup(known_p), "id_producto", "left")
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("id_cliente").isNull(), F.lit("null_cliente")),
            F.when(F.col("id_cliente").isNotNull() & F.col("_c").isNull(), F.lit("unknown_cliente")),
            F.when(F.col("id_producto").isNull(), F.lit("null_producto")),
            F.when(F.col("id_producto").isNotNull() & F.col("_p").isNull(), F.lit("unknown_producto")),
        ),
        lambda r: r.isNotNull(),
    )
    return flagged.select(
        "id_venta", F.explode(reasons).alias("reason"), "id_cliente", "id_producto"
    )


def sales_date_quarantine(ventas: DataFrame) -> DataFrame:
    """Sales whose date text is missing (null or blank) or not a valid ISO date."""
    missing = F.col("fecha").isNull() | (F.btrim(F.col("fecha"), F.lit(" ")) == "")
    return ventas.where(iso_date("fecha").isNull()).select(
        "id_venta",
        "fecha",
        F.when(missing, F.lit("missing")).otherwise(F.lit("invalid")).alias("reason"),
    )


def repeated_entries(ventas: DataFrame) -> DataFrame:
    """Values of buyer, product, date text and units that two sales or more share, with
    the first such sale: ``_id_cliente, _id_producto, _fecha, _cantidad, first_id``.

    Counting holds one row per group, so a huge group takes no more memory than a small one.
    """
    keys = ["id_cliente", "id_producto", "fecha", "cantidad"]
    entries = ventas.select("id_venta", *[F.col(k).alias(f"_{k}") for k in keys])
    keys = [f"_{k}" for k in keys]
    return dealt(entries, *keys).groupBy(*keys).agg(_n().alias("_n"), F.min("id_venta").alias("first_id")).where("_n >= 2").drop("_n")


def duplicate_sale_entries(ventas: DataFrame) -> DataFrame:
    """Rows repeating an earlier row's buyer, product, date text and units.

    Only groups of two or more are joined back, on null-safe keys.
    """
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ("id_cliente", "id_producto", "fecha", "cantidad")]
    return ventas.join(lookup(repeated_entries(ventas)), same).where("id_venta != first_id").select("id_venta", "first_id")


def namesake_customers(clientes: DataFrame) -> DataFrame:
    """Groups of two or more customers sharing exact name and city."""
    return (
        clientes.where(F.col("nombre").isNotNull())
        .groupBy("nombre", "ciudad")
        .agg(_n().alias("n"), F.array_sort(F.collect_list("id_cliente")).alias("ids"))
        .where(F.col("n") >= 2)
    )


def product_name_collisions(productos: DataFrame, ventas: DataFrame) -> DataFrame:
    """Products whose exact name is carried by two or more ids, each with its own sales."""
    named = productos.where(F.col("nombre_producto").isNotNull())
    shared = named.groupBy("nombre_producto").agg(_n().alias("n_ids")).where(F.col("n_ids") >= 2)
    sales = ventas.groupBy("id_producto").agg(_n().alias("_t"))
    return (
        named.join(shared, "nombre_producto")
        .join(sales, "id_producto", "left")
        .select(
            "id_producto",
            "nombre_producto",
            "n_ids",
            F.coalesce(F.col("_t"), F.lit(0)).cast("bigint").alias("transacciones"),
        )
    )


def sales_late_entries(ventas: DataFrame, min_days: int = 60) -> DataFrame:
    """Sales entered late: a valid date at least ``min_days`` before the latest
    valid date among all sales with a lower id."""
    dated = ventas.select("id_venta", iso_date("fecha").alias("fecha"))
    flagged = max_before(dated, "id_venta", "fecha", "vecinos_max")
    late = flagged.withColumn("dias_tarde", F.datediff("vecinos_max", "fecha"))
    return late.where(F.col("dias_tarde") >= min_days).select("id_venta", "fecha", "vecinos_max", "dias_tarde")


def sales_returns(ventas: DataFrame) -> DataFrame:
    """Each returned sale (negative units) with the purchase it most likely reverses.

    That is the latest earlier purchase, by date and then id, of the same product by the
    same customer. ``abiertas`` is what remains of the purchase after this return and all
    returns matched to it before. Sales without a valid date match nothing.
    """
    dated = ventas.select("id_venta", "id_cliente", "id_producto", "cantidad", iso_date("fecha").alias("_d"))
    usable = F.col("_d").isNotNull() & F.col("id_cliente").isNotNull() & F.col("id_producto").isNotNull()
    bought = F.when(F.col("cantidad") > 0, F.struct("id_venta", "cantidad"))
    order = ["_d", "id_venta"]
    same = Window.partitionBy("id_cliente", "id_producto").orderBy(*order)
    matched = (
        dated.where(usable & (F.col("cantidad") != 0))
        .withColumn("_buy", F.last(bought, ignorenulls=True).over(same))
        .where(F.col("cantidad") < 0)
        .select("id_venta", "cantidad", "_d", "_buy")
    )
    alone = dated.where(~usable & (F.col("cantidad") < 0)).select("id_venta", "cantidad", "_d", F.lit(None).alias("_buy"))
    linked = matched.where(F.col("_buy").isNotNull())
    so_far = Window.partitionBy("_buy.id_venta").orderBy(*order)
    open_ = (F.col("_buy.cantidad") + F.sum("cantidad").over(so_far)).alias("abiertas")
    back = (-F.col("cantidad")).alias("devueltas")
    rest = matched.where(F.col("_buy").isNull()).unionByName(alone)
    nothing = F.lit(None).cast("bigint")
    return linked.select("id_venta", back, F.col("_buy.id_venta").alias("id_compra"), open_).unionByName(
        rest.select("id_venta", back, nothing.alias("id_compra"), nothing.alias("abiertas"))
    )
