"""Runnable sales jobs: each takes a session and the folder holding the
``clientes``, ``productos`` and ``ventas`` tables and returns its result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.functions.dates import iso_date
from tejido.plans import buying
from tejido.plans import estimates as E
from tejido.plans import forecast, ledger
from tejido.plans import sales as S
from tejido.sources.sales import read_sales_tables, register_sales_views, typed_sales
from tejido.storage import job_dir, settings

log = logging.getLogger(__name__)

# A task keeps the files of both states of the ledger open, instead of sorting its sales by state.
BOTH_OPEN = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def load_sales_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the star under declared schemas, type the sale dates, write the
    typed tables for the other sales queries and register them as views.

    Returns the typed sales as written. Sale rows whose date text is not a
    strict ISO date are counted and logged.
    """
    t = read_sales_tables(spark, tables_dir)
    out = out_dir or job_dir(spark, "sales_typed", fresh=True)
    typed = typed_sales(t.ventas)
    typed.write.mode("overwrite").parquet(f"{out}/ventas")
    t.clientes.write.mode("overwrite").parquet(f"{out}/clientes")
    t.productos.write.mode("overwrite").parquet(f"{out}/productos")
    written = spark.read.parquet(f"{out}/ventas")
    invalid = written.where(F.col("fecha").isNull()).count()
    log.info("typed sales written to %s; %d rows have no valid date", out, invalid)
    register_sales_views(t, written)
    return written.select("id_venta", "id_cliente", "id_producto", "fecha", "fecha_texto", "cantidad")


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.customer_spend(t.clientes, t.productos, t.ventas)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.top_products(t.productos, t.ventas)


def city_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.city_month_activity(t.clientes, t.ventas)


def customers_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.customers_without_sales(t.clientes, t.ventas)


def city_ticket_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.city_ticket_ranking(t.clientes, t.productos, t.ventas)


def products_sold_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.products_sold_once(t.productos, t.ventas)


def top_customer_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.top_customer_product(t.clientes, t.productos, t.ventas)


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.assign_row_ids(t.ventas)


def join_fact_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.join_fact_dimension(t.ventas, t.productos)


def join_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.join_star(t.clientes, t.productos, t.ventas)


def join_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.join_anti(t.productos, t.ventas)


def group_count_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.group_count_sum(t.ventas)


def group_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.group_revenue(t.productos, t.ventas)


def group_by_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.group_by_expression(t.ventas)


def derived_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.derived_aggregate(t.clientes, t.productos, t.ventas)


def rank_by_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.rank_by_measure(t.productos, t.ventas)


def order_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.order_by_date(t.ventas)


def top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.top_customers_by_units(t.clientes, t.ventas, k)


def month_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.month_of_sale(t.ventas)


def safe_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.safe_ratio_per_product(t.productos, t.ventas)


def round_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.round_money(t.productos, t.ventas)


def sales_orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.sales_orphan_report(t.clientes, t.productos, t.ventas)


def sales_date_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write sales with a valid date and quarantined sales to separate tables;
    return the quarantined rows with their reason."""
    t = read_sales_tables(spark, tables_dir)
    out = out_dir or job_dir(spark, "sales_quarantine", fresh=True)
    t.ventas.where(iso_date("fecha").isNotNull()).write.mode("overwrite").parquet(f"{out}/clean")
    S.sales_date_quarantine(t.ventas).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("id_venta", "fecha", "reason")


def city_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.city_month_revenue(t.clientes, t.productos, t.ventas)


def customer_monthly_running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.customer_monthly_running_spend(t.clientes, t.productos, t.ventas)


def top_products_per_city(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.top_products_per_city(t.clientes, t.productos, t.ventas, k)


def city_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.city_revenue_share(t.clientes, t.productos, t.ventas)


def customer_first_last_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.customer_first_last_purchase(t.clientes, t.ventas)


def duplicate_sale_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.duplicate_sale_entries(t.ventas)


def namesake_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.namesake_customers(t.clientes)


def product_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.product_name_collisions(t.productos, t.ventas)


def approx_distinct_buyers_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return E.approx_distinct_buyers_by_product(t.ventas)


def approx_top_products_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return E.approx_top_products_heavy_hitters(t.ventas)


def sales_late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.sales_late_entries(t.ventas)


def sales_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return S.sales_returns(t.ventas)


def clean_sales_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every sale, typed, to ``<out>/ledger``: clean ones under ``estado=clean``, the
    others with their problems under ``estado=set_aside``. ``<out>/problems`` counts the
    sales per problem. Returns the sales of both."""
    t = read_sales_tables(spark, tables_dir)
    out = out_dir or job_dir(spark, "sales_ledger", fresh=True)
    state = F.when(F.size("problemas") == 0, "clean").otherwise("set_aside")
    sales = ledger.clean_sales_ledger(t.clientes, t.productos, t.ventas)
    with settings(spark, BOTH_OPEN):
        sales.withColumn("estado", state).write.partitionBy("estado").parquet(f"{out}/ledger")
    written = spark.read.schema(sales.schema).parquet(f"{out}/ledger").select(*sales.columns)
    counts = written.select(F.explode("problemas").alias("problema")).groupBy("problema").agg(F.count("*").alias("ventas"))
    counts.write.parquet(f"{out}/problems")
    log.info("sales ledger written to %s", out)
    return written


def products_bought_together(spark: SparkSession, tables_dir: str, min_share: str = buying.MIN_SHARE) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return buying.products_bought_together(t.clientes, t.productos, t.ventas, min_share)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return buying.customer_cohort_retention(t.clientes, t.ventas)


def demand_forecast(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    t = read_sales_tables(spark, tables_dir)
    return forecast.demand_forecast(t.productos, t.ventas, months)
