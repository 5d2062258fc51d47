"""The customers / products / sales star, loaded under declared types.

Sale dates land as ISO text. ``typed_sales`` adds the parsed ``fecha`` DATE and
keeps the text as ``fecha_texto``; no row is dropped, repeated or merged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.functions.dates import iso_date
from tejido.sources.tables import read_table

CLIENTES_SCHEMA = "id_cliente bigint, nombre string, edad bigint, ciudad string"
PRODUCTOS_SCHEMA = "id_producto bigint, nombre_producto string, precio double"
VENTAS_SCHEMA = (
    "id_venta bigint, id_cliente bigint, id_producto bigint, fecha string, cantidad bigint"
)


class SalesTables(NamedTuple):
    clientes: DataFrame
    productos: DataFrame
    ventas: DataFrame


def read_sales_tables(spark: SparkSession, folder: str) -> SalesTables:
    """Read ``clientes``, ``productos`` and ``ventas`` from a folder of Parquet tables."""
    return SalesTables(
        read_table(spark, folder, "clientes", CLIENTES_SCHEMA),
        read_table(spark, folder, "productos", PRODUCTOS_SCHEMA),
        read_table(spark, folder, "ventas", VENTAS_SCHEMA),
    )


def typed_sales(ventas: DataFrame) -> DataFrame:
    """Sales with ``fecha`` as a DATE (null unless strict ISO) and the raw text kept."""
    return ventas.select(
        "id_venta",
        "id_cliente",
        "id_producto",
        iso_date("fecha").alias("fecha"),
        F.col("fecha").alias("fecha_texto"),
        "cantidad",
    )


def register_sales_views(tables: SalesTables, typed: DataFrame | None = None) -> None:
    """Register the three tables (and the typed sales) as temporary views."""
    tables.clientes.createOrReplaceTempView("clientes")
    tables.productos.createOrReplaceTempView("productos")
    tables.ventas.createOrReplaceTempView("ventas")
    if typed is not None:
        typed.createOrReplaceTempView("ventas_tipadas")
