"""Sales rules on rows built here (all made up for the test) and exact money
against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tejido.jobs import sales as sales_jobs
from tejido.plans import sales as S

CLIENTES = "id_cliente bigint, nombre string, edad bigint, ciudad string"
PRODUCTOS = "id_producto bigint, nombre_producto string, precio double"
VENTAS = "id_venta bigint, id_cliente bigint, id_producto bigint, fecha string, cantidad bigint"


def _star(spark):
    clientes = spark.createDataFrame(
        [
            (1, "Ana", 30, "Pasto"),
            (2, "Ana", 31, "Pasto"),
            (3, "Luis", None, "Madrid"),
            (4, "Eva", 40, None),
            (5, "Sin compras", 20, "Madrid"),
        ],
        CLIENTES,
    )
    productos = spark.createDataFrame(
        [(10, "A", 100.0), (11, "B", 50.0), (12, "A", 100.005), (13, "C", None), (14, "D", 1.0), (15, "E", 2.0)],
        PRODUCTOS,
    )
    ventas = spark.createDataFrame(
        [
            (100, 1, 10, "2024-01-05", 2),
            (101, 2, 11, "2024-02-30", 4),
            (102, 3, 12, "2024-01-31", 3),
            (103, 3, 13, "2024-03-01", 1),
            (104, 4, 14, "N/D", None),
            (105, None, 10, "2024-01-05", 1),
            (106, 99, 15, None, 5),
            (107, 1, 999, "2024-01-06", 7),
            (108, 2, 15, "", 50),
            (109, 1, 10, "2024-01-05", 2),
        ],
        VENTAS,
    )
    return clientes, productos, ventas


def test_namesakes_stay_apart_and_orphans_dropped(spark):
    clientes, productos, ventas = _star(spark)
    spend = S.customer_spend(clientes, productos, ventas).collect()
    assert [r.num_compras for r in spend] == [2, 2, 2, 1]
    assert [r.nombre for r in spend] == ["Ana", "Luis", "Ana", "Eva"]
    assert spend[0].monto_total == 400.0 and spend[0].unidades_totales == 4
    assert spend[3].monto_total is None and spend[3].unidades_totales is None


def test_top_products_tie_at_the_edge(spark):
    productos = spark.createDataFrame([(i, f"p{i}", 1.0) for i in range(1, 8)], PRODUCTOS)
    ventas = spark.createDataFrame(
        [(i, 1, p, "2024-01-01", q) for i, (p, q) in enumerate([(1, 9), (2, 8), (3, 7), (4, 6), (6, 5), (5, 5), (7, 5)])],
        VENTAS,
    )
    top = S.top_products(productos, ventas).collect()
    assert [(r.rank, r.nombre_producto) for r in top] == [(1, "p1"), (2, "p2"), (3, "p3"), (4, "p4"), (5, "p5")]


def test_city_ranking_ties_and_half_cent(spark):
    clientes = spark.createDataFrame([(1, "a", 1, "X"), (2, "b", 1, "Y"), (3, "c", 1, "Z")], CLIENTES)
    productos = spark.createDataFrame([(1, "p", 0.5), (2, "q", 1.0)], PRODUCTOS)
    ventas = spark.createDataFrame(
        [(1, 1, 1, "2024-01-01", 2), (2, 2, 2, "2024-01-01", 1), (3, 3, 1, "2024-01-01", 1), (4, 3, 1, "2024-01-01", 0)],
        VENTAS,
    )
    got = {r.ciudad: (r.ranking, r.ticket_promedio) for r in S.city_ticket_ranking(clientes, productos, ventas).collect()}
    assert got == {"X": (1, 1.0), "Y": (1, 1.0), "Z": (3, 0.25)}


def test_empty_tables(spark):
    clientes = spark.createDataFrame([], CLIENTES)
    productos = spark.createDataFrame([], PRODUCTOS)
    ventas = spark.createDataFrame([], VENTAS)
    assert S.city_ticket_ranking(clientes, productos, ventas).count() == 0
    assert S.top_customer_product(clientes, productos, ventas).count() == 0
    assert S.assign_row_ids(ventas).count() == 0
    assert S.rank_by_measure(productos, ventas).count() == 0


def test_round_money_exact(spark, sf01, odd):
    productos = spark.createDataFrame([(1, "x", 100.005), (2, "y", 0.1 + 0.2), (3, "z", 2.675)], PRODUCTOS)
    ventas = spark.createDataFrame([(1, 1, 1, None, 3), (2, 1, 1, None, -3), (3, 1, 2, None, 1), (4, 1, 3, None, 1)], VENTAS)
    got = {r.id_venta: r.importe for r in S.round_money(productos, ventas).collect()}
    assert got == {1: Decimal("300.02"), 2: Decimal("-300.02"), 3: Decimal("0.30"), 4: Decimal("2.68")}
    for folder in (sf01, odd):
        prices = {r["id_producto"]: r["precio"] for r in pq.read_table(f"{folder}/productos.parquet").to_pylist()}
        expected = {}
        for r in pq.read_table(f"{folder}/ventas.parquet").to_pylist():
            if r["id_producto"] not in prices:
                continue
            p, q = prices[r["id_producto"]], r["cantidad"]
            expected[r["id_venta"]] = None if p is None or q is None else (Decimal(repr(p)) * q).quantize(Decimal("0.01"), ROUND_HALF_UP)
        got = {r.id_venta: r.importe for r in sales_jobs.round_money(spark, folder).collect()}
        assert got == expected


def test_iso_dates(spark):
    from tejido.functions.dates import iso_date, month_bucket

    texts = ["2024-02-29", "2023-02-29", "2024-02-30", "0000-01-01", "0001-01-01", "2024-1-05", " 2024-01-05", "2023/07/15", "N/D", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.d, r.m) for r in df.select(iso_date("t").cast("string").alias("d"), month_bucket("t").alias("m")).collect()]
    assert got == [
        ("2024-02-29", "2024-02"), (None, None), (None, None), (None, None), ("0001-01-01", "0001-01"),
        (None, None), (None, None), (None, None), (None, None), (None, None), (None, None),
    ]
    assert df.where(F.col("t").isNull()).count() == 1
