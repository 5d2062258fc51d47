"""Answers worked out by hand over a small shop. All rows are made up for the test."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tejido.plans import sales as S

CLIENTES = [(1, "Ana", 30, "Pasto"), (2, "Luis", 41, "Pasto"), (3, "Eva", 25, "Cali"), (4, "Iván", 25, None), (5, "Sol", 60, "Cali")]
PRODUCTOS = [(10, "Pan", 2.0), (11, "Sal", 5.0), (12, "Té", None)]
VENTAS = [
    (100, 1, 10, "2024-01-05", 10),
    (101, 1, 11, "2024-01-06", 2),
    (102, 2, 10, "2024-02-01", 1),
    (103, 3, 11, "2024-02-01", 4),
    (104, 4, 10, "2024-02-02", 3),
    (105, 3, 12, "2024-02-02", 9),
    (106, None, 10, "2024-02-03", 50),
    (107, 77, 11, "2024-02-03", 1),
]


@pytest.fixture(scope="module")
def shop(spark):
    return (
        spark.createDataFrame(CLIENTES, "id_cliente bigint, nombre string, edad bigint, ciudad string"),
        spark.createDataFrame(PRODUCTOS, "id_producto bigint, nombre_producto string, precio double"),
        spark.createDataFrame(VENTAS, "id_venta bigint, id_cliente bigint, id_producto bigint, fecha string, cantidad bigint"),
    )


def test_customer_spend(shop):
    rows = [(r.nombre, r.num_compras, r.unidades_totales, r.monto_total) for r in S.customer_spend(*shop).collect()]
    assert rows == [("Ana", 2, 12, 30.0), ("Eva", 2, 13, 20.0), ("Iván", 1, 3, 6.0), ("Luis", 1, 1, 2.0)]


def test_city_ticket_ranking(shop):
    rows = {r.ciudad: (r.total_compras, r.monto_total, r.ranking) for r in S.city_ticket_ranking(*shop).collect()}
    assert rows == {"Pasto": (3, 32.0, 1), "Cali": (2, 20.0, 2), None: (1, 6.0, 3)}


def test_top_products_and_pairs(shop):
    clientes, productos, ventas = shop
    assert [r.nombre_producto for r in S.top_products(productos, ventas).collect()] == ["Pan", "Té", "Sal"]
    best = S.top_customer_product(*shop).collect()
    # Eva spent as much on Sal; the customer with the smaller id comes first.
    assert len(best) == 1 and {"Ana", "Pan", 20.0} <= set(best[0])


def test_nothing_bought_or_sold(shop):
    clientes, productos, ventas = shop
    assert [r.nombre for r in S.customers_without_sales(clientes, ventas).collect()] == ["Sol"]
    assert S.join_anti(productos, ventas).count() == 0


def test_anti_joins_shrink_sales_before_they_are_shuffled(spark, shop):
    clientes, productos, ventas = shop
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (S.customers_without_sales(clientes, ventas), S.join_anti(productos, ventas)):
            lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
            below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange" in line]
            assert any("HashAggregate" in line for line in below)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_money_is_exact_for_any_price(spark):
    rng = random.Random(8)
    prices = [1.0049999999, 0.0049999999, 100.005, 0.125, -2.675, 1e-7, 123456789.125]
    prices += [float(f"{rng.random() * 10 ** rng.randrange(-2, 7):.{rng.randrange(1, 18)}g}") for _ in range(400)]
    rows = [(i, 1, i, None, rng.choice([1, 3, -2, 60])) for i in range(len(prices))]
    productos = spark.createDataFrame(list(enumerate(prices)), "id_producto bigint, precio double")
    ventas = spark.createDataFrame(rows, "id_venta bigint, id_cliente bigint, id_producto bigint, fecha string, cantidad bigint")
    found = {r.id_venta: r.importe for r in S.round_money(productos, ventas).collect()}
    for i, price in enumerate(prices):
        exact = (Decimal(repr(price)) * rows[i][4]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert found[i] == exact, (price, rows[i][4])


def test_late_entries_do_not_depend_on_the_ids(spark):
    dates = ["2024-05-01", *["bad"] * 1500, "2024-01-01", "2024-04-01"]
    for shift in (1, 999, 2499):
        rows = [(i + shift, 1, 1, d, 1) for i, d in enumerate(dates)]
        ventas = spark.createDataFrame(rows, "id_venta bigint, id_cliente bigint, id_producto bigint, fecha string, cantidad bigint")
        assert [r.id_venta - shift for r in S.sales_late_entries(ventas).collect()] == [1501]


def test_returns_find_their_purchase(spark):
    rows = [
        (1, 7, 1, "2024-01-01", 5), (2, 7, 1, "2024-01-03", 4), (3, 7, 1, "2024-01-02", -2), (4, 7, 1, "2024-01-04", -3),
        (5, 7, 1, "2024-01-05", -3), (6, 7, 2, "2024-01-05", -1), (7, None, 1, "2024-01-05", -1), (8, 7, 1, "2024-02-30", -1),
        (9, 7, 1, "2023-12-31", -9), (10, 7, 1, "2024-01-05", None), (11, 7, 1, "2024-01-05", 0),
    ]
    ventas = spark.createDataFrame(rows, "id_venta bigint, id_cliente bigint, id_producto bigint, fecha string, cantidad bigint")
    found = {r[0]: tuple(r)[1:] for r in S.sales_returns(ventas).collect()}
    none = (None, None)
    assert found == {3: (2, 1, 3), 4: (3, 2, 1), 5: (3, 2, -2), 6: (1, *none), 7: (1, *none), 8: (1, *none), 9: (9, *none)}
