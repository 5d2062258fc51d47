"""Demand forecasts: what they promise of repeating and of unpredictable demand."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tejido.jobs import sales as jobs
from tejido.plans.forecast import demand_forecast


def _shop(spark, demand):
    """Made-up sales: ``demand[product]`` lists the units of each month from January 2020."""
    sales = [(p, f"{2020 + m // 12}-{m % 12 + 1:02}-15", n) for p, units in demand.items() for m, n in enumerate(units) if n]
    return (
        spark.createDataFrame([(p,) for p in demand], "id_producto long"),
        spark.createDataFrame(sales, "id_producto long, fecha string, cantidad long"),
    )


@pytest.mark.parametrize("length", [24, 25, 30, 41])
def test_yearly_demand_is_repeated(spark, length):
    year = {1: [5, 0, 0, 90, 7, 7, 30, 0, 0, 0, 12, 400], 2: [3] * 12, 3: [0] * 11 + [8], 4: [9] + [0] * 11}
    demand = {p: [units[m % 12] for m in range(length)] for p, units in year.items()}
    found = {(r.id_producto, r.mes): r.unidades for r in demand_forecast(*_shop(spark, demand)).collect()}
    months = range(length, length + 3)
    expected = {(p, f"{2020 + m // 12}-{m % 12 + 1:02}"): units[m % 12] for p, units in year.items() for m in months}
    assert found == pytest.approx(expected)


def test_short_histories_returns_and_no_sales(spark):
    products, sales = _shop(spark, {1: [4, 8], 2: [-5, 1], 3: [0, 0]})
    assert {(r.id_producto, r.unidades) for r in demand_forecast(products, sales).collect()} == {(1, 6.0), (2, 0.0)}
    assert demand_forecast(products, sales.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_no_worse_than_the_monthly_mean(spark, request, folder):
    path = request.getfixturevalue(folder)
    tables = [spark.read.parquet(f"{path}/{t}.parquet") for t in ("productos", "ventas")]
    withheld = ["2024-10", "2024-11", "2024-12"]
    forecast = demand_forecast(tables[0], tables[1].where("fecha < '2024-10'")).collect()
    known = {r["id_producto"] for r in pq.read_table(f"{path}/productos.parquet").to_pylist()}
    units = defaultdict(int)
    for v in pq.read_table(f"{path}/ventas.parquet").to_pylist():
        day = v["fecha"] or ""
        if v["cantidad"] is not None and v["id_producto"] in known and len(day) == 10 and day[4] == "-" and day != "2024-02-30" and day > "2023":
            units[v["id_producto"], day[:7]] += v["cantidad"]
    past = defaultdict(int)
    for (product, month), n in units.items():
        past[product] += n * (month < "2024-10")
    assert {r.mes for r in forecast} == set(withheld)
    ours = sum(abs(r.unidades - units[r.id_producto, r.mes]) for r in forecast)
    means = sum(abs(past[r.id_producto] / 21 - units[r.id_producto, r.mes]) for r in forecast)
    assert ours <= 1.1 * means
    assert {r.id_producto for r in jobs.demand_forecast(spark, path).collect()} >= {r.id_producto for r in forecast}
