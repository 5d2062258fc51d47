"""Activity and money per city against plain Python over the tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows

from tejido.jobs import sales as jobs


def _total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _month(text):
    if text is None or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text).isoformat()[:7]
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_city_totals(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = lambda name: pq.read_table(f"{path}/{name}.parquet").to_pylist()
    city = {c["id_cliente"]: c["ciudad"] for c in rows("clientes")}
    price = {p["id_producto"]: p["precio"] for p in rows("productos")}
    units, spent = defaultdict(list), defaultdict(list)
    for sale in rows("ventas"):
        buyer, product, n = sale["id_cliente"], sale["id_producto"], sale["cantidad"]
        if buyer in city:
            units[city[buyer], _month(sale["fecha"])].append(n)
            if product in price:
                spent[buyer].append(None if n is None or price[product] is None else n * price[product])
    assert_same_rows(jobs.city_month_activity(spark, path).collect(), [(*k, len(v), _total(v)) for k, v in units.items()])

    buyers = defaultdict(list)
    for buyer, amounts in spent.items():
        buyers[city[buyer]].append(_total(amounts))
    most = [(c, len(v), max((x for x in v if x is not None), default=None)) for c, v in buyers.items()]
    assert_same_rows(jobs.derived_aggregate(spark, path).collect(), most)
    money = {c: _total(v) for c, v in buyers.items()}
    whole = _total(money.values())
    shares = [(c, m, None if not whole or m is None else m / whole) for c, m in money.items()]
    assert_same_rows(jobs.city_revenue_share(spark, path).collect(), shares)
