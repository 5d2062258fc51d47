"""The ledger, buying habits, popularity periods and typed records against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, groupby

import pyarrow.parquet as pq
import pytest

from tejido.jobs import catalog as catalog_jobs
from tejido.jobs import fixed_width as fixed_width_jobs
from tejido.jobs import sales as jobs
from tejido.plans import fixed_width as W

FOLDERS = pytest.mark.parametrize("folder", ["sf01", "odd"])


def _rows(path: str, table: str) -> list[dict]:
    return pq.read_table(f"{path}/{table}.parquet").to_pylist()


def _day(text: str | None, pattern: str, form: str) -> dt.date | None:
    try:
        return dt.datetime.strptime(text, form).date() if text is not None and re.fullmatch(pattern, text, re.ASCII) else None
    except ValueError:
        return None


def _iso(text: str | None) -> dt.date | None:
    return _day(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")


@FOLDERS
def test_ledger(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    customers = {r["id_cliente"] for r in _rows(path, "clientes")}
    prices = {r["id_producto"]: r["precio"] for r in _rows(path, "productos")}
    sales, first = _rows(path, "ventas"), {}
    key = lambda v: (v["id_cliente"], v["id_producto"], v["fecha"], v["cantidad"])
    for v in sales:
        first[key(v)] = min(first.get(key(v), v["id_venta"]), v["id_venta"])
    expected = {}
    for v in sales:
        c, p, day, n = v["id_cliente"], v["id_producto"], _iso(v["fecha"]), v["cantidad"]
        problems = ["repeated"] * (first[key(v)] != v["id_venta"])
        problems += ["null_cliente"] if c is None else ["unknown_cliente"] * (c not in customers)
        problems += ["null_producto"] if p is None else ["unknown_producto"] * (p not in prices)
        if day is None:
            problems += ["invalid_fecha" if (v["fecha"] or "").strip(" ") else "missing_fecha"]
        problems += ["null_cantidad"] * (n is None) + ["null_precio"] * (p in prices and prices[p] is None)
        price = prices.get(p)
        money = None if n is None or price is None else (Decimal(repr(price)) * n).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected[v["id_venta"]] = (c, p, day, n, money, problems)
    found = jobs.clean_sales_ledger(spark, path, f"{scratch}/out").collect()
    assert len(found) == len(sales)
    assert {r[0]: tuple(r)[1:] for r in found} == expected
    clean = spark.read.parquet(f"{scratch}/out/ledger/estado=clean")
    assert clean.count() == sum(not e[-1] for e in expected.values())
    counts = {r.problema: r.ventas for r in spark.read.parquet(f"{scratch}/out/problems").collect()}
    assert sum(counts.values()) == sum(len(e[-1]) for e in expected.values())


@FOLDERS
def test_products_bought_together(spark, request, folder):
    path = request.getfixturevalue(folder)
    customers = {r["id_cliente"] for r in _rows(path, "clientes")}
    products = {r["id_producto"] for r in _rows(path, "productos")}
    baskets, buyers, both = defaultdict(set), defaultdict(int), defaultdict(int)
    for v in _rows(path, "ventas"):
        if v["id_cliente"] in customers and v["id_producto"] in products:
            baskets[v["id_cliente"]].add(v["id_producto"])
    for basket in baskets.values():
        for p in basket:
            buyers[p] += 1
        for pair in combinations(sorted(basket), 2):
            both[pair] += 1
    n = len(baskets)
    expected = {(a, b): (k, k / n, k / buyers[a], k / buyers[b], k * n / (buyers[a] * buyers[b])) for (a, b), k in both.items() if 200 * k >= n}
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.products_bought_together(spark, path).collect()}
    assert found.keys() == expected.keys()
    assert all(found[pair] == pytest.approx(expected[pair]) for pair in expected)


@FOLDERS
def test_cohorts(spark, request, folder):
    path = request.getfixturevalue(folder)
    customers, months = {r["id_cliente"] for r in _rows(path, "clientes")}, defaultdict(set)
    for v in _rows(path, "ventas"):
        if v["id_cliente"] in customers and (day := _iso(v["fecha"])):
            months[v["id_cliente"]].add(day.year * 12 + day.month - 1)
    active, size = defaultdict(int), defaultdict(int)
    for mine in months.values():
        size[min(mine)] += 1
        for m in mine:
            active[min(mine), m - min(mine)] += 1
    expected = {(f"{c // 12:04}-{c % 12 + 1:02}", n): (k, size[c], k / size[c]) for (c, n), k in active.items()}
    assert {(r[0], r[1]): tuple(r)[2:] for r in jobs.customer_cohort_retention(spark, path).collect()} == expected


@FOLDERS
def test_popularity_periods(spark, request, folder):
    path = request.getfixturevalue(folder)
    seen = defaultdict(dict)
    for page in _rows(path, "search_pages"):
        try:
            items = json.loads(page["body"] or "")["tracks"]["items"]
        except (ValueError, KeyError, TypeError):
            continue
        for item in items or []:
            if item and isinstance(item.get("id"), str) and isinstance(value := item.get("popularity"), int):
                at = seen[item["id"]]
                at[page["fetched_at"]] = max(value, at.get(page["fetched_at"], value))
    expected = []
    for track, values in seen.items():
        runs = [(next(run)[0], value) for value, run in groupby(sorted(values.items()), key=lambda v: v[1])]
        expected += [(track, start, end, value) for (start, value), (end, _) in zip(runs, [*runs[1:], (None, None)])]
    table = catalog_jobs.track_popularity_history(spark, path).toArrow().to_pylist()
    plain = lambda t: t and t.replace(tzinfo=None)
    assert {(r["track_id"], plain(r["valid_from"]), plain(r["valid_to"]), r["popularity"]) for r in table} == {(t, plain(a), plain(b), v) for t, a, b, v in expected}
    assert len(table) == len(expected)


@FOLDERS
def test_typed_records(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    leaves = W.collect_leaves(fixed_width_jobs.read_layout(spark, path))
    parsed = fixed_width_jobs.strip_fields(spark, path).collect()
    expected = {}
    for r in parsed:
        days, amounts, bad = [], [], []
        for leaf, value in zip(leaves, r.fields):
            if leaf.tipo not in ("fecha", "importe"):
                continue
            if leaf.tipo == "fecha":
                typed = _day(value, r"\d{8}", "%Y%m%d")
                days.append(typed)
            else:
                whole = value is not None and re.fullmatch(f"[0-9]{{{leaf.pos_fin - leaf.pos_ini + 1}}}", value)
                typed = Decimal(value).scaleb(-2) if whole else None
                amounts.append(typed)
            bad += [leaf.name] * (value is not None and typed is None)
        expected[r.file_name, r.line_no] = (days, amounts, bad)
    found = fixed_width_jobs.typed_transactions(spark, path, f"{scratch}/out")
    assert {(r.file_name, r.line_no): (r.fechas, r.importes, r.malos) for r in found.collect()} == expected
    written = spark.read.parquet(f"{scratch}/out/transactions")
    kinds = {"fecha": "date", "importe": "decimal(38,2)"}
    assert written.dtypes[2:] == [(leaf.name, kinds.get(leaf.tipo, "string")) for leaf in leaves]
    rejected = spark.read.parquet(f"{scratch}/out/rejected").collect()
    texts = {(r.file_name, r.line_no): dict(zip([leaf.name for leaf in leaves], r.fields)) for r in parsed}
    assert len(rejected) == sum(len(e[2]) for e in expected.values())
    assert all(texts[r.file_name, r.line_no][r.name] == r.value for r in rejected)
