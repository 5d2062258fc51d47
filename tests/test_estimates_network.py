"""Sketch and graph operators against exact answers computed in Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import catalog_reference as ref
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tejido.jobs import catalog as catalog_jobs
from tejido.jobs import sales as sales_jobs
from tejido.operators.graph import _both_ways, _with_smallest, connected_components, pagerank
from tejido.operators.sketches import heavy_hitters


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_heavy_hitters(spark, folder):
    ventas = pq.read_table(f"{folder}/ventas.parquet", columns=["id_producto"]).to_pylist()
    counts = Counter(r["id_producto"] for r in ventas if r["id_producto"] is not None)
    n = sum(counts.values())
    got = {r.id_producto: r.est_rows for r in sales_jobs.approx_top_products_heavy_hitters(spark, folder).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_heavy_hitters_skewed_many_partitions(spark):
    # Made-up ids: one item holds a third of the rows, the rest are spread thin.
    rows = [(1,)] * 30000 + [(i % 5000 + 2,) for i in range(60000)] + [(None,)] * 100
    df = spark.createDataFrame(rows, "k bigint").repartition(16)
    got = {r.k: r.est_rows for r in heavy_hitters(df, "k", support=0.01).collect()}
    assert set(got) == {1}
    assert abs(got[1] - 30000) <= 0.001 * 90000


def test_distinct_buyers(spark, folder):
    ventas = pq.read_table(f"{folder}/ventas.parquet", columns=["id_producto", "id_cliente"]).to_pylist()
    buyers = defaultdict(set)
    products = set()
    for r in ventas:
        if r["id_producto"] is None:
            continue
        products.add(r["id_producto"])
        if r["id_cliente"] is not None:
            buyers[r["id_producto"]].add(r["id_cliente"])
    got = {r.id_producto: r.buyers for r in sales_jobs.approx_distinct_buyers_by_product(spark, folder).collect()}
    assert set(got) == products
    for p in products:
        exact = len(buyers[p])
        if exact < 100:
            assert got[p] == exact
        else:
            assert abs(got[p] - exact) <= 0.05 * exact


def test_catalog_estimates(spark, folder):
    top = ref.top_songs(ref.load_pages(folder), market=None, all_genres=True)
    per_market = defaultdict(set)
    pops = defaultdict(list)
    for t in top:
        per_market[t["country"]].add((t["track_name"], t["artist"]))
        if t["popularity"] is not None:
            pops[t["genre"]].append(t["popularity"])
    got = {r.country: r.tracks for r in catalog_jobs.approx_distinct_tracks_by_market(spark, folder).collect()}
    assert set(got) == set(per_market)
    for m, s in per_market.items():
        assert abs(got[m] - len(s)) <= 0.05 * len(s)
    q = {r.genre: (r.q25, r.q50, r.q75) for r in catalog_jobs.approx_popularity_quantiles_by_genre(spark, folder).collect()}
    assert set(q) == set(pops)
    for g, values in pops.items():
        values = sorted(values)
        n = len(values)
        for frac, v in zip((0.25, 0.5, 0.75), q[g]):
            assert v in values
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n <= frac * n <= hi + 0.01 * n + 1


def _network(folder):
    walked = ref.walk_searches(ref.selected_pages(ref.load_pages(folder), market=None, all_genres=True))
    names, pairs = set(), set()
    for _, _, _, _, item in ref.exploded(walked):
        artists = item.get("artists") if isinstance(item, dict) else None
        credited = sorted({a.get("name") for a in artists or [] if isinstance(a, dict) and isinstance(a.get("name"), str) and a.get("name") != ""})
        names.update(credited)
        pairs.update((a, b) for i, a in enumerate(credited) for b in credited[i + 1 :])
    return names, pairs


def test_components_and_rank(spark, folder):
    names, pairs = _network(folder)
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in names:
        groups[find(n)].append(n)
    expected = {n: min(members) for members in groups.values() for n in members}
    got = {r.artist_name: r.component for r in catalog_jobs.artist_collaboration_components(spark, folder).collect()}
    assert got == expected

    order = sorted(names)
    idx = {n: i for i, n in enumerate(order)}
    size = len(order)
    adj = [[] for _ in order]
    for a, b in pairs:
        adj[idx[a]].append(idx[b])
        adj[idx[b]].append(idx[a])
    score = np.full(size, 1.0 / size)
    for _ in range(1000):
        new = np.full(size, 0.15 / size + 0.85 * sum(score[i] for i in range(size) if not adj[i]) / size)
        for i, nb in enumerate(adj):
            for j in nb:
                new[j] += 0.85 * score[i] / len(nb)
        if np.abs(new - score).sum() < 1e-15:
            score = new
            break
        score = new
    got = {r.artist_name: r.score for r in catalog_jobs.artist_collaboration_rank(spark, folder).collect()}
    assert set(got) == names
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for n in names:
        assert math.isclose(got[n], score[idx[n]], rel_tol=1e-7, abs_tol=1e-12)


def test_components_long_chain(spark):
    # A made-up path graph: the label must travel the whole chain.
    n = 300
    vertices = spark.createDataFrame([(f"v{i:04d}",) for i in range(n)] + [("solo",)], "vertex string")
    edges = spark.createDataFrame([(f"v{i:04d}", f"v{i + 1:04d}") for i in range(n - 1)], "u string, v string")
    got = {r.vertex: r.component for r in connected_components(vertices, edges).collect()}
    assert got["solo"] == "solo"
    assert all(got[f"v{i:04d}"] == "v0000" for i in range(n))


def test_pagerank_dangling_mass(spark):
    vertices = spark.createDataFrame([("a",), ("b",), ("c",)], "vertex string")
    edges = spark.createDataFrame([("a", "b")], "u string, v string")
    got = {r.vertex: r.score for r in pagerank(vertices, edges).collect()}
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-12)
    assert math.isclose(got["a"], got["b"], rel_tol=1e-12)


def test_hot_vertex_is_spread_over_tasks(spark):
    # Made-up graph: one vertex linked to 100,000 others, and a chain.
    star = spark.range(1, 100_001).selectExpr("id as u", "0L as v")
    chain = spark.range(200_000, 200_050).selectExpr("id + 1 as u", "id as v")
    both = _both_ways(star.union(chain).repartition(8))
    tasks = _with_smallest(both, 200_100).where("u = 0").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) < 30_000
    vertices = spark.range(0, 100_001).union(spark.range(200_000, 200_051)).toDF("vertex")
    sizes = connected_components(vertices, star.union(chain)).groupBy("component").count().collect()
    assert {tuple(r) for r in sizes} == {(0, 100_001), (200_000, 51)}
