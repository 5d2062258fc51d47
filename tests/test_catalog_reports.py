"""Catalog reports against counts over a plain walk of the landed pages."""

from __future__ import annotations

from collections import Counter, defaultdict

import catalog_reference as ref
import pytest
from helpers import assert_same_rows

from tejido.jobs import catalog as jobs


@pytest.fixture(scope="module", params=["sf01", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    rows = ref.load_pages(folder)
    return folder, rows, ref.top_songs(rows, market=None, all_genres=True)


def test_output_manifest(spark, case):
    folder, rows, _ = case
    counts = Counter((r["country"], r["genre"]) for r in ref.top_songs(rows))
    assert_same_rows(jobs.output_manifest(spark, folder).collect(), [(c, g, ref.safe_key(g), n) for (c, g), n in counts.items()])


def test_overlaps(spark, case):
    folder, _, top = case
    genres, markets = defaultdict(set), defaultdict(set)
    for r in top:
        genres[r["country"], r["track_name"], r["artist"]].add(r["genre"])
        markets[r["genre"], r["track_name"], r["artist"]].add(r["country"])
    many = lambda groups: [(*k, len(v), sorted(v)) for k, v in groups.items() if len(v) > 1]
    assert_same_rows(jobs.track_genre_overlap(spark, folder).collect(), many(genres))
    assert_same_rows([(r.genre, r.track_name, r.artist, r.n_markets, r.markets) for r in jobs.catalog_market_overlap(spark, folder).collect()], many(markets))


def test_market_genre_summary(spark, case):
    folder, _, top = case
    groups = defaultdict(list)
    for r in top:
        groups[r["country"], r["genre"]].append(r["popularity"])
    expected = []
    for key, all_ in groups.items():
        known = [p for p in all_ if p is not None]
        expected.append((*key, len(all_), sum(known) / len(known) if known else None, max(known, default=None), len(all_) - len(known)))
    assert_same_rows(jobs.market_genre_summary(spark, folder).collect(), expected)
