"""Catalog plans against a brute-force walk of the landed pages, plus unit
cases for the page and item rules on rows built here."""

from __future__ import annotations

import json
from collections import Counter

import catalog_reference as ref
import pytest
from helpers import assert_same_rows

from tejido.jobs import catalog as jobs
from tejido.plans import catalog as C
from tejido.sources.search_pages import read_search_pages, scan_search_pages

FOLDERS = ["sf01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, ref.load_pages(folder)


def _top_rows(rows):
    return [
        (r["track_name"], r["artist"], r["album"], r["popularity"], r["duration_ms"], r["genre"], r["country"], r["position"])
        for r in rows
    ]


def test_top_songs_default(spark, case):
    folder, rows = case
    actual = C.top_songs_by_genre(read_search_pages(spark, f"{folder}/search_pages.parquet")).collect()
    assert_same_rows(actual, _top_rows(ref.top_songs(rows)))


def test_top_songs_all_genres_and_markets(spark, case):
    folder, rows = case
    pages = read_search_pages(spark, f"{folder}/search_pages.parquet")
    actual = C.top_songs_by_genre(pages, market=None, all_genres=True).collect()
    expected = ref.top_songs(rows, market=None, all_genres=True)
    assert len(expected) > 0
    assert_same_rows(actual, _top_rows(expected))


def test_page_cutoff_and_audit(spark, case):
    folder, rows = case
    walked = ref.walk_searches(ref.selected_pages(rows))
    expected = [(m, g, o, t, len(items)) for (m, g), (used, _, _) in walked.items() for o, t, items in used]
    assert_same_rows(jobs.page_cutoff(spark, folder).collect(), expected)

    all_walked = ref.walk_searches(ref.selected_pages(rows, market=None, all_genres=True))
    landed = Counter((r["market"], r["genre"]) for r in rows)
    offsets = {}
    for r in rows:
        offsets.setdefault((r["market"], r["genre"]), set()).add(r["offset"])
    audit = []
    for key, n in landed.items():
        used, stop, stop_at = all_walked.get(key, ([], "gap", 0))
        audit.append((*key, n, n - len(offsets[key]), len(used), stop, stop_at))
    assert_same_rows(jobs.search_page_audit(spark, folder).collect(), audit)


def test_explode_and_fields(spark, case):
    folder, rows = case
    walked = ref.walk_searches(ref.selected_pages(rows))
    items = ref.exploded(walked)
    actual = {(r.market, r.genre, r.offset, r.pos): json.loads(r.item) for r in jobs.explode_tracks(spark, folder).collect()}
    assert actual == {(m, g, o, p): it for m, g, o, p, it in items}
    fields = [(m, g, o, p, *ref.track_fields(it).values()) for m, g, o, p, it in items]
    assert_same_rows(jobs.project_track_fields(spark, folder).collect(), fields)


def test_scan_search_pages(spark, case):
    folder, rows = case
    expected = []
    for r in rows:
        parsed, total, items = ref.parse_body(r["body"])
        items = items or []
        expected.append((r["genre"], r["market"], r["offset"], parsed, total, len(items), tuple(json.dumps(i, sort_keys=True) if i is not None else None for i in items)))
    actual = []
    for r in scan_search_pages(read_search_pages(spark, f"{folder}/search_pages.parquet")).collect():
        actual.append((r.genre, r.market, r.offset, r.parsed, r.total, r.n_items, tuple(json.dumps(json.loads(i), sort_keys=True) if i is not None else None for i in r["items"])))
    assert_same_rows(actual, expected)


def test_safe_key_names(spark, case):
    folder, rows = case
    expected = [(g, ref.safe_key(g)) for g in {r["genre"] for r in rows}]
    assert_same_rows(jobs.safe_key_name_job(spark, folder).collect(), expected)


def test_write_csv_per_key_round_trip(spark, case, scratch):
    folder, rows = case
    expected = Counter((r["country"], ref.safe_key(r["genre"])) for r in ref.top_songs(rows, market=None, all_genres=True))
    actual = jobs.write_csv_per_key(spark, folder, out_dir=f"{scratch}/csv").collect()
    assert_same_rows(actual, [(*k, n) for k, n in expected.items()])


# Rows below are made up for the test: tiny landed pages with the odd cases.
def _page(genre, offset, items, total=30, fetched="2024-12-01 00:00:00", market="CO"):
    body = json.dumps({"tracks": {"total": total, "items": items}}) if items is not None else '{"error": 1}'
    return (genre, market, offset, fetched, body)


def _pages_df(spark, rows):
    df = spark.createDataFrame(rows, "genre string, market string, offset bigint, fetched string, body string")
    return df.selectExpr("genre", "market", "offset", "cast(fetched as timestamp) as fetched_at", "body")


def test_rules_on_built_pages(spark):
    a = {"name": "A", "artists": [{"name": "x"}, {"name": None}, {"name": ""}, {"name": " "}], "popularity": 5}
    b = {"name": "B", "artists": [{"name": "y"}], "popularity": None, "album": {"name": None}}
    a_later = {**a, "popularity": 99}
    rows = [
        _page("pop", 0, [a, None, {}, b]),
        _page("pop", 10, [a_later, {"name": "a"}]),
        _page("pop", 10, [{"name": "old"}], fetched="2024-11-01 00:00:00"),
        _page("pop", 20, []),
        _page("pop", 30, [{"name": "after empty"}]),
        _page("rock", 0, [{"name": "R"}], total=None),
        _page("jazz", 10, [{"name": "J"}]),
        _page("salsa", 0, [{"name": "S", "popularity": 1}], total=25),
        _page("salsa", 10, [{"name": "S2"}], total=25),
        _page("salsa", 20, [{"name": "S3"}], total=25),
        _page("salsa", 30, [{"name": "S4"}], total=25),
    ]
    top = C.top_songs_by_genre(_pages_df(spark, rows)).collect()
    by = {(r.genre, r.track_name, r.artist): r for r in top}
    assert set(by) == {
        ("pop", "A", "x,  "),
        ("pop", "B", "y"),
        ("pop", "a", ""),
        ("salsa", "S", ""),
        ("salsa", "S2", ""),
        ("salsa", "S3", ""),
    }
    assert by[("pop", "A", "x,  ")].popularity == 5
    assert by[("pop", "B", "y")].album is None and by[("pop", "B", "y")].popularity is None
    assert by[("pop", "a", "")].album == "" and by[("pop", "a", "")].popularity == 0
    pop = sorted((r.position, r.track_name) for r in top if r.genre == "pop")
    assert pop == [(1, "A"), (2, "a"), (3, "B")]


def test_search_page_copies(spark, case):
    folder, rows = case
    groups = {}
    for r in rows:
        groups.setdefault((r["market"], r["genre"], r["offset"]), []).append(r)
    expected = []
    for (m, g, o), copies in groups.items():
        if len(copies) < 2:
            continue
        counts = []
        for c in copies:
            _, _, items = ref.parse_body(c["body"])
            counts.append(len(items) if items is not None else 0)
        latest = max(range(len(copies)), key=lambda i: copies[i]["fetched_at"])
        expected.append((
            m, g, o, len(copies), len({c["body"] for c in copies}),
            min(c["fetched_at"] for c in copies), max(c["fetched_at"] for c in copies),
            counts[latest], max(counts), counts[latest] < max(counts),
        ))
    actual = jobs.search_page_copies(spark, folder).collect()
    assert_same_rows(actual, expected)


def test_top_songs_from_json_lines(spark, sf01, scratch):
    pages = read_search_pages(spark, f"{sf01}/search_pages.parquet")
    pages.write.json(f"{scratch}/landed")
    from_json_lines = jobs.top_songs_by_genre(spark, sf01, pages_path=f"{scratch}/landed", fmt="json", out_dir=f"{scratch}/o1")
    from_table = jobs.top_songs_by_genre(spark, sf01, out_dir=f"{scratch}/o2")
    assert_same_rows(from_json_lines.collect(), from_table.collect())
