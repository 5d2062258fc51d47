"""Groups of near duplicates against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from tejido.llm import near_dedup
from tejido.llm.rows import with_row_ids


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _expected(texts):
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 85 * (len(a) + len(sets[j]) - common) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def _texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    texts = [None, "", " \n", "One two", "one  TWO", "one", "a b c d e", "É b", "é b", "same " * 40, "same " * 60]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([12, 60, 150, 400]))]
        for _ in range(rng.choice([1, 2, 5])):
            copy = list(base)
            for _ in range(int(rng.random() * len(copy) * 0.04)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    base = [word() for _ in range(200)]
    for i in range(40):
        base[rng.randrange(200)] = word()
        texts.append(" ".join(base))
    return texts + texts[20:30]


@pytest.mark.parametrize("cell", [4000, 12])
def test_groups_equal_all_pairs(spark, documents, monkeypatch, cell, scratch):
    monkeypatch.setattr(near_dedup, "CELL_ROWS", cell)
    texts = _texts()
    documents(texts).write.parquet(scratch + "/docs")
    docs = spark.read.parquet(scratch + "/docs")
    rows = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == _expected(texts)


def test_one_row_of_each_group_stays(spark, documents):
    rows = [(5, "a b c d e f g", None, None)] * 3 + [(None, "a b c d e f g", None, None), (6, None, None, None), (7, "", None, None)]
    docs = documents(rows, extra=["1 as row_id", "2 as signature"])
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [5, 6, 7]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_copies_are_found_across_partitions_of_any_size(spark, documents):
    rng = random.Random(8)
    text = lambda: [f"w{rng.randrange(10**6)}" for _ in range(150)]
    equal, near = text(), text()
    few = [(0, " ".join(equal), "en", "web"), (1, " ".join(near), "en", "web")]
    many = [(i, " ".join(text()), "en", "web") for i in range(4, 602)]
    many += [(2, " ".join(equal), "en", "web"), (3, " ".join([*near[:-1], "other"]), "en", "web")]
    small, large = documents(few).coalesce(1), documents(many).coalesce(1)
    docs = spark.createDataFrame(small.rdd.union(large.rdd), small.schema)
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: {2: 0, 3: 1}.get(i, i) for i in range(602)}


def _met(spark, rows):
    """Cells of the given (row_id, root) rows of one crowded cell, and the pairs that meet in them."""
    docs = spark.createDataFrame([(1, i, 0, 1 / 12, root) for i, root in rows], "cell long, row_id long, order int, load double, root long")
    cells = {}
    for r in near_dedup._meetings(docs, near_dedup._Tables(docs), "test").collect():
        cells.setdefault(r.cell, set()).add(r.row_id)
    return cells, {(a, b) for c in cells.values() for a in c for b in c if a < b}


def test_pairs_of_a_crowded_region_all_meet(spark):
    cells, pairs = _met(spark, [(i, i) for i in range(50)])
    assert pairs == {(a, b) for b in range(50) for a in range(b)}
    assert max(map(len, cells.values())) < 24


def test_rows_of_one_large_group_do_not_meet_again(spark):
    group = {i: 0 if i < 600 else 600 if i < 620 else i for i in range(630)}
    cells, pairs = _met(spark, group.items())
    assert pairs >= {(a, b) for b in range(630) for a in range(b) if group[a] != group[b]}
    # The group has 100 blocks and the other rows 6; if all blocks met, there would be 66,000 rows.
    assert sum(map(len, cells.values())) < 600 * 6 + 30 * 106
    assert _met(spark, [(i, 0) for i in range(100)]) == ({}, set())


def test_neighbours_fill_tasks_in_signature_order(spark):
    rng = random.Random(3)
    signatures = {i: bytes(8) + rng.randbytes(2 * near_dedup.VALUES - 8) for i in range(100)}
    reps = spark.createDataFrame(list(signatures.items()), "row_id long, signature binary")
    rows = spark.createDataFrame([(i % 2, i, 0, 1 / 12) for i in range(100)], "cell long, row_id long, order int, load double")
    runs = {}
    for r in near_dedup._neighbours(rows, reps).collect():
        runs.setdefault(r.cell, []).append(r.row_id)
    assert sorted(i for run in runs.values() for i in run) == list(range(100))
    assert max(map(len, runs.values())) <= 13
    for run in runs.values():
        between = [i for i in range(run[0] % 2, 100, 2) if min(signatures[j] for j in run) <= signatures[i] <= max(signatures[j] for j in run)]
        assert sorted(run) == between


def test_clusters_of_long_texts_are_compared_in_blocks(spark, documents, monkeypatch, scratch):
    monkeypatch.setattr(near_dedup, "CELL_BYTES", 10_000, raising=False)
    tables, keep = {}, near_dedup._Tables.keep
    monkeypatch.setattr(near_dedup._Tables, "keep", lambda self, name, df: tables.setdefault(name, keep(self, name, df)))
    texts = _texts()
    documents(texts).write.parquet(scratch + "/docs")
    docs = spark.read.parquet(scratch + "/docs")
    rows = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == _expected(texts)
    sizes = with_row_ids(docs).selectExpr("row_id", "octet_length(text) as n").join(tables["cells"], "row_id")
    assert sizes.groupBy("cell").sum("n").agg({"sum(n)": "max"}).first()[0] < 20_000
