"""Targets of the sources and copies of the documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tejido.llm import mixing


def _targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def test_sources_reach_their_targets(spark, documents):
    rng = random.Random(3)
    names = ["a", "b", "c", "é", None]
    rows = [(i, " ".join("w" * int(rng.lognormvariate(4, 1) + 1)), "en", rng.choice([*names, "b", "b", "b", "b"])) for i in range(600)]
    rows += [(900, None, "en", "a"), (901, "", None, None), (902, "\x1c x", "en", "zero"), (903, "x y", "en", "zero")]
    docs = documents(rows)
    out = {r.doc_id: r for r in mixing.mix_plan(docs).collect()}
    size = {r[0]: len((r[1] or "").replace("\x1c", "x").split()) for r in rows}
    total, taken = Counter(), defaultdict(int)
    for r in rows:
        total[r[3]] += size[r[0]]
        taken[r[3]] += out[r[0]].taken
    target = _targets(total)
    for r in rows:
        got = out[r[0]]
        assert (got.size, got.source_size) == (size[r[0]], total[r[3]])
        assert abs(got.target - target[r[3]]) < 1e-6 * (1 + target[r[3]])
        assert 0 <= got.taken <= 2 * got.size and (not got.size or got.taken % got.size == 0)
    for s in total:
        assert abs(taken[s] - target[s]) <= max(5, 0.002 * target[s]), (s, taken[s], target[s])
    again = {r.doc_id: r.taken for r in mixing.mix_plan(docs).collect()}
    assert again == {d: r.taken for d, r in out.items()}


def test_copies_clashing_columns_and_empty_tables(spark, documents):
    rows = [(i, "one two three", "en", "ab"[i % 2]) for i in range(40)]
    docs = documents(rows, extra=["7 as row_id", "8 as copies", "9 as size"])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in mixing.mix_plan(docs).collect()) == 60
    assert mixing.mix_plan(docs.limit(0)).count() == 0
