"""Phrases against counts of every sequence in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tejido.llm.counting_filter import Counts, Layout
from tejido.llm.phrases import mine_phrases


def _expected(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def _rows():
    rng = random.Random(6)
    vocabulary = ["The", "the", "of", "new", "york", "city", "San", "é", "Ö", "ß1", "a-b", "x" * 300] + [f"w{i}" for i in range(20)]
    rows = [(None, "en"), ("", None), (" .,; ", "en"), ("one", ""), ("big apple " * 400, "en"), ("Big\tapple", "en")]
    for i in range(500):
        words = [rng.choice(["new york city", "new york", "San\tJosé", *vocabulary]) + rng.choice(["", "", "", ".", ",", "\n", "\r"]) for _ in range(rng.randrange(40))]
        rows.append((" ".join(words), rng.choice(["en", "en", "es", "", None, "und"])))
    return rows


@pytest.mark.parametrize("top, id_bits", [(2000, 64), (15, 12)])
def test_phrases_equal_plain_counts(spark, top, id_bits):
    rows = _rows()
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "2 as rank").repartition(6)
    found = mine_phrases(docs, top=top, id_bits=id_bits).collect()
    assert sorted(map(tuple, found)) == _expected(rows, 10, top)
    assert mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size, segment_bits", [(2, 3), (3, 9), (2, 19)])
def test_filters_give_back_what_went_in(size, segment_bits):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 1 << 63, (50, size), dtype=np.uint64)[rng.integers(0, 50, 5000)]
    ids = np.concatenate([ids, np.repeat(ids[:1], 70_000, axis=0), np.zeros((1, size), np.uint64)])
    layout = Layout(size, segment_bits)
    parts = [Counts.of(part).filters(layout) for part in np.array_split(ids, 3)]
    back = Counts.join([Counts.read(row, layout) for part in parts for row in part.to_pylist()])
    assert dict(zip(map(tuple, back.ids().tolist()), back.count.tolist())) == Counter(map(tuple, ids.tolist()))
