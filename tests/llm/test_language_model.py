"""Exact baseline scores, the filter's counts, and the model on texts it has not seen."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tejido.llm import language_model as lm


def _tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def _texts():
    rng = random.Random(6)
    follow = {w: rng.sample(range(40), 3) for w in range(40)}
    out = [None, "", "Word word WORD É é", "x"]
    for i in range(250):
        w, said = rng.randrange(40), []
        for _ in range(rng.choice([5, 80])):
            said.append(f"w{w}" if rng.random() < 0.95 else f"odd{rng.randrange(900)}")
            w = rng.choice(follow[w])
        out.append(" ".join(said))
    return out


def _check(spark, documents):
    texts = _texts()
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    count = Counter(t for i, text in enumerate(texts) if not held[i] for t in _tokens(text))
    total, distinct = sum(count.values()), len(count)
    rows = lm.score_texts(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = _tokens(texts[r.doc_id])
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(count[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    new = [r for r in rows if r.held_out and r.n_tokens > 50]
    assert len(new) > 5 and sum(r.score for r in new) > 0.8 * sum(r.base_score for r in new)


def test_scores(spark, documents):
    _check(spark, documents)


def test_rare_words_are_counted_by_the_join(spark, documents, monkeypatch):
    monkeypatch.setattr(lm, "WORD_SHARE", 0.002)
    _check(spark, documents)


@pytest.mark.parametrize("share", [0, 0.003])
def test_rare_words_and_pairs_count_in_the_score(spark, documents, monkeypatch, share):
    monkeypatch.setattr(lm, "WORD_SHARE", share)
    monkeypatch.setattr(lm, "PAIR_SHARE", share)
    texts = _texts()
    learnt = [_tokens(t) for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 10]
    alone, together = Counter(w for t in learnt for w in t), Counter(p for t in learnt for p in zip([None, *t], t))
    size = lambda n: 1.5 * 2 ** (n.bit_length() - 1) if n > 1 else n
    norm = sum(alone.values()) + 0.1 * (len(alone) + 1)
    right = []
    for r in lm.score_texts(documents(texts)).collect():
        words, score = _tokens(texts[r.doc_id]), 0
        for a, b in zip([None, *words], words):
            score += math.log10((size(together[a, b]) + 50 * (size(alone[b]) + 0.1) / norm) / (size(alone[a]) + 50))
        right.append(math.isclose(r.score, score, rel_tol=0.01))
    assert np.mean(right) > 0.95


def test_filter_finds_the_magnitude_of_counts():
    code = np.random.default_rng(1).integers(0, 1 << 57, 20000).astype(np.uint64)
    count = np.repeat([1, 2, 5, 1000], 5000)
    size = lm.segment_size(5000 * (1 + 2 + 3 + 10))
    found = lm.CountFilter(lm.fill_segment(code, count, size), size).count(code)
    assert (found * 1.5 >= count).all() and (found <= count * 1.5).mean() > 0.97
    other = np.random.default_rng(2).integers(0, 1 << 57, 20000).astype(np.uint64)
    assert (lm.CountFilter(lm.fill_segment(code, count, size), size).count(other) > 0).mean() < 0.03


def test_empty_table(spark, documents):
    assert lm.score_texts(documents(["a"]).limit(0)).count() == 0
    assert lm.score_texts(documents([None])).first().n_tokens == 1
