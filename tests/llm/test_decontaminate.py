"""Benchmark passages against a word-by-word search in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pyarrow as pa

from tejido.llm import decontaminate


def _words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        item_words = _words(item)
        size = min(13, len(item_words))
        for i in range(len(item_words) - size + 1) if size else ():
            window = item_words[i : i + size]
            for j in range(len(words) - size + 1):
                if words[j : j + size] == window:
                    hit |= set(range(j, j + size))
                    found.add(str(name))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)


def _case():
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "é", "Zoo", "x9", "tree", "ÉA"])
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 12, 13, 20, 40])))) for i in range(12)]
    items += [(99, "a a a a a a a a a a a a a a a a"), (100, ""), (101, None), (3, items[3][1]), (7, "Short item")]
    texts = [None, "", "...", "a", "short ITEM", "a " * 60, " ".join(word() for _ in range(3000))]
    for i in range(60):
        parts = [word() for _ in range(rng.choice([2, 30, 300]))]
        for _ in range(rng.choice([0, 1, 3])):
            item = (rng.choice(items)[1] or "").split()
            parts[rng.randrange(len(parts)):0] = item[: rng.choice([12, 13, 40])]
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    return items, texts


def _check(spark, documents):
    items, texts = _case()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(texts)
    rows = {r.doc_id: r for r in decontaminate.contamination(docs, benchmark).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == _expected(text, items), text
    kept = {r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, r in rows.items() if not r.contaminated}


def test_equals_brute_force(spark, documents):
    _check(spark, documents)


def test_benchmark_in_several_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 400)
    _check(spark, documents)


def test_empty_tables_and_clashing_columns(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(["a b c"], extra=["1 as found", "2 as n_words"])
    assert decontaminate.remove_contaminated(docs, none).columns == docs.columns
    assert decontaminate.contamination(docs, none).first().n_hit == 0
    assert decontaminate.contamination(docs.limit(0), none).count() == 0
    item = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontaminate.remove_contaminated(docs, item).count() == 0


def test_longest_match(spark, documents):
    item = " ".join(f"w{i}" for i in range(40))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    row = decontaminate.contamination(documents(["x " + " ".join(item.split()[5:30]) + " y"]), benchmark).first()
    assert (row.longest_match, row.hit_ranges) == (25, [1, 26])


def test_longest_match_equals_brute_force(spark, documents):
    items, texts = _case()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in decontaminate.contamination(documents(texts), benchmark).collect():
        words, best = _words(texts[r.doc_id]), 0
        for _, item in items:
            item = _words(item)
            ending = [0] * (len(item) + 1)
            for word in words:
                ending = [0, *(ending[k] + 1 if item[k] == word else 0 for k in range(len(item)))]
                longest = max(ending)
                if longest >= min(13, len(item)):
                    best = max(best, longest)
        assert r.longest_match == best


def test_repetitive_texts_take_time_in_proportion():
    passages = decontaminate.Passages.of(["1"], ["0 " * 800], decontaminate.WINDOW)
    text = pa.array(["0 " * 16_000])
    decontaminate._occurrences(text, passages)
    began = time.process_time()
    _, [(word, _, item, longest)] = decontaminate._occurrences(text, passages)
    assert time.process_time() - began < 5
    assert (len(word), item.tolist(), longest) == (16_000 - 12, [0], 800)
