"""Shard sizes, order and slots."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tejido.llm import shards


def test_shards_are_near_equal_and_contiguous(spark, documents, scratch):
    rng = random.Random(1)
    texts = [None, "", "é" * 9, *("x" * rng.choice([0, 5, 50, 900]) for _ in range(700))]
    documents(texts).repartition(7, "doc_id").write.parquet(scratch + "/docs")
    rows = shards.shard_plan(spark.read.parquet(scratch + "/docs")).collect()
    assert len(rows) == len(texts)
    by = defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "bytes", None)
        by[r.shard].append(r)
    target = sum(r.size for r in rows) / 24
    assert set(by) == set(range(24))
    for part in by.values():
        assert abs(sum(r.size for r in part) - target) <= 908
        assert sorted(r.slot for r in part) == list(range(len(part)))


def test_columns_repeated_rows_and_empty_tables(spark, documents):
    docs = documents([(1, "a", None, None)] * 30, extra=["'mine' as size", "'old' as shard"])
    out = shards.shard_documents(docs, 3)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "shard", "slot"]
    assert out.groupBy("shard").agg(F.count("*")).collect() and {r["count"] for r in out.groupBy("shard").count().collect()} == {10}
    assert shards.shard_plan(docs.limit(0)).count() == 0
