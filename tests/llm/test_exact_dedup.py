"""Duplicate groups, a resumed run, and digests that collide."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tejido.llm import exact_dedup

TEXTS = ["a", "b", "a", None, "", "A", "a ", "é" * 50000, "é" * 50000, "c", "a", "d", "d", *["hot"] * 200]


def _check(rows, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[texts[r.doc_id] or ""]
        digest = hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(group), len(group), r.doc_id == max(group), digest)


def test_equals_grouping_by_text(spark, documents, scratch):
    documents(TEXTS).repartition(3).write.parquet(scratch + "/docs")
    _check(exact_dedup.exact_duplicates(spark, scratch + "/docs").collect(), TEXTS)


def test_later_files_join_earlier_groups(spark, documents, scratch):
    docs, path = documents(TEXTS), scratch + "/docs"
    docs.where("doc_id < 9").write.parquet(path)
    exact_dedup.exact_duplicates(spark, path, scratch + "/state").collect()
    docs.where("doc_id >= 9").write.mode("append").parquet(path)
    _check(exact_dedup.exact_duplicates(spark, path, scratch + "/state").collect(), TEXTS)


def test_colliding_digests_are_told_apart(spark, documents, scratch):
    documents(TEXTS).write.parquet(scratch + "/docs")
    weak = lambda text: F.substring(F.md5(text), 1, 1)
    _check(exact_dedup.exact_duplicates(spark, scratch + "/docs", digest=weak).collect(), TEXTS)


def test_a_single_file(spark, documents, scratch):
    documents(TEXTS).coalesce(1).write.parquet(scratch + "/docs")
    (file,) = (f for f in os.listdir(scratch + "/docs") if f.endswith(".parquet"))
    _check(exact_dedup.exact_duplicates(spark, f"{scratch}/docs/{file}").collect(), TEXTS)


def test_empty_table(spark, documents, scratch):
    documents(["a"]).limit(0).write.parquet(scratch + "/docs")
    assert exact_dedup.exact_duplicates(spark, scratch + "/docs").count() == 0


def test_texts_seen_once_stay_where_they_are(spark, documents, scratch):
    docs = documents([f"text {i}" for i in range(1000)]).selectExpr("doc_id", "text")
    hits = documents([f"text {i}" for i in range(0, 1000, 50)]).select(exact_dedup.sha256(F.col("text")).alias("hit"))
    kept = {r.text for r in exact_dedup._may_be_hits(docs, hits, exact_dedup.sha256).collect()}
    assert {f"text {i}" for i in range(0, 1000, 50)} <= kept
    assert len(kept) < 30
