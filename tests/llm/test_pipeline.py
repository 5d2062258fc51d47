"""All stages of the corpus pipeline over odd rows. Texts and labels are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def _write(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = " ".join(f"b{i}" for i in range(20))
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return item


def test_odd_rows_go_through_all_stages(spark, documents, scratch):
    rng = random.Random(7)
    texts = []
    for i in range(60):
        words = [f"w{rng.randrange(3000)}" for _ in range(40)]
        if i % 5 == 0:
            words[10:14] = ["vroka", "vroke", "vroki", "vroko"]
        texts.append((i, " ".join(words), "en", "ab"[i % 2]))
    repeated = [texts[1]] * 3
    leaked = (200, " ".join(f"b{i}" for i in range(20)), "en", "a")
    odd = [(201, None, None, None), (202, "", "en", "a"), leaked]
    docs = documents([*texts, *repeated, *odd], extra=["1 as row_id", "2 as size", "3 as copies"])
    _write(spark, f"{scratch}/full", docs)
    out = corpus_pipeline.run(spark, f"{scratch}/full")
    assert out.columns == [*docs.columns, "shard", "slot"]
    ids = [r.doc_id for r in out.collect()]
    # Texts without words add nothing to a mix; the leaked one repeats the benchmark; at most two copies stay of any.
    assert not {200, 201, 202} & set(ids) and max(map(ids.count, ids)) <= 2 and len(set(ids)) > 30


def test_empty_table(spark, documents, scratch):
    docs = documents(["x"]).limit(0)
    _write(spark, f"{scratch}/none", docs)
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
