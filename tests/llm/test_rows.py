"""Results while the number of cores, by which Spark cuts files, changes between reads."""

from __future__ import annotations

import itertools
import random
import threading

import pytest

from tejido.llm import mixing, near_dedup, secrets, shards
from tejido.llm.rows import with_row_ids


@pytest.fixture()
def changing_cores(spark):
    stop = threading.Event()

    def change():
        for cores in itertools.cycle([1, 16, 3, 40]):
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", str(cores))
            if stop.wait(0.02):
                return

    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    changing = threading.Thread(target=change)
    changing.start()
    yield
    stop.set()
    changing.join()
    for name in ("leafNodeDefaultParallelism", "files.openCostInBytes"):
        spark.conf.unset(f"spark.sql.{name}")


@pytest.fixture()
def docs(spark, documents, scratch):
    """Several files of several row groups; every tenth text has a near copy and a made-up secret."""
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        words = [f"w{rng.randrange(5000)}" for _ in range(40)]
        rows.append((i, " ".join(words), "en", "ab"[i % 2]))
        if i % 10 == 0:
            rows.append((10_000 + i, " ".join([*words, "token=abcdefgh1234"]), "en", "a"))
    documents(rows).repartition(4).write.option("parquet.block.size", "20000").parquet(f"{scratch}/docs")
    return spark.read.parquet(f"{scratch}/docs")


def test_results_do_not_depend_on_splits(docs, changing_cores):
    found = {r.doc_id: r.n_assign for r in secrets.scan_secrets(docs).collect()}
    assert len(found) == 1650 and all(n == (d >= 10_000) for d, n in found.items())
    groups = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert groups == {d: d % 10_000 for d in groups} and len(groups) == 1650
    assert near_dedup.drop_near_duplicates(docs).count() == 1500
    first, again = (sorted(mixing.mix_plan(docs).collect()) for _ in range(2))
    assert first == again
    mixed = mixing.mix_documents(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {r.doc_id: r.copies for r in first if r.copies}
    rows = shards.shard_documents(docs, 5).collect()
    slots = sorted((r.shard, r.slot) for r in rows)
    assert len(rows) == 1650 and slots == [(s, i) for s in range(5) for i in range(sum(r.shard == s for r in rows))]


def test_numbers_are_different_for_all_rows(spark, docs):
    for df in (docs, docs.limit(700), docs.selectExpr("*", "1 as row", "2 as file")):
        numbered = with_row_ids(df, "n")
        assert numbered.columns == [*df.columns, "n"]
        assert numbered.select("n").distinct().count() == numbered.count() == df.count()
    assert with_row_ids(spark.range(0)).count() == 0
