"""Mixing sources to target numbers of words by entropy balancing.

Every document gets the rate ``min(LIMIT, exp(t * size / mean size))``: of all rates that
give its source the target number of words, these stay closest to one in relative
entropy. The tilt ``t`` of each source solves a convex dual problem with one unknown. All
sources take their Newton steps together; one step is one aggregation over the number of
documents of each source and size, a table that grows with the distinct sizes, not with
the documents.

Rates become whole copies in two steps. The copies of all documents of one source and
size are rounded so that the error never adds up over the sizes, then dealt out evenly.
All sums are of whole numbers, so a rerun takes the same documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejido.llm.rows import with_row_ids
from tejido.llm.words import free_name
from tejido.operators.ordering import global_positions
from tejido.storage import ensure_checkpoint_dir

#: Weights of the sources in code-point order, null last, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words the mix takes, as a share of all words.
SHARE = 1.5
#: Most copies of a document, and the most a source gives as a multiple of its words.
LIMIT = 2
#: Parts of a word that sums count in.
UNIT = 1000.0
MAX_STEPS = 60
#: Pieces in which the documents of one source and size are counted.
PARTS = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources share the words by weight. One that would give more than ``LIMIT`` times its
    words stops there, and the others share the excess until none is above.
    """
    ranked = global_positions(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int"))
    ranked = ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(LIMIT)).alias("most")).checkpoint()
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full_before = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("most")
        r = ranked.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count(F.when(full, 1))).first()
        if r[2] == full_before or not r[1]:
            break
        level, full_before = (total - r[0]) / r[1], r[2]
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _rate(tilt: Column, size: Column, mean: Column) -> Column:
    return F.exp(F.least(tilt * size / mean, F.lit(math.log(LIMIT))))


def _tilts(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve for each source's tilt; a source that gives all it may needs none."""
    state = targets.select(
        "source", "target", "mean",
        (F.col("target") >= LIMIT * F.col("source_size")).alias("solved"),
        F.lit(0.0).alias("tilt"), (-60 * F.col("mean")).alias("low"), (F.col("mean") + 1).alias("high"),
    ).checkpoint()
    for _ in range(MAX_STEPS):
        joined = cells.join(state.where(~F.col("solved")).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"))
        words = F.col("n") * F.col("size") * rate * UNIT
        slope = F.when(rate < LIMIT, words * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = joined.groupBy("s").agg(F.sum(F.round(words).cast("decimal(38,0)")).cast("double").alias("words"), F.sum(F.round(slope).cast("decimal(38,0)")).cast("double").alias("slope"))
        gap = F.col("target") * UNIT - F.col("words")
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + gap / F.nullif("slope", F.lit(0.0))
        state = (
            state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumns({"low": low, "high": high, "solved": F.col("words").isNull() | (F.abs(gap) <= F.greatest(F.col("target") * UNIT * 1e-6, F.lit(UNIT / 2))), "next": newton})
            .select("source", "target", "mean", "solved", F.when(F.col("solved"), F.col("tilt")).when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high")), F.col("next")).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "low", "high")
            .checkpoint()
        )
        if not state.where(~F.col("solved")).limit(1).count():
            return state
    raise RuntimeError(f"entropy balancing did not converge in {MAX_STEPS} steps")


def _cell_copies(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole copies of all documents of each source and size."""
    tilts = _tilts(cells, targets).join(targets.select(F.col("source").alias("s"), "source_size"), F.col("source").eqNullSafe(F.col("s"))).select(F.col("source").alias("s"), "target", "source_size", "mean", "tilt")
    all_of_it = F.col("target") >= LIMIT * F.col("source_size")
    rate = F.when(all_of_it, F.lit(float(LIMIT))).otherwise(_rate(F.col("tilt"), F.col("size"), F.col("mean")))
    by_size = Window.partitionBy("source").orderBy(F.desc("size"))
    wanted = cells.join(tilts, F.col("source").eqNullSafe(F.col("s"))).withColumn("want", F.round(F.col("n") * rate * 1e6).cast("long"))
    up_to = F.sum("want").over(by_size)
    copies = F.floor((up_to + 500000) / 1e6) - F.floor((up_to - F.col("want") + 500000) / 1e6)
    out = wanted.withColumn("copies", F.least(copies, LIMIT * F.col("n")))
    source = Window.partitionBy("source")
    for _ in range(3):
        gap = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        out = out.withColumn("gap", gap)
        room = F.when(F.col("gap") > 0, F.col("copies") < LIMIT * F.col("n")).otherwise(F.col("copies") > 0)
        out = out.withColumn("off", F.when(room & (F.col("size") > 0), F.abs(F.abs("gap") - F.col("size"))))
        best = F.min(F.struct("off", "size")).over(source)
        out = out.withColumn("off", F.coalesce("off", F.lit(float("inf")))).withColumn("best", best)
        mend = (F.col("best.size") == F.col("size")) & (F.col("off") < F.abs("gap"))
        out = out.withColumn("copies", F.col("copies") + F.when(mend, F.signum("gap").cast("long")).otherwise(0)).drop("gap", "off", "best")
    return out.select("source", "size", "n", "copies", "target", "source_size")


def mix_copies(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """Per row of ``docs``, which have a ``row_id``: that, ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` and ``copies`` (0 to ``LIMIT``).

    Texts without words, null ones too, add nothing to a mix and are not taken. A null
    source is a source of its own; repeated rows count one by one. Which documents of one
    source and size are taken depends on their ids, not on how Spark splits them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        "row_id", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
        F.col("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
    ).checkpoint()
    pieces = rows.groupBy("source", "size", "part").agg(F.count("*").alias("piece")).checkpoint()
    cells = pieces.groupBy("source", "size").agg(F.sum("piece").alias("n")).checkpoint()
    sources = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs"))
    targets = source_targets(sources.select("source", "source_size"))
    means = sources.select(F.col("source").alias("s"), F.greatest(F.col("source_size") / F.col("docs"), F.lit(1e-9)).alias("mean"))
    targets = targets.join(means, F.col("source").eqNullSafe(F.col("s"))).drop("s").checkpoint()
    copies = _cell_copies(cells, targets).select(F.col("source").alias("s"), F.col("size").alias("z"), "n", "copies", "target", "source_size")
    earlier = Window.partitionBy("source", "size").orderBy("part")
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    spans = pieces.withColumn("before", F.sum("piece").over(earlier) - F.col("piece")).join(copies, same).select("s", "z", F.col("part").alias("p"), "before", "n", "copies", "target", "source_size")
    place = F.col("before") + F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("doc_id", "row_id"))
    share = lambda k: F.floor(k * F.col("copies") / F.col("n"))
    return (
        rows.join(spans, same & (F.col("part") == F.col("p")))
        .withColumn("place", place)
        .select("row_id", "doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, share(F.col("place")) - share(F.col("place") - 1)).otherwise(0).alias("copies"))
    )


def mix_plan(docs: DataFrame) -> DataFrame:
    """Words that the mix takes of each document."""
    return mix_copies(with_row_ids(docs.select("doc_id", "text", "source"))).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each document as often as the mix takes it."""
    row, copies = free_name(docs.columns, "row_id"), free_name(docs.columns, "copies")
    numbered = with_row_ids(docs, row)
    taken = mix_copies(numbered.select(F.col(row).alias("row_id"), "doc_id", "text", "source")).where("copies > 0")
    rows = numbered.join(taken.select(F.col("row_id").alias(row), F.col("copies").alias(copies)), row)
    return rows.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
