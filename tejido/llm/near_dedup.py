"""Near duplicates from a forest of sorted MinHash signatures, confirmed on full texts.

1. Each document becomes the set of its distinct five-word shingles. Equal sets are one
   class from here on, so exact copies cost nothing further.
2. A signature holds the minima of 96 hash functions over the set. It is read in 16
   orders, each starting at another value. Documents whose signatures begin with the same
   four values in one of them lie in one region of that order.
3. Each region is sorted by signature, so that documents with the longest common prefixes
   are neighbours. Pairs whose signatures agree often enough become candidates, and chains
   of candidates clusters. How deep the search goes depends on the region. A sparse one is
   compared down to the four common values. In a crowded one each document first meets its
   nearest neighbours only, whose common prefixes are as long as the region is dense; after
   that, only documents that are still in different clusters meet.
4. The texts of each cluster meet once, and their full shingle sets decide which links hold.
   A cluster too large for one task is treated like a crowded region: neighbours first,
   then what they left apart.

Two documents as similar as the threshold miss each other in all orders with a
probability below 1 in 100,000. No pair is left out because its region or cluster is
large. A large group of near copies costs work in proportion to its size; only many
documents that share their first four values and yet are no near copies of each other
cost the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejido.llm.rows import with_row_ids
from tejido.llm.words import chunks, distinct_shingles, free_name, mix, split_words, whole_groups, with_text_columns
from tejido.operators.graph import connected_components
from tejido.storage import job_dir

SHINGLE = 5
#: Least similarity of a link, in percent of the union.
PERCENT = 85
VALUES = 96
ORDERS = 16
#: Common values that make a region.
DEPTH = 4
#: Most different texts, and most bytes of text, that one region or cluster gives a task.
CELL_ROWS = 4000
CELL_BYTES = 32 << 20
#: Neighbours on each side that a row of a crowded region meets first.
NEAREST = 16
#: Share of equal signature values that makes a candidate; over five standard errors below the threshold.
LIKELY = 0.65

_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_NO_ID = (1 << 63) - 1


def _sign(column: pa.Array) -> list[pa.Array]:
    """Set size, a 128-bit digest of the set, and the signature of every text."""
    row, code = distinct_shingles(split_words(column), SHINGLE)
    n = len(column)
    size = np.bincount(row, minlength=n)
    digest = np.zeros((2, n), np.uint64)
    signature = np.zeros((n, VALUES), np.uint16)
    if len(row):
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        filled = row[first]
        spread = mix(code, 1)
        digest[0, filled] = np.add.reduceat(spread, first)
        digest[1, filled] = np.add.reduceat(mix(code, 2), first)
        short = (spread >> np.uint64(32)).astype(np.uint32)
        for k, factor in enumerate(_FACTORS):
            signature[filled, k] = np.minimum.reduceat(short * factor, first) & np.uint32(0xFFFF)
    packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * VALUES), n, [None, pa.py_buffer(signature.tobytes())])
    return [pa.array(size), *(pa.array(d.view(np.int64)) for d in digest), packed.cast(pa.binary())]


SIGNED = [T.StructField("n_shingles", T.LongType()), T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()), T.StructField("signature", T.BinaryType())]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each item's component, given links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _candidates(batches: Iterator[pa.RecordBatch], reach: int | None = None) -> Iterator[pa.RecordBatch]:
    """Chain up rows of a region whose signatures agree: links u-v.

    Rows come sorted by signature, so those with the longest common prefix are neighbours
    and are compared first. Farther ones are only compared while they are in different
    groups, and a region that is one group is left. With ``reach``, only rows at most so far
    apart are compared.
    """
    for table in whole_groups(batches, "cell"):
        cell, row = table.column("cell").to_numpy(), table.column("row_id").to_numpy()
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
        first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        region = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(cell))))
        root, apart, left = np.arange(len(cell)), 1, np.arange(len(cell))
        while reach is None or apart <= reach:
            left = left[left + apart < len(cell)]
            left = left[region[left] == region[left + apart]]
            if not len(left):
                break
            open_ = left[root[left] != root[left + apart]]
            close = open_[(values[open_] == values[open_ + apart]).mean(axis=1) >= LIKELY]
            if len(close):
                root = _roots(len(cell), root[close], root[close + apart])[root]
                several = np.maximum.reduceat(root, first) != np.minimum.reduceat(root, first)
                left = left[several[region[left]]]
            apart += 1
        linked = np.flatnonzero(root != np.arange(len(cell)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(row[linked]), pa.array(row[root[linked]])], names=["u", "v"])


def _linked(row: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
    """Root of each of ``n`` sets, none empty, linking all that are similar enough on their full sets."""
    size = np.bincount(row, minlength=n)
    start = np.cumsum(size) - size
    kinds, kind = np.unique(code, return_inverse=True)
    mine = np.zeros(len(kinds), bool)
    root, waiting = np.arange(n), np.ones(n, bool)
    # The sets that were waiting when half of those before them were linked, and their codes.
    left, codes = np.arange(n), kind
    for first in range(n):
        if not waiting[first]:
            continue
        waiting[first] = False
        queue = [first]
        while queue and waiting.any():
            one = queue.pop()
            if 2 * waiting[left].sum() < len(left):
                codes = codes[np.repeat(waiting[left], size[left])]
                left = left[waiting[left]]
            own = kind[start[one] : start[one] + size[one]]
            mine[own] = True
            common = np.add.reduceat(mine[codes], np.cumsum(size[left]) - size[left], dtype=np.int64)
            mine[own] = False
            found = left[waiting[left] & (100 * common >= PERCENT * (size[left] + size[one] - common))]
            waiting[found] = False
            root[found] = first
            queue.extend(found.tolist())
    return root


def _shingle_sets(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of the distinct shingles of a cell's texts, taken in runs of bounded size."""
    rows, codes, at = [], [], 0
    for part in chunks(iter(cell.select(["text"]).to_batches()), "text"):
        row, code = distinct_shingles(split_words(part.column(0)), SHINGLE)
        rows.append(row + at)
        codes.append(code)
        at += part.num_rows
    return np.concatenate(rows), np.concatenate(codes)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links u-v between texts of a cluster that hold on full shingle sets."""
    for table in whole_groups(batches, "cell", least=1):
        cell, row_id = table.column("cell").to_numpy(), table.column("row_id").to_numpy()
        edges = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
        for a, b in zip(edges[:-1], edges[1:]):
            root = _linked(*_shingle_sets(table.slice(a, b - a)), b - a)
            yield pa.RecordBatch.from_arrays([pa.array(row_id[a:b]), pa.array(row_id[a:b][root])], names=["u", "v"])


class _Tables:
    """Tables that a run writes once and reads several times, in the cluster's shared folder."""

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        self.folder = job_dir(self.spark, "near_dedup", fresh=True)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each run of sorted rows that fills a task a cell of its own, named by its first row."""
    cell, start, filled = None, 0, 0.0
    for batch in batches:
        cells, rows, loads = (batch.column(name).to_numpy() for name in ("cell", "row_id", "load"))
        if not len(rows):
            continue
        total = filled + np.cumsum(loads)
        new = np.r_[cells[0] != cell, cells[1:] != cells[:-1]] | (np.floor(total) != np.floor(np.r_[filled, total[:-1]]))
        name = np.r_[start, rows[new]][np.cumsum(new)]
        cell, start, filled = cells[-1], name[-1], total[-1] % 1
        yield pa.RecordBatch.from_arrays([pa.array(name), batch.column("order"), batch.column("row_id")], names=["start", "order", "row_id"])


def _neighbours(rows: DataFrame, reps: DataFrame) -> DataFrame:
    """``cell, row_id, order``: every cell of ``rows`` (``cell, row_id, order, load``) sorted
    by signature, in its order, and cut into runs that a task can hold."""
    by = ["cell", "signature", "row_id"]
    placed = _signed(rows, reps).repartitionByRange(*by).sortWithinPartitions(*by)
    runs = placed.select("cell", "order", "row_id", "load").mapInArrow(_cut, "start long, order int, row_id long")
    return runs.select(F.xxhash64("order", "start").alias("cell"), "row_id", "order")


def _meetings(rows: DataFrame, tables: _Tables, name: str) -> DataFrame:
    """Cells in which every two rows of a cell of ``rows`` meet, unless they have the same ``root``.

    ``rows`` has ``cell, row_id, order, load, root``; ``load`` is the share of a task that the
    row fills. A group of one root that fills half a task gets blocks of its own, and all other
    rows of the cell share blocks. Blocks meet in pairs, but not two of the same group.
    """
    groups = tables.keep(f"{name}_groups", rows.groupBy("cell", "root").agg(F.sum("load").alias("filled")).withColumn("large", F.col("filled") > 0.5))
    rest = groups.where("not large").groupBy("cell").agg(F.sum("filled").alias("rest"))
    large = groups.where("large").select("cell", "root", "filled")
    sided = rows.join(large, ["cell", "root"], "left").join(rest, "cell", "left").withColumn("side", F.when(F.col("filled").isNotNull(), F.col("root")))
    block = F.pmod(F.xxhash64("row_id"), F.ceil(2 * F.coalesce("filled", "rest")))
    blocks = tables.keep(f"{name}_blocks", sided.select("cell", "row_id", "order", "side", F.xxhash64(F.col("side").isNull(), F.coalesce("side", F.lit(0)), block).alias("block")))
    one = blocks.select("cell", "side", "block").distinct()
    two = one.select("cell", F.col("side").alias("other_side"), F.col("block").alias("other"))
    apart = (F.col("block") < F.col("other")) & ~F.coalesce(F.col("side") == F.col("other_side"), F.lit(False))
    alone = (F.col("block") == F.col("other")) & F.col("side").isNull()
    pairs = one.join(two, "cell").where(apart | alone).select("cell", F.xxhash64("cell", "block", "other").alias("met"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return blocks.join(pairs, ["cell", "block"]).select(F.col("met").alias("cell"), "row_id", "order")


def _regions(reps: DataFrame, tables: _Tables) -> DataFrame:
    """``cell, row_id, order, load, filled``: the regions, of all orders, that hold two classes or
    more, and how many tasks each of them fills."""
    twice = F.concat("signature", "signature")
    order = F.col("order")
    start = F.substring(twice, order * (2 * VALUES // ORDERS) + 1, F.lit(2 * DEPTH))
    rows = reps.select("row_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order")).select("row_id", "order", F.xxhash64(order, start).alias("cell"))
    sizes = rows.groupBy("cell").agg((F.count("*") / CELL_ROWS).alias("filled"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    return tables.keep("shared", rows.join(sizes, "cell").withColumn("load", F.lit(1 / CELL_ROWS)))


def _signed(rows: DataFrame, reps: DataFrame) -> DataFrame:
    """``rows`` with the signature of each, read in the row's ``order``."""
    turned = F.substring(F.concat("signature", "signature"), F.col("order") * (2 * VALUES // ORDERS) + 1, F.lit(2 * VALUES))
    return rows.join(reps.select("row_id", "signature"), "row_id").withColumn("signature", turned)


def _with_roots(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with ``root``, the same for all rows that ``links`` connect."""
    ends = links.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()
    roots = connected_components(ends, links).select(F.col("vertex").alias("row_id"), F.col("component").alias("root"))
    return rows.join(roots, "row_id", "left").withColumn("root", F.coalesce("root", "row_id"))


def _candidate_links(reps: DataFrame, tables: _Tables) -> DataFrame:
    """Links u-v that chain up all classes with similar signatures."""

    def compare(cells: DataFrame, reach: int | None = None) -> DataFrame:
        signed = _signed(cells, reps).select("cell", "row_id", "signature")
        return signed.repartition("cell").sortWithinPartitions("cell", "signature").mapInArrow(lambda rows: _candidates(rows, reach), "u long, v long")

    regions = _regions(reps, tables)
    links = compare(regions.where("filled <= 1").select("cell", "row_id", "order"))
    crowded = regions.where("filled > 1").drop("filled")
    if crowded.isEmpty():
        return tables.keep("candidates", links.distinct())
    near = tables.keep("near_candidates", links.unionByName(compare(_neighbours(crowded, reps), NEAREST)).distinct())
    far = compare(_meetings(_with_roots(crowded, near), tables, "regions"))
    return tables.keep("candidates", near.unionByName(far).distinct())


def _labels(docs: DataFrame, reps: DataFrame, tables: _Tables, text: str) -> DataFrame:
    """``row_id, root`` for every class that is linked to another."""

    def confirm(name: str, cells: DataFrame) -> DataFrame:
        texts = docs.select("row_id", F.col(text).alias("text")).join(cells, "row_id").select("cell", "row_id", "text")
        return tables.keep(name, texts.repartition("cell").sortWithinPartitions("cell").mapInArrow(_confirm, "u long, v long"))

    links = _candidate_links(reps, tables)
    ends = links.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()
    load = F.greatest(F.lit(1 / CELL_ROWS), F.col("n_bytes") / CELL_BYTES)
    clusters = tables.keep("clusters", connected_components(ends, links).select(F.col("component").alias("cell"), F.col("vertex").alias("row_id")).join(reps.select("row_id", load.alias("load")), "row_id"))
    weighed = clusters.join(clusters.groupBy("cell").agg(F.sum("load").alias("filled")), "cell")
    confirmed = confirm("confirmed", weighed.where("filled <= 1").select("cell", "row_id"))
    large = weighed.where("filled > 1").drop("filled")
    if large.isEmpty():
        return confirmed.select(F.col("u").alias("row_id"), F.col("v").alias("root"))
    # Runs of two orders overlap, which joins what the ends of the runs of one order cut.
    twice = large.withColumn("order", F.explode(F.array(F.lit(0), F.lit(ORDERS // 2)))).withColumn("cell", F.xxhash64("order", "cell"))
    near = confirm("near_confirmed", tables.keep("runs", _neighbours(twice, reps)))
    apart = _meetings(_with_roots(large.withColumn("order", F.lit(0)), near), tables, "clusters")
    confirmed = confirmed.unionByName(near).unionByName(confirm("far_confirmed", tables.keep("cells", apart)))
    return connected_components(ends, confirmed).select(F.col("vertex").alias("row_id"), F.col("component").alias("root"))


def near_duplicate_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``, which have a ``row_id``: that, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of its group) and
    ``keep_row`` (the one row of the group to keep).

    A text of fewer than five words has one shingle, all its words. Null texts and texts
    without words are alone in their groups. Repeated rows are copies of each other.
    """
    tables = _Tables(docs)
    narrow = docs.select("row_id", "doc_id", F.octet_length(text).alias("n_bytes"), F.col(text).alias("body"))
    signed = tables.keep("signed", with_text_columns(narrow, "body", _sign, SIGNED, ["row_id", "doc_id", "n_bytes"]))
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "row_id", "n_bytes")).alias("first")
    classes = tables.keep("classes", signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(first, F.first("signature").alias("signature")))
    reps = classes.select("first.row_id", "first.n_bytes", "signature")
    labels = _labels(docs, reps, tables, text)
    rooted = tables.keep("rooted", classes.select("set_a", "set_b", "first", F.col("first.row_id").alias("row_id")).join(labels, "row_id", "left").select("set_a", "set_b", "first", F.coalesce("root", "row_id").alias("root")))
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    groups = rooted.join(heads, "root").select("set_a", "set_b", "head")
    return signed.where("n_shingles > 0").join(groups, ["set_a", "set_b"]).select(
        "row_id", "doc_id", "n_shingles", F.nullif("head.doc_id", F.lit(_NO_ID)).alias("component_id"), F.col("head.row_id").alias("keep_row")
    ).unionByName(signed.where("n_shingles = 0").select("row_id", "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.col("row_id").alias("keep_row")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of each document, and whether it is the one its group is known by."""
    groups = near_duplicate_groups(with_row_ids(docs.select("doc_id", "text")))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest ``doc_id``."""
    row = free_name(docs.columns, "row_id")
    numbered = with_row_ids(docs, row)
    groups = near_duplicate_groups(numbered.select(F.col(row).alias("row_id"), "doc_id", "text"))
    dropped = _Tables(docs).keep("dropped", groups.where("row_id != keep_row").select(F.col("row_id").alias(row)))
    return numbered.join(dropped, row, "left_anti").select(*docs.columns)
