"""Nearest vectors by multi-index hashing.

Vectors become binary codes: the signs of their coordinates under rotations learnt so that
signs say as much as possible. The share of bits in which two codes differ follows the angle
between the vectors. A code is cut into short parts, and each part is indexed. Codes that
differ in few bits agree in some part, or nearly so; therefore a look at the entries next to
the query's own parts returns every code within a radius.

1. A sample gives each query a first lower bound for its last neighbour's score.
2. All vectors are probed within a small radius. That settles queries in dense regions.
3. The others are searched within the radius that their bound calls for. Where that radius
   spans most of the index, going through the codes one by one is the shorter way to the
   same codes.

Every code found is ranked by its vector's true score. Vectors stay in their tasks, which
index them block by block; queries are sent to them in batches of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejido.storage import job_dir

NEIGHBOURS = 20
BITS, PART_BITS = 256, 16
PARTS = BITS // PART_BITS
#: Bits by which a probed part may differ from the query's, and the radius within which that finds every code.
REACH = 1
NEAR = PARTS * (REACH + 1) - 1
#: Vectors that the rotations are learnt from, those indexed at once, and queries of a batch.
SAMPLE, BLOCK, BATCH = 10_000, 50_000, 20_000
#: Standard errors of a code's distance that a radius leaves room for.
MARGIN = 1.6

_PROBES = np.array([0, *(1 << i for i in range(PART_BITS))], np.int64)


def _learn(sample: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Directions whose signs are the bits: rotations that move the sample towards the
    corners of a cube, each from another start."""
    rng, found = np.random.default_rng(3), []
    width = sample.shape[1]
    for _ in range(-(-BITS // width)):
        turn, _ = np.linalg.qr(rng.standard_normal((width, width)))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(sample.T @ np.where(sample @ turn > 0, 1.0, -1.0))
            turn = left @ right
        found.append(turn)
    return np.concatenate(found, axis=1)[:, :BITS]


@dataclass
class Coder:
    """Turns vectors into codes. One more coordinate gives all vectors the length of the
    longest, so that the largest product means the smallest angle."""

    directions: np.ndarray
    longest: float

    @staticmethod
    def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest]) / longest

    def codes(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        long = np.column_stack([vectors, np.zeros(len(vectors))]) if query else self.lengthened(vectors, self.longest)
        return np.packbits(long @ self.directions > 0, axis=1)

    def radius(self, score: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Bits in which codes of vectors with at least that score differ from the query's."""
        share = np.arccos(np.clip(score / (length * self.longest), -1, 1)) / np.pi
        return np.where(np.isfinite(score), BITS * share + MARGIN * np.sqrt(BITS * share * (1 - share)) + 1, BITS)


class Index:
    """The codes of some vectors, and for each part its entries in order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, coder: Coder):
        self.ids, self.vectors = ids, vectors
        codes = coder.codes(vectors)
        self.words = codes.view(np.uint64)
        parts = codes.view(np.uint16)
        self.order = [np.argsort(parts[:, p], kind="stable") for p in range(PARTS)]
        self.first = [np.searchsorted(parts[o, p], np.arange((1 << PART_BITS) + 1)) for p, o in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: float) -> np.ndarray:
        """Places of all codes within ``radius`` bits of a query's code."""
        if radius > NEAR:
            return np.flatnonzero(np.bitwise_count(self.words ^ code.view(np.uint64)).sum(1, dtype=np.int64) <= radius)
        met = [o[f[e] : f[e + 1]] for o, f, part in zip(self.order, self.first, code.view(np.uint16).tolist()) for e in (part ^ _PROBES).tolist() if f[e] < f[e + 1]]
        if not met:
            return np.zeros(0, np.int64)
        near = np.unique(np.concatenate(met))
        return near[np.bitwise_count(self.words[near] ^ code.view(np.uint64)).sum(1, dtype=np.int64) <= radius]


def scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return (vectors * query).sum(1)


@dataclass
class Queries:
    """Some queries with the score that a neighbour must reach."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    least: np.ndarray

    def only(self, which: np.ndarray, least: np.ndarray) -> Queries:
        return Queries(self.ids[which], self.vectors[which], self.codes[which], least[which])


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as one row per list, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _searcher(queries: Queries, coder: Coder, near: bool):
    """A task's search: the best neighbours of each query among its vectors."""
    length = np.sqrt((queries.vectors**2).sum(1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries.ids)
        least = queries.least.copy()

        def look(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held)
            index = Index(table.column(0).to_numpy(), _matrix(table.column(1).combine_chunks()), coder)
            radius = np.full(len(least), float(NEAR)) if near else coder.radius(least, length)
            for q in range(len(least)):
                at = index.within(queries.codes[q], radius[q])
                score = scores(index.vectors[at], queries.vectors[q])
                good = (score >= least[q]) & (index.ids[at] != queries.ids[q])
                if good.any():
                    ids, score = np.r_[best[q][0], index.ids[at[good]]], np.r_[best[q][1], score[good]]
                    top = np.lexsort((ids, -score))[:NEIGHBOURS]
                    best[q] = ids[top], score[top]
                    if len(top) == NEIGHBOURS:
                        least[q] = score[top[-1]]

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                look(held)
                held = []
        if sum(b.num_rows for b in held):
            look(held)
        for a in range(0, len(best), 1000):
            part = best[a : a + 1000]
            number = [len(ids) for ids, _ in part]
            columns = [np.repeat(queries.ids[a : a + 1000], number), np.concatenate([i for i, _ in part]), np.concatenate([s for _, s in part])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` without rows that have no id or no direction: null or zero vectors,
    and those with null or non-finite components. Vectors of another than the most common
    length are left out as well."""
    value = F.col(vector).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select("vec_id", F.col(vector).alias("vector")).where(F.col("vec_id").isNotNull() & sound)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def _collected(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = rows.toArrow()
    return table.column(0).to_numpy(), _matrix(table.column(1).combine_chunks())


def _first_bounds(queries: np.ndarray, ids: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Each query's last neighbour among a sample: no worse one can be a neighbour among all."""
    out = np.full(len(ids), -np.inf)
    if len(sample) > NEIGHBOURS:
        for a in range(0, len(ids), 200):
            found = queries[a : a + 200] @ sample.T
            found[ids[a : a + 200, None] == sample_ids] = -np.inf
            # Products of matrices may differ from single ones in the last digits.
            out[a : a + 200] = np.partition(found, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS] - 1e-9 * np.abs(found).max(1, initial=0, where=np.isfinite(found))
    return out


def nearest(vectors: DataFrame, every: int = 20, vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each vector whose id is divisible by ``every``,
    the ``NEIGHBOURS`` other vectors with the largest inner product, or all if there are
    fewer. Equal scores are ranked by id.

    About one neighbour in a hundred may be missed (see the tests). Vectors that
    ``usable_vectors`` leaves out take no part. A repeated row counts as often as it occurs;
    a query's id is never its own neighbour.
    """
    spark = vectors.sparkSession
    folder = job_dir(spark, "nearest", fresh=True)
    usable = usable_vectors(vectors, vector)
    longest = usable.agg(F.max(F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    queries = usable.where(F.pmod("vec_id", F.lit(every)) == 0)
    number = queries.count()
    if not number:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = float(np.sqrt(longest))
    sample_ids, sample = _collected(usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE))
    coder = Coder(_learn(Coder.lengthened(sample, longest)), longest)
    batches = -(-number // BATCH)
    for b in range(batches):
        ids, wanted = _collected(queries.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(batches)) == b).dropDuplicates(["vec_id"]))
        if not len(ids):
            continue
        least = _first_bounds(wanted, ids, sample_ids, sample)
        batch = Queries(ids, wanted, coder.codes(wanted, query=True), least)
        columns = "query_id long, vec_id long, score double"
        usable.mapInArrow(_searcher(batch, coder, near=True), columns).write.parquet(f"{folder}/near/{b}")
        near = spark.read.schema(columns).parquet(f"{folder}/near/{b}")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        last = near.withColumn("rank", place).where(F.col("rank") == NEIGHBOURS).select("query_id", "score").toArrow()
        row = {q: i for i, q in enumerate(ids.tolist())}
        for q, score in zip(last.column(0).to_pylist(), last.column(1).to_pylist()):
            least[row[q]] = max(least[row[q]], score)
        far = np.flatnonzero(coder.radius(least, np.sqrt((wanted**2).sum(1))) > NEAR)
        rest = usable.mapInArrow(_searcher(batch.only(far, least), coder, near=False), columns)
        open_queries = spark.createDataFrame([(int(q),) for q in ids[far]], "query_id long")
        found = near.join(F.broadcast(open_queries), "query_id", "left_anti").unionByName(rest)
        found.withColumn("rank", place).where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/found/{b}")
    return spark.read.schema("query_id long, rank int, vec_id long, score double").parquet(f"{folder}/found/*")
