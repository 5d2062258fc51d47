"""Log probability of texts under a word-pair model held in a Bloom filter.

Training counts every word and every pair of words in the corpus. Frequent ones go into a
log-frequency Bloom filter: an entry of count c is inserted once for each power of two up
to c, so probing for one power after another, until a probe fails, gives the count's
magnitude. The filter is broadcast.

What is broadcast has a bound that the corpus cannot exceed. Words and pairs enter by their
share of all words, so there are at most ``1 / WORD_SHARE`` and ``1 / PAIR_SHARE`` of them.
All others find their counts by a join, and enter the score with the same magnitudes.

A baseline score by exact word counts comes along.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejido.llm.rows import with_row_ids
from tejido.llm.samples import fold
from tejido.llm.words import chunks, mix, split_words, whole_groups, with_text_columns
from tejido.storage import job_dir

#: Least share of all words that a word, or a pair, of the broadcast tables has.
WORD_SHARE, PAIR_SHARE = 2.5e-7, 2.5e-8
#: Least count of a pair in the filter; pairs seen once are found by the join.
LEAST_PAIR = 2
#: The fold, of ``FOLDS``, that nothing is learnt from.
FOLDS, HELD_OUT = 10, 0
#: Added to every word's count.
SMOOTHING = 0.1
#: Weight, in pairs, of a word's own frequency against the pairs seen after the word before.
PRIOR = 50.0
#: Bits of the filter per insertion, and probes for each.
BITS, PROBES, SEGMENTS = 10, 6, 64
#: Distinct codes a task adds up before it passes them on.
HELD_CODES = 1_000_000

END = np.uint64(0xE17D)
_PAIR = np.uint64(0xA24BAED4963EE407)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of every word and of the end after each text."""
    words = split_words(column)
    ends = np.cumsum(words.per_row()) + np.arange(words.rows)
    code = np.full(len(words.code) + words.rows, END)
    code[np.arange(len(words.code)) + words.row] = words.code
    return np.searchsorted(ends, np.arange(len(code))), code


def pairs(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word (the end of a text before its first) and the pair's code."""
    before = np.concatenate([[END], code[:-1]]).astype(np.uint64)
    return before, mix(before * _PAIR + code, 3)


def member(table: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each code is in a sorted table, and where."""
    if not len(table):
        return np.zeros(len(code), bool), np.zeros(len(code), np.int64)
    place = np.minimum(np.searchsorted(table, code), len(table) - 1)
    return table[place] == code, place


def count_codes(docs: DataFrame, codes: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``code, n`` over all texts; tasks add up before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def added() -> tuple[np.ndarray, np.ndarray]:
            code, times = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(code)
            code, times = code[order], times[order]
            first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
            return code[first], np.add.reduceat(times, first)

        def rows(code: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(times)], names=["code", "n"])

        for part in chunks(batches, "text"):
            code, times = np.unique(codes(part.column(0)), return_counts=True)
            if len(code):
                held.append((code, times))
                total += len(code)
            if total > 2 * HELD_CODES:
                held = [added()]
                total = len(held[0][0])
                if total > HELD_CODES:
                    yield rows(*held[0])
                    held, total = [], 0
        if held:
            yield rows(*added())

    return docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _probes(code: np.ndarray, power: int, size: int) -> np.ndarray:
    """Bits, of ``size`` in a segment, that stand for a code having reached a power of two."""
    one, two = mix(code, 101 + power), mix(code, 211 + power) | np.uint64(1)
    return ((one + np.arange(PROBES, dtype=np.uint64)[:, None] * two) & np.uint64(size - 1)).astype(np.int64)


def segment_size(insertions: int) -> int:
    """Bits of a segment for a number of insertions, a power of two."""
    return 1 << (insertions * BITS - 1).bit_length()


def fill_segment(code: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    """The bits of one segment, packed, after inserting every code for each power its count reaches."""
    bits, power = np.zeros(size, np.uint8), 0
    while len(code):
        bits[_probes(code, power, size).ravel()] = 1
        power += 1
        more = count >= 2**power
        code, count = code[more], count[more]
    return np.packbits(bits, bitorder="little")


@dataclass
class CountFilter:
    """Counts in powers of two; a code's highest bits name its segment."""

    bits: np.ndarray
    size: int

    def count(self, code: np.ndarray) -> np.ndarray:
        """0, or a middle value of the span between the last power found and the next."""
        base = (code >> np.uint64(58)).astype(np.int64) * self.size
        found, open_, power = np.zeros(len(code), np.int64), np.arange(len(code)), 0
        while len(open_):
            place = base[open_] + _probes(code[open_], power, self.size)
            open_ = open_[((self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1).all(axis=0)]
            found[open_] += 1
            power += 1
        return np.where(found > 1, 1.5 * 2.0 ** (found - 1), found)


def magnitude(n: Column) -> Column:
    """A count above 0 as the filter gives it."""
    return F.when(n > 1, 1.5 * F.pow(F.lit(2.0), F.length(F.bin(n)) - 1)).otherwise(n.cast("double"))


def build_filter(counts: DataFrame) -> CountFilter:
    """The filter of a table ``code, n``. Every task fills segments of its own."""
    rows = counts.select(F.shiftrightunsigned("code", 58).cast("int").alias("segment"), "code", "n")
    most = rows.groupBy("segment").agg(F.sum(F.floor(F.log2("n")) + 1).alias("n")).agg(F.max("n")).first()[0] or 1
    size = segment_size(int(most))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "segment"):
            number, code, n = (table.column(c).to_numpy() for c in ("segment", "code", "n"))
            for s in np.unique(number):
                packed = fill_segment(code[number == s].view(np.uint64), n[number == s], size)
                yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([packed.tobytes()])], names=["segment", "bits"])

    bits = np.zeros(SEGMENTS * size // 8, np.uint8)
    for r in rows.repartition("segment").sortWithinPartitions("segment").mapInArrow(fill, "segment int, bits binary").collect():
        bits[r["segment"] * size // 8 : (r["segment"] + 1) * size // 8] = np.frombuffer(r["bits"], np.uint8)
    return CountFilter(bits, size)


SCORED = [
    T.StructField("n_tokens", T.LongType()), T.StructField("known", T.LongType()), T.StructField("base", T.DoubleType()),
    T.StructField("score", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType())),
    T.StructField("pair", T.ArrayType(T.LongType())), T.StructField("second", T.ArrayType(T.LongType())),
    T.StructField("alone", T.ArrayType(T.DoubleType())), T.StructField("together", T.ArrayType(T.DoubleType())), T.StructField("often", T.ArrayType(T.IntegerType())),
]


def _per_row(row: np.ndarray, kind: np.ndarray, kinds: int, rows: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """The distinct kinds of each row, where each row's begin, and how often each occurs."""
    both, times = np.unique(row * np.int64(kinds) + kind, return_counts=True)
    cuts = np.searchsorted(both, np.arange(rows + 1) * np.int64(kinds)).astype(np.int32)
    return both % max(kinds, 1), pa.array(cuts), pa.array(times.astype(np.int32))


@dataclass
class Model:
    """Exact counts of frequent words, and the filter that knows frequent words and pairs."""

    words: np.ndarray
    counts: np.ndarray
    filter: CountFilter
    total: int
    distinct: int
    least_pair: int

    @property
    def norm(self) -> float:
        return self.total + SMOOTHING * (self.distinct + 1)

    def read(self, column: pa.Array, learnt: bool) -> list[pa.Array]:
        """``SCORED`` for every text. Rare words come as codes and counts, and count as unknown
        in ``base`` and ``score``. ``score`` also lacks the pairs that end in a rare word or
        that the filter does not know. They come with what is known of them: the pair's code
        or its magnitude, the rare word's code or a frequent one's magnitude, and how often
        the text has them. If the filter has all pairs seen twice, others of a ``learnt`` text
        were seen once."""
        row, code = tokens(column)
        n = len(column)
        kinds, kind = np.unique(code, return_inverse=True)
        frequent, place = member(self.words, kinds)
        exact = np.where(frequent, self.counts[place] if len(self.counts) else 0, 0)
        size = np.bincount(row, minlength=n)
        base = np.bincount(row, np.log10(exact + SMOOTHING)[kind], n) - size * np.log10(self.norm)
        alone = np.where(frequent, self.filter.count(kinds), 0.0)
        prior = PRIOR * (alone + SMOOTHING) / self.norm
        # Every token of a text, the end included, is once a word and once the word before.
        apart = np.log10(prior) - np.log10(alone + PRIOR)
        pair, first, which = np.unique(pairs(code)[1], return_index=True, return_inverse=True)
        word, together = kind[first], self.filter.count(pair)
        inside = together >= 2 ** (self.least_pair.bit_length() - 1)
        if learnt and self.least_pair == 2:
            together, inside = np.where(inside, together, 1), True
        held = frequent[word] & inside
        gain = np.where(held, np.log10(1 + together / prior[word]), 0)
        rare, open_ = ~frequent[kind], ~held[which]
        words, word_cuts, times = _per_row(row[rare], kind[rare], len(kinds), n)
        probes, pair_cuts, often = _per_row(row[open_], which[open_], len(pair), n)
        second = word[probes]
        settled = np.broadcast_to(inside, len(pair))[probes]
        lists = [(word_cuts, pa.array(kinds[words].view(np.int64))), (word_cuts, times), (pair_cuts, pa.array(pair[probes].view(np.int64), mask=settled))]
        lists += [(pair_cuts, pa.array(kinds[second].view(np.int64), mask=frequent[second])), (pair_cuts, pa.array(alone[second], mask=~frequent[second]))]
        lists += [(pair_cuts, pa.array(together[probes].astype(np.float64), mask=~settled)), (pair_cuts, often)]
        return [
            pa.array(size), pa.array(np.bincount(row[~rare], minlength=n)), pa.array(base), pa.array(np.bincount(row, apart[kind] + gain[which], n)),
            *(pa.ListArray.from_arrays(*x) for x in lists),
        ]


def train(docs: DataFrame, folder: str) -> tuple[Model, DataFrame, DataFrame]:
    """The model of all texts of ``docs``, and the exact counts of all words and of all pairs, ``code, n``."""
    spark = docs.sparkSession
    count_codes(docs, lambda column: tokens(column)[1]).write.parquet(f"{folder}/words")
    words = spark.read.schema("code long, n long").parquet(f"{folder}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("n") >= total * WORD_SHARE)
    table = frequent.toArrow()
    code, n = table.column("code").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(code)
    known, counts = code[order], n[order]
    count_codes(docs, lambda column: pairs(tokens(column)[1])[1]).write.parquet(f"{folder}/pairs")
    both = spark.read.schema("code long, n long").parquet(f"{folder}/pairs")
    # The lowest count that leaves no more than 1 / PAIR_SHARE pairs; this share of all words always does.
    least = max(LEAST_PAIR, int(np.ceil(total * PAIR_SHARE)))
    sizes = both.where(F.col("n") >= LEAST_PAIR).groupBy(F.least("n", F.lit(least)).alias("n")).agg(F.count("*").alias("pairs")).collect()
    entries = 0
    for size in sorted(sizes, reverse=True):
        entries += size["pairs"]
        if entries * PAIR_SHARE > 1:
            break
        least = size["n"]
    return Model(known, counts, build_filter(both.where(F.col("n") >= least).unionByName(frequent)), total, distinct, least), words, both


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``n_tokens`` (words and one end), ``n_known`` (of them,
    those seen in training), ``train_tokens``, ``base_score`` (exact word frequencies) and
    ``score`` (the model), both as sums of log10 probabilities. A null text is an empty one.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "language_model", fresh=True)
    learnt = docs.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    model, words, both = train(learnt, folder)
    shared = spark.sparkContext.broadcast(model)
    numbered = with_row_ids(docs.select("doc_id", "text"))
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT

    def read(some: DataFrame, learnt: bool) -> DataFrame:
        return with_text_columns(some, "text", lambda column: shared.value.read(column, learnt), SCORED, ["row_id", "doc_id"])

    scored = read(numbered.where(~held_out), True).unionByName(read(numbered.where(held_out), False))
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.schema(scored.schema).parquet(f"{folder}/scored")
    rare = scored.select("row_id", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row_id", F.col("r.rare").alias("code"), "r.times")
    gain = F.col("times") * (F.log10(F.col("n") + SMOOTHING) - float(np.log10(SMOOTHING)))
    size = magnitude(F.col("n"))
    lift = F.col("times") * (F.log10((size + SMOOTHING) / (size + PRIOR)) - float(np.log10(SMOOTHING / PRIOR)))
    uncommon = words.where(F.col("n") < model.total * WORD_SHARE)
    found = rare.join(uncommon, "code").select("row_id", F.col("times").alias("more"), gain.alias("gain"), lift.alias("lift"))
    probes = scored.select("row_id", F.explode(F.arrays_zip("pair", "second", "alone", "together", "often")).alias("p")).select("row_id", F.col("p.pair").alias("code"), "p.second", "p.alone", "p.together", "p.often")
    # Pairs that the filter lacks occur in texts that nothing was learnt from, or in a corpus with more pairs than it takes.
    infrequent = both.where(F.col("n") < model.least_pair).select("code", size.alias("together"))
    open_ = probes.where("together is null").drop("together")
    after_common = open_.where("second is null").join(infrequent, "code").select("row_id", "alone", "together", "often")
    of_rare = probes.where("together is not null and second is not null").select("row_id", "second", "together", "often")
    of_rare = of_rare.unionByName(open_.where("second is not null").join(infrequent, "code").select("row_id", "second", "together", "often"))
    ends = uncommon.select(F.col("code").alias("second"), size.alias("alone"))
    after_any = after_common.unionByName(of_rare.join(ends, "second").select("row_id", "alone", "together", "often"))
    lift = F.col("often") * F.log10(1 + F.col("together") * model.norm / (PRIOR * (F.col("alone") + SMOOTHING)))
    linked = after_any.select("row_id", F.lit(0).alias("more"), F.lit(0.0).alias("gain"), lift.alias("lift"))
    found = found.unionByName(linked).groupBy("row_id").agg(*(F.sum(c).alias(c) for c in ("more", "gain", "lift")))
    return scored.drop("rare", "times", "pair", "second", "alone", "together", "often").join(found, "row_id", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("lift", F.lit(0.0))).alias("score"),
    )
