"""Phrases of two or three words that belong together, per language.

A phrase scores high if its parts seldom occur without each other. All counts are exact:

1. The vocabulary is counted by text. Every word gets a 64-bit id; should two words of a
   language ever share one, all ids are drawn anew.
2. Tasks count word pairs in counting quotient filters, which are merged segment by segment.
3. A triple can only be frequent if both its pairs are, so only such triples are counted. A
   Bloom filter of the frequent pairs tells the tasks which; its size is bounded, and when it
   is too small for all pairs it merely lets more triples through.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejido.llm.counting_filter import FILTER, Counts, Layout
from tejido.llm.words import LOWER, Words, chunks, mix, split_words, word_codes, word_texts
from tejido.storage import job_dir

LEAST = 10
TOP = 2000
#: Share of a phrase's occurrences, in percent, inside one longer phrase that makes it redundant.
COVERED = 50

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_ENDS
_WORD[[0x20, 0x09]] = False

#: Entries a task holds before it sends its filters on, and words counted per merged filter.
HELD, PER_SEGMENT = 500_000, 500_000
#: Bits of the filter of frequent pairs: per pair, and at most.
BITS_PER_PAIR, MOST_BITS = 16, 1 << 27
_SLICE = 1 << 16


def _codes(words: Words, draw: int) -> np.ndarray:
    """64-bit codes of words; each ``draw`` gives others."""
    if not draw:
        return words.code
    shuffled = np.random.default_rng(draw).permutation(256).astype(np.uint8)
    return word_codes(shuffled[words.data], _WORD[words.data], words.start, words.end)


def _ids(words: Words, draw: int, bits: int) -> np.ndarray:
    return _codes(words, draw) >> np.uint64(64 - bits)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, np.ndarray, list[str]]]:
    """Words of runs of texts, each with its piece and the place of its language in a list."""
    for part in chunks(batches, "text"):
        words = split_words(part.column(1), _WORD)
        if len(words.code):
            piece = np.cumsum(_ENDS[words.data], dtype=np.int64)[words.start] + words.row
            lang = part.column(0).dictionary_encode()
            yield words, piece, lang.indices.to_numpy()[words.row], lang.dictionary.to_pylist()


def _count_words(draw: int, bits: int) -> Callable:
    """Words with their ids and counts. Words are told apart by two codes, 128 bits, here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, lang, langs in _read(batches):
            code, other = _codes(words, draw), _codes(words, draw + 1)
            order = np.lexsort((code, lang))
            keys = [k[order] for k in (lang, code, other)]
            first = np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)])
            kept = order[first]
            ids = (code[kept] >> np.uint64(64 - bits)).view(np.int64)
            columns = [pa.array(np.array(langs, object)[lang[kept]], pa.string()), pa.array(ids), word_texts(words, kept), pa.array(np.diff(np.r_[first, len(order)]))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "id", "word", "n"])

    return run


def _vocabulary(docs: DataFrame, folder: str, bits: int) -> tuple[DataFrame, int]:
    """``lang, id, word, n`` for every word, and the draw of ids that keeps all words apart."""
    for draw in range(64):
        words = docs.mapInArrow(_count_words(draw, bits), "lang string, id long, word string, n long")
        words.groupBy("lang", "id", "word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words/{draw}")
        words = docs.sparkSession.read.parquet(f"{folder}/words/{draw}")
        if words.groupBy("lang", "id").count().where("count > 1").isEmpty():
            return words, draw
    raise RuntimeError("no draw of word ids keeps all words apart")


def _pair_code(ids: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """A code for a pair of ids in a language, given as a number."""
    return mix(ids[:, 0] ^ mix(ids[:, 1] ^ mix(lang, 3), 4), 5)


def _language_numbers(langs: list[str]) -> np.ndarray:
    return np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in langs], np.uint64)


class Members:
    """A Bloom filter over 64-bit codes."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(code: np.ndarray, size: int) -> Iterator[np.ndarray]:
        step = mix(code, 9) | np.uint64(1)
        for k in range(4):
            yield (code + np.uint64(k) * step) % np.uint64(size)

    def has(self, code: np.ndarray) -> np.ndarray:
        found = np.ones(len(code), bool)
        for place in self.places(code, 8 * len(self.bits)):
            found &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    @classmethod
    def of(cls, codes: DataFrame, number: int) -> Members:
        """Built by up to 64 tasks, whose filters are joined slice by slice."""
        size = min(max(1 << math.ceil(math.log2(max(number, 1) * BITS_PER_PAIR)), 8 * _SLICE), MOST_BITS)

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.zeros(size // 8, np.uint8)
            for batch in batches:
                for place in cls.places(batch.column(0).to_numpy().view(np.uint64), size):
                    np.bitwise_or.at(bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
            for at in range(0, len(bits), _SLICE):
                if bits[at : at + _SLICE].any():
                    yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([bits[at : at + _SLICE].tobytes()])], names=["at", "bits"])

        def join(table: pa.Table) -> pa.Table:
            bits = np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in table.column("bits").to_pylist()])
            return pa.table({"at": table.column("at")[:1], "bits": [bits.tobytes()]})

        slices = codes.coalesce(64).mapInArrow(mark, "at long, bits binary").groupBy("at").applyInArrow(join, "at long, bits binary").toArrow()
        bits = np.zeros(size // 8, np.uint8)
        for at, part in zip(slices.column("at").to_pylist(), slices.column("bits").to_pylist()):
            bits[at : at + _SLICE] = np.frombuffer(part, np.uint8)
        return cls(bits)


def _count_sequences(layout: Layout, draw: int, bits: int, pairs=None) -> Callable:
    """Filters of all pairs of neighbouring words, or of the triples of which ``pairs``, a
    broadcast filter, has both pairs."""

    def sequences(words: Words, piece: np.ndarray, lang: np.ndarray, langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = _ids(words, draw, bits)
        two = np.column_stack([ids[:-1], ids[1:]])
        good = piece[1:] == piece[:-1]
        if layout.size == 2:
            return two[good], lang[:-1][good]
        at = np.flatnonzero(good)
        good[at] = pairs.value.has(_pair_code(two[at], _language_numbers(langs)[lang[at]]))
        at = np.flatnonzero(good[:-1] & good[1:])
        return np.column_stack([ids[at], ids[at + 1], ids[at + 2]]), lang[at]

    def send(held: dict[str, list[Counts]]) -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            made = Counts.join(parts).filters(layout)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * made.num_rows, pa.string()), *made.columns], names=["lang", *FILTER.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[Counts]] = {}
        size = 0
        for words, piece, lang, langs in _read(batches):
            ids, of = sequences(words, piece, lang, langs)
            order = np.argsort(of, kind="stable")
            cuts = np.searchsorted(of[order], np.arange(len(langs) + 1))
            for name, a, b in zip(langs, cuts[:-1], cuts[1:]):
                if a < b:
                    counts = Counts.of(ids[order[a:b]])
                    held.setdefault(name, []).append(counts)
                    size += len(counts.key)
            if size > HELD:
                yield from send(held)
                held, size = {}, 0
        yield from send(held)

    return run


def _frequent(docs: DataFrame, path: str, layout: Layout, least: int, draw: int, bits: int, pairs=None) -> DataFrame:
    """``lang, a, b (, c), n`` and, for pairs, ``code``: the sequences that occur often enough."""
    names = ["a", "b", "c"][: layout.size]
    schema = ", ".join(["lang string", *(f"{n} long" for n in names), "n long", "code long"])

    def merge(table: pa.Table) -> pa.Table:
        kept = Counts.join([Counts.read(row, layout) for row in table.to_pylist()]).at_least(least)
        ids, lang = kept.ids(), table.column("lang")[0].as_py()
        number = _language_numbers([lang])[np.zeros(len(ids), np.int64)]
        columns = [pa.array([lang] * len(ids), pa.string()), *(pa.array(np.ascontiguousarray(i).view(np.int64)) for i in ids.T), pa.array(kept.count), pa.array(_pair_code(ids, number).view(np.int64))]
        return pa.Table.from_arrays(columns, names=["lang", *names, "n", "code"])

    stored = "lang string, segment long, runs binary, remainders binary, counts binary, large binary"
    filters = docs.mapInArrow(_count_sequences(layout, draw, bits, pairs), stored)
    filters.groupBy("lang", "segment").applyInArrow(merge, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _score(whole: str, first: str, rest: str) -> Column:
    """A million times the square of the phrase's count over the product of its parts', rounded down."""
    wide = lambda c: f"cast({c} as decimal(15, 0))"
    return F.expr(f"cast(1000000 * {wide(whole)} * {wide(whole)} as decimal(38, 0)) div cast({wide(first)} * {wide(rest)} as decimal(38, 0))")


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP, id_bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words
    of the language. Phrases do not reach over punctuation or line ends. One that occurs
    mostly inside a longer phrase is left out. Null texts are empty, a null language is
    ``und``, and repeated rows count as often as they occur. ``id_bits`` is the length of word
    ids.
    """
    folder = job_dir(docs.sparkSession, "phrases", fresh=True)
    read = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    vocabulary, draw = _vocabulary(read, folder, id_bits)
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    number = vocabulary.agg(F.sum("n")).first()[0] or 0
    segments = min(max(math.ceil(math.log2(max(number, 1) / PER_SEGMENT)), 3), 20)
    pairs = _frequent(read, f"{folder}/pairs", Layout(2, segments), least, draw, id_bits)
    members = docs.sparkSession.sparkContext.broadcast(Members.of(pairs.select("code"), pairs.count()))
    triples = _frequent(read, f"{folder}/triples", Layout(3, segments), least, draw, id_bits, members)

    frequent = vocabulary.where(F.col("n") >= least)
    word = lambda key: frequent.select("lang", F.col("id").alias(key), F.col("word").alias(f"word_{key}"), F.col("n").alias(f"n_{key}"))
    pairs.drop("code").join(word("a"), ["lang", "a"]).join(word("b"), ["lang", "b"]).write.parquet(f"{folder}/named")
    two = docs.sparkSession.read.parquet(f"{folder}/named")
    head = two.select("lang", "a", "b", "word_a", "word_b", "n_a", F.col("n").alias("n_ab"))
    tail = two.select("lang", F.col("a").alias("b"), F.col("b").alias("c"), F.col("word_b").alias("word_c"), F.col("n_b").alias("n_c"), F.col("n").alias("n_bc"))
    three = triples.drop("code").join(head, ["lang", "a", "b"]).join(tail, ["lang", "b", "c"])

    inside = triples.select("lang", "n", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair"))
    longer = inside.groupBy("lang", "pair.a", "pair.b").agg(F.max("n").alias("longer"))
    free = two.join(longer, ["lang", "a", "b"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("n")))
    cut = lambda first, rest: F.struct(_score("n", first, rest).alias("score"), F.col(first).alias("l"), F.col(rest).alias("r"))
    early, late = cut("n_a", "n_bc"), cut("n_ab", "n_c")
    scored = free.select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"), cut("n_a", "n_b").alias("cut")).unionByName(
        three.select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"), F.when(early["score"] <= late["score"], early).otherwise(late).alias("cut"))
    )
    best_first = [F.desc("cut.score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best_first))).where(F.col("place") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
