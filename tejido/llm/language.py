"""Language of each text by its words, with character runs for words never seen.

Training counts the words, and the runs of one to five characters, of a bounded sample of
documents per language. A known word speaks for each language by the logarithm of its
frequency there. An unknown word is read by its longest known character runs: runs of five
characters if any is known, else of four, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejido.llm.samples import fold, sample_per_class
from tejido.llm.words import Words, character_ngrams, chunks, split_words, with_text_columns, word_texts

#: Documents per language to learn from.
SAMPLE = 1500
#: The fold, of ``FOLDS``, that no language is learnt from.
FOLDS, HELD_OUT = 5, 0
LONGEST = 5
UNDETERMINED = "und"

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _words(column: pa.Array) -> Words:
    return split_words(pc.utf8_lower(column), _LETTERS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, times`` of the words of each run of texts."""
    for part in chunks(batches, "text"):
        words, lang = _words(part.column(1)), part.column(0).dictionary_encode()
        of = lang.indices.to_numpy()[words.row]
        order = np.lexsort((words.code, of))
        first = _firsts(of[order], words.code[order])
        kept = order[first]
        yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(of[kept])), word_texts(words, kept), pa.array(np.diff(np.append(first, len(order))))], names=["lang", "word", "times"])


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    return np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)]) if len(keys[0]) else np.zeros(0, np.int64)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, length, code, times`` of distinct words (length 0) and of their character runs."""
    for batch in batches:
        words, lang = split_words(batch.column(1), _LETTERS, lower=False), batch.column(0).dictionary_encode()
        of, times = lang.indices.to_numpy(), batch.column(2).to_numpy()
        for length in range(LONGEST + 1):
            owner, code = character_ngrams(words, np.arange(len(words.row)), length) if length else (np.arange(len(words.row)), words.code)
            row = words.row[owner]
            order = np.lexsort((code, of[row]))
            row, code = row[order], code[order]
            first = _firsts(of[row], code)
            if len(first):
                columns = [lang.dictionary.take(pa.array(of[row[first]])), pa.array(np.full(len(first), length, np.int32)), pa.array(code[first].view(np.int64)), pa.array(np.add.reduceat(times[row], first))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "length", "code", "times"])


@dataclass
class Level:
    """Known runs of one length: sorted codes, and for each the languages that have it with
    what it adds there to the log frequency of an unknown run."""

    code: np.ndarray
    start: np.ndarray
    lang: np.ndarray
    gain: np.ndarray
    unknown: np.ndarray

    @classmethod
    def of(cls, code: np.ndarray, lang: np.ndarray, times: np.ndarray, languages: int) -> Level:
        order = np.lexsort((lang, code))
        code, lang, times = code[order], lang[order], times[order]
        first = _firsts(code)
        total = np.bincount(lang, times, languages) + 0.1 * (len(first) + 1)
        return cls(code[first], np.append(first, len(code)), lang.astype(np.int32), np.log(times / 0.1 + 1).astype(np.float32), np.log(0.1 / total))

    def find(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each code is known, and its place."""
        if not len(self.code):
            return np.zeros(len(code), bool), np.zeros(len(code), np.int64)
        place = np.minimum(np.searchsorted(self.code, code), len(self.code) - 1)
        return self.code[place] == code, place

    def speak(self, place: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
        """Mean log frequency, per language, of the known runs of each owner."""
        number = self.start[place + 1] - self.start[place]
        entry = np.arange(number.sum()) + np.repeat(self.start[place] - np.cumsum(number) + number, number)
        languages = len(self.unknown)
        total = np.bincount(np.repeat(owner, number) * languages + self.lang[entry], self.gain[entry], owners * languages)
        return self.unknown + total.reshape(owners, languages) / np.maximum(np.bincount(owner, minlength=owners), 1)[:, None]


@dataclass
class Model:
    """What each length of run says about the languages; length 0 stands for whole words."""

    languages: list[str]
    levels: list[Level]

    def score(self, column: pa.Array) -> np.ndarray:
        """Mean log frequency of each text's words in each language."""
        words, n = _words(column), len(self.languages)
        _, first, kind = np.unique(words.code, return_index=True, return_inverse=True)
        said = np.zeros((len(first), n))
        known, place = self.levels[0].find(words.code[first])
        said[known] = self.levels[0].speak(place[known], np.arange(known.sum()), int(known.sum()))
        open_ = np.flatnonzero(~known)
        for length in range(LONGEST, 0, -1):
            if not len(open_):
                break
            owner, code = character_ngrams(words, first[open_], length)
            known, place = self.levels[length].find(code)
            said[open_] = self.levels[length].speak(place[known], owner[known], len(open_))
            open_ = open_[np.bincount(owner[known], minlength=len(open_)) == 0]
        count = np.maximum(words.per_row(), 1)
        return np.column_stack([np.bincount(words.row, said[kind, k], minlength=words.rows) / count for k in range(n)])


def train(docs: DataFrame, most: int = SAMPLE) -> Model:
    """Learn from ``text`` and ``lang`` of at most ``most`` documents per language.

    Words are counted first and their character runs once per distinct word. The driver
    gets one entry per language and distinct word or run of the sample.
    """
    usable = docs.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    chosen = sample_per_class(usable, "lang", most).select("doc_id")
    texts = usable.select("doc_id", "text", "lang").where("lang is not null").join(F.broadcast(chosen), "doc_id").select("lang", F.coalesce("text", F.lit("")).alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, word string, times long").groupBy("lang", "word").agg(F.sum("times").alias("times"))
    runs = words.mapInArrow(_count_runs, "lang string, length int, code long, times long").groupBy("lang", "length", "code").agg(F.sum("times").alias("times")).toArrow()
    lang = runs.column("lang").combine_chunks().dictionary_encode()
    lang = lang.chunk(0) if isinstance(lang, pa.ChunkedArray) else lang
    names = lang.dictionary.to_pylist()
    languages = sorted(names)
    of = np.array([languages.index(name) for name in names], np.int64)[lang.indices.to_numpy()] if names else np.zeros(0, np.int64)
    length, code, times = (runs.column(c).to_numpy() for c in ("length", "code", "times"))
    here = [length == n for n in range(LONGEST + 1)]
    return Model(languages, [Level.of(code[h].view(np.uint64), of[h], times[h], len(languages)) for h in here])


def identify_languages(docs: DataFrame) -> DataFrame:
    """Per document: ``lang_pred`` and ``score``, its share among the languages.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when
    no document names a language. Of equally likely languages the first by name is taken.
    """
    model = train(docs)

    def made(column: pa.Array) -> list[pa.Array]:
        if not model.languages:
            return [pa.nulls(len(column), pa.string()), pa.array(np.zeros(len(column)))]
        mean = model.score(column)
        share = np.exp(mean - mean.max(1, keepdims=True))
        best = share.argmax(1)
        return [pa.array([model.languages[b] for b in best], pa.string()), pa.array(1 / share.sum(1))]

    letters = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    fields = [T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType())]
    found = with_text_columns(letters, "text", made, fields, ["doc_id", "letters"])
    sure = F.col("letters") & F.col("lang").isNotNull()
    return found.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        F.when(sure, F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"), F.when(sure, F.col("share")).otherwise(0.0).alias("score"),
    )
