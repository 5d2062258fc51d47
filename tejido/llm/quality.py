"""Text quality from document statistics.

Boosted trees learn from a bounded sample of labelled documents; the statistics of those
documents are computed where the documents are, and only they go to Spark's driver. The
finished trees then score every document as flat arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejido.llm import boosting
from tejido.llm.samples import fold, sample_per_class
from tejido.llm.words import shingles, split_words, text_bytes, with_text_columns

#: Most labelled documents of each class that the trees learn from.
SAMPLE = 10_000
#: The fold, of ``FOLDS``, that no label is taken from.
FOLDS, HELD_OUT = 4, 2
GOOD = 0.7

_PUNCTUATION = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]


def statistics(column: pa.Array) -> np.ndarray:
    """Shares, lengths and repetition of each text, one row per text; 0 for empty texts."""
    n = len(column)
    data, offsets = text_bytes(column)
    row = np.repeat(np.arange(n), np.diff(offsets))
    size = np.maximum(np.diff(offsets), 1)
    kind = np.zeros(256, np.int64)
    kind[0x30:0x3A], kind[0x41:0x5B], kind[0x61:0x7B], kind[0x80:] = 1, 2, 3, 4
    kind[[0x0A, 0x0D]] = 5
    kind[_PUNCTUATION] = 6 + np.arange(len(_PUNCTUATION))
    kinds = 6 + len(_PUNCTUATION)
    shares = np.bincount(row * kinds + kind[data], minlength=n * kinds).reshape(n, kinds) / size[:, None]
    words = split_words(column)
    count = np.maximum(words.per_row(), 1)
    length = (words.end - words.start).astype(float)
    of = lambda rows, weights=None: np.bincount(rows, weights, minlength=n)
    mean = of(words.row, length) / count
    spread = np.sqrt(np.maximum(of(words.row, length**2) / count - mean**2, 0))
    begins = words.data[words.start] if len(words.start) else words.data
    capital = data[words.start] != begins if len(words.start) else np.zeros(0, bool)
    same = (words.code[1:] == words.code[:-1]) & (words.row[1:] == words.row[:-1])
    out = [np.log1p(np.diff(offsets)), np.log1p(words.per_row()), mean, spread, of(words.row[capital]) / count, of(words.row[1:][same]) / count]
    for k in (1, 3):
        rows, codes = (words.row, words.code) if k == 1 else shingles(words, k)
        order = np.lexsort((codes, rows))
        r, c = rows[order], codes[order]
        again = (r[1:] == r[:-1]) & (c[1:] == c[:-1])
        out.append(of(r[1:][again]) / np.maximum(of(r), 1))
    return np.column_stack([*out, shares]).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> boosting.Forest:
    """Learn ``labels.quality`` from at most ``most`` documents of each class."""
    chosen = sample_per_class(labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT), "quality", most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    made = lambda column: [pa.array(list(statistics(column)), pa.list_(pa.float32()))]
    rows = with_text_columns(texts, "text", made, [T.StructField("x", T.ArrayType(T.FloatType()))], ["label"]).toArrow()
    if not rows.num_rows:
        return boosting.fit(np.zeros((0, 1)), np.zeros(0))
    x = np.array(rows.column("x").to_pylist(), np.float32).reshape(rows.num_rows, -1)
    y = rows.column("label").to_numpy().astype(float)
    order = np.lexsort((*x.T, y))
    return boosting.fit(x[order], y[order])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``score``, the probability of good quality, and ``predicted``.

    Null and empty texts are scored as texts without words. Rows keep their repeats.
    """
    forest = train(docs, labels)
    made = lambda column: [pa.array(forest.predict(statistics(column)))]
    scored = with_text_columns(docs, "text", made, [T.StructField("score", T.DoubleType())], ["doc_id"])
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
