"""Toxicity of documents, by the most toxic window of each.

The network is trained on single windows, but labels are known for whole documents only.
Of each toxic document the window that looks most toxic stands for it: at first by the
spellings that toxic documents share and others lack, then by the network itself. Of
other documents, the windows that the network takes for toxic come back as examples.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejido.llm.recurrent import BUCKETS, Adam, Network, Spelling, batches, windows
from tejido.llm.samples import fold, sample_per_class
from tejido.llm.words import ALPHANUMERIC, free_name, split_words, with_text_columns

#: Most labelled documents of each class to learn from, and most bytes of their texts together.
SAMPLE, CLASS_BYTES = 2000, 5_000_000
#: The fold, of ``FOLDS``, that no label is taken from.
FOLDS, HELD_OUT = 4, 2
TOXIC = 0.3
#: Rounds of choosing windows, and gradient steps after each.
ROUNDS, STEPS = 3, 120
#: Share of words that a step shows by their spelling alone, so that the network learns to read it.
UNNAMED = 0.5


@dataclass
class Judge:
    """The network, and the line that turns a document's highest logit into a probability."""

    network: Network
    slope: float
    shift: float

    def score(self, column: pa.Array) -> np.ndarray:
        words = split_words(column, ALPHANUMERIC)
        out = np.full(len(column), -np.inf)
        if len(words.code):
            _, first, kind = np.unique(words.code, return_index=True, return_inverse=True)
            row, word = windows(words)
            logit = self.network.judge(Spelling.of(words, first), np.append(0, kind + 1)[word])
            np.maximum.at(out, row, logit)
        return 1 / (1 + np.exp(-np.clip(self.slope * np.maximum(out, -30) + self.shift, -50, 50)))


def _first_signs(spelling: Spelling, kind: np.ndarray, row: np.ndarray, label: np.ndarray) -> np.ndarray:
    """How much each distinct word's spelling tells toxic documents from others."""
    start = np.searchsorted(spelling.owner, np.arange(len(spelling.word) + 1))
    docs = np.zeros((2, BUCKETS))
    cuts = np.searchsorted(row, np.arange(len(label) + 1))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        some = np.unique(kind[a:b])
        docs[int(label[i] > 0), np.unique(spelling.run[_spans(start[some], start[some + 1])])] += 1
    worth = (docs[1] + 1) / ((label > 0).sum() + 2) - (docs[0] + 1) / ((label == 0).sum() + 2)
    best = np.full(len(spelling.word), -np.inf)
    np.maximum.at(best, spelling.owner, worth[spelling.run])
    return best


def _spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, one span after the other."""
    times = end - start
    return np.repeat(start - np.cumsum(times) + times, times) + np.arange(times.sum())


def fit(texts: pa.Array, label: np.ndarray, toxic_share: float, seed: int = 3) -> Judge:
    """Train on labelled texts; ``toxic_share`` is the share of toxic documents at large."""
    network = Network.start(seed)
    words = split_words(texts, ALPHANUMERIC)
    if len(np.unique(label[np.unique(words.row)])) < 2:
        return Judge(network, 0.0, float(np.log((toxic_share + 1e-3) / (1 - toxic_share + 1e-3))))
    rng = np.random.default_rng(seed)
    _, first, kind = np.unique(words.code, return_index=True, return_inverse=True)
    spelling = Spelling.of(words, first)
    row, word = windows(words)
    word = np.append(0, kind + 1)[word]
    looks = np.append(-np.inf, _first_signs(spelling, kind, words.row, label))[word].max(1)
    steps = Adam(network)
    for _ in range(ROUNDS):
        order = np.lexsort((-looks, row))
        top = order[np.flatnonzero(np.r_[True, row[order][1:] != row[order][:-1]])]
        clean = np.flatnonzero(label[row] == 0)
        chosen = np.concatenate([top, rng.choice(clean, min(len(clean), 2 * len(top)), replace=False)])
        for some in islice(batches(len(chosen), 256, rng), STEPS):
            these = word[chosen[some]]
            kinds, place = np.unique(these, return_inverse=True)
            part, place = _part(spelling, kinds, place.reshape(these.shape))
            part.word[rng.random(len(part.word)) < UNNAMED] = 0
            steps.step(network.slopes(part, place, label[row[chosen[some]]]))
        looks = network.judge(spelling, word)
    high = np.full(len(label), -np.inf)
    np.maximum.at(high, row, looks)
    filled = np.isfinite(high)
    return Judge(network, *_line(high[filled], label[filled], toxic_share))


def _part(spelling: Spelling, kinds: np.ndarray, place: np.ndarray) -> tuple[Spelling, np.ndarray]:
    """The spelling of some words only; ``kinds`` as in windows, 0 for an absent word."""
    some = kinds[kinds > 0] - 1
    a, b = np.searchsorted(spelling.owner, some), np.searchsorted(spelling.owner, some, side="right")
    return Spelling(spelling.word[some], spelling.run[_spans(a, b)], np.repeat(np.arange(len(some)), b - a)), place + (0 if kinds[0] == 0 else 1)


def _line(logit: np.ndarray, label: np.ndarray, share: float) -> tuple[float, float]:
    """Logistic fit of labels to logits, with the classes weighted as they occur at large."""
    weight = np.where(label > 0, share / max((label > 0).mean(), 1e-9), (1 - share) / max((label == 0).mean(), 1e-9))
    x, b = np.column_stack([logit, np.ones(len(logit))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -50, 50)))
        slope = x.T @ (weight * (p - label)) + 0.1 * (b - [1.0, 0.0])
        b = b - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return (float(b[0]), float(b[1])) if np.isfinite(b).all() and b[0] > 0 else (1.0, 0.0)


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Judge:
    """Learn ``labels.toxic`` from at most ``most`` documents of each class.

    If their texts are too large together, the longest are left out; one always stays.
    """
    usable = labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    share = usable.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = sample_per_class(usable, "toxic", most)
    shortest = Window.partitionBy("label").orderBy("size", "doc_id", "text").rowsBetween(Window.unboundedPreceding, 0)
    texts = docs.select("doc_id", "text", F.octet_length("text").alias("size")).where("size > 0").join(F.broadcast(chosen), "doc_id")
    fitting = texts.withColumn("total", F.sum("size").over(shortest)).where((F.col("total") <= CLASS_BYTES) | (F.col("total") == F.col("size")))
    rows = fitting.drop("size", "total").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    if not rows.num_rows:
        return fit(pa.array([], pa.string()), np.zeros(0), share)
    return fit(rows.column("text").chunk(0), rows.column("label").to_numpy().astype(np.float32), share)


def with_toxicity(docs: DataFrame, labels: DataFrame, name: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and ``name``, the probability that the text is toxic.

    Every window of every text is read. Null and empty texts have the least score.
    """
    judge = train(docs, labels)
    return with_text_columns(docs, "text", lambda column: [pa.array(judge.score(column))], [T.StructField(name, T.DoubleType())], keep)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``score`` and ``predicted``, 1 for toxic."""
    scored = with_toxicity(docs, labels, "score", ["doc_id"])
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic."""
    name = free_name(docs.columns, "toxicity")
    return with_toxicity(docs, labels, name, docs.columns).where(F.col(name) < TOXIC).drop(name)
