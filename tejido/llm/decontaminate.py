"""Finding and removing documents that repeat benchmark passages.

Each task turns its documents into suffix arrays and looks every suffix of the benchmark
up in them by binary search. That gives, for each place in a benchmark item, the longest
passage the documents repeat word for word, and every place where they do.

Words that no benchmark item has cannot be part of a match, so only runs of benchmark
words at least as long as the shortest passage looked for enter a suffix array. The
documents never leave their tasks. The benchmark goes to the tasks in blocks of at most
``BLOCK_BYTES`` of text, one pass over the documents per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejido.llm.words import ALPHANUMERIC, free_name, split_words, with_text_columns
from tejido.storage import ensure_checkpoint_dir

#: Words of a passage that counts as repeated; a shorter item counts as a whole.
WINDOW = 13
#: Benchmark text sent to the tasks at once.
BLOCK_BYTES = 16 << 20

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_ranges", T.ArrayType(T.IntegerType())),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("longest", T.LongType()),
])


@dataclass
class Passages:
    """One block of benchmark items: its words as small numbers (0 ends an item), the
    places where a window begins, the window's length, and the item of each."""

    vocabulary: np.ndarray
    words: np.ndarray
    at: np.ndarray
    length: np.ndarray
    item: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, ids: list[str], texts: list[str | None], window: int) -> Passages:
        found = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        vocabulary, number = np.unique(found.code, return_inverse=True)
        count = found.per_row()
        place = np.arange(len(number)) + found.row
        words = np.zeros(len(number) + len(texts) + 1, np.int64)
        words[place] = number + 1
        length = np.minimum(window, count)[found.row]
        left = (np.cumsum(count)[found.row] - np.arange(len(number)))
        begins = left >= length
        return cls(vocabulary, words, place[begins], length[begins], found.row[begins], np.array(ids, dtype=object))


class SuffixArray:
    """Sorted suffixes of a sequence of numbers in which 0 ends every run."""

    def __init__(self, words: np.ndarray, depth: int):
        self.words = np.concatenate([words, np.zeros(1, np.int64)])
        rank, reach = words, 1
        while True:
            later = np.zeros(len(rank), np.int64)
            later[:-reach] = rank[reach:] if reach < len(rank) else 0
            _, rank = np.unique(np.where(words == 0, 0, rank * (len(rank) + int(rank.max()) + 2) + later), return_inverse=True)
            reach *= 2
            if reach >= depth or reach >= len(rank):
                break
        self.order = np.argsort(rank, kind="stable")

    def search(self, query: np.ndarray, at: np.ndarray, length: np.ndarray, after: bool) -> np.ndarray:
        """Number of suffixes that sort before the query passages, or before or equal to them."""
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            common = self.common(query, at[open_], self.order[middle], length[open_])
            whole = common == length[open_]
            ours = query[np.minimum(at[open_] + common, len(query) - 1)]
            theirs = self.words[np.minimum(self.order[middle] + common, len(self.words) - 1)]
            before = np.where(whole, after, theirs < ours)
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        return low

    def common(self, query: np.ndarray, at: np.ndarray, place: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common prefix of query passages and suffixes, up to ``most`` words."""
        same, left = np.zeros(len(at), np.int64), np.arange(len(at))
        while left.size:
            left = left[same[left] < most[left]]
            q, s = at[left] + same[left], place[left] + same[left]
            inside = (q < len(query)) & (s < len(self.words))
            left, q, s = left[inside], q[inside], s[inside]
            left = left[(query[q] == self.words[s]) & (query[q] != 0)]
            same[left] += 1
        return same


def _runs(number: np.ndarray, row: np.ndarray, least: int) -> np.ndarray:
    """Places of known words in runs, within a row, of at least ``least`` known words."""
    known = number > 0
    if not known.any():
        return np.zeros(0, np.int64)
    new = np.ones(len(number), bool)
    new[1:] = (known[1:] != known[:-1]) | (row[1:] != row[:-1])
    run = np.cumsum(new) - 1
    return np.flatnonzero(known & (np.bincount(run)[run] >= least))


def _ranges(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges, and the range of each."""
    which = np.repeat(np.arange(len(start)), length)
    return np.arange(len(which)) + np.repeat(start - np.cumsum(length) + length, length), which


def _longest(array: SuffixArray, passages: Passages, at: np.ndarray, group: np.ndarray, place: np.ndarray, placed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the texts, and how long the match that begins there is.

    The passages at ``at`` belong to groups of equal windows, and ``placed`` is the group that
    occurs at each ``place``. Where the words before passage and place are equal too, a longer
    match begins earlier, so such pairs are never formed.
    """
    none = len(passages.vocabulary) + 1
    before = np.where(place > 0, array.words[place - 1], 0)
    key = placed * (none + 1) + np.where(before == 0, none, before)
    by_key = np.argsort(key, kind="stable")
    key, place = key[by_key], place[by_key]
    same = group * (none + 1) + np.where(at > 0, passages.words[at - 1], 0)
    edges = [np.searchsorted(key, group * (none + 1)), np.searchsorted(key, same), np.searchsorted(key, same, "right"), np.searchsorted(key, (group + 1) * (none + 1))]
    found, which = _ranges(np.r_[edges[0], edges[2]], np.r_[edges[1] - edges[0], edges[3] - edges[2]])
    most = np.full(len(found), len(passages.words))
    return place[found], array.common(passages.words, np.r_[at, at][which], place[found], most)


def _occurrences(column: pa.Array, passages: Passages) -> tuple[np.ndarray, list[tuple]]:
    """Words per text; per text with matches: first word and length of each occurrence of a
    window, the items they come from, and the longest verbatim match."""
    found = split_words(column, ALPHANUMERIC)
    count = found.per_row()
    nothing = [()] * found.rows
    if not len(passages.at) or not len(found.code):
        return count, nothing
    near = np.minimum(np.searchsorted(passages.vocabulary, found.code), len(passages.vocabulary) - 1)
    number = np.where(passages.vocabulary[near] == found.code, near + 1, 0)
    kept = _runs(number, found.row, int(passages.length.min()))
    if not len(kept):
        return count, nothing
    gap = np.zeros(len(kept), np.int64)
    gap[1:] = (np.diff(kept) > 1) | (np.diff(found.row[kept]) > 0)
    place = np.arange(len(kept)) + np.cumsum(gap)
    words, source = np.zeros(place[-1] + 2, np.int64), np.zeros(place[-1] + 2, np.int64)
    words[place], source[place] = number[kept], kept
    array = SuffixArray(words, int(passages.length.max()))
    first = array.search(passages.words, passages.at, passages.length, after=False)
    last = array.search(passages.words, passages.at, passages.length, after=True)
    seen = np.flatnonzero(last > first)
    if not len(seen):
        return count, nothing
    # Equal windows begin at the same suffix, and are looked at once.
    _, one, group = np.unique(np.stack([first[seen], passages.length[seen]]), axis=1, return_index=True, return_inverse=True)
    one, group = seen[one], group.ravel()
    suffix, which = _ranges(first[one], (last - first)[one])
    at = array.order[suffix]
    row = found.row[source[at]]
    word = source[at] - (np.cumsum(count) - count)[row]

    ends, reach = _longest(array, passages, passages.at[seen], group, at, which)
    longest = np.zeros(found.rows, np.int64)
    np.maximum.at(longest, found.row[source[ends]], reach)

    owner, item = np.unique(np.stack([group, passages.item[seen]]), axis=1)
    text, held = np.unique(np.stack([row, which]), axis=1)
    start = np.searchsorted(owner, held)
    named, pair = _ranges(start, np.searchsorted(owner, held, "right") - start)
    text, item = np.unique(np.stack([text[pair], item[named]]), axis=1)

    by_row, rows = np.argsort(row, kind="stable"), np.arange(found.rows + 1)
    cuts, item_cuts = np.searchsorted(row[by_row], rows), np.searchsorted(text, rows)
    return count, [
        (word[p], passages.length[one[which[p]]], item[c:d], longest[i]) if (p := by_row[a:b]).size else ()
        for i, (a, b, c, d) in enumerate(zip(cuts[:-1], cuts[1:], item_cuts[:-1], item_cuts[1:]))
    ]


def _merged(ranges: np.ndarray) -> np.ndarray:
    """Union of [start, end) ranges, in order."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    new = np.ones(len(ranges), bool)
    new[1:] = ranges[1:, 0] > reach[:-1]
    return np.stack([ranges[new, 0], np.append(reach[:-1][new[1:]], reach[-1])], axis=1)


def _finder(passages: Passages):
    def make(column: pa.Array) -> list[pa.Array]:
        count, rows = _occurrences(column, passages)
        out = []
        for n, hit in zip(count.tolist(), rows):
            if hit:
                word, length, item, longest = hit
                spans = _merged(np.stack([word, word + length], axis=1)).ravel().tolist()
                out.append({"n_words": n, "hit_ranges": spans, "item_ids": sorted(set(passages.ids[item])), "longest": int(longest)})
            else:
                out.append({"n_words": n, "hit_ranges": [], "item_ids": [], "longest": 0})
        return [pa.array(out, pa.struct([("n_words", pa.int64()), ("hit_ranges", pa.list_(pa.int32())), ("item_ids", pa.list_(pa.string())), ("longest", pa.int64())]))]

    return make


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> tuple[DataFrame, int]:
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return items, size // BLOCK_BYTES + 1


def find_passages(docs: DataFrame, benchmark: DataFrame, name: str, keep: list[str], text: str = "text", item_id: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Columns ``keep`` of ``docs`` and a struct ``name`` with what each document repeats:
    ``n_words``; ``hit_ranges``, the repeated words as start, end, start, end, ...;
    ``item_ids``, the items they come from; ``longest``, the longest verbatim match.

    Null and empty texts have no words and repeat nothing. Repeated benchmark rows count
    once; a null item id counts as an empty one.
    """
    items, blocks = _blocks(benchmark, item_id, text)
    part = free_name([*docs.columns, name], "found")
    out = docs
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()
        passages = Passages.of([r["id"] for r in rows], [r["text"] for r in rows], window)
        wanted = keep if b == blocks - 1 else list(dict.fromkeys([*keep, text]))
        if b:
            wanted = [*wanted, name]
        out = with_text_columns(out, text, _finder(passages), [T.StructField(part if b else name, FOUND)], wanted)
        if b:
            both = [F.col(name), F.col(part)]
            merged = F.struct(
                both[0]["n_words"].alias("n_words"),
                F.concat(both[0]["hit_ranges"], both[1]["hit_ranges"]).alias("hit_ranges"),
                F.array_sort(F.array_distinct(F.concat(both[0]["item_ids"], both[1]["item_ids"]))).alias("item_ids"),
                F.greatest(both[0]["longest"], both[1]["longest"]).alias("longest"),
            )
            out = out.withColumn(name, merged).drop(part)
        if b < blocks - 1:
            ensure_checkpoint_dir(docs.sparkSession)
            out = out.checkpoint()
    return out


def words_hit(ranges: F.Column) -> F.Column:
    """Number of words in the union of ``hit_ranges``."""
    pairs = F.array_sort(F.transform(
        F.filter(F.sequence(F.lit(0), F.greatest(F.size(ranges) - 1, F.lit(0))), lambda i: (i % 2 == 0) & (i < F.size(ranges))),
        lambda i: F.struct(F.get(ranges, i).alias("start"), F.get(ranges, i + 1).alias("end")),
    ))
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        pairs, start,
        lambda a, r: F.struct(
            F.greatest(a["reach"], r["end"]).alias("reach"),
            (a["n"] + F.greatest(r["end"] - F.greatest(a["reach"], r["start"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )


def is_contaminated(n_words: F.Column, n_hit: F.Column) -> F.Column:
    """At least a twentieth of the document's words repeat a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many words repeat the benchmark, and which items."""
    found = find_passages(docs, benchmark, "found", ["doc_id"])
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        words_hit(F.col("found.hit_ranges")).alias("n_hit"),
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        F.col("found.longest").alias("longest_match"),
        F.col("found.hit_ranges").alias("hit_ranges"),
    ).withColumn("contaminated", is_contaminated(F.col("n_words"), F.col("n_hit")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents of which a twentieth or more repeats the benchmark."""
    name = free_name(docs.columns, "found")
    found = find_passages(docs, benchmark, name, docs.columns)
    return found.where(~is_contaminated(F.col(name)["n_words"], words_hit(F.col(name)["hit_ranges"]))).drop(name)


__all__ = ["contamination", "find_passages", "remove_contaminated"]
