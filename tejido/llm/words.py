"""Words of Arrow text columns as NumPy arrays.

The text operators walk every byte of the corpus several times, so they work on the
UTF-8 buffer of a whole batch at once instead of on Python strings. A word is a run of
bytes from a fixed set; since all bytes of a non-ASCII character are 0x80 or above, a
class of ASCII characters plus "everything else" is the same set in bytes and in
characters. Each word gets a 64-bit code, equal for equal words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words between white space: every byte but 0x20 and 0x09-0x0D.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Words of digits, letters a-z and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Text handled at once; the arrays made from it take about thirty times as much memory.
CHUNK_BYTES = 2 << 20
CODES_AT_ONCE = 200_000

_BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(code: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit codes; one-to-one for a given seed."""
    x = code ^ np.uint64(seed)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(step: np.uint64, n: int) -> np.ndarray:
    """1, step, step**2, ... modulo 2**64."""
    out = np.full(max(n, 1), step, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its rows; null has no bytes."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """Words of a batch, in order: where each starts and ends, its row, and its code."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray
    rows: int

    def per_row(self) -> np.ndarray:
        """Number of words of each row."""
        return np.bincount(self.row, minlength=self.rows)

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def split_words(column: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = True) -> Words:
    """Cut every row of the column into words."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    first, last = offsets[filled], offsets[filled + 1] - 1
    begins[first] = inside[first]
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, start, end, row, word_codes(data, inside, start, end), len(column))


def word_codes(data: np.ndarray, inside: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A code for each word from its bytes; ``inside`` marks the bytes of words."""
    out, length = np.zeros(len(start), np.uint64), end - start
    step = powers(_STEP, int(length.max(initial=1)))
    for a in range(0, len(start), CODES_AT_ONCE):
        some = length[a : a + CODES_AT_ONCE]
        at = np.cumsum(some) - some
        place = np.arange(int(some.sum())) - np.repeat(at, some)
        span = slice(start[a], end[a : a + CODES_AT_ONCE][-1])
        out[a : a + CODES_AT_ONCE] = np.add.reduceat(_BYTE_VALUE[data[span][inside[span]]] * step[place], at)
    return mix(out)


def word_texts(words: Words, which: np.ndarray) -> pa.Array:
    """The given words as strings."""
    start, length = words.start[which], (words.end - words.start)[which]
    offsets = np.r_[0, np.cumsum(length)]
    place = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
    return pa.StringArray.from_buffers(len(which), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data[place]))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of every run of ``size`` words; a row with fewer words, but not
    none, has one run of all its words."""
    code, row, n = words.code, words.row, len(words.code)
    step = powers(_SHINGLE_STEP, size + 1)[1:]
    whole = max(n - size + 1, 0)
    total = np.zeros(whole, np.uint64)
    for k in range(size):
        total += code[k : k + whole] * step[k]
    inside = row[:whole] == row[size - 1 : size - 1 + whole]
    rows, codes = row[:whole][inside], total[inside]
    count = words.per_row()
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        first = np.searchsorted(row, short)
        part = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = count[short] > k
            part[more] += code[first[more] + k] * step[k]
        rows = np.concatenate([rows, short])
        codes = np.concatenate([codes, part + count[short].astype(np.uint64)])
    return rows, mix(codes)


def chunks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def free_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores in front until no column has that name."""
    used = {c.lower() for c in taken}
    while wanted.lower() in used:
        wanted = "_" + wanted
    return wanted


def with_text_columns(
    df: DataFrame,
    text: str,
    make: Callable[[pa.Array], list[pa.Array]],
    fields: list[T.StructField],
    keep: list[str],
) -> DataFrame:
    """Columns ``keep`` of ``df`` and ``fields``, which ``make`` returns for a run of texts.

    Rows stay in their tasks, and a task holds one run of at most ``CHUNK_BYTES`` of text
    (or one longer text) at a time.
    """
    source = free_name(keep, "text")
    schema = T.StructType([*(df.schema[c] for c in keep), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, source):
            made = make(part.column(part.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=[f.name for f in schema.fields])

    return df.select(*(df[c] for c in keep), df[text].alias(source)).mapInArrow(run, schema)


def distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of the distinct shingles of each row, sorted by row and code."""
    rows, codes = shingles(words, size)
    order = np.lexsort((codes, rows))
    rows, codes = rows[order], codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], codes[new]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int = 50_000) -> Iterator[pa.Table]:
    """Tables of ``least`` rows or more in which no group is cut, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < least:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            rows -= cut
    if held:
        yield pa.Table.from_batches(held)


def character_ngrams(words: Words, which: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``which`` and code of every run of ``n`` characters of those words, each
    word with a blank before and after it."""
    start, length = words.start[which], words.end[which] - words.start[which]
    at = np.cumsum(length + 1) - length
    raw = np.full(int((length + 1).sum()) + 1, 0x20, np.uint8)
    inside = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    raw[np.repeat(at, length) + inside] = words.data[np.repeat(start, length) + inside]
    character = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    blank = character == 0x20
    whole = max(len(character) - n + 1, 0)
    code, fits = np.full(whole, n, np.uint64), np.ones(whole, bool)
    for k, step in enumerate(powers(_SHINGLE_STEP, n + 1)[1:]):
        code += character[k : k + whole] * step
        if n == 1 or 0 < k < n - 1:
            fits &= ~blank[k : k + whole]
    owner = np.cumsum(blank)[:whole] - 1
    fits &= owner < len(which)
    return owner[fits], mix(code[fits])
