"""Fixed-width lines cut into clean fields, many lines at a time.

Runs inside Spark tasks, on the Arrow batches Spark hands them. All fields of a
batch are cut, trimmed and decoded by a few NumPy steps over the batch's bytes, so
the cost of a line hardly depends on its number of fields.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tejido.functions.text import LATIN1_WHITESPACE, READER_WHITESPACE

# Enough lines to spread the cost of a step, few enough for their positions to stay in cache.
LINES_AT_ONCE = 1000


def _trim(data: np.ndarray, begin: np.ndarray, end: np.ndarray, blanks: str) -> tuple[np.ndarray, np.ndarray]:
    """The spans ``begin`` to ``end`` of ``data`` without ``blanks`` at both ends."""
    blank = np.zeros(256, bool)
    blank[list(blanks.encode("latin-1"))] = True
    solid, place = ~blank[data], np.arange(len(data) + 1)
    following = np.append(np.where(solid, place[:-1], len(data)), len(data))
    following = np.minimum.accumulate(following[::-1])[::-1]
    preceding = np.maximum.accumulate(np.append(0, np.where(solid, place[1:], 0)))
    begin = np.minimum(following[begin], end)
    return begin, np.maximum(preceding[end], begin)


def _texts(data: np.ndarray, begin: np.ndarray, end: np.ndarray, null: np.ndarray | None = None) -> pa.StringArray:
    """The bytes of each span as text, one character per byte."""
    size = end - begin
    offsets = np.append(0, np.cumsum(size))
    cut = data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)]
    high = cut > 127
    if high.any():  # these take two bytes in UTF-8
        offsets = offsets + np.append(0, np.cumsum(high))[offsets]
    text = cut.tobytes().decode("latin-1").encode()
    valid = None if null is None else pa.py_buffer(np.packbits(~null, bitorder="little"))
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text), valid)


def _is_token(data: np.ndarray, begin: np.ndarray, end: np.ndarray, tokens: Sequence[str]) -> np.ndarray:
    found = (begin == end) if "" in tokens else np.zeros(len(begin), bool)
    first = np.zeros(256, bool)
    first[[ord(t[0]) for t in tokens if t and ord(t[0]) < 256]] = True
    some = np.flatnonzero((end > begin) & (end - begin <= max(map(len, tokens), default=0)))
    some = some[first[data[begin[some]]]]
    same = pc.is_in(_texts(data, begin[some], end[some]), value_set=pa.array(tokens, pa.string()))
    found[some[same.to_numpy(zero_copy_only=False)]] = True
    return found


def _clean(lines: pa.RecordBatch, first: np.ndarray, last: np.ndarray, tokens: Sequence[str], strip: bool) -> pa.RecordBatch:
    raw = pa.concat_arrays([lines.column("raw").fill_null(b"")])
    at = np.frombuffer(raw.buffers()[1], np.int32)[raw.offset : raw.offset + len(raw) + 1].astype(np.int64)
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    start, length = (at[:-1] - at[0])[:, None], np.diff(at)[:, None]
    begin, end = _trim(data, start + np.minimum(first - 1, length), start + np.minimum(last, length), READER_WHITESPACE)
    kept = (end > begin).any(axis=1)
    begin, end = begin[kept].ravel(), end[kept].ravel()
    null = _is_token(data, begin, end, tokens)
    if strip:
        begin, end = _trim(data, begin, end, LATIN1_WHITESPACE)
    values = _texts(data, begin, np.where(null, begin, end), null)
    fields = pa.ListArray.from_arrays(pa.array(np.arange(kept.sum() + 1) * len(first), pa.int32()), values)
    keys = [lines.column(c).filter(pa.array(kept)) for c in ("file_name", "line_no")]
    return pa.RecordBatch.from_arrays([*keys, fields], ["file_name", "line_no", "fields"])


def clean_fields(
    batches: Iterable[pa.RecordBatch], spans: Sequence[tuple[int, int]], tokens: Sequence[str], strip: bool
) -> Iterator[pa.RecordBatch]:
    """``file_name, line_no, fields`` of the lines (``file_name, line_no, raw``) that have a
    value in a field. ``spans`` are the fields' first and last positions, from 1.

    Each field is trimmed as a fixed-width reader does, is null if it then equals one of
    ``tokens``, and with ``strip`` loses all Latin-1 whitespace at both ends.
    """
    first, last = np.array(spans, np.int64).reshape(-1, 2).T
    for batch in batches:
        for i in range(0, batch.num_rows, LINES_AT_ONCE):
            yield _clean(batch.slice(i, LINES_AT_ONCE), first, last, tokens, strip)
