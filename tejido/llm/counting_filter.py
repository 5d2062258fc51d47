"""Exact counters of word sequences in little space: counting quotient filters.

A sequence is packed into its words' 64-bit ids. A one-to-one permutation spreads the first
id over all 64 bits by the others. Its leading bits, the quotient, are not stored: entries
are sorted, and each quotient only has the number of its entries. The remaining bits and the
other ids are stored in full. So a filter gives back exactly the sequences that went in, and
sorted filters from different tasks merge into one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tejido.llm.words import mix

#: A count this large stands for one that is kept apart.
_LARGE = 255

FILTER = pa.schema([("segment", pa.int64()), ("runs", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary()), ("large", pa.binary())])


@dataclass
class Layout:
    """How keys are cut: 2**``segment_bits`` filters, each with ``runs`` quotients."""

    size: int
    segment_bits: int

    @property
    def quotient_bits(self) -> int:
        return max(16, self.segment_bits)

    @property
    def runs(self) -> int:
        return 1 << (self.quotient_bits - self.segment_bits)

    @property
    def kept_bytes(self) -> int:
        """Bytes that hold the bits of a key after its quotient."""
        return -(-(64 - self.quotient_bits) // 8)


def _mask(rest: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(rest), np.uint64)
    for k in range(rest.shape[1] - 1, -1, -1):
        mask = mix(rest[:, k] ^ mask, 7)
    return mask


@dataclass
class Counts:
    """Sequences in key order: permuted first id, other ids, and how often each occurs."""

    key: np.ndarray
    rest: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Counts:
        """Count sequences, one per row."""
        return cls(ids[:, 0] ^ _mask(ids[:, 1:]), ids[:, 1:], np.ones(len(ids), np.int64)).merged()

    def ids(self) -> np.ndarray:
        return np.column_stack([self.key ^ _mask(self.rest), self.rest])

    @classmethod
    def join(cls, parts: list[Counts]) -> Counts:
        return cls(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("key", "rest", "count"))).merged()

    def merged(self) -> Counts:
        """Sort by key, which is quick where sorted runs follow each other, and add up equal sequences."""
        if not len(self.key):
            return self
        order = np.argsort(self.key, kind="stable")
        key, rest = self.key[order], self.rest[order]
        same_key = key[1:] == key[:-1]
        same = same_key & (rest[1:] == rest[:-1]).all(1)
        if (same_key & ~same).any():
            order = np.lexsort((*self.rest.T, self.key))
            key, rest = self.key[order], self.rest[order]
            same = (key[1:] == key[:-1]) & (rest[1:] == rest[:-1]).all(1)
        first = np.flatnonzero(np.r_[True, ~same])
        return Counts(key[first], rest[first], np.add.reduceat(self.count[order], first))

    def at_least(self, count: int) -> Counts:
        kept = self.count >= count
        return Counts(self.key[kept], self.rest[kept], self.count[kept])

    def filters(self, layout: Layout) -> pa.RecordBatch:
        """One row per segment that has entries."""
        quotient = self.key >> np.uint64(64 - layout.quotient_bits)
        segment = (quotient // np.uint64(layout.runs)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        low = np.ascontiguousarray(self.key).view(np.uint8).reshape(-1, 8)[:, : layout.kept_bytes]
        remainders = np.concatenate([low, np.ascontiguousarray(self.rest).view(np.uint8).reshape(len(low), -1)], axis=1)
        small = np.minimum(self.count, _LARGE).astype(np.uint8)
        rows = []
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(segment)]):
            runs = np.bincount((quotient[a:b] % np.uint64(layout.runs)).astype(np.int64), minlength=layout.runs)
            large = self.count[a:b][small[a:b] == _LARGE]
            rows.append((int(segment[a]), runs.astype(np.uint32).tobytes(), remainders[a:b].tobytes(), small[a:b].tobytes(), large.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FILTER)], schema=FILTER)

    @classmethod
    def read(cls, row: dict, layout: Layout) -> Counts:
        """The entries of one stored filter."""
        runs = np.frombuffer(row["runs"], np.uint32)
        quotient = np.repeat(np.arange(layout.runs, dtype=np.uint64), runs) + np.uint64(row["segment"] * layout.runs)
        kept, low_bits = layout.kept_bytes, np.uint64(64 - layout.quotient_bits)
        stored = np.frombuffer(row["remainders"], np.uint8).reshape(len(quotient), kept + 8 * (layout.size - 1))
        low = np.zeros((len(quotient), 8), np.uint8)
        low[:, :kept] = stored[:, :kept]
        key = (low.view(np.uint64)[:, 0] & ((np.uint64(1) << low_bits) - np.uint64(1))) | (quotient << low_bits)
        rest = np.ascontiguousarray(stored[:, kept:]).view(np.uint64).reshape(len(key), layout.size - 1)
        count = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
        count[count == _LARGE] = np.frombuffer(row["large"], np.int64)
        return cls(key, rest, count)
