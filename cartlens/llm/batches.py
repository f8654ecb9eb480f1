"""Helpers shared by the text operators: Arrow batches, flat text buffers and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text is handled in slices of about this many bytes, which bounds the temporary arrays of a task.
SLICE_BYTES = 2 << 20


def share(doc_id: Column | str, parts: int) -> Column:
    """The remainder of the CRC-32 of the id written as text, by which documents are dealt into parts."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string")) % parts


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    filled = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    ends = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return held[ends[0]:ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, name: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row ranges of the batch whose texts come to about ``limit`` bytes; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[name]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def extend(df: DataFrame, work: Callable[[pa.RecordBatch], dict[str, pa.Array]], fields: T.StructType,
           by: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """Append to each row what ``work`` returns for its slice of rows.

    ``by`` is the text column that sizes the slices. Columns in ``drop`` are not
    returned, and a column named as one of ``fields`` is replaced.
    """
    new = {f.name for f in fields}
    kept = [f.name for f in df.schema if f.name not in new and f.name not in drop]
    schema = T.StructType([df.schema[n] for n in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, by):
                made = work(part)
                yield pa.RecordBatch.from_arrays([part[n] for n in kept] + [made[f.name] for f in fields],
                                                 names=kept + [f.name for f in fields])

    return df.mapInArrow(run, schema)


_MIX = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit numbers that spreads their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """64-bit hashes of the byte spans of ``data``, equal for equal bytes anywhere."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_MIX[data] * _powers(_BASE, len(data))[:len(data)], out=self.total[1:])
        self.shift = _powers(_INVERSE, len(data))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scrambled((self.total[ends] - self.total[starts]) * self.shift[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Of the spans of ``width`` bytes at each place."""
        n = max(0, len(self.total) - width)
        return scrambled((self.total[width:] - self.total[:n]) * self.shift[:n] + np.uint64(width))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes for which ``inside`` (a table of 256 booleans) holds.

    Runs end at the end of their row. The third array has the row of each run.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, none
    held = inside[data]
    first = held.copy()
    first[1:] &= ~held[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    first[edges] = held[edges]
    last = held.copy()
    last[:-1] &= ~held[1:]
    last[edges[edges > 0] - 1] = held[edges[edges > 0] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def row_sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, values, n) if len(rows) else np.zeros(n)


def lower_ascii() -> np.ndarray:
    """A table that maps the bytes A-Z to a-z and others to themselves."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


class Lookup:
    """Values of 64-bit keys, found by open addressing for whole arrays at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys.astype(np.uint64), values
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        left, slot = np.arange(len(keys)), self._slot(self.keys)
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            out = self.slots[slot] != left
            left, slot = left[out], (slot[out] + 1) & (len(self.slots) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray, missing: float = 0.0) -> np.ndarray:
        keys = keys.astype(np.uint64, copy=False)
        out = np.full(len(keys), missing, self.values.dtype)
        if not len(self.keys):
            return out
        slot, left = self._slot(keys), None
        while True:
            at = self.slots[slot]
            wanted = keys if left is None else keys[left]
            hit = (self.keys[at] == wanted) & (at >= 0)
            if left is None:
                out[hit] = self.values[at[hit]]
                left = np.flatnonzero(~hit & (at >= 0))
                slot = slot[left]
            else:
                out[left[hit]] = self.values[at[hit]]
                on = ~hit & (at >= 0)
                left, slot = left[on], slot[on]
            if not len(left):
                return out
            slot = (slot + 1) & (len(self.slots) - 1)
