"""Vectorised text helpers shared by the text operators.

All of them work on one slice of documents at a time: the UTF-8 bytes of a
few megabytes of text in one buffer, with the offset where each document
starts. Words are maximal runs of bytes other than space and the control
characters 0x09 to 0x0D. Hashes are 64-bit polynomial hashes of random byte
codes, so equal sequences have equal hashes in every task and run.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnscope.llm.store import ship_code

SLICE_BYTES = 1 << 20

_CODES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls."""
    table = _powers[base]
    if len(table) < n:
        table = np.full(max(n, 2 * SLICE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Sequence:
    """Prefix sums over a sequence of 64-bit codes that give the hash of any
    stretch of it in constant time."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _power_table(_BASE, len(codes)), out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches [start, end)."""
        inverse = _power_table(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all stretches of one length, by start."""
        inverse = _power_table(_INVERSE, len(self.sums))
        return mix((self.sums[length:] - self.sums[:-length]) * inverse[: len(self.sums) - length])


class Slice:
    """A slice of documents: ``data`` holds their bytes, and document i lies
    at ``offsets[i]:offsets[i + 1]``. ``first`` is its index in the batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and for each document the index
        of its first word (one more entry closes the last document)."""
        is_word = _WORD_BYTE[self.data]
        edge = np.zeros(len(is_word) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.zeros(len(is_word), dtype=bool)
        before[1:] = is_word[:-1]
        starts = np.flatnonzero(is_word & (~before | edge[:-1]))
        after = np.zeros(len(is_word), dtype=bool)
        after[:-1] = is_word[1:]
        ends = np.flatnonzero(is_word & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word (A-Z taken as a-z with ``lower``) and the index
        of each document's first word."""
        starts, ends, first_word = self.words()
        codes = (_LOWER_CODES if lower else _CODES)[self.data]
        return Sequence(codes).hash(starts, ends), first_word

    def byte_codes(self) -> np.ndarray:
        return _CODES[self.data]


def text_slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Whole documents, a few at a time; a longer one comes alone. NULL is an
    empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Slice(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first)
        first = last


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``rows`` to every Arrow batch of ``df``."""
    ship_code(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            yield from rows(batch)
        return_memory()

    return df.mapInArrow(run, schema)


def return_memory() -> None:
    """Give freed memory back to the system. Python workers stay for later
    tasks of any kind, and would keep all that their largest one took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim is not None:
        trim(0)


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed long."""
    return values.view(np.int64)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start+1, .. for each start, ``count`` numbers each, in a row."""
    total = int(counts.sum())
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(total, dtype=np.int64) + shift


def sliding_leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` values the index of its smallest (by the
    upper 32 bits; the leftmost of equals)."""
    packed = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        packed = np.minimum(packed[:-span], packed[span:])
        span *= 2
    if span < width:
        packed = np.minimum(packed[: len(packed) - (width - span)], packed[width - span :])
    return (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)
