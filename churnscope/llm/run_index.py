"""A run-length index of repetitive text, and the long matches it shows.

The Burrows-Wheeler transform of repetitive text has few runs of equal bytes.
Where a run goes on, the match between neighbouring suffixes follows from the
one at the next position; only at the ends of runs must it be measured. So
the index keeps the text position and the match length of each run end, and
the matching statistics of the whole text stream from those samples.
"""

from __future__ import annotations

import numpy as np

from churnscope.llm.text import Sequence, mix

_PLACE = 22
MAX_BYTES = (1 << 21) - 64
MARK_BYTES = 7


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, in the order of their first ``depth`` bytes
    at least. Sorts ranks and positions packed in one integer, each time over
    twice the length."""
    n = len(data)
    place = np.arange(n, dtype=np.uint64)
    padded = np.concatenate((data.astype(np.uint64) + np.uint64(1), np.zeros(4, dtype=np.uint64)))
    key = np.zeros(n, dtype=np.uint64)
    for i in range(4):  # 9 bits hold a byte and the end of the text
        key = key << np.uint64(9) | padded[i : i + n]
    length = 4
    while True:
        packed = np.sort(key << np.uint64(_PLACE) | place)
        order = (packed & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
        if length >= depth:
            return order
        packed >>= np.uint64(_PLACE)
        new = np.ones(n, dtype=bool)
        new[1:] = packed[1:] != packed[:-1]
        rank = np.zeros(n + length, dtype=np.uint64)
        rank[order] = np.cumsum(new).astype(np.uint64)
        key = rank[:n] << np.uint64(21) | rank[length:]
        length *= 2


class RunIndex:
    """Index of one text of up to ``MAX_BYTES`` bytes, in which no string of
    ``depth`` bytes occurs twice. Matches shorter than ``least`` count as 0."""

    def __init__(self, data: np.ndarray, depth: int, least: int = 1):
        self.size, self.depth, self.least = len(data), depth, least
        order = suffix_order(data, depth)
        transform = data[order - 1]
        ends = np.flatnonzero((transform[1:] != transform[:-1]) | (order[1:] == 0) | (order[:-1] == 0))
        self.runs = len(ends) + 1
        last, first = order[ends], order[ends + 1]
        match = self._common(data, last, first)
        self.samples = [self._by_place(np.append(at, order[edge]), np.append(match, 0)) for at, edge in ((first, 0), (last, -1))]

    def _common(self, data: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at a and b."""
        text = Sequence(mix(data.astype(np.uint64) + np.uint64(1)))
        known = np.zeros(len(a), dtype=np.int64)

        def extend(which: np.ndarray, step: int) -> None:
            fits = which[np.maximum(a[which], b[which]) + known[which] + step <= len(data)]
            x, y = a[fits] + known[fits], b[fits] + known[fits]
            known[fits[text.hash(x, x + step) == text.hash(y, y + step)]] += step

        extend(np.arange(len(a)), self.least)
        long = np.flatnonzero(known)
        for bit in range(self.depth.bit_length() - 1, -1, -1):
            extend(long, 1 << bit)
        return known

    @staticmethod
    def _by_place(at: np.ndarray, match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(at)
        return at[order], match[order]

    def matching_statistics(self) -> np.ndarray:
        """For each position the longest string there that also starts at
        another position."""
        best = np.zeros(self.size, dtype=np.int64)
        place = np.arange(self.size)
        for at, match in self.samples:
            spans = np.diff(np.append(at, self.size))
            streamed = np.repeat(match + at, spans) - place[at[0] :]
            np.maximum(best[at[0] :], streamed, out=best[at[0] :])
        return best


def repeated_starts(strings: list[bytes], counts: list[int], length: int) -> list[np.ndarray]:
    """For each string those of its first ``count`` positions where ``length``
    bytes start that start at another such position too, of any string."""
    # After each string stands its number, in bytes that no UTF-8 text has.
    marks = [bytes(0xF8 | i >> shift & 7 for shift in range(18, -1, -3)) for i in range(len(strings))]
    data = np.frombuffer(b"".join(x for pair in zip(strings, marks, strict=True) for x in pair), dtype=np.uint8)
    long = RunIndex(data, max(map(len, strings)) + MARK_BYTES, length).matching_statistics() >= length
    out, at = [], 0
    for string, count in zip(strings, counts, strict=True):
        out.append(np.flatnonzero(long[at : at + count]))
        at += len(string) + MARK_BYTES
    return out
