"""Byte-level BPE over whole batches: every distinct piece is encoded once.

Byte-level vocabularies first cut a text into pieces (words with a leading
space, numbers, punctuation, white space) and encode each piece by itself.
``PieceEncoder`` finds the pieces of a slice of texts with array operations,
encodes those it has not met yet, and lays the ids out in text order.
"""

from __future__ import annotations

import hashlib
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd

from churnscope.llm.text import Sequence, spread

_LETTER, _NUMBER, _OTHER, _SPACE = 0, 1, 2, 3
# Characters with the Unicode property White_Space.
_WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_KNOWN_PIECES = 400_000
_SLICE_CHARS = 1 << 20
#: Longer pieces are told apart by a cryptographic hash: polynomial hashes
#: modulo 2**64 are equal for some long, regular sequences.
_HASHED_CHARS = 256


@cache
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)),
        dtype=np.uint8,
        count=sys.maxunicode + 1,
    )
    table[_WHITE] = _SPACE
    return table


def piece_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where each piece starts, for the split pattern

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``

    ``chars`` are the code points of several texts in a row; no piece crosses
    from one text into the next.
    """
    n = len(chars)
    kind = _classes()[chars]
    first = np.zeros(n + 1, dtype=bool)
    first[text_starts] = True
    first[n] = True
    space = kind == _SPACE
    last_of_text = first[1:]
    first = first[:-1]
    space_before = np.zeros(n, dtype=bool)
    space_before[1:] = space[:-1]
    space_before &= ~first
    changed = np.ones(n, dtype=bool)
    changed[1:] = kind[1:] != kind[:-1]
    start = first | (changed & ~space_before)
    # The last white space before other text leaves its run; a plain space
    # joins what follows, any other stays alone.
    next_is_text = np.zeros(n, dtype=bool)
    next_is_text[:-1] = ~space[1:]
    next_is_text &= ~last_of_text
    start |= space & next_is_text
    odd_before = np.zeros(n, dtype=bool)
    odd_before[1:] = (space & (chars != 32))[:-1]
    start |= ~space & odd_before & ~first
    # Contractions: an apostrophe that starts a piece takes only its ending.
    at = np.flatnonzero(start & (chars == 39))
    if len(at):
        text_end = np.append(text_starts, n)[np.searchsorted(text_starts, at, side="right")]
        padded = np.append(chars, [0, 0, 0])
        one, two = padded[at + 1], padded[at + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (at + 1 < text_end)
        long = np.zeros(len(at), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        long &= at + 2 < text_end
        for where, size in ((at[short], 2), (at[long], 3)):
            start[where + 1] = False
            after = where + size
            start[after[after < n]] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Turns texts into token ids, encoding each distinct piece only once.

    ``encode`` takes a list of distinct pieces and returns their ids, one
    list each. Known pieces are kept up to a fixed number, then forgotten,
    which costs time but never changes a result.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.lengths = np.zeros(1024, dtype=np.int64)
        self.starts = np.zeros(1024, dtype=np.int64)
        self.ids = np.zeros(4096, dtype=np.uint32)
        self.used = 0

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        encoded = self.encode(pieces)
        n, lengths = len(self.known), np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), dtype=np.uint32, count=int(lengths.sum()))
        while len(self.lengths) < n + len(lengths):
            self.lengths = np.concatenate((self.lengths, np.zeros_like(self.lengths)))
            self.starts = np.concatenate((self.starts, np.zeros_like(self.starts)))
        while len(self.ids) < self.used + len(flat):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.lengths[n : n + len(lengths)] = lengths
        self.starts[n : n + len(lengths)] = self.used + np.cumsum(lengths) - lengths
        self.ids[self.used : self.used + len(flat)] = flat
        self.used += len(flat)
        self.known.update(zip(hashes, range(n, n + len(hashes)), strict=True))

    def texts(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; NULL is an empty text."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= _SLICE_CHARS:
                yield from self._group(group)
                group, size = [], 0
        if group:
            yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[np.ndarray]:
        joined = "".join(texts)
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        if not joined:
            yield from (np.zeros(0, dtype=np.uint32) for _ in texts)
            return
        chars = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        starts = piece_starts(chars, np.unique(bounds[:-1][bounds[:-1] < len(chars)]))
        ends = np.append(starts[1:], len(chars))
        hashes = Sequence(chars.astype(np.uint64) + np.uint64(1)).hash(starts, ends)
        for i in np.flatnonzero(ends - starts > _HASHED_CHARS).tolist():
            hashes[i] = int.from_bytes(hashlib.blake2b(joined[starts[i] : ends[i]].encode(), digest_size=8).digest(), "little")
        codes, distinct = pd.factorize(hashes)
        if len(self.known) > _KNOWN_PIECES:
            self._forget()
        keys = distinct.tolist()
        missing = [i for i, h in enumerate(keys) if h not in self.known]
        if missing:
            where = np.empty(len(distinct), dtype=np.int64)
            where[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            self._learn([keys[i] for i in missing], [joined[starts[w] : ends[w]] for w in where[missing]])
        entry = np.fromiter(map(self.known.__getitem__, keys), dtype=np.int64, count=len(keys))[codes]
        lengths = self.lengths[entry]
        ids = self.ids[spread(self.starts[entry], lengths)]
        before = np.concatenate(([0], np.cumsum(lengths)))
        cuts = before[np.searchsorted(starts, bounds)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield ids[a:b]
