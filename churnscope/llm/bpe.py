"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

The distinct pieces of a batch of documents stand in one row of symbols, with
an index of the pairs of neighbouring symbols by rank and position. Merges are
applied in order of rank, and each one updates only the index entries next to
it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnscope.llm.pretokens import PieceEncoder
from churnscope.llm.text import map_batches, spread
from churnscope.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_NO_PAIR = np.int64((1 << 31) - 1)


class MergeReplay:
    """Replays the merges of a vocabulary over many pieces at once.

    The index holds, for every position in the row of symbols, the rank of
    the pair that starts there. In each round every unfinished piece gives its
    pair of lowest rank (the leftmost of equals), all these pairs merge
    together, and only the entries of their neighbours are looked up anew.
    Long pieces would need as many rounds as they have merges, so each of
    them keeps an index from rank to positions and a queue of ranks instead.
    """

    def __init__(self, ranks: dict[bytes, int], long_piece: int = 48):
        self.ranks, self.long_piece = ranks, long_piece
        self.byte_ids = np.fromiter((ranks[bytes([b])] for b in range(256)), dtype=np.int64, count=256)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pd.Index(np.fromiter(pairs, dtype=np.int64, count=len(pairs)))
        self.merged = np.append(np.fromiter(pairs.values(), dtype=np.int64, count=len(pairs)), _NO_PAIR)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merged[self.pairs.get_indexer(left << 32 | right)]

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece."""
        out: list[list[int]] = [[]] * len(pieces)
        short = []
        for number, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                out[number] = [whole]
            elif len(piece) > self.long_piece:
                out[number] = self.encode_long(piece)
            elif piece:
                short.append(number)
        if not short:
            return out
        row = np.frombuffer(b"".join(pieces[i] for i in short), dtype=np.uint8)
        symbols = self.byte_ids[row]
        lengths = np.fromiter((len(pieces[i]) for i in short), dtype=np.int64, count=len(short))
        owners = np.array(short)
        starts = np.cumsum(lengths) - lengths
        ranks = np.full(len(symbols), _NO_PAIR)
        inner = np.ones(len(symbols), dtype=bool)
        inner[starts + lengths - 1] = False
        at = np.flatnonzero(inner)
        ranks[at] = self._rank(symbols[at], symbols[at + 1])
        while len(starts):
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            done = (best >> 32) == _NO_PAIR
            if done.any():
                ids = symbols[spread(starts[done], lengths[done])].tolist()
                first = 0
                for owner, size in zip(owners[done].tolist(), lengths[done].tolist(), strict=True):
                    out[owner] = ids[first : first + size]
                    first += size
                going = ~done
                rest = spread(starts[going], lengths[going])
                moved = (np.cumsum(lengths[going]) - lengths[going]) - starts[going]
                best = best[going] + moved
                symbols, ranks = symbols[rest], ranks[rest]
                owners, lengths = owners[going], lengths[going]
                starts = np.cumsum(lengths) - lengths
                if not len(starts):
                    break
            at = best & 0xFFFFFFFF
            symbols[at] = best >> 32
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            symbols, ranks = symbols[keep], ranks[keep]
            at -= np.arange(len(at))
            lengths = lengths - 1
            starts = np.cumsum(lengths) - lengths
            last = starts + lengths - 1
            ranks[at] = _NO_PAIR
            right = at[at < last]
            ranks[right] = self._rank(symbols[right], symbols[right + 1])
            left = at[at > starts] - 1
            ranks[left] = self._rank(symbols[left], symbols[left + 1])
        return out

    def encode_long(self, piece: bytes) -> list[int]:
        """Token ids of one piece, in time that grows little faster than its
        length."""
        symbols: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i) for i in range(n - 1) if (r := self.ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, at = heapq.heappop(queue)
            left, right_at = symbols[at], after[at]
            if left is None or right_at >= n or self.ranks.get(left + symbols[right_at]) != rank:
                continue
            symbols[at], symbols[right_at] = left + symbols[right_at], None
            after[at] = after[right_at]
            if after[at] < n:
                before[after[at]] = at
            for start in (before[at], at):
                if start >= 0 and after[start] < n:
                    new = self.ranks.get(symbols[start] + symbols[after[start]])
                    if new is not None:
                        heapq.heappush(queue, (new, start))
        return [self.ranks[s] for s in symbols if s is not None]


class Vocabulary:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        replay = MergeReplay(ranks)
        self.encoder = PieceEncoder(lambda pieces: replay.encode([p.encode() for p in pieces]))
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), dtype=np.int64, count=size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.tokens = tokens

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        return self.encoder.texts(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text and the bytes they decode to.

    Returns ``id_column``, ``ids`` (unsigned 32-bit little-endian integers, as
    binary) and ``decoded`` (binary). A NULL or empty text has no ids. Repeated
    rows each give a row; other columns are left out. The vocabulary is of
    fixed size and goes to the executors once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return _per_document(docs, shared, id_column, text_column, "ids binary, decoded binary", lambda ids, decoded: (ids, decoded))


def digest_encoding(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number of ids, and SHA-256 of the ids and of the decoded bytes, per
    document. The digests are taken where the texts are encoded, so neither
    ids nor bytes leave the task."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return _per_document(
        docs, shared, "doc_id", "text", "n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda ids, decoded: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()),
    )


def _per_document(docs, shared, id_column, text_column, columns, values) -> DataFrame:
    id_type = docs.schema[id_column].dataType.simpleString()
    names = [id_column, *(c.split()[0] for c in columns.split(", "))]
    worker: list[Vocabulary] = []

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not worker:
            worker.append(Vocabulary(shared.value))
        vocabulary = worker[0]
        out, first, size = [], 0, 0
        for ids in vocabulary.encode(batch.column(1).to_pylist()):
            out.append(values(ids.tobytes(), vocabulary.decode(ids)))
            size += len(ids)
            if size > 1_000_000:
                yield _batch(names, batch.column(0)[first : first + len(out)], out)
                first, out, size = first + len(out), [], 0
        if out:
            yield _batch(names, batch.column(0)[first:], out)

    return map_batches(docs.select(id_column, text_column), rows, f"`{id_column}` {id_type}, {columns}")


def _batch(names: list[str], ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, *(pa.array(list(column)) for column in zip(*rows, strict=True))], names=names)


def encode_documents_job(spark: SparkSession, tables: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and
    decode the ids again; digests of both prove the round trip."""
    folder = vocabulary_folder or os.environ["TOKENIZER_DIR"]
    return digest_encoding(read_table(spark, tables, "documents"), read_ranks(os.path.join(folder, VOCABULARY)))
