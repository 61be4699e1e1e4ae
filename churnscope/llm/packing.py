"""Packing documents into fixed-length token sequences along a space-filling
curve.

Each document becomes a vector of hashed token counts, projected at random to
a few dimensions. Its place on a Hilbert curve through that space is the sort
key, so documents with similar words stand next to each other. The sorted
documents form one long row of tokens, which is cut every ``length`` tokens:
no sequence but the last one has padding.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.bpe import MergeReplay
from churnscope.llm.pretokens import PieceEncoder
from churnscope.llm.store import stored
from churnscope.llm.text import map_batches
from churnscope.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 1
_DIMENSIONS, _BITS, _HASHED = 4, 12, 1 << 14


def token_ranks(vocabulary: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level tokenizer's JSON file, whose ids
    follow the order of its merges. The file spells printable bytes as
    themselves and the others, in order, as the characters from U+0100 on.
    Special tokens are left out: in a text they are ordinary text."""
    content = json.loads(vocabulary)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in content.get("added_tokens", [])}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}


@cache
def _replay(vocabulary: str) -> MergeReplay:
    """The merges of a vocabulary, of fixed size, kept by each Python worker
    for its later tasks."""
    return MergeReplay(token_ranks(vocabulary))


def piece_encoder(vocabulary: str) -> PieceEncoder:
    """A new encoder of a vocabulary. It remembers the pieces it has met, so
    it should live no longer than the task it is made for."""
    replay = _replay(vocabulary)
    return PieceEncoder(lambda pieces: replay.encode([p.encode() for p in pieces]))


def hilbert_key(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Position of each point (integer coordinates, one row each) on the
    Hilbert curve, by Skilling's transform."""
    x = points.astype(np.int64).copy()
    dimensions = x.shape[1]
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(dimensions):
            high = (x[:, i] & q) != 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & p)
            x[:, 0] = np.where(high, x[:, 0] ^ p, x[:, 0] ^ swap)
            x[:, i] ^= swap
        q >>= 1
    for i in range(1, dimensions):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), dtype=np.int64)
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[:, -1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip[:, None]
    key = np.zeros(len(x), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dimensions):
            key = (key << 1) | ((x[:, i] >> bit) & 1)
    return key


def _axes() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((_HASHED, _DIMENSIONS))


def curve_points(documents: list[np.ndarray], axes: np.ndarray) -> np.ndarray:
    """Coordinates of each document's token counts after the projection."""
    out = np.zeros((len(documents), _DIMENSIONS))
    for row, ids in enumerate(documents):
        if len(ids):
            counts = np.bincount(ids % _HASHED)
            used = np.flatnonzero(counts)
            weights = np.log1p(counts[used])
            out[row] = weights @ axes[used] / np.sqrt(weights @ weights)
    return (((1 << _BITS) - 1) / (1 + np.exp(-out))).astype(np.int64)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; ``vocabulary`` is the text of a
    tokenizer's JSON file. A document's tokens are those of its whole text and
    then the end token, so that a NULL or empty text has one. Returns one row
    per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids`` (16-bit little-endian, as binary), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence). Repeated rows
    are packed as often as they occur; no document gives no row.
    """
    return _pack(docs, vocabulary, length, "ids binary", lambda ids: ids.tobytes())


def pack_documents_digest(docs: DataFrame, vocabulary: str, length: int = 2048) -> DataFrame:
    """As ``pack_documents``, with ``ids_crc32`` (of the ids as 32-bit
    little-endian integers) in place of the ids."""
    return _pack(docs, vocabulary, length, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _pack(docs: DataFrame, vocabulary: str, length: int, column: str, of_ids: Callable) -> DataFrame:
    if max(token_ranks(vocabulary).values()) > 0xFFFF:
        raise ValueError("ids are packed as 16-bit integers, and this vocabulary has larger ones")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    worker: list = []

    def tokens(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not worker:
            worker.extend((piece_encoder(shared.value), _axes()))
        encoder, axes = worker
        group: list[np.ndarray] = []
        first = size = 0
        for row, ids in enumerate(encoder.texts(batch.column(1).to_pylist()), start=1):
            group.append(np.append(ids, END_ID).astype("<u2"))
            size += len(ids)
            if size > 1_000_000 or row == batch.num_rows:
                keys = hilbert_key(curve_points(group, axes))
                columns = [batch.column(0)[first:row], pa.array(keys), pa.array([x.tobytes() for x in group], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "ids"])
                group, first, size = [], row, 0

    encoded = stored(map_batches(docs.select("doc_id", "text"), tokens, f"doc_id {id_type}, key long, ids binary"), "packing-tokens")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = np.array([len(x) // 2 for x in batch.column("ids").to_pylist()], dtype=np.int64)
            places = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            columns = [batch.column("doc_id"), batch.column("ids"), pa.array(np.full(len(sizes), part)), pa.array(places), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "part", "place", "size"])

    # A tie on the curve is broken by the id, so a large group of equal texts
    # is split over partitions as well.
    along = encoded.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    row = stored(along.mapInArrow(placed, f"doc_id {id_type}, ids binary, part long, place long, size long"), "packing-order")
    # One row per partition, hence few.
    sizes = row.groupBy("part").agg(F.sum("size").alias("tokens"))
    before = sizes.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        out = []
        for doc_id, raw, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ids, start = np.frombuffer(raw, dtype="<u2"), 0
            while start < len(ids):
                offset = (at + start) % length
                size = min(length - offset, len(ids) - start)
                out.append((doc_id, start, size, of_ids(ids[start : start + size]), len(ids), (at + start) // length, offset))
                start += size
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    names = ["doc_id", "start", "length", column.split()[0], "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary() if "binary" in column else pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    if id_type != "bigint":
        types[0] = None
    schema = f"doc_id {id_type}, start long, length long, {column}, doc_tokens long, sequence_id long, offset long"
    return map_batches(row.join(F.broadcast(before), "part").select("doc_id", "ids", F.col("before") + F.col("place")), cut, schema)


def read_vocabulary(folder: str | None = None) -> str:
    """The text of the packing vocabulary, from the folder of tokenizers."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def pack_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pack every document into training sequences of 2048 tokens and list
    the pieces with a checksum of their ids."""
    return pack_documents_digest(read_table(spark, tables, "documents"), read_vocabulary())
