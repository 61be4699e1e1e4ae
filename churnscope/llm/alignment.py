"""Aligning the tokens of two tokenizers over a corpus.

Both token sequences of a text cover the same bytes, so tokens of the one
overlap tokens of the other. Where tokens of both end at the same byte, the
text falls into groups that can be mapped onto each other. How many documents
hold a pair of overlapping tokens says which tokens mean the same.

Documents are shuffled by their full text first, so every distinct text is
tokenised and aligned once, and counts for all its copies. What was measured on
it is joined back to the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.packing import VOCABULARY, piece_encoder, token_ranks
from churnscope.llm.store import stored
from churnscope.llm.text import map_batches
from churnscope.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: Pairs of tokens whose counts are sent to the executors. Rarer pairs, if
#: there are more, get theirs by a join.
BROADCAST_PAIRS = 2_000_000
_SLICE_BYTES = 1 << 19
_B_BITS = np.int64(20)


def byte_tokens(vocabulary: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer's JSON file."""
    ranks = token_ranks(vocabulary)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tokens


def piece_tokens(pieces) -> list[bytes]:
    """The bytes of each id of a SentencePiece model, whose pieces write a
    space as U+2581 and single bytes as <0xHH>."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


class Overlaps:
    """Which tokens of two sequences overlap. Both cover the same bytes, given
    the byte lengths of their tokens.

    ``a`` and ``b`` are the indexes of each overlapping pair, in order;
    ``ends`` the byte where each overlap ends, ``common`` the bytes where
    tokens of both end."""

    def __init__(self, lengths_a: np.ndarray, lengths_b: np.ndarray):
        self.ends_a, self.ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
        marks = np.zeros((2, int(self.ends_a[-1]) + 1 if len(self.ends_a) else 1), dtype=bool)
        marks[0, self.ends_a], marks[1, self.ends_b] = True, True
        self.ends, self.common = np.flatnonzero(marks.any(axis=0)), np.flatnonzero(marks.all(axis=0))
        self.before_a, self.before_b = (np.cumsum(m, dtype=np.int32) for m in marks)  # tokens that end at a byte or before it
        self.a, self.b = self.before_a[self.ends - 1], self.before_b[self.ends - 1]

    def in_groups(self) -> np.ndarray:
        """Order in which tokens (those of ``b`` numbered on from ``a``)
        stand when each group's come together, those of ``a`` first."""
        group_a, group_b = (np.searchsorted(self.common, ends) for ends in (self.ends_a, self.ends_b))
        order = np.empty(len(group_a) + len(group_b), dtype=np.int64)
        starts = np.append(0, self.common)
        order[np.arange(len(group_a)) + self.before_b[starts[group_a]]] = np.arange(len(group_a))
        order[np.arange(len(group_b)) + self.before_a[self.common[group_b]]] = np.arange(len(group_a), len(order))
        return order


def _encoded(texts: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """``texts`` (``text``, ``copies``) with their ids and measures. Texts that
    a tokenizer does not give back byte by byte are left out."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, model))
    worker: list = []

    def start() -> None:
        import sentencepiece

        vocabulary, model = shared.value
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = [byte_tokens(vocabulary), piece_tokens(pieces)]
        lengths = [np.fromiter(map(len, t), dtype=np.int64, count=len(t)) for t in tokens]
        # Ids as they are written: followed by a comma, or by what ends a group's part.
        written = [b"%d%c" % (i, mark) for t, end in zip(tokens, b"|;", strict=True) for i in range(len(t)) for mark in (b","[0], end)]
        worker.extend((piece_encoder(vocabulary), pieces, tokens, lengths, written))

    def aligned(texts: list[str], keys: pa.Array, copies: pa.Array) -> pa.RecordBatch | None:
        encoder, pieces, tokens, lengths, written = worker
        spaced = [" " + text for text in texts]
        ids = [list(encoder.texts(spaced)), [np.array(x, dtype=np.int64) for x in pieces.encode(texts, num_threads=1)]]
        same = [i for i, text in enumerate(spaced) if all(b"".join(map(t.__getitem__, x[i].tolist())) == text.encode() for t, x in zip(tokens, ids, strict=True))]
        if not same:
            return None
        ids = [[x[i] for i in same] for x in ids]
        a, b = (np.concatenate(x).astype(np.int64) for x in ids)
        found = Overlaps(lengths[0][a], lengths[1][b])
        bounds = np.append(0, np.cumsum([len(spaced[i].encode()) for i in same]))
        last = [np.isin(ends, found.common, assume_unique=True) for ends in (found.ends_a, found.ends_b)]
        codes = np.concatenate((2 * a + last[0], 2 * (len(tokens[0]) + b) + last[1]))[found.in_groups()].tolist()
        cuts = (found.before_a[bounds] + found.before_b[bounds]).tolist()
        digests = [hashlib.sha256(b"".join(map(written.__getitem__, codes[x:y]))[:-1]).hexdigest() for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
        n_groups, n_links = (np.diff(np.searchsorted(ends, bounds, side="right")) for ends in (found.common, found.ends))
        at = pa.array(same)
        packed = [pa.array([x.astype("<u2").tobytes() for x in own], pa.binary()) for own in ids]
        return pa.RecordBatch.from_arrays([keys.take(at), copies.take(at), *packed, pa.array(n_groups), pa.array(n_links), pa.array(digests)], names=names)

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not worker:
            start()
        group, first, size = [], 0, 0
        for row, text in enumerate(batch.column(2).to_pylist(), start=1):
            group.append(text)
            size += len(text)
            if size > _SLICE_BYTES or row == batch.num_rows:
                out = aligned(group, batch.column(0)[first:row], batch.column(1)[first:row])
                if out is not None:
                    yield out
                group, first, size = [], row, 0

    names = ["key", "copies", "a", "b", "n_groups", "n_links", "groups_sha256"]
    return map_batches(texts.select(_key("text").alias("key"), "copies", "text"), rows, "key binary, copies long, a binary, b binary, n_groups long, n_links long, groups_sha256 string")


def _key(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


class _Links:
    """The linked id pairs of stored texts, a slice of texts at a time. A pair
    is one number: the first id, then the second in its last bits."""

    def __init__(self, lengths: list[np.ndarray]):
        self.lengths = lengths

    def __call__(self, batch: pa.RecordBatch, a: int, b: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """First and last text of each slice, and the text and pair of each
        link."""
        sizes = np.cumsum(pa.compute.binary_length(batch.column(a)).to_numpy())
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + _SLICE_BYTES)))
            ids = [[np.frombuffer(x.as_buffer(), dtype="<u2") for x in batch.column(c)[first:last]] for c in (a, b)]
            flat = [np.concatenate(x).astype(np.int64) for x in ids]
            found = Overlaps(*(n[x] for n, x in zip(self.lengths, flat, strict=True)))
            owner = np.repeat(np.arange(last - first), [len(x) for x in ids[0]])[found.a]
            yield first, last, owner, flat[0][found.a] << _B_BITS | flat[1][found.b]
            first = last


def _pair_counts(encoded: DataFrame, links: _Links) -> DataFrame:
    """``pair`` and ``n``, the number of documents that hold it linked. Each
    slice of texts adds up its own before anything is shuffled."""

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        copies = batch.column(0).to_numpy()
        for first, _, owner, pair in links(batch, 1, 2):
            distinct, code = np.unique(pair, return_inverse=True)
            once = np.unique(owner * len(distinct) + code)
            n = np.bincount(once % len(distinct), copies[first + once // len(distinct)], len(distinct))
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n.astype(np.int64))], names=["pair", "n"])

    return map_batches(encoded.select("copies", "a", "b"), rows, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _measures(encoded: DataFrame, counts: DataFrame, links: _Links, max_pairs: int) -> DataFrame:
    """For each text, by its ``key``: ``n_best`` and ``count_sum``."""
    size = F.floor(F.log2("n")).cast("int")
    floor, kept = 0, 0
    for power, n in sorted(counts.groupBy(size.alias("power")).count().collect(), reverse=True):  # 64 rows at most
        kept += n
        if kept > max_pairs:
            floor = 1 << (power + 1)
            break
    known = counts.where(F.col("n") >= floor).toPandas().sort_values("pair")  # max_pairs rows at most
    top = F.shiftright("pair", int(_B_BITS)).alias("id")
    best = counts.groupBy(top).agg(F.max("n").alias("best"))  # one row per token id
    first = best.toPandas()
    highest = np.zeros(len(links.lengths[0]), dtype=np.int64)
    highest[first["id"].to_numpy(dtype=np.int64)] = first["best"].to_numpy(dtype=np.int64)
    shared = encoded.sparkSession.sparkContext.broadcast((known["pair"].to_numpy(dtype=np.int64), known["n"].to_numpy(dtype=np.int64), highest))

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pairs, numbers, highest = shared.value
        for first, last, owner, pair in links(batch, 1, 2):
            distinct, code = np.unique(pair, return_inverse=True)
            at = np.searchsorted(pairs, distinct)
            hit = np.zeros(len(distinct), dtype=bool)
            inside = at < len(pairs)
            hit[inside] = pairs[at[inside]] == distinct[inside]
            n = np.where(hit, np.append(numbers, 0)[at], 0)
            is_best = hit & (n == highest[distinct >> _B_BITS])
            n_best, count_sum = np.zeros((2, last - first), dtype=np.int64)
            np.add.at(n_best, owner, is_best[code])
            np.add.at(count_sum, owner, n[code])
            rare = np.flatnonzero(~hit[code])
            lists = np.append(0, np.cumsum(np.bincount(owner[rare], minlength=last - first))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(n_best), pa.array(count_sum), pa.ListArray.from_arrays(lists, pair[rare])], names=["key", "n_best", "count_sum", "rare"])

    found = map_batches(encoded.select("key", "a", "b"), rows, "key binary, n_best long, count_sum long, rare array<long>")
    if not floor:
        return found.drop("rare")
    found = stored(found, "link-measures")
    rare = found.select("key", F.explode("rare").alias("pair")).groupBy("key", "pair").agg(F.count("*").alias("links"))
    rare = rare.join(counts.where(F.col("n") < floor), "pair").select("key", "links", "n", top).join(best, "id")
    added = rare.groupBy("key").agg(F.sum(F.when(F.col("n") == F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("links")).alias("more"))
    return found.join(added, "key", "left").select("key", *((F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("n_best", "more_best"), ("count_sum", "more"))))


def align_tokenizers(docs: DataFrame, vocabulary: str, model: bytes, max_pairs: int = BROADCAST_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level BPE tokenizer (a), given by the text of its JSON
    file, with a SentencePiece model (b) on all texts of ``docs``.

    The first one encodes a space and the text, the second one the text, whose
    leading space it adds itself. Returns two tables. The first has all columns
    of ``docs`` but ``text``, with ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (overlapping pairs of tokens), ``n_best`` (links whose id pair
    is in as many documents as any pair of the same first id), ``count_sum``
    (the documents of each link's id pair, added up) and ``groups_sha256``, a
    digest of the ids in each group (columns of these names are replaced). The
    second has the id pairs ``a`` and ``b`` with ``n_documents``.

    Repeated rows are documents of their own. A text that is NULL, empty or
    changed by a tokenizer has no tokens: all its numbers are 0, and the digest
    is ''. Special tokens have no special meaning in a text.
    """
    import sentencepiece

    new = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    docs = docs.drop(*new, "groups_sha256")
    tokens = [byte_tokens(vocabulary), piece_tokens(sentencepiece.SentencePieceProcessor(model_proto=model))]
    if max(map(len, tokens)) > 1 << 16:
        raise ValueError("ids are stored as 16-bit integers, and a vocabulary has larger ones")
    links = _Links([np.fromiter(map(len, t), dtype=np.int64, count=len(t)) for t in tokens])
    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    encoded = stored(_encoded(texts, vocabulary, model), "aligned-texts")
    counts = stored(_pair_counts(encoded, links), "pair-counts")
    sizes = [F.floor(F.octet_length(c) / 2).alias(f"n_{c}") for c in "ab"]
    texts = encoded.select("key", *sizes, "n_groups", "n_links", "groups_sha256").join(_measures(encoded, counts, links, max_pairs), "key")
    texts = stored(texts.withColumnRenamed("key", "text_key"), "text-measures")
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), _key("text").alias("row_key"))
    found = rows.join(texts, F.col("row_key") == F.col("text_key"), "left")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in new]
    pairs = counts.select(F.shiftright("pair", int(_B_BITS)).alias("a"), F.col("pair").bitwiseAND(int((1 << _B_BITS) - 1)).alias("b"), F.col("n").alias("n_documents"))
    return found.select("row.*", *zeros, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")), pairs


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level vocabulary and the SentencePiece model, from the folder
    of tokenizers."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as vocabulary, open(os.path.join(folder, MODEL), "rb") as model:
        return vocabulary.read(), model.read()


def align_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    return align_tokenizers(read_table(spark, tables, "documents").select("doc_id", "text"), *read_tokenizers())[0]
