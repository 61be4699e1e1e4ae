"""Language-model scores by deleted interpolation.

The probability of a word after another one is a mixture of the bigram's and
the word's relative frequency. How far the bigram can be trusted depends on
how often its first word was seen, so contexts are grouped by frequency and
each group has its own weight. Expectation-maximisation finds the weights on
held-out counts: every training token is judged by the counts without it.

No task holds the vocabulary or the bigrams of the corpus. Documents are kept
as chunks of token numbers. A chunk asks for the counts of its distinct words
and bigrams; requests are added up by hash range and answered chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.store import ship_code, stored
from churnscope.llm.text import map_batches, mix, text_slices
from churnscope.llm.toxicity import in_fold
from churnscope.sources.tables import read_table

CHUNK_TOKENS = 1_000_000
BUCKET_KEYS = 1_000_000
END = np.uint64(0x5851F42D4C957F2D)
_CONTEXTS = 40  # groups of contexts, by the power of two of their frequency
_STEPS = 50  # steps per power of ten in the held-out statistics
#: Bytes sent of each hash. Words are told apart by all of it. Within a bucket
#: of about a million bigrams five bytes leave one in a million in doubt.
_WIDTH = {0: 8, 1: 5}
_CHUNK = "chunk long, doc_id array<long>, training array<boolean>, sizes array<int>, tokens binary, words binary"


def _planes(values: np.ndarray) -> bytes:
    """32-bit integers, first all their lowest bytes, which packs well."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _chunks(docs: DataFrame, training: Column) -> DataFrame:
    """Documents as chunks: the number of each token in the chunk's ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, group, size = 0, [], 0
        base = TaskContext.get().partitionId() << 32

        def chunk() -> pa.RecordBatch:
            ids, flags, sizes, tokens = (np.concatenate(c) for c in zip(*group, strict=True))
            codes, words = pd.factorize(tokens)
            values = [[base + made], [ids], [flags], [sizes], [_planes(codes)], [words.tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names=names)

        for batch in batches:
            ids, flags = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(2)):
                words, first = part.word_hashes(lower=True)
                own = slice(part.first, part.first + len(part))
                group.append((ids[own], flags[own], np.diff(first) + 1, np.insert(words, first[1:], END)))
                size += len(words) + len(part)
                if size >= CHUNK_TOKENS:
                    yield chunk()
                    made, group, size = made + 1, [], 0
        if group:
            yield chunk()

    names = [c.split()[0] for c in _CHUNK.split(", ")]
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    flagged = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.coalesce(training, F.lit(False)), "text")
    return flagged.mapInArrow(run, _CHUNK)


class _Chunk:
    """One chunk's tokens, and its distinct words (kind 0) and bigrams (1)."""

    def __init__(self, row: dict):
        self.sizes, self.tokens = np.array(row["sizes"]), _from_planes(row["tokens"]).astype(np.int64)
        self.training = np.repeat(np.array(row["training"], dtype=bool), self.sizes)
        self.words = np.frombuffer(row["words"], dtype=np.uint64)

    def before(self) -> np.ndarray:
        """The token before each one; a text starts after an end."""
        end = np.flatnonzero(self.words == END)[0]
        return np.concatenate(([end], self.tokens[:-1]))

    def keys(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """For each token the number of its key, and the distinct keys."""
        if kind == 0:
            return self.tokens, self.words
        return pd.factorize(mix(self.words[self.before()] * np.uint64(0xD1342543DE82EF95) + self.words[self.tokens]))


def _requests(chunks: DataFrame, buckets: int) -> DataFrame:
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            chunk = _Chunk(row)
            for kind in (0, 1):
                codes, keys = chunk.keys(kind)
                counts = np.bincount(codes[chunk.training], minlength=len(keys))
                order = np.argsort(keys)
                keys, counts = keys[order], counts[order].astype("<u4")
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                at = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
                ends = np.append(at[1:], len(keys))
                sent = keys.view(np.uint8).reshape(-1, 8)[:, : _WIDTH[kind]]
                columns = [
                    pa.array(np.full(len(at), row["chunk"])), pa.array(np.full(len(at), kind, np.int32)), pa.array(bucket[at].astype(np.int32)),
                    pa.array([sent[a:b].tobytes() for a, b in zip(at, ends, strict=True)], pa.binary()),
                    pa.array([_planes(counts[a:b]) for a, b in zip(at, ends, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "kind", "bucket", "keys", "counts"])

    return map_batches(chunks, rows, "chunk long, kind int, bucket int, keys binary, counts binary")


def _answers(requests: DataFrame) -> DataFrame:
    """The corpus-wide counts for every request, in the order of its keys,
    and on one row of each bucket how many distinct keys have a count."""

    def total(table: pa.Table) -> pa.Table:
        kind = table["kind"][0].as_py()
        raw = np.frombuffer(b"".join(table["keys"].to_pylist()), dtype=np.uint8).reshape(-1, _WIDTH[kind])
        keys = np.zeros((len(raw), 8), dtype=np.uint8)
        keys[:, : _WIDTH[kind]] = raw
        parts = [_from_planes(x) for x in table["counts"].to_pylist()]
        codes, distinct = pd.factorize(keys.view(np.uint64).ravel())
        counts = np.bincount(codes, np.concatenate(parts), minlength=len(distinct))
        answers = np.split(counts[codes], np.cumsum([len(p) for p in parts])[:-1])
        seen = np.zeros(len(parts), dtype=np.int64)
        seen[0] = (counts > 0).sum()
        packed = pa.array([_planes(np.minimum(a, 0xFFFFFFFF)) for a in answers], pa.binary())
        return pa.table([table["chunk"], table["kind"], table["bucket"], packed, pa.array(seen)], names=["chunk", "kind", "bucket", "counts", "seen"])

    return requests.groupBy("kind", "bucket").applyInArrow(total, "chunk long, kind int, bucket int, counts binary, seen long")


def _counted(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """Chunks with the count of each word and of each token's bigram."""
    lists = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("kind", "bucket", "counts"))).alias("answers"))

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            chunk, found = _Chunk(row), []
            for kind in (0, 1):
                codes, keys = chunk.keys(kind)
                counts = np.empty(len(keys), dtype=np.uint32)
                counts[np.argsort(keys)] = np.concatenate([_from_planes(a["counts"]) for a in row["answers"] if a["kind"] == kind])
                found.append(counts if kind == 0 else counts[codes])
            marks = [row["doc_id"]], [row["training"]], [row["sizes"]], [row["tokens"]]
            start = int(np.flatnonzero(chunk.words == END)[0])
            values = [*marks, [start], [_planes(found[0])], [_planes(found[1])]]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names=names)

    names = ["doc_id", "training", "sizes", "tokens", "end", "words", "bigrams"]
    types = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
    schema = "doc_id array<long>, training array<boolean>, sizes array<int>, tokens binary, end long, words binary, bigrams binary"
    return map_batches(chunks.join(lists, "chunk"), rows, schema)


def _frequencies(row: dict, deleted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the counts of its word, its context and its bigram,
    each less the ``deleted`` occurrences."""
    tokens, words = _from_planes(row["tokens"]), _from_planes(row["words"]).astype(np.float64)
    before = np.concatenate(([row["end"]], tokens[:-1])).astype(np.int64)
    return words[tokens] - deleted, words[before] - deleted, _from_planes(row["bigrams"]) - float(deleted)


def _context(counts: np.ndarray) -> np.ndarray:
    return np.clip(np.log2(np.maximum(counts, 1)), 0, _CONTEXTS - 1).astype(np.int64)


def fit_weights(statistics: pd.DataFrame, rounds: int = 200) -> np.ndarray:
    """The weight of the bigram for each group of contexts.

    ``statistics`` has ``context``, ``n`` held-out tokens and the ``ratio`` of
    their bigram's frequency to their word's, from counts without the token.
    Groups without held-out tokens get no weight.
    """
    weights = np.zeros(_CONTEXTS)
    for context, group in statistics.groupby("context"):
        ratio, n, weight = group["ratio"].to_numpy(), group["n"].to_numpy(), 0.5
        for _ in range(rounds):
            weight = float((n * weight * ratio / (weight * ratio + 1 - weight)).sum() / n.sum())
        weights[context] = min(weight, 0.9999)
    return weights


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text under a model of the training
    texts.

    ``docs`` has ``doc_id`` and ``text``; ``training`` selects the rows to
    learn from. Words are split at white space, A-Z taken as a-z, and each
    text closes with an end token, which is all that NULL and empty texts
    have. Returns per row ``doc_id`` (-1 for NULL), ``training``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by word frequencies alone) and ``score``. Repeated rows
    count and are scored as often as they occur. Without training rows every
    token counts as unknown.
    """
    ship_code(docs.sparkSession)
    chunks = stored(_chunks(docs, training), "chunks", "zstd")
    tokens = chunks.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0
    answers = stored(_answers(_requests(chunks, int(tokens // BUCKET_KEYS) + 1)), "answers", "zstd")
    distinct = answers.where("kind = 0").agg(F.sum("seen")).first()[0] or 0
    counted = stored(_counted(chunks, answers), "counted", "zstd")
    train_tokens = counted.select(F.explode(F.arrays_zip("training", "sizes")).alias("x")).where("x.training").agg(F.sum("x.sizes")).first()[0] or 0
    mass = train_tokens + 0.5 * (distinct + 1)

    def held_out(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            word, context, bigram = (x[np.repeat(np.array(row["training"], dtype=bool), row["sizes"])] for x in _frequencies(row, 1))
            ratio = np.maximum(bigram, 0) / np.maximum(context, 1) * mass / (word + 0.5)
            step = np.where(ratio > 0, np.round(np.log10(np.maximum(ratio, 1e-12)) * _STEPS), -(1 << 15)).astype(np.int64)
            codes, keys = pd.factorize(_context(context + 1) << 20 | (step + (1 << 16)))
            columns = [pa.array(keys >> 20), pa.array((keys & 0xFFFFF) - (1 << 16)), pa.array(np.bincount(codes, minlength=len(keys)))]
            yield pa.RecordBatch.from_arrays(columns, names=["context", "step", "n"])

    statistics = map_batches(counted, held_out, "context long, step long, n long").groupBy("context", "step").agg(F.sum("n").alias("n")).toPandas()
    statistics["ratio"] = np.where(statistics["step"] == -(1 << 15), 0.0, 10.0 ** (statistics["step"].clip(lower=-600) / _STEPS))
    weights = fit_weights(statistics)

    def scores(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            word, context, bigram = _frequencies(row, 0)
            alone = (word + 0.5) / mass
            weight = np.where(context > 0, weights[_context(context)], 0.0)
            mixed = weight * bigram / np.maximum(context, 1) + (1 - weight) * alone
            sizes = np.array(row["sizes"], dtype=np.int64)
            starts = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), np.log10(alone), np.log10(mixed))]
            values = [row["doc_id"], row["training"], sizes, sums[0], np.full(len(sizes), train_tokens), sums[1], sums[2]]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=names)

    names = ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return map_batches(counted, scores, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_texts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model of those outside the held-out fifth."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = score_texts(docs, ~in_fold("doc_id", 5, 1))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
