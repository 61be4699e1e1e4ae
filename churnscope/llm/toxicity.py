"""Toxicity scores from a sparse linear model trained with FTRL-proximal.

The features of a text are its distinct words, pairs of neighbouring words
and pairs with one word between them, hashed to a fixed number of places.
Training sees one document at a time. Each weight has its own learning rate,
and the L1 term keeps most weights at exactly zero, so the model is small
enough to send to every executor whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import Slice, map_batches, mix, text_slices
from churnscope.sources.tables import read_table

BITS = 20
MAX_TRAINING_DOCUMENTS = 16_384
THRESHOLD = 0.3


def features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Places of all n-grams of a slice, and the document of each."""
    words, first_word = part.word_hashes(lower=True)
    owner = np.repeat(np.arange(len(part)), np.diff(first_word))
    places, owners = [words], [owner]
    for gap, seed in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        if len(words) > gap:
            same = owner[:-gap] == owner[gap:]
            places.append(mix(words[:-gap] * np.uint64(seed) + words[gap:])[same])
            owners.append(owner[gap:][same])
    return (np.concatenate(places) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def train_ftrl(
    examples: Iterator[tuple[np.ndarray, int]], alpha: float = 0.5, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0
) -> np.ndarray:
    """Weights after one pass over (distinct places, label) pairs. The last
    place is the constant term, which has no L1 penalty."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    penalty = np.full(size, l1)
    penalty[-1] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * penalty[at] - z[at]
        return np.where(np.abs(z[at]) <= penalty[at], 0.0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    for places, label in examples:
        at = np.append(places, size - 1)
        w = weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        squared = gradient * gradient
        z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
        n[at] += squared
    return weights(slice(None))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: Column, max_documents: int = MAX_TRAINING_DOCUMENTS, passes: int = 3
) -> np.ndarray:
    """Learn weights from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; ``training`` selects the rows of
    ``labels`` that may be learned from. At most ``max_documents`` of them are
    used, chosen by a hash of the id: the fit is a bounded piece of work in
    one task. Rows without an id or label are not used. An id that is labelled
    several times is toxic if any of its labels says so, and document rows that
    repeat an id are learned from each time. Without any labelled document
    every weight is zero, and all scores are 0.5.
    """
    usable = labels.where(training & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def hashed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batch.column(1)):
            places, owners = features(part)
            both = np.unique(owners << 32 | places)
            cuts = np.searchsorted(both, np.arange(len(part) + 1) << 32)
            values = (both & 0xFFFFFFFF).astype(np.int32)
            rows = batch.slice(part.first, len(part))
            packed = [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(packed, pa.binary())], names=["doc_id", "toxic", "places"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    examples = map_batches(texts.select("doc_id", "text", F.col("toxic").cast("int")), hashed, f"doc_id {id_type}, toxic int, places binary")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema([("toxic", pa.int32()), ("places", pa.binary())]))
        rows = [(np.frombuffer(p, dtype=np.int32), t) for t, p in zip(*(c.to_pylist() for c in table.columns), strict=True)]
        weights = train_ftrl((row for _ in range(passes) for row in rows))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["place", "weight"])

    in_order = examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "places").select("toxic", "places")
    found = in_order.mapInArrow(fit, "place long, weight double").toPandas()  # at most 2**BITS + 1 rows
    model = np.zeros((1 << BITS) + 1)
    model[found["place"].to_numpy(dtype=np.int64)] = found["weight"].to_numpy(dtype=float)
    return model


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``toxicity`` between 0 and 1 (a column of that
    name is replaced). NULL and empty texts get the score of no words."""
    used = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, weights[used]))
    dense: list[np.ndarray] = []
    kept = [c for c in docs.columns if c != "toxicity"]

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not dense:
            dense.append(np.zeros((1 << BITS) + 1))
            dense[0][shared.value[0]] = shared.value[1]
        model = dense[0]
        for texts in batches:
            out = [np.zeros(0)]
            for part in text_slices(texts):
                places, owners = features(part)
                hit = model[places] != 0
                both = np.unique(owners[hit] << 32 | places[hit])
                margin = model[-1] + np.bincount(both >> 32, model[both & 0xFFFFFFFF], minlength=len(part))
                out.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
            yield pa.array(np.concatenate(out))

    score = F.arrow_udf(scores, "double")
    return docs.select(*(F.col(f"`{c}`") for c in kept), score("text").alias("toxicity"))


def wordless_score(weights: np.ndarray) -> float:
    """The score of a text without words: what the model expects of any text
    before it has read it."""
    return float(1 / (1 + np.exp(-np.clip(weights[-1], -30, 30))))


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several reproducible parts of the
    corpus, by the CRC-32 of its id's text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds == fold


def score_toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents, learning from the labelled ones outside the
    held-out quarter."""
    docs = read_table(spark, tables, "documents")
    weights = fit_toxicity(docs, read_table(spark, tables, "labels"), ~in_fold("doc_id", 4, 2))
    scored = score_toxicity(docs.select("doc_id", "text"), weights)
    return scored.select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
