"""Where long stretches of a corpus repeat, found by compacting paths.

A window is a fixed number of consecutive tokens (words or bytes) of one
document. Windows are the edges of a de Bruijn graph: each leads to the next
one in its text. Every window has an anchor, its short token k-mer of smallest
hash. Neighbouring windows mostly share their anchor, and such a run is one
path, stored as one row. Equal windows have equal anchors at equal places, so
all that can repeat meets under one anchor:

* where every occurrence of an anchor continues alike, the path does not
  branch and is compared as a whole;
* where occurrences differ, one source of each distinct path is taken apart
  into its windows.

Rows are counted and reduced before they are joined, so a passage in a third
of all documents costs no more than its own occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.store import stored
from churnscope.llm.text import Sequence, Slice, map_batches, signed, sliding_leftmost_minimum, spread, text_slices

#: Columns that name a row of the corpus: its id, and a hash of its text, so
#: that rows with equal ids and different texts stay apart.
KEY = ["doc", "version"]
_NO_ID = -(1 << 63)


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: ``length`` tokens in a row. ``tokens`` gives
    the codes of a slice's tokens and where each document's begin; ``kmer`` is
    the length of the anchors."""

    tokens: Callable[[Slice], tuple[np.ndarray, np.ndarray]]
    length: int
    kmer: int


def keyed(docs: DataFrame) -> DataFrame:
    """Documents as ``doc`` (the id; a NULL id comes before all others),
    ``version``, ``text`` and ``row`` (all their columns)."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), F.xxhash64("text").alias("version"), "text", F.struct("*").alias("row")
    )


def paths(docs: DataFrame, windows: Windows) -> DataFrame:
    """One row per path: its document, the ``start`` of its first window, the
    number ``n`` of its windows, and hashes of its ``anchor`` and content."""

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batch.column(2)):
            codes, first = windows.tokens(part)
            counts = np.maximum(np.diff(first) - windows.length + 1, 0)
            if not counts.any():
                continue
            sequence = Sequence(codes)
            kmers = sequence.windows(windows.kmer)
            anchors = sliding_leftmost_minimum(kmers, windows.length - windows.kmer + 1)
            owner = np.repeat(np.arange(len(part)), counts)
            at = spread(first[:-1], counts)
            anchor = anchors[at]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            new = np.flatnonzero(new)
            n = np.diff(np.append(new, len(at)))
            start, owner = at[new], owner[new]
            content = sequence.hash(start, start + n - 1 + windows.length)
            ids = batch.slice(part.first, len(part))
            yield pa.RecordBatch.from_arrays(
                [ids.column(0).take(pa.array(owner)), ids.column(1).take(pa.array(owner)), pa.array((start - first[owner]).astype(np.int32)),
                 pa.array(n.astype(np.int32)), pa.array(signed(kmers[anchor[new]])), pa.array(signed(content))],
                names=[*KEY, "start", "n", "anchor", "path"],
            )

    return map_batches(docs.select(*KEY, "text"), rows, "doc long, version long, start int, n int, anchor long, path long")


def shared_paths(docs: DataFrame, windows: Windows) -> tuple[DataFrame, DataFrame]:
    """The paths whose anchor occurs more than once, and for each distinct one
    of them a summary: its ``source`` (first occurrence), its number of
    ``copies`` and whether the anchor ``forks`` into different paths."""
    found = paths(docs, windows)  # found twice, which costs less than storing them all
    repeated = found.groupBy("anchor").agg(F.count("*").alias("copies"), (F.min("path") != F.max("path")).alias("forks")).where("copies > 1")
    shared = stored(found.join(stored(repeated.select("anchor", "forks"), "anchors"), "anchor"), "shared-paths")
    source = F.min(F.struct("doc", "start", "version", "n")).alias("source")
    distinct = shared.groupBy("anchor", "path").agg(source, F.count("*").alias("copies"), F.first("forks").alias("forks"))
    return shared, stored(distinct.where("copies > 1 or forks"), "distinct-paths")


def source_windows(docs: DataFrame, distinct: DataFrame, windows: Windows) -> DataFrame:
    """The windows of the sources of forking paths: ``window`` (its hash), the
    document and ``start`` of each, and where its path starts (``path_start``)."""
    wanted = distinct.where("forks").select("source.*").groupBy(*KEY).agg(F.collect_set(F.struct("start", "n")).alias("runs"))

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batch.column(2)):
            codes, first = windows.tokens(part)
            if len(codes) < windows.length:
                continue
            hashes = Sequence(codes).windows(windows.length)
            runs = batch.column(3).slice(part.first, len(part))
            owner = np.repeat(np.arange(len(part)), pa.compute.list_value_length(runs).to_numpy(zero_copy_only=False))
            flat = runs.flatten()
            start, n = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            at, owner = spread(first[owner] + start, n), np.repeat(owner, n)
            ids = batch.slice(part.first, len(part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes[at])), ids.column(0).take(pa.array(owner)), ids.column(1).take(pa.array(owner)),
                 pa.array((at - first[owner]).astype(np.int32)), pa.array(np.repeat(start, n).astype(np.int32))],
                names=["window", *KEY, "start", "path_start"],
            )

    return map_batches(docs.select(*KEY, "text").join(wanted, KEY), rows, "window long, doc long, version long, start int, path_start int")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (as from ``keyed``) with ``spans``: the (start, n) of the
    windows found in each document, NULL where there are none."""
    lists = spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    return docs.join(lists, KEY, "left")


def covered(part: Slice, first: np.ndarray, spans: pa.Array, length: int) -> np.ndarray:
    """For each token of a slice whether one of its document's spans covers
    it; ``spans`` has the lists of the slice's documents."""
    spans = spans.slice(part.first, len(part))
    owner = np.repeat(np.arange(len(part)), pa.compute.list_value_length(spans).fill_null(0).to_numpy(zero_copy_only=False))
    flat = spans.flatten()
    start, n = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
    start = start + first[owner]
    size = int(first[-1]) + 1
    depth = np.bincount(start, minlength=size) - np.bincount(start + n - 1 + length, minlength=size)
    return np.cumsum(depth)[:-1] > 0
