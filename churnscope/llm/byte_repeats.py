"""Removing byte strings that occur more than once in a corpus.

Text that can repeat is brought together by its anchors (see
``churnscope.llm.repeats``). Copies of whole paths are counted. Where paths
differ, their texts are indexed by a run-compressed Burrows-Wheeler transform,
and its matching statistics mark the long matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.repeats import KEY, Windows, covered, keyed, shared_paths, source_windows, with_spans
from churnscope.llm.run_index import MARK_BYTES, MAX_BYTES, repeated_starts
from churnscope.llm.store import ship_code, stored
from churnscope.llm.text import map_batches, text_slices
from churnscope.sources.tables import read_table

WINDOW_BYTES = 200
MAX_INDEXED_PATHS = 2000


def byte_windows(length: int = WINDOW_BYTES) -> Windows:
    return Windows(lambda part: (part.byte_codes(), part.offsets), length, max(1, length // 8))


def indexed_repeats(docs: DataFrame, distinct: DataFrame, windows: Windows) -> DataFrame:
    """Repeats between the different paths of an anchor: document and
    ``start`` of each window.

    The text under each path goes to its anchor's bucket, and every bucket is
    indexed by itself. Buckets are as many as keep an index small.
    """
    taken = distinct.agg(F.sum(F.col("source.n") + windows.length + MARK_BYTES)).first()[0] or 0
    buckets = int(taken // (MAX_BYTES // 2)) + 1
    wanted = distinct.select("anchor", "source.*").groupBy(*KEY).agg(F.collect_set(F.struct("start", "n", "anchor")).alias("runs"))

    def contents(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*((c, pa.int64()) for c in ("anchor", *KEY)), ("start", pa.int32()), ("n", pa.int32()), ("content", pa.binary())])
        for row in range(batch.num_rows):
            doc, version, text, runs = (batch.column(i)[row].as_py() for i in range(4))
            data = text.encode()
            rows = [(r["anchor"], doc, version, r["start"], r["n"], data[r["start"] : r["start"] + r["n"] - 1 + windows.length]) for r in runs]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    def index(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor")
        sizes = np.cumsum(pa.compute.binary_length(table["content"]).to_numpy() + MARK_BYTES)
        anchors = table["anchor"].to_numpy()
        last_of_anchor = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
        found, first = [], 0
        while first < len(anchors):  # as many whole anchors as one index holds
            before = sizes[first - 1] if first else 0
            fit = last_of_anchor[(last_of_anchor > first) & (sizes[last_of_anchor - 1] - before <= MAX_BYTES)]
            end = int(fit[-1]) if len(fit) else int(last_of_anchor[last_of_anchor > first][0])
            part = table.slice(first, end - first)
            starts = repeated_starts(part["content"].to_pylist(), part["n"].to_pylist(), windows.length)
            rows = pa.array(np.repeat(np.arange(len(starts)), [len(x) for x in starts]))
            at = part["start"].take(rows).to_numpy() + np.concatenate(starts)
            found.append(pa.table([part["doc"].take(rows), part["version"].take(rows), pa.array(at.astype(np.int32))], names=[*KEY, "start"]))
            first = end
        return pa.concat_tables(found)

    texts = map_batches(
        docs.select(*KEY, "text").join(wanted, KEY), contents, "anchor long, doc long, version long, start int, n int, content binary"
    )
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(buckets))
    return texts.groupBy(bucket).applyInArrow(index, "doc long, version long, start int")


def repeated_strings(docs: DataFrame, windows: Windows, max_indexed: int = MAX_INDEXED_PATHS) -> DataFrame:
    """Runs of windows that occur anywhere else, in the same document or
    another: document, ``start`` and ``n``. ``docs`` is as from ``keyed``.

    An anchor with more than ``max_indexed`` different paths would make too
    large an index; its windows are counted one by one instead, which gives
    the same result.
    """
    shared, distinct = shared_paths(docs, windows)
    whole = shared.join(distinct.where("copies > 1").select("anchor", "path"), ["anchor", "path"]).select(*KEY, "start", "n")
    forks = distinct.where("forks")
    wide = forks.groupBy("anchor").count().where(F.col("count") > max_indexed).select("anchor", F.lit(True).alias("wide"))
    forks = stored(forks.join(stored(wide, "wide-anchors"), "anchor", "left"), "forks")
    indexed = indexed_repeats(docs, forks.where("wide is null"), windows)
    parts = stored(source_windows(docs, forks.where("wide"), windows), "windows")
    repeated = parts.groupBy("window").agg(F.count("*").alias("copies")).where("copies > 1").select("window")
    single = parts.join(stored(repeated, "repeated-windows"), "window").select(*KEY, "start")
    return whole.union(indexed.union(single).select(*KEY, "start", F.lit(1)))


def remove_repeated_strings(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """Take every byte out that lies in a string of ``length`` bytes which
    also starts anywhere else in the corpus.

    Returns all columns of ``docs`` but ``text``, with ``kept`` (binary: the
    bytes that are left, which may begin or end inside a character),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of removed runs
    (columns of these names are replaced). What counts is the text before any
    removal, and repeated rows count as further occurrences. NULL and empty
    texts have no bytes; texts shorter than ``length`` lose nothing.
    """
    ship_code(docs.sparkSession)
    docs = keyed(docs.drop("kept", "n_bytes", "n_removed", "n_spans"))
    windows = byte_windows(length)
    marked = with_spans(docs, repeated_strings(docs, windows))

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            kept, sizes, removed, runs = [], [], [], []
            for part in text_slices(texts):
                gone = covered(part, part.offsets, spans, length)
                before = np.concatenate(([0], np.cumsum(gone)))
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = part.offsets[:-1][part.offsets[:-1] < len(gone)]
                opens[inner] = gone[inner]
                sizes.append(np.diff(part.offsets))
                removed.append(np.diff(before[part.offsets]))
                runs.append(np.diff(np.concatenate(([0], np.cumsum(opens)))[part.offsets]))
                left = part.data[~gone].tobytes()
                cuts = (part.offsets - before[part.offsets]).tolist()
                kept += [left[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            counts = (pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *c])) for c in (sizes, removed, runs))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *counts], names=["kept", "n_bytes", "n_removed", "n_spans"])

    result = F.arrow_udf(cut, "kept binary, n_bytes long, n_removed long, n_spans long")
    out = marked.select("row", result("text", "spans").alias("cut"))
    return out.select(*(F.col("row")[c].alias(c) for c in docs.schema["row"].dataType.names if c != "text"), "cut.*")


def remove_repeated_strings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes each document loses to strings that occur elsewhere, with a
    digest of the rest."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
