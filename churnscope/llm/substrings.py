"""Removing word passages that an earlier document already has.

Built on the compacted paths of ``churnscope.llm.repeats``: the edges are
windows of 50 words, and each removed span is known by the coordinates of its
source, the first document that holds the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.repeats import KEY, Windows, covered, keyed, shared_paths, source_windows, with_spans
from churnscope.llm.store import ship_code, stored
from churnscope.llm.text import text_slices
from churnscope.sources.tables import read_table

WINDOW_WORDS = 50


def word_windows(length: int = WINDOW_WORDS) -> Windows:
    return Windows(lambda part: part.word_hashes(), length, max(1, length // 6))


def repeated_passages(docs: DataFrame, windows: Windows) -> DataFrame:
    """Runs of windows whose words also stand in a document with a smaller id:
    document, ``start`` and ``n``. ``docs`` is as from ``keyed``."""
    shared, distinct = shared_paths(docs, windows)
    whole = shared.join(distinct.where("copies > 1").select("anchor", "path", F.col("source.doc").alias("source_doc")), ["anchor", "path"])
    whole = whole.where("doc > source_doc").select(*KEY, "start", "n")
    parts = stored(source_windows(docs, distinct, windows), "windows")
    first = parts.groupBy("window").agg(F.min("doc").alias("source_doc"), F.max("doc").alias("last_doc")).where("source_doc < last_doc")
    single = parts.join(stored(first.drop("last_doc"), "first-windows"), "window").where("doc > source_doc")
    single = stored(single.select(*KEY, "start", "path_start"), "later-windows")
    # Further copies of a path under its source's own id lose the same windows.
    again = shared.join(distinct.where("forks and copies > 1").select("anchor", "path", "source"), ["anchor", "path"])
    again = again.where("doc = source.doc and (version != source.version or start != source.start)")
    again = again.select("doc", F.col("source.version").alias("version"), F.col("source.start").alias("path_start"), F.struct("version", "start").alias("copy"))
    copied = single.join(again, [*KEY, "path_start"]).select("doc", "copy.version", F.col("copy.start") + F.col("start") - F.col("path_start"))
    return whole.union(single.select(*KEY, "start").union(copied).select("*", F.lit(1)))


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS, keep_layout: bool = False) -> DataFrame:
    """Take every word out that lies in a passage of ``length`` words which
    also stands in a document with a smaller ``doc_id``.

    Returns all columns of ``docs``, with ``text`` now the words that are
    left, joined by one space, and with ``n_words`` and ``n_removed`` (columns
    of these names are replaced). What counts is the text before any removal.
    NULL and empty texts have no words and become empty. Documents of fewer
    than ``length`` words lose nothing. Rows with the same id do not take
    words from each other. With ``keep_layout`` a text that loses nothing
    stays as it is, line breaks and NULL included.
    """
    ship_code(docs.sparkSession)
    docs = keyed(docs.drop("n_words", "n_removed"))
    windows = word_windows(length)
    marked = with_spans(docs, repeated_passages(docs, windows))

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            kept_texts, words, removed = [], [], []
            for part in text_slices(texts):
                starts, ends, first = part.words()
                keep = ~covered(part, first, spans, length)
                words.append(np.diff(first))
                left = np.concatenate(([0], np.cumsum(keep)))[first]
                removed.append(words[-1] - np.diff(left))
                starts, ends = starts[keep], ends[keep]
                kept = joined_words(part.data, starts, ends, left)
                if keep_layout:
                    kept = [new if n else texts[part.first + i].as_py() for i, (new, n) in enumerate(zip(kept, removed[-1], strict=True))]
                kept_texts += kept
            columns = [pa.array(kept_texts, pa.string()), *(pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *c])) for c in (words, removed))]
            yield pa.StructArray.from_arrays(columns, names=["text", "n_words", "n_removed"])

    result = F.arrow_udf(cut, "text string, n_words long, n_removed long")
    out = marked.select("row", result("text", "spans").alias("cut"))
    ordered = [F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in docs.schema["row"].dataType.names]
    return out.select(*ordered, "cut.n_words", "cut.n_removed")


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> list[str]:
    """The words [start, end) of each document, joined by one space."""
    sizes = ends - starts + 1
    before = np.concatenate(([0], np.cumsum(sizes)))
    out = np.full(int(before[-1]), 32, dtype=np.uint8)
    inside = np.ones(len(out), dtype=bool)
    inside[before[1:] - 1] = False
    step = np.ones(len(out), dtype=np.int64)
    if len(starts):
        step[0] = starts[0]
        step[before[1:-1]] = starts[1:] - ends[:-1]  # after one step over the space
    out[inside] = data[np.cumsum(step)[inside]]
    raw = out.tobytes()
    cuts = before[first]
    return [raw[a : max(a, b - 1)].decode() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


def remove_repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Words each document loses to earlier ones, with a digest of the rest."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
