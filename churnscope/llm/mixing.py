"""Mixing the sources of a corpus to target weights.

Every source is to give words in proportion to its weight, but no document is
to be read more than a few times. So a source whose share would need more is
clamped at its limit, and what it cannot give goes to the others by their
weights, like water that rises in tanks of different height. Each source then
gives whole repetitions of all its documents, and one more of a part of them,
chosen by a seeded hash.

Everything here is a DataFrame expression. What is computed per source comes
from sums over its documents, and never takes them to one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.store import stored
from churnscope.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3.0
#: Parts that a source's documents are dealt into. At most one part of each
#: source is repeated by a fraction of every document.
PARTS = 4096


def word_count(text: str | Column) -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the weights of ``cycle`` over and over, in
    the order of the sources' code points, NULL last."""
    order = F.col("source").asc_nulls_last()
    ranges = docs.select("source").distinct().repartitionByRange(order).withColumn("range", F.spark_partition_id())
    ranges = stored(ranges, "source-order")
    sizes = ranges.groupBy("range").count()  # one row per partition, hence few
    before = sizes.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    weight = F.array(*(F.lit(float(w)) for w in cycle))[(place % len(cycle)).cast("int")]
    return ranges.join(F.broadcast(before), "range").select("source", weight.alias("weight"))


def fill_targets(sources: DataFrame, total: float | None = None, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``.

    The targets add up to ``total``, by default the size of all sources, or to
    less if every source is at its limit of ``max_epochs`` times its size.
    Sources below the limit have targets in proportion to their weights. A
    source without a positive weight gets nothing.
    """
    limit, weight = F.col("source_size") * F.lit(float(max_epochs)), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:  # the level only rises, and with it the sources at their limit
        full = weight * F.lit(level) >= limit if clamped >= 0 else F.lit(False)
        sums = sources.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, weight))).first()
        if sums[0] == clamped or not sums[2]:
            return sources.withColumn("target", F.least(limit, weight * F.lit(level if sums[2] else float("1e300"))))
        clamped, level = sums[0], (total - (sums[1] or 0.0)) / sums[2]


def mix_sources(docs: DataFrame, weights: DataFrame, total: float | None = None, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How much of each document a mix of weighted sources takes.

    ``docs`` has ``doc_id``, ``source`` and ``size``, and ``weights`` one row
    per source (``source``, ``weight``). Returns all columns of ``docs`` with
    ``source_size``, ``target`` (both of the whole source) and ``taken``, the
    words to take from the document, repetitions counted (columns of these
    names are replaced). The words taken from a source come to its target but
    for rounding. The same rows, weights and seed always give the same mix.

    NULL is a source of its own. A NULL size counts as 0, and documents of
    size 0 give nothing. Repeated rows are documents of their own, and are
    taken alike. An empty table gives no rows.
    """
    docs = docs.drop("source_size", "target", "taken")
    size = F.coalesce("size", F.lit(0)).cast("long")
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "size"), F.lit(PARTS)).cast("int")
    parts = stored(docs.groupBy("source", part.alias("part")).agg(F.sum(size).alias("part_size")), "source-parts")
    sizes = parts.groupBy(F.col("source").alias("of")).agg(F.sum("part_size").alias("source_size"))
    sources = sizes.join(weights, F.col("of").eqNullSafe(F.col("source")), "left").drop("source").withColumnRenamed("of", "source")
    sources = stored(fill_targets(stored(sources, "source-sizes"), total, max_epochs), "source-targets")

    # The parts of a source are passed in order, until the words of its last,
    # incomplete repetition are found.
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    whole = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.col("target") - whole * F.col("source_size") - F.col("before")
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), rest / F.nullif(F.col("part_size"), F.lit(0))))
    plan = parts.withColumn("before", before).withColumnsRenamed({"source": "of", "part": "of_part"})
    plan = plan.join(sources, F.col("of").eqNullSafe(F.col("source"))).select("of", "of_part", "source_size", "target", whole.alias("whole"), share.alias("share"))
    taken = F.col("whole") * size + F.coalesce(F.round(F.col("share") * size), F.lit(0))
    found = docs.join(plan, F.col("source").eqNullSafe(F.col("of")) & (part == F.col("of_part")))
    return found.select(*(docs[c] for c in docs.columns), "source_size", "target", taken.cast("long").alias("taken"))


def repeat_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix: ``mixed``, which also has ``text``, with one row for
    each repetition of a document. The last one of a document is cut to its
    first words, joined by one space, if only a part of it is taken."""
    last = F.col("taken") % F.col("size")
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), last.cast("int"))
    cut = (F.col("copy") * F.col("size") > F.col("taken")) & (last > 0)
    return mixed.where("taken > 0").select("*", copies.alias("copy")).withColumn("text", F.when(cut, F.array_join(words, " ")).otherwise(F.col("text")))


def mix_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents so that their sources weigh 1, 2, 3, 1, 2, 3 and so
    on, and no document is read more than three times."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", word_count("text").alias("size"))
    docs = stored(docs, "document-sizes")
    return mix_sources(docs, cycled_weights(docs, (1, 2, 3))).drop("source")
