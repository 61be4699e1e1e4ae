"""From raw documents to packed training sequences.

Toxic documents go first, then all but one document of every near-duplicate
group, then passages that an earlier document already has. What is left is
packed into sequences. Each stage takes the documents that the stage before it
kept and, but for the last, returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.near_duplicates import drop_near_duplicates
from churnscope.llm.packing import pack_documents_digest, read_vocabulary
from churnscope.llm.store import stored
from churnscope.llm.substrings import remove_repeated_passages
from churnscope.llm.toxicity import THRESHOLD, fit_toxicity, in_fold, score_toxicity, wordless_score
from churnscope.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below the toxicity threshold, or no higher than a
    text without words. The model learns from the labelled documents outside
    the held-out quarter. With too few labels to learn any word from, nothing
    speaks against a document, and all stay. NULL and empty texts stay too, and
    repeated rows are judged alike."""
    weights = fit_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ~in_fold("doc_id", 4, 2))
    bar = max(THRESHOLD, wordless_score(weights) + 1e-9)
    return score_toxicity(docs, weights).where(F.col("toxicity") < bar).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest
    id. NULL texts and texts without words are in no group, so all stay; of
    rows that repeat an id and its text one stays."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that an earlier one has. Every row
    stays, a NULL text as it is."""
    cut = remove_repeated_passages(docs, keep_layout=True)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row per piece of a document. NULL
    and empty texts are packed as their end token alone."""
    return pack_documents_digest(docs, read_vocabulary())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``tables``. The result
    of every stage is written and read again before the next one starts."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
