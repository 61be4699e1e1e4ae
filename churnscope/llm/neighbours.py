"""Nearest neighbours by multi-index hashing of binary codes.

Vectors become binary codes by learned rotations that lose little when only
the signs are kept. A code is split into substrings, each with its own index.
If two codes differ in at most r of their bits, one of their m substrings
differs in at most r / m. So looking up all near values of every substring
finds each code within the radius, and those are ranked by true distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.store import ship_code, stored
from churnscope.llm.vectors import by_length, matrix, table_of, usable_vectors
from churnscope.sources.tables import read_table

SAMPLE = 4096
CODE_BITS = 256
SHARD_ROWS, QUERY_ROWS = 16_384, 4_096
_ONES = np.bitwise_count(np.arange(1 << 16, dtype=np.uint16))


@dataclass(frozen=True)
class Codes:
    """Learned codes: the centre, one direction per bit, and the radius that
    holds nearly all true neighbours."""

    centre: np.ndarray
    directions: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's code as a row of 16-bit substrings."""
        bits = (vectors - self.centre) @ self.directions > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def fit_codes(sample: np.ndarray, bits: int = CODE_BITS, k: int = 10) -> Codes:
    """Learn codes from a sample: alternate between the nearest corners of the
    cube and the rotation that brings the vectors closest to them, from as
    many random starts as give ``bits`` bits."""
    centre, size = sample.mean(axis=0), sample.shape[1]
    centred, random, parts = sample - centre, np.random.default_rng(11), []
    while sum(p.shape[1] for p in parts) < bits:
        rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
        for _ in range(10):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
            rotation = left @ right
        parts.append(rotation)
    codes = Codes(centre, np.concatenate(parts, axis=1)[:, :bits], 0)
    coded, tried = codes.of(sample), min(len(sample), 256)
    squared = (sample**2).sum(axis=1)
    distance = squared[:tried, None] + squared[None] - 2 * sample[:tried] @ sample.T
    distance[np.arange(tried), np.arange(tried)] = np.inf
    nearest = np.argsort(distance, axis=1)[:, : min(k, len(sample) - 1)]
    apart = _ONES[coded[:tried, None] ^ coded[nearest]].sum(axis=2) if nearest.size else np.zeros(1)
    return Codes(codes.centre, codes.directions, int(np.quantile(apart, 0.99)) + 1)


class MultiIndex:
    """The indexed codes of one shard of vectors."""

    def __init__(self, codes: Codes, vectors: np.ndarray):
        self.codes, self.vectors, self.coded = codes, vectors, codes.of(vectors)
        self.tables = [np.unique(column, return_inverse=True) for column in self.coded.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        near = np.zeros(len(self.coded), dtype=bool)
        for part, (values, rows) in zip(code, self.tables, strict=True):
            near |= (_ONES[values ^ part] <= radius // len(code))[rows]
        found = np.flatnonzero(near)
        return found[_ONES[self.coded[found] ^ code].sum(axis=1) <= radius]

    def nearest(self, query: np.ndarray, k: int, own: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest rows found and their distances, without rows
        marked in ``own``. The radius grows while too few are found."""
        code, radius = self.codes.of(query[None])[0], self.codes.radius
        wanted = min(k, len(self.vectors) - int(own.sum()))
        while True:
            rows = self.within(code, radius)
            rows = rows[~own[rows]]
            if len(rows) >= wanted:
                break
            radius += max(1, radius // 8)
        distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], distance))[:k]
        return rows[best], distance[best]


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by Euclidean distance.

    ``table`` has ``vec_id`` and ``embedding``; ``queries`` selects rows of it.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance); ties go to the smaller id, and with fewer than ``k`` others all
    are returned. See ``usable_vectors`` for rows that take no part. Vectors of
    different lengths are not compared with each other.
    """
    ship_code(table.sparkSession)
    vectors = stored(usable_vectors(table), "vectors")
    return reduce(DataFrame.union, [_nearest(part, queries, k) for part in by_length(vectors, "embedding")])


def _nearest(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """``nearest_neighbours`` among usable vectors of one length.

    Codes are learned from at most ``SAMPLE`` vectors, but every vector is
    indexed. Vectors are indexed in shards, and each shard answers blocks of
    queries.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = spark.sparkContext.broadcast(fit_codes(matrix(sample["embedding"]), k=k))
    asked = vectors.where(queries)
    shards, blocks = vectors.count() // SHARD_ROWS + 1, asked.count() // QUERY_ROWS + 1

    def key(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)

    def every(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    shard_rows = vectors.select("vec_id", "embedding", key("shard", shards), every("block", blocks))
    query_rows = asked.select("vec_id", "embedding", key("block", blocks), every("shard", shards))
    schema = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0)] for _ in schema]
        if shard.num_rows and block.num_rows:
            ids, index = shard["vec_id"].to_numpy(), MultiIndex(codes.value, matrix(shard["embedding"]))
            for query_id, query in zip(block["vec_id"].to_numpy(), matrix(block["embedding"]), strict=True):
                rows, distance = index.nearest(query, k, ids == query_id, ids)
                for column, values in zip(out, (np.full(len(rows), query_id), ids[rows], distance), strict=True):
                    column.append(values)
        return table_of(schema, [np.concatenate(c[1:] or c) for c in out])

    both = shard_rows.groupBy("shard", "block").cogroup(query_rows.groupBy("shard", "block"))
    found = both.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest_neighbours(read_table(spark, tables, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 100 == 0)
