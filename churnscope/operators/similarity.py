"""Artists whose listeners overlap most.

Counting shared listeners is the product of the table of artists and users
with itself. Artists are numbered in the order of their names and cut into
blocks. A task takes the users of one pair of blocks, one after another, and
adds them up in a small matrix, of which it keeps the most similar artists
only. So a user who played every artist costs additions, not one row per pair
of artists, and memory is bounded by the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.operators.events import CLEAN_FILTER_SQL, clean_history, filter_page
from churnscope.operators.joins import join_checked_broadcast
from churnscope.sources.tables import checkpoint_root

BLOCK_ARTISTS = 1024
_PAIRS_AT_ONCE = 1 << 20
_FOUND = "block int, position int, other_block int, other_position int, n_common bigint, similarity double"


def _number_artists(plays: DataFrame) -> DataFrame:
    """artist, n_listeners and its place in name order: block and position.

    The number of blocks also grows with the number of tasks, so that few
    artists with many users still keep all tasks busy."""
    artists = plays.groupBy(S.ARTIST).agg(F.count(F.lit(1)).alias("n_listeners")).checkpoint()
    tasks = int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(math.ceil(artists.count() / BLOCK_ARTISTS), math.ceil(math.sqrt(2 * tasks)))
    ranged = artists.repartitionByRange(blocks, S.ARTIST).withColumn("block", F.spark_partition_id())
    position = F.row_number().over(Window.partitionBy("block").orderBy(S.ARTIST)) - 1
    # The ranges come from a sample: store them, so that all readers see the same.
    return ranged.withColumn("position", position).checkpoint()


def _add_listeners(counts: np.ndarray, left: pa.ListArray, right: pa.ListArray) -> None:
    """Add one to every pair of a left and a right artist of the same user."""
    width = counts.shape[1]
    artists, others = (side.flatten().to_numpy() for side in (left, right))
    n_left, n_right = (pc.list_value_length(side).to_numpy().astype(np.int64) for side in (left, right))
    from_left, from_right = np.cumsum(n_left) - n_left, np.cumsum(n_right) - n_right
    pairs = n_left * n_right
    portion = np.cumsum(pairs) // _PAIRS_AT_ONCE
    for users in np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(portion)) + 1):
        user = np.repeat(users, pairs[users])
        nth = np.arange(len(user)) - np.repeat(np.cumsum(pairs[users]) - pairs[users], pairs[users])
        row = artists[from_left[user] + nth // n_right[user]]
        column = others[from_right[user] + nth % n_right[user]]
        np.add.at(counts.reshape(-1), row.astype(np.int64) * width + column, 1)


def _nearest(blocks: tuple[int, int], sizes: tuple[np.ndarray, np.ndarray], counts: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` most similar right artists of each left artist. Positions
    follow the names, so a stable sort breaks ties by name."""
    similarity = counts / (sizes[0][:, None] + sizes[1][None, :] - counts)
    order = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    row, column = np.repeat(np.arange(len(order)), order.shape[1]), order.reshape(-1)
    shared = counts[row, column] > 0
    row, column = row[shared], column[shared]
    block, other = (np.full(len(row), b, np.int32) for b in blocks)
    values = [block, row.astype(np.int32), other, column.astype(np.int32), counts[row, column], similarity[row, column]]
    return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=[c.split()[0] for c in _FOUND.split(", ")])


def _similar_in_blocks(k: int):
    """Reads pairs of blocks: first a row with the listeners per artist of
    both, then a row per user with the positions of their artists in both."""

    def finish(blocks, sizes, counts) -> Iterator[pa.RecordBatch]:
        if blocks[0] == blocks[1]:
            np.fill_diagonal(counts, 0)  # an artist is not similar to itself
        else:
            yield _nearest(blocks[::-1], sizes[::-1], counts.T, k)
        yield _nearest(blocks, sizes, counts, k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            heads = np.flatnonzero(~batch.column("is_user").to_numpy(zero_copy_only=False)).tolist()
            for head, end in zip([-1, *heads], [*heads, batch.num_rows], strict=True):
                if head >= 0:
                    if current:
                        yield from finish(*current)
                    sizes = tuple(side.slice(head, 1).flatten().to_numpy().astype(np.int64) for side in (left, right))
                    blocks = batch.column("block")[head].as_py(), batch.column("other_block")[head].as_py()
                    current = blocks, sizes, np.zeros((len(sizes[0]), len(sizes[1])), np.int64)
                if end > head + 1:
                    _add_listeners(current[2], left.slice(head + 1, end - head - 1), right.slice(head + 1, end - head - 1))
        if current:
            yield from finish(*current)

    return run


def similar_artists(events: DataFrame, k: int = 10) -> DataFrame:
    """For each artist the ``k`` others with the most similar listeners:
    artist, rank, similar_artist, n_common (the listeners they share) and
    similarity (their part of all listeners of either).

    Ties go by name. How often a user played an artist does not count, nor do
    plays without an artist. Artists that share no listener with another have
    no row."""
    checkpoint_root(events.sparkSession)
    plays = filter_page(events, S.SONG_PAGE).where(F.col(S.ARTIST).isNotNull()).select(S.USER, S.ARTIST).distinct().checkpoint()
    artists = _number_artists(plays)

    placed = join_checked_broadcast(plays, artists.select(S.ARTIST, "block", "position"), S.ARTIST, "inner")
    users = placed.groupBy(S.USER, "block").agg(F.collect_list("position").alias("places"))
    sizes = artists.groupBy("block").agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "n_listeners"))), lambda a: a["n_listeners"].cast("int")).alias("places"))

    # Each pair of blocks once: for the sizes all of them, for a user those
    # that hold any of their artists.
    other = F.col("block").alias("other_block"), F.col("places").alias("right")
    last = artists.agg(F.max("block")).first()[0] or 0
    heads = sizes.withColumn("other_block", F.explode(F.sequence("block", F.lit(last)))).join(sizes.select(*other), "other_block")
    pairs = users.join(users.select(S.USER, *other), S.USER).where("block <= other_block")
    heads, pairs = (
        rows.select("block", "other_block", F.lit(is_user).alias("is_user"), F.col("places").alias("left"), "right")
        for rows, is_user in ((heads, False), (pairs, True))
    )
    rows = heads.union(pairs).repartition("block", "other_block")
    found = rows.sortWithinPartitions("block", "other_block", "is_user").mapInArrow(_similar_in_blocks(k), _FOUND)

    best = Window.partitionBy("block", "position").orderBy(F.desc("similarity"), "other_block", "other_position")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    others = artists.select(F.col("block").alias("other_block"), F.col("position").alias("other_position"), F.col(S.ARTIST).alias("similar_artist"))
    named = found.join(artists, ["block", "position"]).join(others, ["other_block", "other_position"])
    return named.select(S.ARTIST, "rank", "similar_artist", "n_common", "similarity")


def similar_artists_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_artists(clean_history(spark, root))


SIMILAR_ARTISTS_SQL = f"""
WITH plays AS (
  SELECT DISTINCT user_id, artist FROM listen_events WHERE {CLEAN_FILTER_SQL} AND page = 'NextSong' AND artist IS NOT NULL),
sizes AS (SELECT artist, count(*) AS n FROM plays GROUP BY artist),
common AS (
  SELECT a.artist, b.artist AS similar_artist, count(*) AS n_common
  FROM plays a JOIN plays b ON a.user_id = b.user_id AND a.artist <> b.artist GROUP BY 1, 2),
scored AS (
  SELECT artist, similar_artist, n_common, n_common / (s.n + o.n - n_common) AS similarity
  FROM common JOIN sizes s USING (artist) JOIN sizes o ON o.artist = similar_artist)
SELECT artist, CAST(row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, similar_artist) AS INTEGER) AS rank,
  similar_artist, n_common, similarity
FROM scored QUALIFY rank <= 10
"""
