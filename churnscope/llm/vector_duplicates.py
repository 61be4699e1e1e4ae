"""Near-duplicate vectors, found by refining a neighbour graph.

Each vector starts with the neighbours it has in a few random orders. Then
every vector introduces its neighbours to each other, for a neighbour's
neighbour is likely to be a neighbour as well, and each keeps the closest it
has met. This goes on while new links turn up, or while an audit finds links
missing: it compares a few vectors with all others, and looks whether links
from new random orders were known. Where lists are saturated,
with every place taken by a link, they are enlarged to all members of the
group of linked vectors, after groups with links between them are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.store import ship_code, stored
from churnscope.llm.text import map_batches
from churnscope.llm.vectors import by_length, matrix, table_of, usable_vectors
from churnscope.sources.tables import read_table

NEIGHBOURS = 6
ORDERS = 8
BLOCK_ROWS = 1_024
AUDITED, AUDITS = 512, 8
#: Rounds after which a search that still misses links gives up with an error.
#: A round finds most of what is missing, so few are needed.
ROUNDS = 32
_LINKS = {"a": pa.int64(), "b": pa.int64(), "cosine": pa.float64()}
_LINKS_SCHEMA = "a long, b long, cosine double"


def _starting_links(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    """Links between vectors that stand close together when sorted by the
    signs of random projections, in several such orders."""
    planes = np.random.default_rng(seed).standard_normal((ORDERS, size, 30))

    def keyed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        x = matrix(batch.column(2))
        for number, own in enumerate(planes):
            code = ((x @ own > 0) @ (1 << np.arange(29, -1, -1))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(x), number, np.int32)), pa.array(code)], names=[*batch.schema.names, "number", "code"])

    def adjacent(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        node, label, x = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2))
        for step in range(1, NEIGHBOURS):
            same = np.flatnonzero(label[step:] == label[:-step])
            cosine = np.einsum("ij,ij->i", x[same], x[same + step])
            yield from table_of(_LINKS, [node[same], node[same + step], cosine]).to_batches()

    schema = "node long, label long, vector array<double>, number int, code long"
    rows = map_batches(vectors.select("node", "label", "vector"), keyed, schema)
    rows = rows.repartitionByRange("number", "label", "code", "node").sortWithinPartitions("number", "label", "code", "node")
    return map_batches(rows.select("node", "label", "vector"), adjacent, _LINKS_SCHEMA)


def _closest(links: DataFrame) -> DataFrame:
    """For each node its closest neighbours of those in ``links``."""
    both = links.union(links.select("b", "a", "cosine")).where("a != b").groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    best = F.slice(F.sort_array(F.collect_list(F.struct("cosine", "b")), asc=False), 1, NEIGHBOURS)
    return both.groupBy("a").agg(best.alias("best")).select("a", F.explode("best").alias("best")).select("a", "best.b", "best.cosine")


def _introduced(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """Links between the neighbours of each node."""
    of = graph.join(vectors.select(F.col("node").alias("b"), "vector"), "b").groupBy("a").agg(F.collect_list(F.struct("b", "vector")).alias("near"))

    def meet(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        near = batch.column(0)
        sizes = pa.compute.list_value_length(near).to_numpy()
        flat = near.flatten()
        ids, x = flat.field(0).to_numpy(), matrix(flat.field(1))
        starts = np.cumsum(sizes) - sizes
        for i in range(NEIGHBOURS):
            for j in range(i):
                first = starts[sizes > i]
                cosine = np.einsum("ij,ij->i", x[first + i], x[first + j])
                yield from table_of(_LINKS, [ids[first + i], ids[first + j], cosine]).to_batches()

    return map_batches(of.select("near"), meet, _LINKS_SCHEMA)


def _groups(nodes: DataFrame, graph: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``root`` of all linked nodes.

    A list may lack links once all its places are taken by closer ones. If that
    is so at both ends of a link, each end is in a group of more than
    NEIGHBOURS nodes; so such groups are compared with each other.
    """
    roots = stored(connected_components(graph.where(F.col("cosine") >= threshold).select("a", "b")), "roots")
    bridges = stored(_bridges(nodes, roots, threshold), "bridges")
    if bridges.isEmpty():
        return roots
    joined = connected_components(bridges).select(F.col("node").alias("root"), F.col("root").alias("low"))
    return stored(roots.join(joined, "root", "left").select("node", F.coalesce("low", "root").alias("root")), "roots")


def _bridges(nodes: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) of roots whose groups have a link between them,
    of all groups of more than NEIGHBOURS nodes.

    A node can only have a link into a group if its angle to the group's root
    is at most that of a link and that of the group's outermost node together.
    Only nodes that are so near to each other's groups are compared.
    """
    large = roots.groupBy("root").count().where(F.col("count") > NEIGHBOURS).select("root")
    members = stored(nodes.join(roots.join(large, "root"), "node").select("node", "root", "label", "vector"), "large-groups")
    centres = members.where("node = root").select("root", F.col("vector").alias("centre"))

    def inner(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cosine = np.einsum("ij,ij->i", matrix(batch.column(1)), matrix(batch.column(2)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cosine)], names=["root", "cosine"])

    widths = map_batches(members.join(centres, "root").select("root", "vector", "centre"), inner, "root long, cosine double")
    widths = widths.groupBy("root").agg(F.min("cosine").alias("width"))
    centres = stored(members.where("node = root").join(widths, "root").select("root", "label", "vector", "width"), "centres")
    blocks, shards = members.count() // BLOCK_ROWS + 1, centres.count() // BLOCK_ROWS + 1

    def key(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    def near(block: pa.Table, shard: pa.Table) -> pa.Table:
        node, root, other, width = block["node"].to_numpy(), block["root"].to_numpy(), shard["root"].to_numpy(), shard["width"].to_numpy()
        reach = np.arccos(np.clip(width, -1, 1)) + np.arccos(threshold) + 1e-6
        hit = matrix(block["vector"]) @ matrix(shard["vector"]).T >= np.cos(np.minimum(reach, np.pi)) if len(node) and len(other) else np.zeros((len(node), len(other)), dtype=bool)
        hit &= (block["label"].to_numpy()[:, None] == shard["label"].to_numpy()) & (root[:, None] != other)
        i, j = np.nonzero(hit)
        return table_of(dict.fromkeys(("node", "root", "other"), pa.int64()), [node[i], root[i], other[j]])

    rows = members.select("*", key("node", blocks).alias("block"), every(F.lit(shards)).alias("shard")).groupBy("block", "shard")
    found = rows.cogroup(centres.select("*", key("root", shards).alias("shard"), every(F.lit(blocks)).alias("block")).groupBy("block", "shard"))
    found = stored(found.applyInArrow(near, "node long, root long, other long"), "near-groups")
    found = found.select("node", F.least("root", "other").alias("a"), F.greatest("root", "other").alias("b"), (F.col("root") > F.col("other")).alias("second"))
    sizes = found.groupBy("a", "b").agg(*((F.floor(F.count_if(side) / BLOCK_ROWS) + 1).cast("int").alias(n) for n, side in (("n_a", ~F.col("second")), ("n_b", F.col("second")))))
    placed = found.join(sizes, ["a", "b"]).join(members.select("node", "vector"), "node").withColumn("hash", F.xxhash64("node"))
    placed = placed.withColumn("own", F.when(F.col("second"), F.pmod("hash", "n_b")).otherwise(F.pmod("hash", "n_a")).cast("int"))
    placed = placed.select("a", "b", "second", "vector", "own", every(F.when(F.col("second"), F.col("n_a")).otherwise(F.col("n_b"))).alias("other"))
    placed = placed.select("a", "b", "second", "vector", F.when(F.col("second"), F.col("other")).otherwise(F.col("own")).alias("i"), F.when(F.col("second"), F.col("own")).otherwise(F.col("other")).alias("j"))

    def linked(table: pa.Table) -> pa.Table:
        x, second = matrix(table["vector"]), table["second"].to_numpy()
        return table.select(["a", "b"]).slice(0, int((x[~second] @ x[second].T >= threshold).any()))

    return placed.groupBy("a", "b", "i", "j").applyInArrow(linked, "a long, b long").distinct()


def _audit(nodes: DataFrame, roots: DataFrame, threshold: float) -> float:
    """Compares a fixed number of nodes with all others. Returns the share of
    their links that lie inside a group, or the share of linked nodes whose
    group has all their links, whichever is smaller. Where no node has a link,
    others are taken, up to AUDITS times."""
    placed = nodes.join(roots, "node", "left").select("node", "label", "vector", F.coalesce("root", "node").alias("root"))
    for seed in range(1, AUDITS + 1):
        sample = placed.orderBy(F.xxhash64("node", F.lit(seed))).limit(AUDITED).toArrow()
        ids, labels, x, own = sample["node"].to_numpy(), sample["label"].to_numpy(), matrix(sample["vector"]), sample["root"].to_numpy()

        def linked(batch: pa.RecordBatch, ids=ids, labels=labels, x=x, own=own) -> Iterator[pa.RecordBatch]:
            node, label, root = (batch.column(i).to_numpy()[:, None] for i in (0, 1, 3))
            hit = (matrix(batch.column(2)) @ x.T >= threshold) & (label == labels) & (node != ids)
            some = hit.any(axis=0)
            yield from table_of(dict.fromkeys(("a", "n", "found"), pa.int64()), [ids[some], hit.sum(axis=0)[some], (hit & (root == own)).sum(axis=0)[some]]).to_batches()

        each = map_batches(placed, linked, "a long, n long, found long").groupBy("a").agg(F.sum("n").alias("n"), F.sum("found").alias("found"))
        links, whole = each.agg(F.sum("found") / F.sum("n"), F.avg((F.col("found") == F.col("n")).cast("int"))).first()
        if links is not None:
            return min(links, whole)
    return 1.0


def _new_links(nodes: DataFrame, size: int, seed: int, threshold: float) -> DataFrame:
    """The links that new random orders find, each once."""
    links = _starting_links(nodes, size, seed).where((F.col("cosine") >= threshold) & (F.col("a") != F.col("b")))
    return links.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("cosine").alias("cosine"))


def _known_share(links: DataFrame, roots: DataFrame) -> float:
    """The share of ``links`` that lie inside a group, 1 if there are none. For
    links found without regard to the groups, this estimates the share of all
    links that the groups hold, however rare links are."""
    ends = links.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
    share = ends.agg(F.avg(F.coalesce(F.col("root_a") == F.col("root_b"), F.lit(False)).cast("int"))).first()[0]
    return 1.0 if share is None else share


def _count_links(vectors: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """How many vectors each node is linked with, from comparing all members
    of a component with each other, block by block. Only counts leave a
    block."""
    members = stored(vectors.join(roots, "node"), "members")
    sizes = members.groupBy("root").agg((F.floor(F.count("*") / BLOCK_ROWS) + 1).cast("int").alias("blocks"))
    placed = members.join(stored(sizes, "sizes"), "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Small components share a task's work, each pair of large blocks has its own.
    bucket = F.when(F.col("blocks") > 1, F.xxhash64("root", "low", "high")).otherwise(F.pmod(F.xxhash64("root"), F.lit(256)))
    pairs = placed.select("root", "node", "copies", "vector", "own", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = pairs.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).withColumn("bucket", bucket)

    def count(table: pa.Table) -> pa.Table:
        root, node, copies, own, low, high = (table[c].to_numpy() for c in ("root", "node", "copies", "own", "low", "high"))
        x, order = matrix(table["vector"]), np.lexsort((high, low, root))
        cuts = np.flatnonzero(np.any([c[order][1:] != c[order][:-1] for c in (root, low, high)], axis=0)) + 1
        total = np.zeros(len(node), dtype=np.int64)
        for rows in np.split(order, cuts):
            apart = own[rows][:, None] != own[rows][None]
            linked = (x[rows] @ x[rows].T >= threshold) & (apart | (low[rows[0]] == high[rows[0]]))
            np.fill_diagonal(linked, False)
            total[rows] = linked @ copies[rows]
        return table_of({"node": pa.int64(), "n": pa.int64()}, [node, total])

    return pairs.groupBy("bucket").applyInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))


def _placed(nodes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``n_links`` and ``component_id`` of each of ``nodes``, which are equally
    long vectors."""
    first = nodes.select(F.size("vector").alias("size")).first()
    size = first["size"] if first else 1

    graph = stored(_closest(_starting_links(nodes, size, 0)), "graph")
    known, rounds = -1, 0
    while True:
        links = graph.where(F.col("cosine") >= threshold).count()
        if links <= known:
            roots = _groups(nodes, graph, threshold)
            new = stored(_new_links(nodes, size, ROUNDS + 1 + rounds, threshold), "new-links")
            share = _known_share(new, roots)
            found = min(share, _audit(nodes, roots, threshold)) if share >= recall else share
            if found >= recall:
                if share < 1:
                    roots = _groups(nodes, graph.union(new), threshold)
                break
            if rounds >= ROUNDS:
                raise RuntimeError(f"after {rounds} rounds only {found:.3f} of the links between vectors are found, not {recall}")
            graph = graph.union(new)
        known, rounds = max(links, known), rounds + 1
        more = _introduced(graph, nodes)
        if rounds > 1:
            more = more.union(_starting_links(nodes, size, rounds))
        graph = stored(_closest(graph.union(more)), "graph")

    counts = stored(_count_links(nodes, roots, threshold), "counts")
    placed = nodes.join(roots, "node", "left").join(counts, "node", "left")
    return placed.select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))


def vector_duplicates(table: DataFrame, threshold: float = 0.98, recall: float = 0.95) -> DataFrame:
    """Groups of near-duplicate vectors.

    ``table`` has ``vec_id``, ``embedding`` and ``label``. Two vectors are
    linked when their lengths are equal, their labels are equal and not NULL,
    and their cosine is at least ``threshold``. Returns for every row
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether that is the
    row's own id). The search goes on until an audit finds the share ``recall``
    of all links, and ends with an error if it never does. Vectors that take no part (see ``usable_vectors``) are
    linked with nothing.
    """
    ship_code(table.sparkSession)
    usable = usable_vectors(table.where("label is not null"), "label").withColumn("label", F.col("label").cast("long"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v * v))
    usable = stored(usable.select("vec_id", "label", F.transform("embedding", lambda v: v / norm).alias("vector")), "vectors")
    # Equal vectors are one node.
    nodes = stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")
    placed = reduce(DataFrame.union, [_placed(part, threshold, recall) for part in by_length(nodes, "vector")])
    found = usable.join(stored(placed, "placed"), ["label", "vector"]).select("vec_id", "n_links", "component_id")
    every = table.select(F.col("vec_id").cast("long")).join(found, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def vector_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return vector_duplicates(read_table(spark, tables, "embeddings"))
