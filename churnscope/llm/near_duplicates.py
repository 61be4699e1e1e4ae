"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents can only be similar if they share one of the few first shingles
of both, in an order common to all documents. That brings candidates together
without comparing everything. Each candidate is also a point: its shingles are
hashed into groups, and the coordinates are the counts per group. The sum of
the smaller coordinates of two points bounds the overlap of their sets, and
the largest coordinates of a box of points bound it for all of them at once.
Only pairs that pass are compared shingle by shingle.

The links are exact. Documents with equal shingles are one node, and only as
many links are looked for as it takes to know all connected groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.repeats import KEY, keyed
from churnscope.llm.store import ship_code, stored
from churnscope.llm.text import Sequence, Slice, map_batches, mix, signed, text_slices
from churnscope.llm.vectors import matrix, table_of
from churnscope.sources.tables import read_table

SHINGLE_WORDS = 5
#: Groups of a small set. Larger sets have more, so that a group holds four
#: shingles on average at most.
GROUPS = 256
#: Coordinates of boxes, each the sum of several of a point's.
COARSE = 32
BUCKET_KEYS = 1_000_000
GROUP_KEYS = 300_000
#: Nodes of a box that are compared at once with as many of other boxes.
BLOCK_NODES = 1_024
#: Boxes that share a shingle and are compared at once with as many others.
BLOCK_BOXES = 512
COMPARED_PAIRS = 1 << 17
#: Rows that a task holds at once while it compares boxes.
BUCKET_ROWS = 4_096
#: Nodes of another box that a node is compared with at first. If none of them
#: links the two boxes, the others follow.
CLOSEST = 8
#: Coordinates of pairs that are held at once.
COMPARED_COORDINATES = 1 << 20
#: Frequent shingles that are put last in the order. The number only affects
#: speed: any order finds the same links.
MAX_FREQUENT = 100_000


def shingle_sets(part: Slice) -> Iterator[np.ndarray]:
    """The distinct shingles of each document of a slice, in order of their
    hashes. Fewer than five words are one shingle; no words are none."""
    words, first = part.word_hashes(lower=True)
    sequence = Sequence(words)
    hashes = sequence.windows(SHINGLE_WORDS) if len(words) >= SHINGLE_WORDS else words[:0]
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(hashes[a : b - SHINGLE_WORDS + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        elif b > a:
            yield sequence.hash(np.array([a]), np.array([b]))
        else:
            yield words[:0]


def frequent_shingles(docs: DataFrame, limit: int = MAX_FREQUENT) -> np.ndarray:
    """The shingles that most documents have, sorted. Each task passes on only
    those that several documents of a slice share."""

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batch.column(0)):
            every = np.sort(np.concatenate(list(shingle_sets(part))))
            at = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, dtype=np.int64)
            counts = np.diff(np.append(at, len(every)))
            often = counts >= 3
            yield pa.RecordBatch.from_arrays([pa.array(signed(every[at[often]])), pa.array(counts[often])], names=["shingle", "n"])

    counted = map_batches(docs.select("text"), rows, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.where("n >= 16").orderBy(F.desc("n"), "shingle").limit(limit).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _node(own: np.ndarray) -> np.ndarray:
    """A hash of a whole set of shingles, as one value."""
    return mix(np.add.reduce(mix(own), dtype=np.uint64, keepdims=True))


def _sets(docs: DataFrame) -> DataFrame:
    """For each document its ``node`` (a hash of its set of shingles), the
    size ``n`` of the set, and its ``point``: the shingles in each group (``coarse``: in fewer groups)."""

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batch.column(2)):
            nodes, sizes, points, coarse = [], [], [], []
            for own in shingle_sets(part):
                groups = max(GROUPS, 1 << (len(own) // 4).bit_length())
                counts = np.bincount((own >> np.uint64(20)).astype(np.int64) % groups, minlength=groups)
                points.append(counts.astype(np.uint8).tobytes())
                coarse.append(counts.reshape(-1, COARSE).sum(axis=0).astype(np.int32))
                nodes.append(_node(own))
                sizes.append(len(own))
            ids = batch.slice(part.first, len(part))
            columns = [ids.column(0), ids.column(1), pa.array(signed(np.concatenate(nodes))), pa.array(np.array(sizes, dtype=np.int32)), pa.array(points, pa.binary()), pa.array(coarse, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*KEY, "node", "n", "point", "coarse"])

    return map_batches(docs.select(*KEY, "text"), rows, "doc long, version long, node long, n int, point binary, coarse array<int>")


def _members(docs: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """The nodes that share one of their first shingles with another node, and
    the ``shingle``. The first shingles of a set are as many as cannot all be
    missing from a similar one.

    Within a group of documents one node stands for all that share a shingle,
    so however many there are, a bucket of shingles gets one from each group.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def pack(keys: np.ndarray, nodes: np.ndarray, known: bool, bucket: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
        ends = np.append(at, len(keys))[1:]
        packed = [pa.array([x[i:j].tobytes() for i, j in zip(at, ends, strict=True)], pa.binary()) for x in (keys, nodes)]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(at), known)), pa.array(bucket[at].astype(np.int64)), *packed], names=["known", "bucket", "keys", "nodes"])

    def send(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        often, group, size = shared.value, [], 0
        for part in text_slices(batch.column(0)):
            for own in shingle_sets(part):
                if n := len(own):
                    wanted, node = n - (3 * n + 3) // 4 + 1, _node(own)
                    if len(often):
                        last = often[np.minimum(np.searchsorted(often, own), len(often) - 1)] == own
                        own = np.concatenate((own[~last], own[last]))
                    group.append((own[:wanted].copy(), np.repeat(node, wanted)))
                    size += wanted
            if size > GROUP_KEYS:
                yield from sorted_out(group)
                group, size = [], 0
        if group:
            yield from sorted_out(group)

    def sorted_out(group: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, owners = (np.concatenate(c) for c in zip(*group, strict=True))
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        lead = np.append(True, keys[1:] != keys[:-1])
        new = lead | np.append(True, owners[1:] != owners[:-1])
        keys, owners, lead = keys[new], owners[new], lead[new]
        met = ~lead
        met[:-1] |= ~lead[1:]
        yield pack(keys[met], owners[met], True, np.full(int(met.sum()), int(owners[0] >> np.uint64(2))))
        keys, owners = keys[lead], owners[lead]
        yield pack(keys, owners, False, ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32))

    def meet(table: pa.Table) -> pa.Table:
        keys, nodes = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=np.uint64) for c in ("keys", "nodes"))
        if not table["known"][0].as_py():
            order = np.argsort(keys)
            keys, nodes = keys[order], nodes[order]
            same = keys[1:] == keys[:-1]
            several = np.append(same, False) | np.append(False, same)
            keys, nodes = keys[several], nodes[several]
        return pa.table([pa.array(signed(keys)), pa.array(signed(nodes))], names=["shingle", "node"])

    sent = map_batches(docs.select("text"), send, "known boolean, bucket long, keys binary, nodes binary")
    return sent.groupBy("known", "bucket").applyInArrow(meet, "shingle long, node long").distinct()


def _overlap_bound(left: pa.Array, right: pa.Array) -> list[int]:
    """Sum of the smaller coordinates of each pair of points. The groups of
    the larger point are added up to those of the smaller one."""
    out = []
    for pair in zip(left, right, strict=True):
        a, b = sorted((np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in pair), key=len)
        if len(a) < len(b):
            b = b.reshape(-1, len(a)).sum(axis=0)
        out.append(int(np.minimum(a, b).sum()))
    return out


def _overlaps(points: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum of the smaller coordinates of the points (rows of ``points``) at
    ``left`` and ``right``, for some pairs at a time. All pairs of a block at
    once would take hundreds of megabytes."""
    out, step = np.empty(len(left), dtype=np.int64), max(1, COMPARED_COORDINATES // points.shape[1])
    for k in range(0, len(left), step):
        part = slice(k, k + step)
        out[part] = np.minimum(points[left[part]], points[right[part]]).sum(axis=1, dtype=np.int64)
    return out


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (nodes ``a`` and ``b``) that are similar: first by
    their sizes and points, then by their shingles."""

    def bound(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            yield pa.array(_overlap_bound(left, right), pa.int64())

    sides = [nodes.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("point").alias(f"point_{s}"), *(F.col(k).alias(f"{k}_{s}") for k in KEY)) for s in "ab"]
    near = pairs.join(sides[0], "a").join(sides[1], "b").where("4 * n_a >= 3 * n_b and 4 * n_b >= 3 * n_a")
    near = near.where(7 * F.arrow_udf(bound, "long")("point_a", "point_b") >= 3 * (F.col("n_a") + F.col("n_b"))).drop("point_a", "point_b", "n_a", "n_b")
    near = stored(near, "near-pairs")
    wanted = stored(near.select("doc_a", "version_a").union(near.select("doc_b", "version_b")).toDF(*KEY).distinct(), "wanted")

    def sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batch.column(0)):
            own = list(shingle_sets(part))
            columns = [pa.array(signed(np.concatenate([_node(x) for x in own]))), pa.array([x.tobytes() for x in own], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "shingles"])

    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out = []
            for x, y in zip(left, right, strict=True):
                both = np.sort(np.concatenate([np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y)]))
                common = int((both[1:] == both[:-1]).sum())
                out.append(100 * common >= 75 * (len(both) - common))
            yield pa.array(out, pa.bool_())

    found = map_batches(docs.select(*KEY, "text").join(wanted, KEY).select("text"), sets, "node long, shingles binary")
    found = stored(found.dropDuplicates(["node"]), "shingle-sets")
    both = near.select("a", "b")
    for side in "ab":
        both = both.join(found.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return both.where(F.arrow_udf(similar, "boolean")("set_a", "set_b")).select("a", "b")


def _near_boxes(apart: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of boxes (``root_a``, ``root_b``, their ``size`` and ``only``
    node) that share a shingle and whose corners leave room for a similarity
    of 0.75 between sets of at least their smallest sizes. A box of one node
    has that node's point as its corner, with all its coordinates.

    The boxes that share a shingle are compared with each other in blocks, so
    that only the pairs that pass leave a task. Shingles with the same boxes,
    such as those of one common line, are looked at once."""
    corner = F.array(*(F.max(F.col("coarse")[i]) for i in range(COARSE))).alias("corner")
    inside = apart.select("node", "root").distinct().join(nodes.select("node", "n", "coarse"), "node").groupBy("root")
    boxes = stored(inside.agg(F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("size"), F.min("node").alias("only"), corner), "boxes")
    points = nodes.select(F.col("node").alias("only"), _folded("point").alias("point"))
    boxes = boxes.join(points, "only").withColumn("point", F.when(F.col("size") == 1, F.col("point")))

    owners = stored(apart.select("shingle", "root").distinct(), "owners")
    same = [F.count("*").alias("k"), *(F.bit_xor(F.xxhash64("root", F.lit(seed))).alias(f"h{seed}") for seed in (1, 2))]
    groups = owners.groupBy("shingle").agg(*same).groupBy("k", "h1", "h2").agg(F.min("shingle").alias("shingle"))
    groups = stored(groups.select("shingle", "k", F.ceil(F.col("k") / BLOCK_BOXES).cast("int").alias("blocks")), "groups")
    buckets = (groups.where("blocks = 1").agg(F.sum("k")).first()[0] or 0) // BUCKET_ROWS + 1

    # Block x meets itself and every other block y, in the cell of both.
    own, every = F.pmod(F.xxhash64("root"), "blocks").cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = F.transform(every, lambda y: F.struct(F.least(own, y).alias("i"), F.greatest(own, y).alias("j")))
    dealt = owners.join(groups, "shingle").select("shingle", "root", "blocks", own.alias("own"), F.explode(cells).alias("cell"))
    bucket = F.when(F.col("blocks") > 1, F.xxhash64("shingle", "cell")).otherwise(F.pmod(F.xxhash64("shingle"), F.lit(buckets)))
    dealt = dealt.select(bucket.alias("bucket"), "shingle", "own", "cell.*", "root").join(boxes, "root")
    schema = {f"{c}_{s}": pa.int64() for s in "ab" for c in ("root", "size", "only")}

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("shingle", "i", "j", "root")])
        shingle, i, j, own, root, size, only, least, most = (table[c].to_numpy().astype(np.int64) for c in ("shingle", "i", "j", "own", "root", "size", "only", "least", "most"))
        corners = matrix(table["corner"]).astype(np.int32)
        single, at = np.flatnonzero(size == 1), np.cumsum(size == 1) - 1
        points = np.frombuffer(b"".join(table["point"].take(pa.array(single)).to_pylist()), dtype=np.uint32).reshape(-1, GROUPS)
        first = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])))
        sizes, found = np.diff(np.append(first, len(root))), [np.zeros((2, 0), dtype=np.int64)]
        for k in np.unique(sizes[sizes > 1]).tolist():  # all groups of one size at once
            left, right = np.triu_indices(k, 1)
            starts, step = first[sizes == k], max(1, COMPARED_PAIRS // len(left))
            for part in range(0, len(starts), step):
                a, b = ((starts[part : part + step, None] + side).ravel() for side in (left, right))
                fits = ((i[a] == j[a]) | (own[a] != own[b])) & (4 * most[a] >= 3 * least[b]) & (4 * most[b] >= 3 * least[a])
                a, b = a[fits], b[fits]
                fits = 7 * _overlaps(corners, a, b) >= 3 * (least[a] + least[b])
                a, b = a[fits], b[fits]
                both = np.flatnonzero((size[a] == 1) & (size[b] == 1))
                overlap = _overlaps(points, at[a[both]], at[b[both]])
                fits = np.ones(len(a), dtype=bool)
                fits[both] = 7 * overlap >= 3 * (least[a[both]] + least[b[both]])
                found.append(np.stack((a[fits], b[fits])))
        a, b = np.concatenate(found, axis=1)
        return table_of(schema, [c[x] for x in (a, b) for c in (root, size, only)])

    columns = ", ".join(f"{c} long" for c in schema)
    return dealt.groupBy("bucket").applyInArrow(meet, columns).distinct()


def _folded(point: str) -> Column:
    """The shingles in each of ``GROUPS`` groups, whatever the set's size."""

    def folded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for points in batches:
            yield pa.array([np.frombuffer(x.as_buffer(), dtype=np.uint8).reshape(-1, GROUPS).sum(axis=0, dtype=np.uint32).tobytes() for x in points], pa.binary())

    return F.arrow_udf(folded, "binary")(point)


def _across_boxes(near: DataFrame, placed: DataFrame, nodes: DataFrame, closest: int | None = None) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) from two boxes whose points may overlap
    enough. ``near`` has the pairs of boxes and their sizes.

    The larger box is the host of the smaller one's nodes, its guests. A host
    and all its guests are compared in blocks, and only pairs that pass leave
    a block. With ``closest``, no more than that many leave it for each guest,
    those that overlap most, along with their boxes (``root_a``, ``root_b``)
    and whether others were ``cut``."""
    first = F.struct("size_a", "root_a") > F.struct("size_b", "root_b")
    met = stored(near.select(F.when(first, F.col("root_a")).otherwise(F.col("root_b")).alias("host"), F.when(first, F.col("root_b")).otherwise(F.col("root_a")).alias("root")), "hosts")
    guests = met.join(placed, "root").select("host", "root", "node", F.lit(True).alias("guest"))
    homes = placed.join(met.select("host").distinct(), placed["root"] == F.col("host")).select("host", "root", "node", F.lit(False).alias("guest"))
    rows = stored(guests.union(homes), "guests")
    blocks = [(F.floor(F.count_if(c) / BLOCK_NODES) + 1).cast("int").alias(name) for c, name in ((~F.col("guest"), "homes"), (F.col("guest"), "guests"))]
    blocks = stored(rows.groupBy("host").agg(*blocks), "blocks")
    buckets = rows.count() // (8 * BLOCK_NODES) + 1

    def block(of_guest: bool, count: str) -> Column:
        """The row's own block, or every block that it has to meet."""
        own = F.array(F.pmod(F.xxhash64("node"), F.col(count)).cast("int"))
        return F.explode(F.when(F.col("guest") == of_guest, own).otherwise(F.sequence(F.lit(0), F.col(count) - 1)))

    points = nodes.select("node", "n", _folded("point").alias("point"))
    dealt = rows.join(blocks, "host").withColumn("i", block(False, "homes")).withColumn("j", block(True, "guests"))
    bucket = F.when((F.col("homes") > 1) | (F.col("guests") > 1), F.xxhash64("host", "i", "j")).otherwise(F.pmod(F.xxhash64("host"), F.lit(buckets)))
    dealt = dealt.select(bucket.alias("bucket"), "host", "root", "i", "j", "guest", "node").join(points, "node")
    schema = {"a": pa.int64(), "b": pa.int64(), "root_a": pa.int64(), "root_b": pa.int64(), "cut": pa.bool_()}

    def meet(table: pa.Table) -> pa.Table:
        host, root, i, j, guest, node, n = (table[c].to_numpy() for c in ("host", "root", "i", "j", "guest", "node", "n"))
        point = np.frombuffer(b"".join(table["point"].to_pylist()), dtype=np.uint32).reshape(-1, GROUPS)
        if point.max() < 256:
            point = point.astype(np.uint8)
        order, n = np.lexsort((j, i, host)), n.astype(np.int64)
        cuts = np.flatnonzero(np.any([c[order][1:] != c[order][:-1] for c in (host, i, j)], axis=0)) + 1
        pairs, cut = [np.zeros((2, 0), dtype=np.int64)], [np.zeros(0, dtype=bool)]
        for group in np.split(order, cuts):
            home = group[~guest[group]]
            home = home[np.argsort(n[home])]
            for one in group[guest[group]]:
                low, high = np.searchsorted(4 * n[home], 3 * n[one]), np.searchsorted(3 * n[home], 4 * n[one], "right")
                near = home[low:high]
                overlap, both = np.minimum(point[near], point[one]).sum(axis=1, dtype=np.int64), n[near] + n[one]
                fits = 7 * overlap >= 3 * both
                near, overlap, both = near[fits], overlap[fits], both[fits]
                several = closest is not None and len(near) > closest
                if several:
                    near = near[np.argsort(-overlap / both, kind="stable")[:closest]]
                pairs.append(np.stack((near, np.full(len(near), one))))
                cut.append(np.full(len(near), several))
        home, one = np.concatenate(pairs, axis=1)
        low, high = np.minimum(host[one], root[one]), np.maximum(host[one], root[one])
        return table_of(schema, [node[home], node[one], low, high, np.concatenate(cut)])

    found = dealt.groupBy("bucket").applyInArrow(meet, "a long, b long, root_a long, root_b long, cut boolean")
    return found if closest else found.select("a", "b")


def _join_boxes(members: DataFrame, roots: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``roots`` after all links between nodes that share a first shingle but
    no root.

    Nodes with one root are a box. Boxes are compared first, by their sizes
    and by the largest coordinates of their points, and then the nodes of
    boxes that may overlap. One link joins two boxes, so each node is first
    compared with the closest nodes of another box. Only boxes that are still
    apart after that are compared in full: two large boxes of near copies have
    as many links as the product of their sizes."""
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).select("shingle", "node", "root")
    placed = stored(placed, "placed")
    split = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("shingle")
    apart = stored(placed.join(stored(split, "split"), "shingle"), "apart")
    near = stored(_near_boxes(apart, nodes), "near-boxes")
    inside = stored(apart.select("node", "root").distinct(), "box-nodes")

    several = near.where("size_a > 1 or size_b > 1")
    closest = stored(_across_boxes(several, inside, nodes, CLOSEST), "closest")
    single = near.where("size_a = 1 and size_b = 1").select(F.col("only_a").alias("a"), F.col("only_b").alias("b"))
    links = stored(_linked(single.union(closest.select("a", "b")), nodes, docs), "links")
    joined = stored(connected_components(roots.toDF("a", "b").union(links)), "roots")

    rest = several.join(closest.where("cut").select("root_a", "root_b").distinct(), ["root_a", "root_b"])
    for side in "ab":
        now = joined.select(F.col("node").alias(f"root_{side}"), F.col("root").alias(f"now_{side}"))
        rest = rest.join(now, f"root_{side}", "left").withColumn(f"now_{side}", F.coalesce(f"now_{side}", f"root_{side}"))
    rest = stored(rest.where("now_a != now_b"), "boxes-apart")
    if rest.isEmpty():
        return joined
    links = stored(_linked(_across_boxes(rest, inside, nodes), nodes, docs), "links")
    return stored(connected_components(joined.toDF("a", "b").union(links)), "roots")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more over
    distinct five-word shingles, A-Z taken as a-z.

    ``docs`` is as from ``keyed``. Returns for each of its rows ``doc``,
    ``version``, ``n_shingles`` and ``component_id``, the smallest id that can
    be reached by links, the row's own included. A NULL id is the smallest long. Documents with fewer than
    five words have their whole sequence as one shingle. NULL texts and texts
    without words have none and are linked with nothing.
    """
    ship_code(docs.sparkSession)
    sets = stored(_sets(docs), "sets")
    one = F.min(F.struct(*KEY, "n", "point", "coarse")).alias("one")
    nodes = stored(sets.where("n > 0").groupBy("node").agg(one).select("node", "one.*"), "nodes")
    keys = sets.agg(F.sum(F.col("n") / 4 + 1)).first()[0] or 0
    members = stored(_members(docs, frequent_shingles(docs), int(keys // BUCKET_KEYS) + 1), "members")

    # First each node is compared with the leading node of its shingles, then
    # what still lies apart although it shares a shingle.
    lead = stored(members.groupBy("shingle").agg(F.min("node").alias("lead")), "leads")
    pairs = members.join(lead, "shingle").where("node != lead").select(F.col("node").alias("a"), F.col("lead").alias("b")).distinct()
    links = stored(_linked(pairs, nodes, docs), "links")
    roots = stored(connected_components(links), "roots")
    roots = _join_boxes(members, roots, nodes, docs)

    grouped = sets.select(*KEY, "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = stored(grouped, "grouped")
    smallest = stored(grouped.where("n > 0").groupBy("root").agg(F.min("doc").alias("smallest")), "smallest")
    found = grouped.join(smallest, "root", "left")
    return found.select(*KEY, F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the
    smallest id, with all its columns. Rows that repeat an id and its text are
    one document. Documents without words all stay."""
    rows = keyed(docs)
    kept = near_duplicate_groups(rows).where("doc = component_id").select(*KEY).distinct()
    return rows.join(stored(kept, "kept"), KEY).dropDuplicates(KEY).select("row.*")


def near_duplicate_groups_job(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = keyed(read_table(spark, tables, "documents").select("doc_id", "text"))
    return near_duplicate_groups(docs).select(F.col("doc").alias("doc_id"), "n_shingles", "component_id")
