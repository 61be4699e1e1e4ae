"""Vector search, vector duplicates and web archives on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import neighbours, vector_duplicates, warc
from churnscope.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    vectors = random.standard_normal((300, 16))
    for start in range(0, 60, 6):  # groups of near copies
        vectors[start : start + 6] = vectors[start] + 0.02 * random.standard_normal((6, 16))
    vectors[70:75] = vectors[70]  # and of equal vectors
    table = [(i, v.astype(np.float32).tolist(), i % 2 if i >= 75 else 0) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3, [None] + [1.0] * 15]
    return [*table, *((400 + i, v, 0) for i, v in enumerate(odd)), (500, table[0][1], None)]


def usable(rows):
    return [r for r in rows if r[0] < 400 or r[0] == 500]


def test_search_finds_nearly_all_nearest_neighbours(spark, rows):
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    good = usable(rows)
    x, ids = np.array([r[1] for r in good]), np.array([r[0] for r in good])
    hits = 0
    queries = ids[ids % 10 == 0]
    for query in queries:
        distance = np.sqrt(((x - x[ids == query]) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        assert all(r.score == pytest.approx(distance[ids == r.vec_id][0]) for r in own)
        hits += len({r.vec_id for r in own} & set(ids[np.argsort(distance)[:10]]))
    assert hits >= 0.9 * 10 * len(queries)


def test_search_with_fewer_vectors_than_asked_for_returns_all(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, [0.0, 1.0], 0)], SCHEMA)
    found = neighbours.nearest_neighbours(few, F.col("vec_id") == 1).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 2), (2, 3)]
    assert neighbours.nearest_neighbours(few.limit(0), F.lit(True)).count() == 0


def test_vector_duplicates_equal_all_comparisons(spark, rows):
    good = [r for r in usable(rows) if r[2] is not None]
    x, labels = np.array([r[1] for r in good]), np.array([r[2] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    links = {r[0]: int(n) for r, n in zip(good, linked.sum(axis=1), strict=True)}
    found = vector_duplicates.vector_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: r.n_links for r in found} == {r[0]: links.get(r[0], 0) for r in rows}
    component = {r.vec_id: r.component_id for r in found}
    assert all(component[i] == i - i % 6 for i in range(60)) and all(component[i] == 70 for i in range(70, 75))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert vector_duplicates.vector_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_groups_with_links_between_them_are_one(spark):
    random = np.random.default_rng(4)
    x = []
    for cosine in (0.985, 0.985, 0.97):  # the last two groups stay apart
        a, b = np.linalg.qr(random.standard_normal((16, 2)))[0].T
        for centre in (a, cosine * a + np.sqrt(1 - cosine**2) * b):
            x.append(centre + 0.002 * random.standard_normal((20, 16)))
    x = np.concatenate(x)
    found = vector_duplicates.vector_duplicates(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.98).sum(axis=1) - 1
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(i, links[i], i - i % (40 if i < 80 else 20)) for i in range(120)]


def test_rare_links_are_found(spark):
    random = np.random.default_rng(5)
    x = random.standard_normal((8_000, 24))
    x[1:60:2] = x[0:60:2] + 0.02 * random.standard_normal((30, 24))
    found = vector_duplicates.vector_duplicates(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA))
    linked = {r.vec_id: r.component_id for r in found.where("n_links > 0").collect()}
    assert len(linked) >= 0.95 * 60 and linked.items() <= {i: i - i % 2 for i in range(60)}.items()


def test_the_share_of_known_links(spark):
    roots = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3)], "node long, root long")
    links = spark.createDataFrame([(1, 2, 1.0), (3, 4, 1.0), (2, 3, 1.0), (1, 9, 1.0)], "a long, b long, cosine double")
    assert vector_duplicates._known_share(links, roots) == 0.5
    assert vector_duplicates._known_share(links.where("false"), roots) == 1


def test_a_search_that_misses_links_ends_with_an_error(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "ROUNDS", 1)
    with pytest.raises(RuntimeError, match="of the links"):
        vector_duplicates.vector_duplicates(spark.createDataFrame(rows[:60], SCHEMA), recall=1.01)


def test_vectors_of_each_length_are_compared_among_themselves(spark):
    rows = [(i, [1.0, float(i), 0.0], 0) for i in range(6)] + [(10, [1.0, 2.0], 0), (11, [1.0, 2.0], 0), (12, [2.0, -1.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 10).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 11), (2, 12)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.vector_duplicates(table).collect()}
    assert (found[10], found[11], found[12]) == ((1, 10), (1, 10), (0, 12))
    assert found[4] == (2, 2)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_pages_come_back_from_archives(spark, tmp_path):
    quoted = "a page that quotes\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3
    long = "é漢 long page \r\n" * 900
    rows = [(5, "same"), (3, "same"), (9, "same"), (1, None), (2, ""), (4, quoted), (6, long), (7, "WARC/1.1\r\n" * 50)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, html string"), folder, segment_bytes=700)
    records = warc.read_records(spark, folder)
    assert records.where("segment > 1").count() > 10
    found = {r.page_id: r for r in warc.reassemble(records).collect()}
    assert all(r.complete for r in found.values())
    for page_id, html in rows:
        row, payload = found[page_id], (html or "").encode()
        first = {5: 3, 9: 3, 2: 1}.get(page_id)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert (row.record_type, row.refers_to) == (("revisit", first) if first else ("response", None))
        assert row.payload is None if first else bytes(row.payload) == payload
    missing = warc.reassemble(records.where("segment != 2")).collect()
    assert {r.page_id for r in missing if not r.complete} == {6, 7}


def test_repeated_rows_of_a_long_page_come_back_one_by_one(spark, tmp_path):
    rows = [(6, "long page " * 300)] * 3 + [(8, "long page " * 300), (9, "other page " * 300), (9, "other page " * 300), (None, "third " * 300), (None, "third " * 300)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, html string"), folder, segment_bytes=700)
    found = warc.reassemble(warc.read_records(spark, folder)).collect()
    assert all(r.complete for r in found)
    got = sorted((r.page_id or 0, r.payload_bytes, r.refers_to or 0) for r in found)
    assert got == sorted((i or 0, len(html), 6 if i == 8 else 0) for i, html in rows)


def test_broken_chunked_bodies_are_refused():
    assert warc.unchunked(warc.chunked(b"x" * 40_000)) == b"x" * 40_000
    assert warc.unchunked(b"3;name=value\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"
    assert warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n") is None
    assert warc.unchunked(b"zz\r\nabc\r\n") is None
