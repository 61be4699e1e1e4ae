"""Token alignment, source mixing and whitening against plain versions of the
same rules. All texts, sources and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import alignment, mixing, whitening


def spans(tokens: list[bytes], ids: list[int]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(tokens[i])))
        at += len(tokens[i])
    return out


@pytest.mark.parametrize("max_pairs", [1 << 20, 40, 0])
def test_alignment_equals_pairwise_comparison(spark, max_pairs):
    import sentencepiece
    from tokenizers import Tokenizer

    vocabulary, model = alignment.read_tokenizers()
    first = Tokenizer.from_str(vocabulary)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [alignment.byte_tokens(vocabulary), alignment.piece_tokens(second)]
    random.seed(3)
    words = ["token", "izers", "unbelievable", "naïve", "漢字", "😀", "x\ty", "  ", "\n", "<s>", "<|endoftext|>", "1234", "don't"]
    texts = [" ".join(random.choices(words, k=random.randint(1, 12))) for _ in range(30)]
    texts += [texts[0]] * 5 + [None, "", " ", "has ▁ inside", "<0x41>", "a" * 500]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, texts[3], 7), (None, texts[4], 7)]

    linked, plain, found = Counter(), [], []
    for doc_id, text, _ in rows:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if any(b"".join(t[i] for i in ids) != (" " + text).encode() for t, ids in zip(tokens, (a, b)) if text):
            a, b = [], []
        a, b = spans(tokens[0], a), spans(tokens[1], b)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        groups = []
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            start = groups[-1][0] if groups else 0
            groups.append((end, "|".join(",".join(str(x[0]) for x in side if start < x[2] <= end) for side in (a, b))))
        linked.update(set(links))
        text_of_groups = ";".join(g for _, g in groups)
        plain.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(text_of_groups.encode()).hexdigest() if a else ""))
    best = defaultdict(int)
    for (a, _), n in linked.items():
        best[a] = max(best[a], n)
    want = [(i, na, nb, g, len(l), sum(linked[p] == best[p[0]] for p in l), sum(linked[p] for p in l), s, 7) for i, na, nb, g, l, s in plain]

    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(3)
    aligned, pairs = alignment.align_tokenizers(docs, vocabulary, model, max_pairs)
    for r in aligned.collect():
        found.append((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256, r.key))
    assert sorted(found, key=str) == sorted(want, key=str)
    assert {(r.a, r.b): r.n_documents for r in pairs.collect()} == linked


def test_alignment_of_nothing(spark):
    for rows in ([], [(1, None), (2, "")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        aligned, pairs = alignment.align_tokenizers(docs, *alignment.read_tokenizers())
        assert [r.n_links for r in aligned.collect()] == [0] * len(rows) and pairs.count() == 0


def water_filling(sizes: list[int], weights: list[float], epochs: float) -> list[float]:
    """Shares by weight, taking the excess of one source after the other."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        level = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if level * weights[i] > epochs * sizes[i]}
        for i in over or open_:
            targets[i] = epochs * sizes[i] if over else level * weights[i]
        left -= sum(targets[i] for i in over)
        open_ = open_ - over if over else set()
    return targets


def test_sources_are_mixed_to_their_targets(spark):
    random.seed(1)
    names = ["a", "B", "é", "\U0001f600", "￮", "zz", "", None]
    rows = [(i, random.choice(names[:-2]), random.choice([None, 0, 1, 30, 400])) for i in range(6000)]
    rows += [(i, "a", 900) for i in range(3000)] + [(1, "", 5), (1, "", 5), (None, None, 50_000), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumns({"taken": F.lit("x"), "weight": F.lit(1), "part": F.lit(2)}).repartition(4)
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, (1, 2, 3)))
    assert mixed.columns == ["doc_id", "source", "size", "weight", "part", "source_size", "target", "taken"]
    ordered = [*sorted((n for n in names if n is not None)), None]
    sizes = [sum(s or 0 for _, n, s in rows if n == name) for name in ordered]
    targets = dict(zip(ordered, water_filling(sizes, [1 + i % 3 for i in range(len(ordered))], 3.0), strict=True))
    found = mixed.collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in found) == Counter(rows)
    for name, size in zip(ordered, sizes, strict=True):
        own = [r for r in found if r.source == name]
        assert own[0].source_size == size and own[0].target == pytest.approx(targets[name])
        assert sum(r.taken for r in own) == pytest.approx(targets[name], abs=1 + len(own) / 1000)
        assert sum((r.taken % r["size"] > 0) for r in own if r["size"]) <= 1 + len(own) / 500
    assert all(0 <= r.taken <= 3 * (r["size"] or 0) for r in found)
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, found))
    other = mixing.mix_sources(docs, mixing.cycled_weights(docs, (1, 2, 3)), seed=5).collect()
    assert Counter(map(tuple, other)) != Counter(map(tuple, found))


def test_mixed_texts_have_the_words_that_were_taken(spark):
    texts = ["one two  three\nfour", "five", None, "", "six seven"]
    docs = spark.createDataFrame([(i, "s" if i else None, t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    docs = docs.withColumn("size", mixing.word_count("text"))
    assert [r["size"] for r in docs.orderBy("doc_id").collect()] == [4, 1, 0, 0, 2]
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, (1, 3)), total=9)
    words = defaultdict(int)
    for r in mixing.repeat_texts(mixed).collect():
        words[r.doc_id] += len(r.text.split())
        assert texts[r.doc_id].split()[: len(r.text.split())] == r.text.split()
    assert {r.doc_id: r.taken for r in mixed.collect() if r.taken} == words
    empty = docs.where("false")
    assert mixing.mix_sources(empty, mixing.cycled_weights(empty, (1, 2))).count() == 0
    assert [r.taken for r in mixing.mix_sources(docs.where("size = 0"), mixing.cycled_weights(docs, (1, 2))).collect()] == [0, 0]


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    x = (rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1, x[1].tolist()), (None, x[2].tolist())]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("n", F.lit("x")).repartition(3)
    found = sorted(whitening.whiten_vectors(table, 4).collect(), key=lambda r: (r.vec_id is None, r.vec_id))
    assert [r.vec_id for r in found] == [0, 1, 1, *range(2, 300), None]
    whole = np.floor(64 * x.astype(float)).astype(np.int64) + 1_000_000
    fitted = np.unique(whole, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    for row in found[:1] + found[3:-1]:
        own = whole[row.vec_id]
        assert (row.n, int(row.deviation)) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums, strict=True)))
        want = (own - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.abs(row.whitened) == pytest.approx(np.abs(want), rel=1e-6, abs=1e-6)
        assert row.explained == pytest.approx((values[::-1] / values.sum())[:4]) and row.identity_error < 1e-9
    kept = np.array([r.whitened for r in found])[np.unique(whole[[r.vec_id if r.vec_id is not None else 2 for r in found]], axis=0, return_index=True)[1]]
    assert np.cov(kept.T, bias=True) == pytest.approx(np.eye(4), abs=1e-6)


def test_vectors_without_variance_and_of_several_lengths(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    same = whitening.whiten_vectors(spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], schema)).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in same] == [(1, 0, [])] * 2
    mixed = [(1, [0.5]), (2, [1.5]), (3, [0.0, 1.0]), (4, [3e9, 1.0])]
    found = {r.vec_id: r for r in whitening.whiten_vectors(spark.createDataFrame(mixed, schema)).collect()}
    assert all(np.abs(r.whitened) == pytest.approx([1.0]) for r in found.values())
    assert int(found[3].deviation) == (64 * 3_000_000_000) ** 2


@pytest.mark.parametrize("values", [[3.0, 1.0], [2.0, 2.0, 2.0], [5.0, 1e-9, 1e-9, 0.0], [1.0, 2.0, 2.0, 2.0 + 1e-13, 9.0], list(np.geomspace(1, 1e-12, 40))])
def test_eigenvectors_of_difficult_spectra(values):
    n = len(values)
    basis = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))[0]
    a = basis * values @ basis.T
    vectors = whitening.eigenvectors((a + a.T) / 2)
    assert vectors.T @ vectors == pytest.approx(np.eye(n), abs=1e-12)
    diagonal = vectors.T @ a @ vectors
    assert diagonal - np.diag(np.diag(diagonal)) == pytest.approx(np.zeros((n, n)), abs=1e-13 * max(values))
    assert sorted(np.diag(diagonal)) == pytest.approx(sorted(values), abs=1e-13 * max(values))
