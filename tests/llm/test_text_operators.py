"""Operators on documents against plain Python versions of the same rules.
All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import bpe, byte_repeats, language_model, near_duplicates, packing, repeats, substrings, toxicity
from churnscope.llm.run_index import repeated_starts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, start string, n int, spans string"  # names the operators use inside


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def passages(seed: int, documents: int = 40) -> list[tuple]:
    """Random texts that share passages, with odd rows among them."""
    random.seed(seed)
    vocabulary = [f"w{i}é" for i in range(60)] + ["The", "the"]
    shared = [" ".join(random.choices(vocabulary, k=90)) for _ in range(3)]
    rows = []
    for doc_id in range(documents):
        parts = [" ".join(random.choices(vocabulary, k=random.randint(0, 80))) for _ in range(2)]
        rows.append((doc_id, random.choice(["\n", " \t"]).join([parts[0], random.choice(shared)[random.randint(0, 60) :], parts[1]])))
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, None), (103, ""), (104, " \n "), (105, "one two"), (106, "ONE two"), (107, "x " * 500)]
    rows += [(108, rows[5][1] + " more"), (108, "same id, other text " * 30), (None, rows[6][1])]
    return [(i, t, "a", 1, "b") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(passages(1), SCHEMA).repartition(3)


def repeating_passages() -> list[tuple]:
    """Documents that hold a passage of an earlier one several times, between
    the same words each time, in one text and in two texts with the same id."""
    random.seed(8)
    rows = []
    for i in range(0, 60, 3):
        before, passage, after, other = (" ".join(f"r{random.randrange(10**6)}" for _ in range(n)) for n in (30, 20 + i // 3, 30, 30))
        block = f"{before} {passage} {after}"
        rows += [(i, f"{other} {passage} {other}"), (i + 1, f"{block} {block} x {block}"), (i + 1, f"y {block}")]
    return [(i, t, "a", 1, "b") for i, t in rows]


@pytest.mark.parametrize("rows", [passages(1), repeating_passages()], ids=["random", "repeating"])
def test_words_of_earlier_documents_go(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    first, length = {}, 20
    rows = [(r.doc_id if r.doc_id is not None else -1, WORD.findall(r.text or "")) for r in docs.collect()]
    for doc_id, own in sorted(rows, key=lambda r: r[0]):
        for i in range(len(own) - length + 1):
            first.setdefault(tuple(own[i : i + length]), doc_id)
    want = []
    for doc_id, own in rows:
        gone = {j for i in range(len(own) - length + 1) if first[tuple(own[i : i + length])] < doc_id for j in range(i, i + length)}
        want.append((doc_id, len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)))
    cut = substrings.remove_repeated_passages(docs, length)
    assert cut.columns == ["doc_id", "text", "start", "n", "spans", "n_words", "n_removed"]
    got = [(r.doc_id if r.doc_id is not None else -1, r.n_words, r.n_removed, r.text) for r in cut.collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("max_indexed", [2000, 1])
def test_repeated_strings_are_found_with_and_without_the_index(spark, docs, max_indexed):
    length = 40
    texts = [(r.text or "").encode() for r in docs.collect()]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    want = Counter()
    for text in texts:
        want[len({j for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for j in range(i, i + length)})] += 1
    rows, windows = repeats.keyed(docs), byte_repeats.byte_windows(length)
    found = repeats.with_spans(rows, byte_repeats.repeated_strings(rows, windows, max_indexed)).select("spans").collect()
    got = Counter(len({j for s in r.spans or [] for j in range(s.start, s.start + s.n - 1 + length)}) for r in found)
    assert got == want
    if max_indexed > 1:
        assert Counter(r.n_removed for r in byte_repeats.remove_repeated_strings(docs, length).collect()) == want


def test_run_index_marks_strings_that_start_elsewhere():
    random.seed(5)
    for length in (3, 8):
        strings = [bytes(random.choices(b"ab", k=random.randint(length, 60))) for _ in range(12)]
        counts = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
        want = [[i for i in range(len(s) - length + 1) if counts[s[i : i + length]] > 1] for s in strings]
        assert [x.tolist() for x in repeated_starts(strings, [len(s) - length + 1 for s in strings], length)] == want


def test_near_duplicates_are_linked_exactly(spark):
    random.seed(2)
    rows = []
    for group in range(12):
        base = random.choices([f"v{i}" for i in range(300)], k=random.choice([4, 8, 60, 200]))
        for copy in range(4):
            own = [w if random.random() > 0.02 * copy else "new" for w in base]
            rows.append((group * 10 + copy, " ".join(own).upper() if copy == 1 else "\n".join(own)))
    rows += [(900, None), (901, ""), (902, "alone"), (903, "Alone"), (903, "Alone"), (None, "alone")]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = [i if i is not None else repeats._NO_ID for i, _ in rows]
    smallest = {g: min(i for i, h in zip(ids, group, strict=True) if h == g) for g in group}
    want = sorted((i, len(s), smallest[g]) for i, s, g in zip(ids, sets, group, strict=True))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(repeats.keyed(docs)).drop("version").collect())) == want
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert len(kept) == len({(smallest[g], i if not s else None) for i, s, g in zip(ids, sets, group, strict=True)})


@pytest.mark.parametrize("texts", [["just one text of seven words here"], ["a b c d e f", "g h i j k l"], ["a b", "c d e f g h", None, ""]])
def test_documents_without_a_common_shingle_stay_apart(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(repeats.keyed(docs)).collect()
    assert sorted((r.doc, r.component_id) for r in found) == [(i, i) for i in range(len(texts))]


def test_all_pairs_of_a_block_are_compared_in_little_memory():
    points = np.random.default_rng(5).integers(0, 9, (near_duplicates.BLOCK_BOXES, near_duplicates.GROUPS), dtype=np.uint32)
    left, right = np.triu_indices(len(points), 1)
    tracemalloc.start()
    found = near_duplicates._overlaps(points, left, right)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 << 20
    some = range(0, len(left), 997)
    assert [found[k] for k in some] == [np.minimum(points[left[k]], points[right[k]]).sum() for k in some]


@pytest.mark.parametrize("block", [3, 1000])
def test_boxes_are_compared_completely_in_blocks_of_any_size(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block)
    rng = np.random.default_rng(5)
    base, points, root = rng.integers(0, 3, 512), {}, {}
    for node in range(40):
        point = np.maximum(base + rng.integers(-1, 2, 512) * (rng.random(512) < 0.1 * (node % 8)), 0)
        points[node] = point if node % 3 else point.reshape(2, 256).sum(axis=0)
        root[node] = 0 if node < 20 else 20 if node < 30 else node
    size = {r: list(root.values()).count(r) for r in root.values()}
    boxes = [(a, b, size[a], size[b]) for a in size for b in size if a < b and max(size[a], size[b]) > 1]
    n = {node: int(p.sum()) for node, p in points.items()}
    folded = {node: p.reshape(-1, 256).sum(axis=0) for node, p in points.items()}
    want = {
        (a, b) for a in n for b in n if a < b and (root[a], root[b]) in {x[:2] for x in boxes}
        and 7 * np.minimum(folded[a], folded[b]).sum() >= 3 * (n[a] + n[b]) and 4 * min(n[a], n[b]) >= 3 * max(n[a], n[b])
    }
    nodes = spark.createDataFrame([(i, n[i], bytearray(p.astype(np.uint8).tobytes())) for i, p in points.items()], "node long, n int, point binary")
    near = spark.createDataFrame(boxes, "root_a long, root_b long, size_a long, size_b long")
    found = near_duplicates._across_boxes(near, spark.createDataFrame(list(root.items()), "node long, root long"), nodes).collect()
    assert want and len(found) == len(want)
    assert {(min(r), max(r)) for r in found} == want


def test_two_large_boxes_of_near_copies_send_few_pairs(spark):
    point = bytearray(np.full(256, 2, dtype=np.uint8).tobytes())
    nodes = spark.createDataFrame([(i, 512, point) for i in range(70)], "node long, n int, point binary")
    placed = spark.createDataFrame([(i, 0 if i < 40 else 40) for i in range(70)], "node long, root long")
    near = spark.createDataFrame([(0, 40, 40, 30)], "root_a long, root_b long, size_a long, size_b long")
    found = near_duplicates._across_boxes(near, placed, nodes, closest=3).collect()
    assert len(found) == 30 * 3 and {r.b for r in found} == set(range(40, 70))
    assert {(r.root_a, r.root_b, r.cut) for r in found} == {(0, 40, True)}


def test_boxes_are_joined_by_any_of_their_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CLOSEST", 1)
    random.seed(11)
    base, texts = [f"v{i}" for i in range(120)], []
    for _ in range(150):  # made up for this test: each text changes a few words of one of three others
        own = list(random.choice(texts[:3]) if len(texts) > 2 else base)
        for k in random.sample(range(120), random.choice([1, 2, 3, 4])):
            own[k] = f"new{random.randrange(40)}"
        texts.append(own)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    want = [group.index(g) for g in group]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = {r.doc: r.component_id for r in near_duplicates.near_duplicate_groups(repeats.keyed(docs)).collect()}
    assert [found[i] for i in range(len(texts))] == want and 1 < len(set(want)) < len(want)


def test_encoding_equals_the_library_and_decodes_back(spark, docs):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    random.seed(4)
    odd = [(i, "".join(random.choices("ab'strevl'd  \n\t 　.,!12é漢", k=i % 40))) for i in range(400)]
    regular = "".join("ab"[i.bit_count() % 2] for i in range(2048))  # polynomial hashes take it for its mirror image
    odd += [(998, regular), (999, regular.translate({97: 98, 98: 97}))]
    texts = spark.createDataFrame([*odd, (1000, "a" * 3000), (1001, None), (1001, "don't")], "doc_id long, text string")
    for row in texts.join(bpe.encode_documents(texts, ranks), "doc_id").where("doc_id < 1001").collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text)
        assert row.decoded == row.text.encode()


def test_every_token_is_packed_once_and_sequences_are_full(spark, docs):
    from tokenizers import Tokenizer

    vocabulary = packing.read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    want = Counter(tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (packing.END_ID,) for r in docs.where("doc_id < 108").collect())
    pieces = packing.pack_documents(docs, vocabulary, 64).collect()
    whole = {}
    for p in sorted(pieces, key=lambda p: p.start):
        if p.doc_id is not None and p.doc_id < 108:
            whole[p.doc_id] = whole.get(p.doc_id, ()) + tuple(np.frombuffer(p.ids, "<u2").tolist())
    assert Counter(whole.values()) == want
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(filled[i] == 64 for i in range(max(filled)))


def test_hilbert_neighbours_are_next_to_each_other():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(packing.hilbert_key(grid, bits=3))
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


def test_bigram_model_sums_to_one_and_beats_word_frequencies(spark):
    random.seed(6)
    chain = {i: random.sample(range(30), 3) for i in range(30)}  # each made-up word has three followers
    rows = []
    for doc_id in range(300):
        word, text = random.randrange(30), []
        for _ in range(30):
            text.append(f"q{word}")
            word = random.choice(chain[word])
        rows.append((doc_id, " ".join(text)))
    rows += [(300, None), (301, ""), (None, "q1 unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    counts = Counter(w for i, t in rows if i is not None and i % 5 != 1 for w in [*words(t), None])
    total = sum(counts.values())
    for doc_id, text in rows[:5] + rows[-3:]:
        own = [*words(text), None]
        row = scored[-1 if doc_id is None else doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own))
    held_out = [r for i, r in scored.items() if i % 5 == 1 and i < 300]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_toxic_words_are_learned(spark):
    random.seed(7)
    rows, marks = [], []
    for doc_id in range(400):
        toxic = doc_id % 4 == 0
        text = random.choices([f"n{i}" for i in range(80)], k=30) + ["Grumbleworth"] * toxic  # a made-up insult
        random.shuffle(text)
        rows.append((doc_id, " ".join(text), 0.5))
        marks.append((doc_id, int(toxic)))
    rows += [(500, None, 0.5), (501, "", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([*marks, (None, 1), (500, None)], "doc_id long, toxic int")
    weights = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 200)
    scored = toxicity.score_toxicity(docs, weights)
    assert scored.columns == ["doc_id", "text", "toxicity"]
    for row in scored.where("doc_id >= 200").collect():
        assert (row.toxicity >= toxicity.THRESHOLD) == (row.doc_id < 400 and row.doc_id % 4 == 0)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    ranks = {bytes([b]): b for b in range(256)}
    assert substrings.remove_repeated_passages(docs).count() == 0
    assert byte_repeats.remove_repeated_strings(docs).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).count() == 0
    assert bpe.encode_documents(docs, ranks).count() == 0
    assert packing.pack_documents(docs, packing.read_vocabulary()).count() == 0
    assert language_model.score_texts(docs, F.lit(True)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, F.lit(True))).count() == 0
