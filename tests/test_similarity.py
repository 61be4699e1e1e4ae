"""Similar artists against a plain count of shared listeners."""

from __future__ import annotations

from fractions import Fraction

import pytest

from churnscope.operators import similarity


def _plays(spark, listeners):
    """Made-up plays: a set of artists per user, one of them repeated."""
    rows = [(user, "NextSong", artist) for user, artists in listeners.items() for artist in [*artists, *artists[:1]]]
    return spark.createDataFrame([*rows, ("u", "NextSong", None), ("u", "Home", "Nobody")], "user_id string, page string, artist string")


def _expected(listeners, k):
    users = {}
    for user, artists in listeners.items():
        for artist in artists:
            users.setdefault(artist, set()).add(user)
    out = set()
    for artist, own in users.items():
        scored = [(-Fraction(len(own & others), len(own | others)), other, len(own & others)) for other, others in users.items() if other != artist and own & others]
        out |= {(artist, rank, other, n, float(-score)) for rank, (score, other, n) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("block", [1024, 7])
def test_one_user_who_plays_everything_and_many_ties(spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "BLOCK_ARTISTS", block)
    names = [f"{'aÀz𝄞'[i % 4]}{i}" for i in range(60)]
    listeners = {"everything": names, "alone": ["Hermit"]}
    listeners |= {f"u{i}": sorted({names[i % 60], names[i * 7 % 60], names[i * i % 60]}) for i in range(90)}
    got = similarity.similar_artists(_plays(spark, listeners), k=4).collect()
    assert len(got) == 240
    assert {tuple(row) for row in got} == _expected(listeners, 4)


def test_long_lists_are_added_in_portions(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(similarity, "_PAIRS_AT_ONCE", 5)
    left, right = [[0, 1, 2], [2], [0, 2]], [[1, 3], [0, 1, 2, 3], [3]]
    counts = np.zeros((3, 4), np.int64)
    similarity._add_listeners(counts, pa.array(left, pa.list_(pa.int32())), pa.array(right, pa.list_(pa.int32())))
    assert counts.tolist() == [[0, 1, 0, 2], [0, 1, 0, 1], [1, 2, 1, 3]]


def test_no_plays_give_no_rows(spark):
    assert similarity.similar_artists(_plays(spark, {})).count() == 0
