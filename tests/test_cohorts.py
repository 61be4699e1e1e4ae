"""Cohort comparisons on small rows worked out by hand."""

from __future__ import annotations

import pytest

from churnscope.operators import cohorts

# Churners 1, 2, 3, 4 and 100: quartiles 2, 3 and 4, so the fences are -1 and
# 7 and 100 is an outlier. Others 10, 20 and -50: quartiles -20, 10 and 15, so
# the fences are -72.5 and 67.5 and nothing lies outside.
CHURNERS, OTHERS = [1.0, 2.0, 3.0, 4.0, 100.0], [10.0, 20.0, -50.0]


def test_cohort_values_give_zero_to_users_without_a_value(spark):
    labels = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0)], "user_id string, churned int")
    stat = spark.createDataFrame([("a", 1.5), ("b", None), ("z", 9.0)], "user_id string, adverts double")
    got = {tuple(r) for r in cohorts.cohort_values(labels, stat, "adverts").collect()}
    assert got == {("a", "churner", 1.5), ("b", "non-churner", 0.0), ("c", "non-churner", 0.0)}


def test_box_stats_separate_outliers_from_whiskers(spark):
    rows = [("churner", v) for v in CHURNERS] + [("non-churner", v) for v in OTHERS]
    values = spark.createDataFrame(rows, "cohort string, value double")
    got = {r.cohort: tuple(r)[1:] for r in cohorts.box_stats(values, ["cohort"]).collect()}
    assert got == {"churner": (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1), "non-churner": (3, -20.0, 10.0, 15.0, -50.0, 20.0, 0)}


def test_feature_cohort_summary_covers_every_feature_and_cohort(spark):
    rows = [(1, v, 7) for v in CHURNERS] + [(0, v, 8) for v in OTHERS]
    matrix = spark.createDataFrame(rows, "churned int, songs double, adverts long")
    got = {(r.feature, r.cohort): r for r in cohorts.feature_cohort_summary(matrix, ["songs", "adverts"]).collect()}
    assert set(got) == {(f, c) for f in ("songs", "adverts") for c in ("churner", "non-churner")}
    songs = got["songs", "churner"]
    assert songs.mean == pytest.approx(22.0)
    assert (songs.n, songs.median, songs.upper_whisker, songs.n_outliers) == (5, 3.0, 4.0, 1)
    flat = got["adverts", "non-churner"]
    assert (flat.mean, flat.q1, flat.q3, flat.lower_whisker, flat.n_outliers) == (8.0, 8.0, 8.0, 8.0, 0)
