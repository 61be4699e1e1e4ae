"""Forgotten users lose their personal data and nothing else changes."""

from __future__ import annotations

import os

import pytest

from churnscope import schema as S
from churnscope.operators.events import clean_events
from churnscope.operators.features import feature_matrix
from churnscope.plans import erasure


def _events(spark):
    """Made-up events: a user who cancels, one whose id differs by a space, and
    visitors without an id."""
    rows = []
    for i, (user, page) in enumerate([("1", "Home"), ("1", S.CANCEL_PAGE), ("1", "Home"), ("1", "Home"), ("1 ", "Home"), ("", S.CANCEL_PAGE), (None, S.CANCEL_PAGE), ("2", "Home")]):
        row = dict.fromkeys(S.EVENT_COLUMNS) | {"ts": i, "user_id": user, "page": page, "first_name": "Ada", "last_name": "L", "gender": "F", "location": "X", "user_agent": "A", "registration": 5}
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, S.EVENT_SCHEMA)


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_only_users_who_cancelled_are_forgotten(spark, max_broadcast):
    events = _events(spark)
    got = erasure.forget_cancelled_users(events, max_broadcast)
    assert got.columns == events.columns
    before, after = ({row.ts: row.asDict() for row in rows.collect()} for rows in (events, got))
    pseudonyms = {after[ts]["user_id"] for ts in range(4)}
    assert len(pseudonyms) == 1 and len(pseudonyms.pop()) == 64
    for ts in range(4):
        assert after[ts] == before[ts] | {"user_id": after[ts]["user_id"]} | dict.fromkeys(erasure.PERSONAL_COLUMNS)
    assert all(after[ts] == before[ts] for ts in range(4, 8))


def test_each_run_draws_new_pseudonyms_and_no_plan_shows_the_secret(spark, monkeypatch):
    monkeypatch.setattr(erasure.secrets, "token_hex", lambda n: "made-up-secret")
    first = erasure.forget_cancelled_users(_events(spark))
    assert "made-up-secret" not in first._jdf.queryExecution().toString()
    monkeypatch.undo()
    ids = [{r.user_id for r in rows.where("ts = 0").collect()} for rows in (first, erasure.forget_cancelled_users(_events(spark)))]
    assert ids[0] != ids[1]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_features_stay_the_same(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    before, after = spark.read.parquet(os.path.join(root, "listen_events.parquet")), erasure.forget_cancelled_users_job(spark, root)
    assert before.count() == after.count()
    old, new = (feature_matrix(clean_events(rows)) for rows in (before, after))
    assert old.drop("user_id").exceptAll(new.drop("user_id")).count() == 0
    assert new.drop("user_id").exceptAll(old.drop("user_id")).count() == 0
    assert old.where("churned = 0").exceptAll(new).count() == 0
    churners = new.where("churned = 1").select("user_id")
    assert churners.count() > 0
    assert churners.join(before, "user_id", "left_semi").count() == 0


def test_the_new_table_has_one_version(spark, sf0001):
    files = erasure.forget_cancelled_users_job(spark, sf0001).inputFiles()
    (root,) = {file.split("/data/attempt=")[0] for file in files}
    (_, folders), = erasure.VersionedTable(spark, root).versions()
    assert len(folders) == 1
