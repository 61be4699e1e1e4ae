"""Dataset jobs: split matrices, CSV round trip, stored-matrix checks."""

from __future__ import annotations

import os

import pytest

from churnscope import schema as S
from churnscope.plans import datasets
from churnscope.sources.files import read_csv, write_csv
from tests.compare import assert_same, duck, spark_rows


def test_build_dataset_writes_disjoint_splits_and_refuses_overwrite(spark, sf001, scratch_dir):
    events = spark.read.parquet(os.path.join(sf001, "listen_events.parquet"))
    out = os.path.join(scratch_dir, "dataset")
    both = datasets.build_churn_dataset(events, out)
    train = spark.read.parquet(os.path.join(out, "train"))
    test = spark.read.parquet(os.path.join(out, "test"))
    users = [r.user_id for r in both.select("user_id").collect()]
    assert len(users) == len(set(users))
    assert train.count() + test.count() == len(users)
    assert train.join(test, "user_id").count() == 0
    assert both.columns == datasets.SPLIT_MATRIX_COLUMNS
    with pytest.raises(Exception):
        datasets.build_churn_dataset(events, out)


def test_csv_round_trip_keeps_blank_null_and_odd_text(spark, scratch_dir):
    # Made-up rows for the test: blanks, NULLs, quotes, commas, newlines,
    # non-ASCII text and extreme doubles.
    rows = [
        (1, "", 2, 0, "Home", "a,b", 'say "hi"', 200, "free", None, "line\nbreak", 1.0000000000000002,
         " padded ", "\t", " ", "　", "café ♪", 9007199254740993),
        (2, None, None, None, None, None, None, None, None, "", "", None, None, None, None, None, None, None),
        (3, " ", 3, 1, "\\N", "\\\\N", "\\", 404, "paid", "空", "s", -0.5, "", "", "", "", "", -1),
    ]
    df = spark.createDataFrame(rows, S.EVENT_SCHEMA)
    out = os.path.join(scratch_dir, "csv")
    write_csv(df, out)
    back = read_csv(spark, out, S.EVENT_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_export_job_equals_input(spark, sf001):
    back = datasets.export_events_csv_job(spark, sf001)
    original = spark.read.parquet(os.path.join(sf001, "listen_events.parquet"))
    assert back.schema == original.schema
    assert spark_rows(back) == spark_rows(original)


def test_check_stored_matrix_matches_sql(spark, sf001):
    assert_same(datasets.check_stored_matrix_job(spark, sf001), duck(sf001), datasets.CHECK_STORED_MATRIX_SQL)


def test_json_and_parquet_loaders_round_trip(spark, sf001, scratch_dir):
    from churnscope.sources.files import scan, scan_json, scan_parquet, sink_parquet

    events = spark.read.parquet(os.path.join(sf001, "listen_events.parquet"))
    json_dir = os.path.join(scratch_dir, "json")
    events.write.json(json_dir)
    back = scan_json(spark, json_dir, S.EVENT_SCHEMA)
    assert spark_rows(back) == spark_rows(events)
    parquet_dir = os.path.join(scratch_dir, "parquet")
    sink_parquet(events, parquet_dir)
    assert spark_rows(scan_parquet(spark, parquet_dir)) == spark_rows(events)
    with pytest.raises(Exception):
        sink_parquet(events, parquet_dir)
    csv_dir = os.path.join(scratch_dir, "plain-csv")
    events.select("user_id", "page").write.option("header", True).csv(csv_dir)
    plain = scan(spark, csv_dir, "csv", header=True)
    assert plain.columns == ["user_id", "page"] and plain.count() == events.count()


def test_parquet_jobs_return_the_history(spark, sf001):
    from churnscope.sources import files

    original = spark_rows(spark.read.parquet(os.path.join(sf001, "listen_events.parquet")))
    assert spark_rows(files.scan_parquet_job(spark, sf001)) == original
    assert spark_rows(files.sink_parquet_job(spark, sf001)) == original


def test_csv_files_stay_small_however_much_one_task_writes(spark, scratch_dir):
    rows = spark.range(0, 450_000, 1, 1)
    path = os.path.join(scratch_dir, "csv")
    write_csv(rows, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    assert read_csv(spark, path, rows.schema).agg({"id": "sum"}).first()[0] == sum(range(450_000))
