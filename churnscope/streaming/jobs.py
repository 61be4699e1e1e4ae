"""The streaming jobs.

* ``hourly_song_plays``  – song plays per event-time hour, late rows included.
* ``daily_active_users`` – distinct active users and events per UTC day.
* ``churn_alerts``       – each cancelling user once, with the first
  cancellation time (lowered by a later-arriving earlier cancellation).
* ``ingest_log_lines``   – validation, quarantine and exactly-once event
  writes for raw log lines arriving in any order.
* ``user_features``      – the per-user feature table kept current.

Aggregating jobs keep exact per-key state in the checkpoint and have no
watermark: rows arriving days late still count, as the service delivers
them up to weeks late. State therefore grows with the number of keys
(hours, days x users, cancelling users, distinct events); run these jobs
with the RocksDB state store provider when keys are many.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import schema as S
from churnscope.functions.time import utc_date, utc_hour_start
from churnscope.operators.events import clean_events, filter_page
from churnscope.operators.features import feature_matrix
from churnscope.operators.joins import join_checked_broadcast
from churnscope.sources.log_lines import bad_lines_of, event_key, events_of_lines
from churnscope.sources.tables import LISTEN_EVENTS, LOG_LINES, new_work_dir, read_parquet_if_exists, table_path
from churnscope.streaming.common import UpsertLog, read_stream, run_to_end

# Columns of a raw log line.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass
class StreamPaths:
    """Checkpoint and output folders of one streaming job."""

    root: str

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/output/{name}"


def _aggregate_to_log(updates: DataFrame, paths: StreamPaths, keys: list[str], name: str) -> UpsertLog:
    sink = UpsertLog(updates.sparkSession, paths.output(name), keys)
    run_to_end(
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint(name))
        .foreachBatch(sink.write_batch)
    )
    return sink


def hourly_song_plays(events: DataFrame, paths: StreamPaths) -> DataFrame:
    """window_start (UTC hour) and plays, over everything streamed so far."""
    plays = filter_page(clean_events(events), S.SONG_PAGE)
    updates = plays.groupBy(utc_hour_start(F.col(S.TS)).alias("window_start")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    return _aggregate_to_log(updates, paths, ["window_start"], "hourly_song_plays").read()


def daily_active_users(events: DataFrame, paths: StreamPaths) -> DataFrame:
    """day, active_users, events, over everything streamed so far.

    Exact distinct users per day come from per (day, user) state; the daily
    totals are summed from the stored (day, user) rows."""
    clean = clean_events(events)
    updates = clean.groupBy(utc_date(F.col(S.TS)).alias("day"), S.USER).agg(F.count(F.lit(1)).alias("events"))
    pairs = _aggregate_to_log(updates, paths, ["day", S.USER], "daily_user_events").read()
    return pairs.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("events").cast("bigint").alias("events")
    )


def churn_alerts(events: DataFrame, paths: StreamPaths) -> DataFrame:
    """user_id and first_cancel_ts of every user who cancelled; a user is
    emitted when the first cancellation arrives and again only if an
    earlier cancellation arrives later."""
    cancels = clean_events(events).where(F.col(S.PAGE) == F.lit(S.CANCEL_PAGE))
    updates = cancels.groupBy(S.USER).agg(F.min(S.TS).alias("first_cancel_ts"))
    return _aggregate_to_log(updates, paths, [S.USER], "churn_alerts").read()


def ingest_log_lines(lines: DataFrame, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """Stream raw lines into an events table, each valid event written once
    however late its repeat arrives, and a quarantine of invalid lines.
    Returns (events, quarantine) as stored."""
    spark = lines.sparkSession
    events = events_of_lines(lines).withColumn("event_key", event_key())
    # Exact dedup state holds one 256-bit digest per distinct event.
    unique = events.dropDuplicates(["event_key"])
    run_to_end(
        unique.writeStream.format("parquet")
        .option("path", paths.output("events"))
        .option("checkpointLocation", paths.checkpoint("events"))
        .outputMode("append")
    )
    run_to_end(
        bad_lines_of(lines)
        .writeStream.format("parquet")
        .option("path", paths.output("quarantine"))
        .option("checkpointLocation", paths.checkpoint("quarantine"))
        .outputMode("append")
    )
    stored_events = read_parquet_if_exists(spark, paths.output("events"))
    stored_bad = read_parquet_if_exists(spark, paths.output("quarantine"))
    return stored_events.select(*S.EVENT_COLUMNS), stored_bad


USER_BUCKETS = 64
SESSION_PARTS = 8


def _user_bucket(col: str = S.USER):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(USER_BUCKETS)).cast("int")


class FeatureRefresher:
    """foreachBatch body of the feature stream: store the batch's clean
    events by user bucket, then recompute the features of the users in the
    batch from all their stored events, in event order."""

    def __init__(self, spark: SparkSession, paths: StreamPaths) -> None:
        self.spark = spark
        self.history = paths.output("history")
        self.features = UpsertLog(spark, paths.output("features"), [S.USER])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        clean = clean_events(batch).withColumn("_bucket", _user_bucket())
        # One shuffle of the micro-batch by bucket and part of the sessions:
        # a few files per bucket and batch, and several tasks for a busy user.
        part = F.pmod(F.xxhash64(S.SESSION), F.lit(SESSION_PARTS))
        folder = f"{self.history}/batch_id={batch_id}"
        clean.repartition("_bucket", part).write.mode("overwrite").partitionBy("_bucket").parquet(folder)
        # The source is read once; what follows reads the stored batch.
        schema = T.StructType([*S.EVENT_SCHEMA.fields, T.StructField("_bucket", T.IntegerType())])
        users = self.spark.read.schema(schema).parquet(folder).select(S.USER, "_bucket").distinct()
        buckets = sorted(r._bucket for r in users.select("_bucket").distinct().collect())
        if not buckets:
            return
        stored = self.spark.read.parquet(self.history).where(
            (F.col("batch_id") <= batch_id) & F.col("_bucket").isin(buckets)
        )
        mine = join_checked_broadcast(stored, users.select(S.USER), S.USER, "left_semi")
        self.features.write_batch(feature_matrix(mine.select(*S.EVENT_COLUMNS)), batch_id)


def user_features(events: DataFrame, paths: StreamPaths) -> DataFrame:
    """The per-user feature table after everything streamed so far; empty
    while no event of a known user has arrived."""
    spark = events.sparkSession
    refresher = FeatureRefresher(spark, paths)
    run_to_end(
        events.writeStream.option("checkpointLocation", paths.checkpoint("features")).foreachBatch(refresher)
    )
    stored = refresher.features.read()
    if stored is None:
        stored = feature_matrix(spark.createDataFrame([], S.EVENT_SCHEMA))
    return stored.select(*S.FEATURE_MATRIX_COLUMNS)


# Jobs over the stored tables: the table is streamed from its file.


def _event_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_stream(spark, table_path(root, LISTEN_EVENTS), S.EVENT_SCHEMA)


def stream_hourly_song_plays_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_song_plays(_event_stream(spark, root), StreamPaths(new_work_dir(spark, "hourly-plays")))


def stream_daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(_event_stream(spark, root), StreamPaths(new_work_dir(spark, "daily-active")))


def stream_churn_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_alerts(_event_stream(spark, root), StreamPaths(new_work_dir(spark, "churn-alerts")))


def stream_user_features_job(spark: SparkSession, root: str) -> DataFrame:
    return user_features(_event_stream(spark, root), StreamPaths(new_work_dir(spark, "user-features")))


def stream_ingest_log_lines_job(spark: SparkSession, root: str) -> DataFrame:
    lines = read_stream(spark, table_path(root, LOG_LINES), LOG_LINE_SCHEMA)
    events, _ = ingest_log_lines(lines, StreamPaths(new_work_dir(spark, "stream-ingest")))
    return events
