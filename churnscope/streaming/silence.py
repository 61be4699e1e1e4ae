"""Users who stop using the service without cancelling, found while their
events stream in.

A *stretch* is a span of time in which a user never pauses for more than 28
days. More events can only lengthen a stretch or join two of them, so every
stretch ever reported stays true, and late rows need no corrections: silences
are what lies between the stretches known so far. Open stretches are the only
state. They expire once the watermark shows that no row can reach them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from churnscope import schema as S
from churnscope.functions.time import MS_PER_DAY
from churnscope.operators.events import CLEAN_FILTER_SQL, clean_events
from churnscope.sources.tables import LISTEN_EVENTS, new_work_dir, read_parquet_if_exists, table_path
from churnscope.streaming.common import UpsertLog, read_stream, run_to_end
from churnscope.streaming.jobs import SESSION_PARTS, StreamPaths

SILENCE_MS = 28 * MS_PER_DAY
LATE_DAYS = 30

#: A stretch is named by the time at which it was first opened.
STRETCH_KEY = [S.USER, "part", "opened"]
STRETCH_COLUMNS = [*STRETCH_KEY, "first_ts", "last_ts", "cancel_ts"]
LATE_COLUMNS = [S.USER, S.TS, S.PAGE, S.SESSION, S.ITEM]
#: One row for all stretches that changed, or one for each late row.
OUTPUT = "user_id string, part int, found array<array<bigint>>, ts bigint, page string, session_id bigint, item_in_session int"
STATE = "stretches array<array<bigint>>"
#: A user with more than one in so many rows of a batch is busy.
BUSY_SHARE = 100


def join_stretches(stretches: Iterable[list]) -> list[list]:
    """Join stretches, each [opened, first, last, first cancellation or None],
    that are no more than a silence apart. The older name stays."""
    joined: list[list] = []
    for opened, first, last, cancel in sorted(stretches, key=lambda s: s[1]):
        if joined and first - joined[-1][2] <= SILENCE_MS:
            before = joined[-1]
            cancels = [c for c in (before[3], cancel) if c is not None]
            joined[-1] = [min(before[0], opened), before[1], max(before[2], last), min(cancels, default=None)]
        else:
            joined.append([opened, first, last, cancel])
    return joined


def stretches_of(times: np.ndarray, cancelled: np.ndarray) -> list[list]:
    """The stretches of one batch of a user's rows."""
    order = np.argsort(times)
    times, cancels = times[order], np.where(cancelled, times, np.iinfo(np.int64).max)[order]
    starts = np.append(0, np.flatnonzero(np.diff(times) > SILENCE_MS) + 1)
    ends = np.append(starts[1:], len(times)) - 1
    first_cancels = np.minimum.reduceat(cancels, starts)
    return [
        [a, a, b, c if c <= b else None]
        for a, b, c in zip(times[starts].tolist(), times[ends].tolist(), first_cancels.tolist(), strict=True)
    ]


def follow_user(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a micro-batch of one user's rows to their open stretches. Gives the
    stretches that changed, and the rows older than the watermark as they are.

    This runs once per user, mostly for a few rows, so it works on arrays: each
    operation on a data frame would take longer than all the rest."""
    if state.hasTimedOut:
        state.remove()
        return
    watermark = state.getCurrentWatermarkMs()
    known = [list(s) for s in state.get[0]] if state.exists else []
    stretches = known
    for rows in batches:
        times, cancelled = rows[S.TS].to_numpy(), rows[S.PAGE].to_numpy() == S.CANCEL_PAGE
        late = (times < watermark) & (watermark > 0)
        if late.any():
            yield rows.loc[late, LATE_COLUMNS].assign(part=key[1], found=None).reindex(columns=COLUMNS)
            times, cancelled = times[~late], cancelled[~late]
        if len(times):
            stretches = join_stretches([*stretches, *stretches_of(times, cancelled)])
    changed = [s for s in stretches if s not in known]
    if changed:
        yield pd.DataFrame([(*key, changed, None, None, None, None)], columns=COLUMNS)
    still_open = [s for s in stretches if s[2] + SILENCE_MS >= watermark]
    if still_open:
        state.update((still_open,))
        state.setTimeoutTimestamp(max(still_open[-1][2] + SILENCE_MS, watermark) + 1)
    elif state.exists:
        state.remove()


COLUMNS = [c.split()[0] for c in OUTPUT.split(", ")]


def deal_busy_users(events: DataFrame) -> DataFrame:
    """``events`` with the ``part`` of their user that each belongs to. All rows
    of most users are part 0. Those of a user who has a large share of a batch
    are dealt out by session, so that no task has to follow them alone. Any
    dealing gives the same silences, as stretches of all parts are put together."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users = batch.column(S.USER).dictionary_encode()
            code = users.indices.to_numpy()
            busy = np.bincount(code, minlength=len(users.dictionary)) > max(BUSY_SHARE, len(code) // BUSY_SHARE)
            part = np.where(busy[code], batch.column("part").to_numpy(), 0).astype(np.int32)
            yield batch.set_column(batch.schema.get_field_index("part"), "part", pa.array(part))

    part = F.pmod(F.xxhash64(S.SESSION), F.lit(SESSION_PARTS)).cast("int")
    rows = events.select(*LATE_COLUMNS, part.alias("part"))
    return rows.mapInArrow(dealt, rows.schema)


class SilenceLog:
    """What the stream has found so far; readable while it runs."""

    def __init__(self, spark: SparkSession, paths: StreamPaths) -> None:
        self.spark = spark
        self.late_path = paths.output("late_rows")
        self.stretches = UpsertLog(spark, paths.output("stretches"), STRETCH_KEY)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        found = batch.where("found IS NOT NULL").select(S.USER, "part", F.explode("found").alias("s"))
        found = found.select(S.USER, "part", *[F.col("s")[i].alias(c) for i, c in enumerate(STRETCH_COLUMNS[2:])])
        self.stretches.write_batch(found, batch_id)
        batch.where("found IS NULL").select(*LATE_COLUMNS).write.mode("overwrite").parquet(f"{self.late_path}/batch_id={batch_id}")
        batch.unpersist()

    def late_rows(self) -> DataFrame | None:
        """Rows that came too late to count, None before the first batch."""
        return read_parquet_if_exists(self.spark, self.late_path)

    def silences(self) -> DataFrame:
        """user_id, silent_since and returned_ts (NULL while the user is away)
        of every silence of more than 28 days that no cancellation explains."""
        stretches = self.stretches.read()
        if stretches is None:
            return self.spark.createDataFrame([], "user_id string, silent_since bigint, returned_ts bigint")
        return silences_between(stretches)


def silences_between(stretches: DataFrame) -> DataFrame:
    """Silences between the stretches of each user, and after the last one if
    the newest stretch of anyone ends more than 28 days later."""
    newest = stretches.agg(F.max("last_ts").alias("newest"))
    by_start = Window.partitionBy(S.USER).orderBy("first_ts", "last_ts")
    silent_since = F.max("last_ts").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    ordered = stretches.select(
        S.USER,
        silent_since.alias("silent_since"),
        F.lead("first_ts").over(by_start).alias("returned_ts"),
        F.min("cancel_ts").over(Window.partitionBy(S.USER)).alias("cancel_ts"),
    )
    # ``newest`` is a single row.
    return (
        ordered.join(F.broadcast(newest))
        .where(F.coalesce("returned_ts", "newest") - F.col("silent_since") > SILENCE_MS)
        .where("cancel_ts IS NULL OR cancel_ts > silent_since")
        .select(S.USER, "silent_since", "returned_ts")
    )


def follow_silences(events: DataFrame, paths: StreamPaths) -> SilenceLog:
    """Stream ``events`` into a log of silences. A row counts if it is at most
    30 days older than the newest one of earlier micro-batches; older rows are
    set aside. Repeated rows change nothing, and a restart with the same
    ``paths`` goes on where the last run stopped. Rows without a time are left
    out. A busy user's sessions are dealt over several tasks."""
    log = SilenceLog(events.sparkSession, paths)
    # Spark drops rows whose time is behind the watermark. So each row comes
    # twice: once with its time, which only moves the watermark on, and once
    # without, which always reaches the function.
    with_and_without = F.explode(F.array(F.timestamp_millis(S.TS), F.lit(None).cast("timestamp")))
    rows = (
        deal_busy_users(clean_events(events).where(F.col(S.TS).isNotNull()))
        .select(*LATE_COLUMNS, "part", with_and_without.alias("_time"))
        .withWatermark("_time", f"{LATE_DAYS} days")
        .where("_time IS NULL")
    )
    found = rows.groupBy(S.USER, "part").applyInPandasWithState(follow_user, OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    run_to_end(found.writeStream.outputMode("append").option("checkpointLocation", paths.checkpoint("silences")).foreachBatch(log.write_batch))
    return log


def stream_silent_users_job(spark: SparkSession, root: str) -> DataFrame:
    events = read_stream(spark, table_path(root, LISTEN_EVENTS), S.EVENT_SCHEMA)
    return follow_silences(events, StreamPaths(new_work_dir(spark, "silent-users"))).silences()


SILENT_USERS_SQL = f"""
WITH clean AS (SELECT user_id, ts, page FROM listen_events WHERE {CLEAN_FILTER_SQL}),
steps AS (
  SELECT user_id, ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS returned_ts
  FROM (SELECT DISTINCT user_id, ts FROM clean)),
cancels AS (SELECT user_id, min(ts) AS cancel_ts FROM clean WHERE page = '{S.CANCEL_PAGE}' GROUP BY user_id)
SELECT user_id, ts AS silent_since, returned_ts
FROM steps LEFT JOIN cancels USING (user_id)
WHERE coalesce(returned_ts, (SELECT max(ts) FROM clean)) - ts > {SILENCE_MS}
  AND (cancel_ts IS NULL OR cancel_ts > ts)
"""
