"""Versioned tables, the upsert of a log drop into the event history and the
incremental refresh of the per-user feature table.

A versioned table is a sequence of complete snapshots. Each new version is
written under its own folder and then committed with a record naming its
location; readers take the newest committed version. A writer that stops
midway leaves only an uncommitted folder, which is never read. Only one job may
write to a table at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.operators.events import clean_events
from churnscope.operators.features import feature_matrix
from churnscope.operators.joins import distinct_rows, join_checked_broadcast
from churnscope.plans.commit_log import new_attempt, read_commits, write_commit
from churnscope.sources.log_lines import events_of_lines
from churnscope.sources.tables import LISTEN_EVENTS, LOG_LINES, new_work_dir, read_table, table_path

# Identity of an event in the history: a user's position in a session.
EVENT_IDENTITY = (S.USER, S.SESSION, S.ITEM)

# Versions are written once and kept, so they are packed tightly.
CODEC = "zstd"


@dataclass
class VersionedTable:
    """Snapshots as lists of Parquet folders. A version's rows are the union
    of its folders, so appending rows writes only the new folder. Each
    version also records whether its rows are known to be distinct."""

    spark: SparkSession
    root: str

    _SCHEMA = "version int, location string, is_distinct boolean"

    def _records(self) -> list[tuple[int, str, bool]]:
        commits = read_commits(self.spark, self.root, self._SCHEMA)
        if commits is None:
            return []
        rows = commits.select("version", "location", "is_distinct").collect()
        return sorted((r.version, r.location, bool(r.is_distinct)) for r in rows)

    def versions(self) -> list[tuple[int, list[str]]]:
        """Committed versions, oldest first, with their folders."""
        by_version: dict[int, list[str]] = {}
        for version, location, _ in self._records():
            by_version.setdefault(version, []).append(location)
        return sorted(by_version.items())

    def current_is_distinct(self) -> bool:
        records = self._records()
        if not records:
            return False
        last = records[-1][0]
        return all(d for v, _, d in records if v == last)

    def current(self) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(*versions[-1][1])

    def _commit(self, locations: list[str], is_distinct: bool) -> int:
        versions = self.versions()
        version = versions[-1][0] + 1 if versions else 0
        rows = [(version, loc, is_distinct) for loc in locations]
        write_commit(self.spark, self.root, self.spark.createDataFrame(rows, self._SCHEMA), new_attempt())
        return version

    def commit_location(self, location: str, is_distinct: bool = False) -> int:
        """Commit existing data at ``location`` as the next version."""
        return self._commit([location], is_distinct)

    def _new_location(self) -> str:
        return f"{self.root.rstrip('/')}/data/attempt={new_attempt()}"

    def write_version(self, df: DataFrame, is_distinct: bool = False) -> int:
        """Write ``df`` as a complete new snapshot and commit it."""
        location = self._new_location()
        df.write.mode("errorifexists").option("compression", CODEC).parquet(location)
        return self._commit([location], is_distinct)

    def stage(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new folder, which no version has yet."""
        location = self._new_location()
        rows.write.mode("errorifexists").option("compression", CODEC).parquet(location)
        return location

    def append_location(self, location: str, is_distinct: bool) -> int:
        """Commit the current version's folders plus a staged one, so that
        only new rows are ever written."""
        previous = self.versions()[-1][1] if self.versions() else []
        return self._commit(previous + [location], is_distinct)


def _with_identity(events: DataFrame) -> DataFrame:
    """``events`` with ``_id``, their identity in a form that joins treat as
    equal when both user ids are NULL."""
    user = F.coalesce(F.concat(F.lit("="), S.USER), F.lit(""))
    return events.withColumn("_id", F.struct(user.alias("user"), *[F.coalesce(c, F.lit(-1)).alias(c) for c in EVENT_IDENTITY[1:]]))


def new_drop_events(history: DataFrame, drop: DataFrame) -> DataFrame:
    """Distinct drop events whose (user, session, item) is not in the
    history; NULL user ids match each other.

    The drop is the small side: its identities go to the history, which is
    read where it lies, and only those found there come back."""
    added = _with_identity(drop.distinct())
    known = join_checked_broadcast(_with_identity(history).select("_id"), added.select("_id").distinct(), "_id", "left_semi").distinct()
    return added.join(known, "_id", "left_anti").select(*drop.columns)


def merge_history(history: DataFrame, drop: DataFrame) -> DataFrame:
    """The distinct history rows plus the drop events it does not already
    hold; the history wins on a shared (user, session, item)."""
    return distinct_rows(history).unionByName(new_drop_events(history, drop))


def upsert_drop(table: VersionedTable, drop: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a drop into the newest version. Returns (newest version, the
    added events).

    The first merge de-duplicates the stored history once and writes it
    whole, also if the drop adds nothing. Every later merge appends: the new
    version is the previous folders plus one folder of the added events, which
    are distinct and differ from every stored row (their event identity is
    new). If there are none, the table stays as it is, so a rerun with the same
    drop changes nothing.
    """
    history = table.current()
    location = table.stage(new_drop_events(history, drop))
    added = table.spark.read.schema(drop.schema).parquet(location)
    if not table.current_is_distinct():
        table.write_version(distinct_rows(history).unionByName(added), is_distinct=True)
    elif not added.isEmpty():
        table.append_location(location, is_distinct=True)
    return table.current(), added


def refresh_features(features: DataFrame, merged_history: DataFrame, users: DataFrame) -> DataFrame:
    """The feature table with the rows of ``users`` recomputed from the
    merged history; other rows are kept unchanged."""
    affected_events = join_checked_broadcast(clean_events(merged_history), users, S.USER, "left_semi")
    recomputed = feature_matrix(affected_events)
    kept = join_checked_broadcast(features, users, S.USER, "left_anti")
    return kept.unionByName(recomputed)


def upsert_features(table: VersionedTable, merged_history: DataFrame, added: DataFrame) -> DataFrame:
    """Write the refreshed feature table as a new version when any user has
    added events; otherwise leave the table as it is."""
    users = clean_events(added).select(S.USER).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    if users.count() > 0:
        table.write_version(refresh_features(table.current(), merged_history, users))
    users.unpersist()
    return table.current()


# Jobs over the stored tables.


def _drop_events(spark: SparkSession, root: str) -> DataFrame:
    return events_of_lines(read_table(spark, root, LOG_LINES))


def merge_drops_job(spark: SparkSession, root: str) -> DataFrame:
    """The event history after upserting the stored log drop."""
    table = VersionedTable(spark, new_work_dir(spark, "event-history"))
    table.commit_location(table_path(root, LISTEN_EVENTS))
    merged, _ = upsert_drop(table, _drop_events(spark, root))
    return merged


def refresh_user_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The per-user feature table after the stored log drop, refreshed
    incrementally from the table built over the history alone."""
    work = new_work_dir(spark, "feature-refresh")
    history_table = VersionedTable(spark, f"{work}/events")
    history_table.commit_location(table_path(root, LISTEN_EVENTS))
    features_table = VersionedTable(spark, f"{work}/features")
    history = history_table.current()
    features_table.write_version(feature_matrix(clean_events(history)))
    merged, added = upsert_drop(history_table, _drop_events(spark, root))
    return upsert_features(features_table, merged, added)

