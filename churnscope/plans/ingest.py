"""Restartable ingest of raw log drops into a typed events table and a
quarantine of invalid lines.

Source files are taken in batches. A batch parses its lines, drops repeats
within itself and events already written by earlier batches, writes events
and quarantine under a new attempt folder and then commits: the commit
record lists the batch's files. Events are stored partitioned by their UTC
day; a repeated event has the same time, so a batch compares its 256-bit
event digests only with the stored days it touches, not the whole table. A rerun skips
committed files and redoes every other file from scratch, so the job can be
stopped at any point, including during a write, and restarted any number
of times; the committed tables always hold each valid event once and each
invalid line once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.time import utc_date
from churnscope.plans.commit_log import new_attempt, read_commits, write_commit
from churnscope.sources.log_lines import bad_lines_of, event_key, events_of_lines
from churnscope.sources.tables import LOG_LINES, checkpoint_root, new_work_dir, read_table

#: Batches into which a drop of many files is cut.
MOST_BATCHES = 8

_QUARANTINE_SCHEMA = "source_file string, line_no bigint, line string, reason string"


@dataclass
class LogDropIngest:
    """Ingest state kept under ``root``: events/, quarantine/, _commits/."""

    spark: SparkSession
    root: str
    files_per_batch: int | None = None  # None: all pending files in one batch

    def _path(self, kind: str, attempt: str) -> str:
        return f"{self.root.rstrip('/')}/{kind}/attempt={attempt}"

    def commits(self) -> DataFrame | None:
        return read_commits(self.spark, self.root, "source_file string")

    def committed_attempts(self) -> list[str]:
        commits = self.commits()
        if commits is None:
            return []
        return sorted(r.attempt for r in commits.select("attempt").distinct().collect())

    def _committed_events(self, attempts: list[str]) -> DataFrame | None:
        if not attempts:
            return None
        paths = [self._path("events", a) for a in attempts]
        base = f"{self.root.rstrip('/')}/events"
        return self.spark.read.option("basePath", base).parquet(*paths)

    def events(self) -> DataFrame:
        """The committed events table."""
        stored = self._committed_events(self.committed_attempts())
        if stored is None:
            return self.spark.createDataFrame([], S.EVENT_SCHEMA)
        return stored.select(*S.EVENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """The committed quarantine table."""
        attempts = self.committed_attempts()
        if not attempts:
            return self.spark.createDataFrame([], _QUARANTINE_SCHEMA)
        return self.spark.read.parquet(*[self._path("quarantine", a) for a in attempts])

    def pending_files(self, lines: DataFrame) -> DataFrame:
        """Source files not yet committed (names only)."""
        files = lines.select("source_file").distinct()
        commits = self.commits()
        if commits is not None:
            files = files.join(commits.select("source_file"), "source_file", "left_anti")
        return files

    def run_batch(self, lines: DataFrame, names: DataFrame) -> str:
        """Ingest one batch of files and commit it; returns the attempt id."""
        attempt = new_attempt()
        batch = lines.join(names, "source_file", "left_semi")
        found = (
            events_of_lines(batch)
            .distinct()
            .withColumn("event_key", event_key())
            .withColumn("event_day", utc_date(F.col(S.TS)))
        )
        earlier = self._committed_events(self.committed_attempts())
        events = found
        if earlier is not None:
            found.persist(StorageLevel.MEMORY_AND_DISK)
            # Calendar days of the batch: a short list, bounded by the span.
            days = [r.event_day for r in found.select("event_day").distinct().collect()]
            touched = earlier.where(F.col("event_day").isin(days)).select("event_day", "event_key")
            events = found.join(touched, ["event_day", "event_key"], "left_anti")
        try:
            events.write.mode("errorifexists").partitionBy("event_day").parquet(self._path("events", attempt))
        finally:
            if earlier is not None:
                found.unpersist()
        bad_lines_of(batch).write.mode("errorifexists").parquet(self._path("quarantine", attempt))
        write_commit(self.spark, self.root, names, attempt)
        return attempt

    def run(self, lines: DataFrame, max_batches: int | None = None) -> bool:
        """Ingest pending files, at most ``max_batches`` batches; True when
        no file is left pending."""
        done = 0
        while not (pending := self.pending_files(lines)).isEmpty():
            if max_batches is not None and done >= max_batches:
                return False
            if self.files_per_batch is not None:
                checkpoint_root(self.spark)
                pending = pending.orderBy("source_file").limit(self.files_per_batch).checkpoint()
            self.run_batch(lines, pending)
            done += 1
        return True


def ingest_log_drops_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every log drop of the stored lines into a new events table."""
    ingest = LogDropIngest(spark, new_work_dir(spark, "log-ingest"))
    ingest.run(read_table(spark, root, LOG_LINES))
    return ingest.events()


def quarantine_bad_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid stored line with its reason."""
    return bad_lines_of(read_table(spark, root, LOG_LINES))


def files_of_batch(lines: DataFrame, least: int, most_batches: int = MOST_BATCHES) -> int:
    """Files to take at once so that ``lines`` needs at most ``most_batches``
    batches, and at least ``least``. Every batch looks through all lines and
    earlier events, so their number must not grow with the drop."""
    n_files = lines.select("source_file").distinct().count()
    return max(least, -(-n_files // most_batches))


def restart_ingest_job(spark: SparkSession, root: str, files_per_batch: int = 8) -> DataFrame:
    """Ingest in runs of one batch each, every run a fresh restart from the
    stored commit log, until no file is pending; returns the events table. A
    batch holds ``files_per_batch`` files, or more if the drop has many."""
    work = new_work_dir(spark, "log-ingest-restart")
    lines = read_table(spark, root, LOG_LINES)
    n_files = files_of_batch(lines, files_per_batch)
    while not LogDropIngest(spark, work, n_files).run(lines, max_batches=1):
        pass
    return LogDropIngest(spark, work, n_files).events()
