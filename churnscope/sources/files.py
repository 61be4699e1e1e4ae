"""Loading and storing event logs in any Spark file format.

``scan`` is the general loader (JSON lines, CSV, Parquet or any format Spark
knows); passing a schema skips the inference pass over the data.
``write_csv``/``read_csv`` are a lossless delimited-text round trip: NULL is
written as ``\\N`` so that it stays distinct from the empty string, and no
value is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources.tables import LISTEN_EVENTS, new_work_dir, read_table, table_path

NULL_TOKEN = "\\N"

#: Values may hold line breaks, so a delimited file is read by one task from
#: start to end. This bounds its size, however much one task writes.
ROWS_PER_CSV_FILE = 200_000


def scan(
    spark: SparkSession,
    path: str,
    fmt: str = "json",
    schema: T.StructType | None = None,
    header: bool = False,
    delimiter: str = ",",
    infer_schema: bool = False,
) -> DataFrame:
    """Load a file or folder in the given format."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", header).option("sep", delimiter)
        reader = reader.option("inferSchema", infer_schema and schema is None)
    return reader.load(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Line-delimited JSON."""
    return scan(spark, path, "json", schema)


# Raw event keys of a log line and the event columns they fill.
RAW_TO_EVENT = (
    ("ts", "ts", "bigint"),
    ("userId", "user_id", "string"),
    ("sessionId", "session_id", "bigint"),
    ("itemInSession", "item_in_session", "int"),
    ("page", "page", "string"),
    ("auth", "auth", "string"),
    ("method", "method", "string"),
    ("status", "status", "int"),
    ("level", "level", "string"),
    ("artist", "artist", "string"),
    ("song", "song", "string"),
    ("length", "length", "double"),
    ("firstName", "first_name", "string"),
    ("lastName", "last_name", "string"),
    ("gender", "gender", "string"),
    ("location", "location", "string"),
    ("userAgent", "user_agent", "string"),
    ("registration", "registration", "bigint"),
)
RAW_EVENT_SCHEMA = ", ".join(f"{raw} {t}" for raw, _, t in RAW_TO_EVENT)


def load_event_log_json(spark: SparkSession, path: str) -> DataFrame:
    """Load line-delimited JSON event files with the declared raw schema
    (no inference pass) and name the columns as in the event table. Lines
    that do not fit the schema load as rows of NULLs (permissive mode); use
    ``sources.log_lines`` to validate and quarantine them instead."""
    raw = spark.read.schema(RAW_EVENT_SCHEMA).option("mode", "PERMISSIVE").json(path)
    return raw.select(*[raw[r].alias(c) for r, c, _ in RAW_TO_EVENT])


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files."""
    return spark.read.parquet(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write Parquet; by default fail rather than overwrite existing output."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_TOKEN,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true",
        "encoding": "UTF-8",
        "quoteAll": "true",
    }


def _text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.StringType)]


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write delimited text with a header row, keeping '' and NULL apart."""
    opts = _csv_options()
    # Every value is quoted, so an empty string is written as "" while NULL
    # is written bare as the null token. Text that begins with a backslash
    # gets another one, so that it never equals the null token.
    marked = {c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)) for c in _text_columns(df.schema)}
    df.withColumns(marked).write.mode(mode).options(**opts).option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``write_csv`` back with a declared schema."""
    opts = _csv_options()
    opts.pop("quoteAll")
    opts["mode"] = "FAILFAST"
    df = spark.read.schema(schema).options(**opts).csv(path)
    return df.withColumns({c: F.regexp_replace(c, r"^\\", "") for c in _text_columns(schema)})


# Jobs over the stored tables.


def scan_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    """The event history loaded through the Parquet loader."""
    return scan_parquet(spark, table_path(root, LISTEN_EVENTS))


def sink_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    """The event history stored as new Parquet files and read back."""
    out = new_work_dir(spark, "events-parquet")
    sink_parquet(read_table(spark, root, LISTEN_EVENTS), out)
    return scan_parquet(spark, out)
