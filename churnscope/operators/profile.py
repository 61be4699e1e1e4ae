"""Column profiles of a table: shape, NULLs, blanks, types, numeric summary,
distinct counts.

Each profile is one aggregation over the table: every column's counter is an
aggregate expression in the same ``agg`` call, so the table is scanned once
and only one row per partition crosses the shuffle. The single result row is
then turned into one row per column with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions import text
from churnscope.operators.events import CLEAN_FILTER_SQL, clean_history
from churnscope.sources.tables import LISTEN_EVENTS, read_table

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

TABLE_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(18 AS INTEGER) AS n_columns FROM listen_events"


def _stack(one_row: DataFrame, rows: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn a one-row frame of aggregates into one row per entry of ``rows``:
    (label, values...) named ``names``."""
    structs = [
        F.struct(F.lit(label).alias(names[0]), *[v.alias(n) for v, n in zip(values, names[1:])])
        for label, values in rows
    ]
    return one_row.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, null_count (NaN is not NULL)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    return _stack(one, [(c, [F.col(f"n{i}")]) for i, c in enumerate(df.columns)], ["column_name", "null_count"])


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def blank_counts(df: DataFrame) -> DataFrame:
    """One row per string column: column_name, blank_count (non-NULL values
    that are empty or only white space)."""
    cols = string_columns(df)
    one = df.agg(*[F.count_if(text.is_blank(c)).alias(f"n{i}") for i, c in enumerate(cols)])
    return _stack(one, [(c, [F.col(f"n{i}")]) for i, c in enumerate(cols)], ["column_name", "blank_count"])


def type_profile(df: DataFrame) -> DataFrame:
    """One row per data type: n_columns, sorted names joined by '|', and the
    NULL total over those columns."""
    nulls = null_counts(df)
    spark = df.sparkSession
    types = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, data_type string"
    )
    return (
        nulls.join(F.broadcast(types), "column_name")
        .groupBy("data_type")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_columns"),
            F.array_join(F.array_sort(F.collect_list("column_name")), "|").alias("column_names"),
            F.sum("null_count").cast("bigint").alias("null_count"),
        )
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """One row per numeric column: n, mean, sample stddev, min, max."""
    cols = numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x.cast("double")).alias(f"m{i}"),
            F.stddev_samp(x.cast("double")).alias(f"s{i}"),
            F.min(x).cast("double").alias(f"lo{i}"),
            F.max(x).cast("double").alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = [(c, [F.col(f"n{i}"), F.col(f"m{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")]) for i, c in enumerate(cols)]
    return _stack(one, rows, ["column_name", "n", "mean", "stddev", "min", "max"])


def distinct_counts(df: DataFrame) -> DataFrame:
    """One row per column: exact count of distinct non-NULL values."""
    one = df.agg(*[F.count_distinct(F.col(c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    return _stack(one, [(c, [F.col(f"n{i}")]) for i, c in enumerate(df.columns)], ["column_name", "n_distinct"])


def approx_distinct_counts(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values per column, with
    relative standard deviation ``rsd``. Mergeable partial sketches keep the
    cost at one scan and a tiny shuffle, whatever the cardinality."""
    one = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"n{i}") for i, c in enumerate(columns)])
    return _stack(one, [(c, [F.col(f"n{i}")]) for i, c in enumerate(columns)], ["column_name", "approx_distinct"])


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: data type, NULL count, blank count (strings only,
    NULL for other types) and exact distinct count, from a single pass."""
    strings = set(string_columns(df))
    aggs = []
    for i, c in enumerate(df.columns):
        x = F.col(c)
        aggs.append(F.count_if(x.isNull()).alias(f"z{i}"))
        aggs.append((F.count_if(text.is_blank(x)) if c in strings else F.lit(None).cast("bigint")).alias(f"b{i}"))
        aggs.append(F.count_distinct(x).alias(f"d{i}"))
    one = df.agg(*aggs)
    rows = [
        (f.name, [F.lit(f.dataType.simpleString()), F.col(f"z{i}"), F.col(f"b{i}"), F.col(f"d{i}")])
        for i, f in enumerate(df.schema.fields)
    ]
    return _stack(one, rows, ["column_name", "data_type", "null_count", "blank_count", "distinct_count"])


def pages_null_presence(df: DataFrame, columns: list[str], page_col: str = "page") -> DataFrame:
    """Per (column, page): the number of rows of that page where the column
    is NULL. One grouped pass; the pages are few."""
    per_page = df.groupBy(page_col).agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    stacked = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null")) for i, c in enumerate(columns)])
    )
    return per_page.select(F.col(page_col).alias("page"), stacked)


def pages_with_nulls(df: DataFrame, columns: list[str], page_col: str = "page") -> DataFrame:
    """(column_name, page) pairs where the column is sometimes NULL."""
    return pages_null_presence(df, columns, page_col).where("n_null > 0").select("column_name", "page")


def pages_never_null(df: DataFrame, columns: list[str], page_col: str = "page") -> DataFrame:
    """(column_name, page) pairs where the column is never NULL."""
    return pages_null_presence(df, columns, page_col).where("n_null = 0").select("column_name", "page")


# Jobs over the stored tables.


def table_shape_job(spark: SparkSession, root: str) -> DataFrame:
    return table_shape(read_table(spark, root, LISTEN_EVENTS))


def null_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return null_counts(read_table(spark, root, LISTEN_EVENTS))


def blank_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return blank_counts(read_table(spark, root, LISTEN_EVENTS))


def type_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return type_profile(read_table(spark, root, LISTEN_EVENTS))


def numeric_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return numeric_summary(read_table(spark, root, LISTEN_EVENTS))


def profile_event_log_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_columns(read_table(spark, root, LISTEN_EVENTS))


def distinct_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_counts(clean_history(spark, root))


def approx_distinct_counts_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["user_id", "session_id", "artist", "song", "location"]
    return approx_distinct_counts(read_table(spark, root, LISTEN_EVENTS), cols)


def pages_with_nulls_job(spark: SparkSession, root: str) -> DataFrame:
    return pages_with_nulls(read_table(spark, root, LISTEN_EVENTS), ["artist", "first_name"])


def pages_never_null_job(spark: SparkSession, root: str) -> DataFrame:
    return pages_never_null(read_table(spark, root, LISTEN_EVENTS), ["artist", "first_name"])


_EVENT_COLS = [
    ("ts", "bigint"), ("user_id", "string"), ("session_id", "bigint"), ("item_in_session", "int"),
    ("page", "string"), ("auth", "string"), ("method", "string"), ("status", "int"), ("level", "string"),
    ("artist", "string"), ("song", "string"), ("length", "double"), ("first_name", "string"),
    ("last_name", "string"), ("gender", "string"), ("location", "string"), ("user_agent", "string"),
    ("registration", "bigint"),
]


def _union_per_column(template: str, cols=None) -> str:
    cols = cols or _EVENT_COLS
    return " UNION ALL ".join(template.format(c=c, t=t) for c, t in cols)


NULL_COUNTS_SQL = _union_per_column(
    "SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM listen_events"
)
_WS = text.WHITESPACE_CLASS.replace("{", "{{").replace("}", "}}")
_BLANK = "regexp_full_match({c}, '" + _WS + "*')"
BLANK_COUNTS_SQL = _union_per_column(
    "SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE " + _BLANK + ") AS BIGINT) AS blank_count FROM listen_events",
    [(c, t) for c, t in _EVENT_COLS if t == "string"],
)
TYPE_PROFILE_SQL = (
    "WITH n AS (" + _union_per_column(
        "SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) - count({c}) AS nulls FROM listen_events"
    ) + ") SELECT data_type, CAST(count(*) AS INTEGER) AS n_columns, "
    "string_agg(column_name, '|' ORDER BY column_name) AS column_names, "
    "CAST(sum(nulls) AS BIGINT) AS null_count FROM n GROUP BY data_type"
)
NUMERIC_SUMMARY_SQL = _union_per_column(
    "SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}::DOUBLE) AS mean, "
    "stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM listen_events",
    [(c, t) for c, t in _EVENT_COLS if t in ("bigint", "int", "double")],
)
PROFILE_EVENT_LOG_SQL = _union_per_column(
    "SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    "CASE WHEN '{t}' = 'string' THEN CAST(count(*) FILTER (WHERE regexp_full_match({c}::VARCHAR, '"
    + _WS + "*')) AS BIGINT) END AS blank_count, "
    "CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM listen_events"
)
DISTINCT_COUNTS_SQL = _union_per_column(
    "SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM listen_events WHERE "
    + CLEAN_FILTER_SQL.replace("{", "{{").replace("}", "}}")
)
PAGES_WITH_NULLS_SQL = (
    "SELECT DISTINCT 'artist' AS column_name, page FROM listen_events WHERE artist IS NULL "
    "UNION ALL SELECT DISTINCT 'first_name', page FROM listen_events WHERE first_name IS NULL"
)
PAGES_NEVER_NULL_SQL = (
    "SELECT 'artist' AS column_name, page FROM listen_events GROUP BY page HAVING count(*) FILTER (WHERE artist IS NULL) = 0 "
    "UNION ALL SELECT 'first_name', page FROM listen_events GROUP BY page "
    "HAVING count(*) FILTER (WHERE first_name IS NULL) = 0"
)
