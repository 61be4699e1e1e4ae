"""Parsing and validation of raw JSON log lines.

Each line is parsed into Spark's VARIANT type (``try_parse_json``),
which keeps every JSON value's type: integers, decimals, doubles, strings,
null, objects and arrays stay distinguishable, and an absent key differs
from an explicit null. Validation and typed extraction are then native
expressions over that value; no Python touches the lines.

A line is valid when it is one JSON object in which ts, sessionId,
itemInSession and status are JSON integers; page, auth, method and level
are strings, page one of the 22 page names exactly; length is a
non-negative number; registration an integer; the other known keys
strings. Optional keys may be null or absent; unknown keys are ignored.
The first failing rule names the reason: 'not_json', 'missing_field',
'bad_type' or 'bad_value'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope import schema as S

# Known keys: (JSON key, column, kind). Kinds: int64, int32, string, number.
KEYS = (
    ("ts", "ts", "int64"),
    ("userId", "user_id", "string"),
    ("sessionId", "session_id", "int64"),
    ("itemInSession", "item_in_session", "int32"),
    ("page", "page", "string"),
    ("auth", "auth", "string"),
    ("method", "method", "string"),
    ("status", "status", "int32"),
    ("level", "level", "string"),
    ("artist", "artist", "string"),
    ("song", "song", "string"),
    ("length", "length", "number"),
    ("firstName", "first_name", "string"),
    ("lastName", "last_name", "string"),
    ("gender", "gender", "string"),
    ("location", "location", "string"),
    ("userAgent", "user_agent", "string"),
    ("registration", "registration", "int64"),
)
REQUIRED = ("ts", "sessionId", "itemInSession", "page", "auth", "method", "status", "level")

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_SPARK_TYPE = {"int64": "bigint", "int32": "int", "string": "string", "number": "double"}

REASONS = ("not_json", "missing_field", "bad_type", "bad_value")


# All known keys as one struct of JSON values, read from the object at once.
_FIELDS_TYPE = "struct<" + ",".join(f"{key}:variant" for key, _, _ in KEYS) + ">"


def _type_ok(t: Column, kind: str) -> Column:
    if kind in ("int64", "int32"):
        return t.isin(*_INTEGER_TYPES)
    if kind == "string":
        return t == F.lit("STRING")
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _verdict_of_fields(is_object: Column, fields: Column) -> Column:
    """struct(reason, typed event columns...) from the known keys' values.
    A key's type name is NULL when absent and 'VOID' for JSON null."""
    types = {key: F.schema_of_variant(fields[key]) for key, _, _ in KEYS}
    typed = {key: F.try_variant_get(fields[key], "$", _SPARK_TYPE[kind]) for key, _, kind in KEYS}

    def present(key: str) -> Column:
        return types[key].isNotNull() & (types[key] != F.lit("VOID"))

    missing = F.lit(False)
    for key in REQUIRED:
        missing = missing | ~present(key)
    bad_type = F.lit(False)
    for key, _, kind in KEYS:
        bad_type = bad_type | (present(key) & ~_type_ok(types[key], kind))
    bad_value = ~typed["page"].isin(*S.PAGES) | (F.coalesce(typed["length"], F.lit(0.0)) < 0)
    for key, _, kind in KEYS:
        if kind == "int32":
            bad_value = bad_value | typed[key].isNull()
    reason = (
        F.when(~is_object, F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(bad_type, F.lit("bad_type"))
        .when(bad_value, F.lit("bad_value"))
    )
    return F.struct(reason.alias("reason"), *[typed[key].alias(col) for key, col, _ in KEYS])


def _verdict(parsed: Column, closed: Column) -> Column:
    """struct(reason, typed event columns...) of one line, parsed as the only
    element of an array. Text after the object makes a second element or an
    array that does not parse; ``closed`` tells that it does not end the
    array itself."""
    v = F.try_variant_get(parsed, "$[0]", "variant")
    alone = closed & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    is_object = F.coalesce(alone & v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    fields = F.array(F.try_variant_get(v, "$", _FIELDS_TYPE))
    return F.transform(fields, lambda f: _verdict_of_fields(is_object, f))[0]


def _judged(line_col: str) -> Column:
    """struct(reason, typed columns...) of a line, parsed exactly once: the
    parsed value is bound to a lambda variable (``transform`` over a
    one-element array), so no optimizer rewrite can copy the parse into
    each place the verdict is used."""
    line = F.col(line_col)
    # Only a line with a bracket after a brace can close the array early; it
    # must then also parse as a member of an object.
    member = F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}"))).isNotNull()
    closed = F.when(line.rlike(r"\}\s*\]"), member).otherwise(F.lit(True))
    parsed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    return F.transform(F.array(parsed), lambda v: _verdict(v, closed))[0]


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each raw line with ``reason`` (NULL for a valid line) and the typed
    event columns (meaningful for valid lines)."""
    return lines.withColumn("_p", _judged(line_col)).select(*lines.columns, "_p.*")


def valid_events(parsed: DataFrame) -> DataFrame:
    """Typed events of the valid lines of a ``parse_lines`` result."""
    return parsed.where(F.col("reason").isNull()).select(*S.EVENT_COLUMNS)


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """source_file, line_no, line, reason of the invalid lines of a
    ``parse_lines`` result."""
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def events_of_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed events of the valid raw lines, each line parsed once. The
    verdict yields a zero- or one-element array that a generator expands,
    so no filter re-evaluates it."""
    kept = F.filter(F.array(_judged(line_col)), lambda x: x["reason"].isNull())
    return lines.select(F.inline(kept)).select(*S.EVENT_COLUMNS)


def bad_lines_of(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """source_file, line_no, line, reason of every invalid raw line, each
    line parsed once."""
    row = F.struct(
        F.col("source_file"), F.col("line_no"), F.col(line_col).alias("line"), _judged(line_col)["reason"].alias("reason")
    )
    return lines.select(F.inline(F.filter(F.array(row), lambda x: x["reason"].isNotNull())))


def event_key(cols: list[str] | None = None) -> Column:
    """A 256-bit digest of all event columns: equal for equal events (NULLs
    included), different otherwise for all practical purposes. Used to drop
    repeated events against already written ones by the key alone."""
    cols = cols or S.EVENT_COLUMNS
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
