"""Access-log parsing, cleaning and line-quality profiles.

The raw line table has ``file_name``, ``line_no`` and ``value``.  Rows that are
equal in ``(file_name, line_no)`` are copies of one line (stretches of files
read twice), so every operator counts such a line once.

De-duplication is a hash aggregate keyed on the line and the fields a report
uses (or on the raw row for line listings), so only those fields travel
through the shuffle.  Filters on parsed fields are deterministic functions of
the text, so Catalyst pushes them below the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import fields

LINE_KEY = ["file_name", "line_no"]

PARSED_FIELDS = ["host", "ts", "method", "endpoint", "protocol", "status", "content_size"]

ACCESS_LOG_COLUMNS = [
    "file_name", "line_no", "host", "ts", "method", "endpoint", "protocol",
    "status", "content_size", "date", "year", "month", "day", "hour", "minute",
    "second", "day_of_week",
]


def parse_access_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the seven access-log fields to every row; never drops a row.

    host: text before the first space.  ts: the bracketed time as wall-clock
    time (offset ignored), NULL if absent or not a real date.  method,
    endpoint, protocol: the first double-quoted text split into two or three
    tokens ('' otherwise).  status and content_size: the numbers right after
    the request, NULL when absent.

    Patterns run in a first projection; the typed fields are derived from their
    results in a second one.
    """
    v = F.col(value_col)
    extracted = lines.select(
        "*",
        fields.host(v).alias("host"),
        fields.request(v).alias("_req"),
        fields.status_text(v).alias("_status"),
        fields.size_text(v).alias("_size"),
        fields.bracket_time_text(v).alias("_time"),
    )
    request = [fields.request_part("_req", i).alias(name)
               for i, name in enumerate(["method", "endpoint", "protocol"], start=1)]
    return extracted.select(
        *lines.columns,
        "host",
        fields.clf_time_to_ts("_time").alias("ts"),
        *request,
        F.col("_status").try_cast("int").alias("status"),
        F.col("_size").try_cast("bigint").alias("content_size"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)`` of a raw line table.

    Copies of a line are identical rows, so a hash ``distinct`` over the key
    and the text is the de-duplication.  Filters on fields parsed from
    ``value`` are pushed below it by Catalyst, before the shuffle.
    """
    return lines.select(*LINE_KEY, "value").distinct()


def add_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add date, year, month, day, hour, minute, second and day_of_week from ``ts``."""
    return df.select("*", *fields.calendar_columns(ts))


CALENDAR_COLUMNS = ["date", "year", "month", "day", "hour", "minute", "second", "day_of_week"]


def access_log(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned, typed access log: the table every access report reads.

    Lines without a status are dropped, a missing size becomes 0, and calendar
    columns come from the timestamp.  One row per distinct line.

    ``columns`` names the columns a report needs (all by default).  Lines are
    parsed first and de-duplicated on the key plus only the parsed fields
    those columns derive from, so the de-duplication shuffle carries a few
    small fields instead of the whole line; copies of a line parse alike, so
    the rows are the same either way.
    """
    wanted = list(columns) if columns is not None else ACCESS_LOG_COLUMNS[2:]
    fields_needed = [f for f in PARSED_FIELDS
                     if f in wanted or (f == "ts" and any(c in CALENDAR_COLUMNS for c in wanted))]
    parsed = parse_access_log(lines.select(*LINE_KEY, "value")).where(F.col("status").isNotNull())
    distinct = parsed.select(*LINE_KEY, *fields_needed).distinct()
    if "content_size" in fields_needed:
        distinct = distinct.withColumn(
            "content_size", F.coalesce("content_size", F.lit(0).cast("bigint")))
    if "ts" in fields_needed:
        distinct = add_calendar(distinct)
    return distinct.select(*[c for c in ACCESS_LOG_COLUMNS if c in LINE_KEY or c in wanted])


def lines_missing_status(lines: DataFrame) -> DataFrame:
    """Non-NULL lines from which no status can be read, with their leading host text."""
    rows = distinct_lines(lines).where(
        F.col("value").isNotNull() & fields.status("value").isNull()
    )
    return rows.select(*LINE_KEY, "value", fields.host("value").alias("host"))


def lines_missing_size(lines: DataFrame) -> DataFrame:
    """Lines that have a status but no size digits after it."""
    parsed = parse_access_log(distinct_lines(lines))
    missing = parsed.where(F.col("status").isNotNull() & (fields.size_text("value") == ""))
    return missing.select(*LINE_KEY, "value", "status")


def rows_with_nulls(lines: DataFrame) -> DataFrame:
    """Parsed, uncleaned rows whose status, size or time is missing.

    Lines are parsed first and only the key and the three checked fields
    are de-duplicated, so the raw text never enters the shuffle.
    """
    parsed = parse_access_log(lines.where(F.col("value").isNotNull()).select(*LINE_KEY, "value"))
    missing = parsed.where(
        F.col("status").isNull() | F.col("content_size").isNull() | F.col("ts").isNull()
    )
    return missing.select(*LINE_KEY, "status", "content_size", "ts").distinct()


def access_log_quality(lines: DataFrame) -> DataFrame:
    """One-row profile of raw lines: totals, blanks, repeats and missing fields.

    Each row is reduced to its key and a few flags before the shuffle; copies
    of a line carry the same flags, so one aggregation on key and flags
    counts the copies, and a global aggregate sums the flags per line.
    """
    parsed = parse_access_log(lines.select(*LINE_KEY, "value"))
    has_status = F.col("status").isNotNull()
    flags = parsed.select(
        *LINE_KEY,
        F.col("value").isNull().alias("is_null"),
        has_status.alias("parsed"),
        (has_status & (fields.size_text("value") == "")).alias("no_size"),
        (has_status & F.col("ts").isNull()).alias("null_ts"),
        (has_status & (F.col("method") == "")).alias("blank_request"),
        (has_status & (F.col("protocol") == "")).alias("blank_protocol"),
    )
    per_line = flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_line.agg(
        F.count(F.lit(1)).alias("lines"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("is_null")).alias("null_lines"),
        F.count_if(~F.col("is_null") & ~F.col("parsed")).alias("no_status_lines"),
        F.count_if(F.col("parsed")).alias("parsed_rows"),
        F.count_if(F.col("no_size")).alias("no_size_rows"),
        F.count_if(F.col("null_ts")).alias("null_ts_rows"),
        F.count_if(F.col("blank_request")).alias("blank_request_rows"),
        F.count_if(F.col("blank_protocol")).alias("blank_protocol_rows"),
    )
