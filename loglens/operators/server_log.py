"""Server-log rows: typing the stored eleven-string rows, profiling and parsing.

A stream consumer stores server-log lines as eleven string columns
(``ip_address, year, month, day, hour, minute, method, endpoint, http_version,
response_code, bytes``) with ``''`` where its pattern missed.  This module turns
them into typed request rows with a real date, weekday and time, profiles
them, and can produce such rows from raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.fields import (
    bracket_time_text,
    digits_to_int,
    host,
    month_number,
    request,
    request_part,
    size_text,
    status_text,
    weekday_name,
)

SERVER_LOG_STRING_COLUMNS = [
    "ip_address", "year", "month", "day", "hour", "minute", "method", "endpoint",
    "http_version", "response_code", "bytes",
]

PREPARED_COLUMNS = [
    "host", "ts", "method", "endpoint", "protocol", "http_version", "status",
    "content_size", "date", "year", "month", "day", "hour", "minute", "day_of_week",
]

NULL_COUNTED_COLUMNS = ["ts", "status", "content_size", "date", "year", "month", "day",
                        "hour", "minute"]


def prepare_server_log(records: DataFrame) -> DataFrame:
    """Typed request rows from stored server-log strings.

    Rows whose month is not exactly one of ``Jan`` .. ``Dec`` are dropped.
    Numbers are read only from all-digit text (NULL otherwise); ``date`` is
    NULL when year, month and day do not form a real date, and ``ts`` is the
    date at hour:minute:00, NULL when any part is missing or out of range.
    """
    typed = records.select(
        F.col("ip_address").alias("host"),
        "method", "endpoint", "http_version",
        F.when(F.col("http_version") == "", F.lit(""))
         .otherwise(F.concat(F.lit("HTTP/"), F.col("http_version"))).alias("protocol"),
        digits_to_int("response_code").alias("status"),
        digits_to_int("bytes", "bigint").alias("content_size"),
        digits_to_int("year").alias("year"),
        month_number("month").alias("month"),
        digits_to_int("day").alias("day"),
        digits_to_int("hour").alias("hour"),
        digits_to_int("minute").alias("minute"),
    ).where(F.col("month").isNotNull())
    zero = F.lit(0)
    dated = typed.select(
        "*",
        F.to_date(F.try_make_timestamp_ntz("year", "month", "day", zero, zero, zero)).alias("date"),
    )
    in_range = (F.col("hour") <= 23) & (F.col("minute") <= 59)
    timed = dated.select(
        "*",
        F.when(
            in_range & F.col("date").isNotNull(),
            F.try_make_timestamp_ntz("year", "month", "day", "hour", "minute", zero),
        ).alias("ts"),
        weekday_name("date").alias("day_of_week"),
    )
    return timed.select(*PREPARED_COLUMNS)


def server_log_quality(records: DataFrame) -> DataFrame:
    """One-row profile of stored server-log strings, before typing.

    rows; blank_rows (every column ''); no_code_rows (response code '');
    no_time_rows (hour or minute ''); quoted_endpoint_rows (the endpoint keeps
    a closing quote because the request had no protocol); null_rows (any
    column NULL).
    """
    cols = [F.col(c) for c in SERVER_LOG_STRING_COLUMNS]
    blank = F.lit(True)
    any_null = F.lit(False)
    for c in cols:
        blank = blank & (c == "")
        any_null = any_null | c.isNull()
    return records.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank).alias("blank_rows"),
        F.count_if(F.col("response_code") == "").alias("no_code_rows"),
        F.count_if((F.col("hour") == "") | (F.col("minute") == "")).alias("no_time_rows"),
        F.count_if(F.col("endpoint").endswith('"')).alias("quoted_endpoint_rows"),
        F.count_if(any_null).alias("null_rows"),
    )


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: ``rows`` and, per column X, ``nulls_X`` (rows where X is NULL)."""
    columns = columns or NULL_COUNTED_COLUMNS
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in columns],
    )


def rows_with_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows where any listed column is NULL ('' does not count)."""
    columns = columns or df.columns
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column with the rows holding each."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns in which every row holds the same value (NULL counts as a value).

    One aggregation computes, per column, the row count, the non-NULL count,
    and the smallest and largest value; a column is constant when it is all
    NULL or all non-NULL with min = max.  Returns ``column_name, value`` with
    the value as text (dates as yyyy-MM-dd), NULL when the column is all NULL.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs += [F.count(col).alias(f"_n{i}"), F.min(col).alias(f"_lo{i}"),
                 F.max(col).alias(f"_hi{i}")]
    stats = df.agg(*aggs)
    entries = []
    for i, c in enumerate(df.columns):
        rows, n = F.col("_rows"), F.col(f"_n{i}")
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        constant = (rows > 0) & ((n == 0) | ((n == rows) & (lo == hi)))
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(constant, F.lit(False)).alias("constant"),
            lo.cast("string").alias("value"),
        ))
    return (stats.select(F.explode(F.array(*entries)).alias("e"))
                 .where(F.col("e.constant"))
                 .select("e.column_name", "e.value"))


def drop_constant_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``df`` without its single-valued columns, except those listed in ``keep``.

    The decision needs one aggregate row per column, brought to the driver;
    the data itself stays distributed.
    """
    keep = set(keep or [])
    names = [r["column_name"] for r in constant_columns(df).collect()]
    return df.drop(*[n for n in names if n not in keep])


def parse_server_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Raw server-log lines to the eleven string columns; never drops a row.

    The fields follow the access-log rules, with '' where one is missing.
    ``ip_address`` holds numeric IPv4 addresses only, and ``http_version`` the
    part of the protocol after ``HTTP/``.
    """
    v = F.col(value_col)
    keep = [c for c in lines.columns if c != value_col]
    found = lines.select(*keep, host(v).alias("_host"), request(v).alias("_request"), bracket_time_text(v).alias("_time"),
                         status_text(v).alias("response_code"), size_text(v).alias("bytes"))
    numeric = (F.translate("_host", "0123456789", "") == "...") & (F.length("_host") >= 7)
    protocol = request_part("_request", 3)
    parts = {"year": (8, 4), "month": (4, 3), "day": (1, 2), "hour": (13, 2), "minute": (16, 2)}
    return found.select(
        *keep,
        F.when(numeric, F.col("_host")).otherwise("").alias("ip_address"),
        *[F.substring("_time", start, length).alias(name) for name, (start, length) in parts.items()],
        request_part("_request", 1).alias("method"),
        request_part("_request", 2).alias("endpoint"),
        F.when(protocol.startswith("HTTP/"), F.substring(protocol, 6, 2**31 - 1)).otherwise("").alias("http_version"),
        "response_code",
        "bytes",
    )
