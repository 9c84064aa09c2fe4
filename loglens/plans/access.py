"""Named access-log jobs and reports over a data folder.

Every function takes ``(spark, data_dir)``, reads the raw ``access_lines``
table of that folder, and returns a DataFrame.  Jobs that store data (the
ingest and the CSV export) write below the session's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loglens.operators import access_log as al
from loglens.operators import activity, line_patterns, paths, probing, reach
from loglens.operators import profiling as pf
from loglens.operators import reports as rp
from loglens.operators import sessions
from loglens.session import scratch_path
from loglens.sources.lines import read_lines, read_table
from loglens.sources.sinks import kept, read_csv, write_csv, write_parquet

ACCESS_LOG_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("host", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("method", StringType()),
    StructField("endpoint", StringType()),
    StructField("protocol", StringType()),
    StructField("status", IntegerType()),
    StructField("content_size", LongType()),
    StructField("date", DateType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day", IntegerType()),
    StructField("hour", IntegerType()),
    StructField("minute", IntegerType()),
    StructField("second", IntegerType()),
    StructField("day_of_week", StringType()),
])


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def logs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The cleaned access log of the folder's raw lines (only ``columns``, if given)."""
    return al.access_log(access_lines(spark, data_dir), columns or None)


# Batch jobs -------------------------------------------------------------------


def ingest_access_log(lines: DataFrame, target: str,
                      partition_by: list[str] | None = None) -> str:
    """Parse, clean and store raw lines as a Parquet table; fails if ``target`` exists.

    Rows are sorted by file and line inside each output partition (no
    shuffle), so row-group statistics let later reads skip by file name;
    ``partition_by`` (for example ``["date"]``) adds folder partitioning.
    """
    table = al.access_log(lines).sortWithinPartitions("file_name", "line_no")
    return write_parquet(table, target, partition_by=partition_by)


def ingest_access_log_files(spark: SparkSession, paths: str | list[str], target: str) -> str:
    """Ingest plain or gzip log files (a list or glob) into a Parquet table."""
    return ingest_access_log(read_lines(spark, paths), target)


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest of the raw lines into Parquet; returns the stored table."""
    target = scratch_path(spark, "access_log")
    ingest_access_log(access_lines(spark, data_dir), target)
    return spark.read.parquet(target)


def export_logs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless CSV export of the cleaned log; returns the folder read back."""
    target = scratch_path(spark, "access_log_csv")
    write_csv(logs(spark, data_dir), target, header=False)
    return read_csv(spark, target, ACCESS_LOG_SCHEMA, header=False)


# Flagship ---------------------------------------------------------------------


def busiest_endpoint_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most requested endpoint of each weekday, from raw lines."""
    return rp.top_endpoint_per_weekday(logs(spark, data_dir, "day_of_week", "endpoint"))


# Line quality -------------------------------------------------------------------


def access_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.access_log_quality(access_lines(spark, data_dir))


def lines_missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.lines_missing_status(access_lines(spark, data_dir))


def lines_missing_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.lines_missing_size(access_lines(spark, data_dir))


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.rows_with_nulls(access_lines(spark, data_dir))


# Reports ------------------------------------------------------------------------


def size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.size_stats(logs(spark, data_dir, "content_size"))


def describe_content_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.describe_column(logs(spark, data_dir, "content_size"), "content_size")


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.status_counts(logs(spark, data_dir, "status"))


def status_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.status_log_counts(logs(spark, data_dir, "status"))


def distinct_status_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.distinct_status_count(logs(spark, data_dir, "status"))


def unique_host_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.unique_host_count(logs(spark, data_dir, "host"))


def host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.host_days(logs(spark, data_dir, "date", "host"))


def daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_unique_hosts(logs(spark, data_dir, "date", "host"))


def approx_daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repeated lines do not change a distinct count, so they stay.
    parsed = al.parse_access_log(access_lines(spark, data_dir)).where("status is not null")
    return rp.approx_daily_unique_hosts(al.add_calendar(parsed.select("host", "ts")))


def daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_requests(logs(spark, data_dir, "date"))


def daily_requests_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_requests_per_host(logs(spark, data_dir, "date", "host"))


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_traffic_summary(
        logs(spark, data_dir, "date", "host", "status", "content_size"))


def hourly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour of day, split by status class."""
    return rp.hourly_status_mix(logs(spark, data_dir, "hour", "status"))


def not_found_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.status_total(logs(spark, data_dir, "status"), 404, "not_found")


def not_found_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.status_by(logs(spark, data_dir, "status", "date"), 404, "date")


def not_found_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.status_by(logs(spark, data_dir, "status", "hour"), 404, "hour")


def not_found_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.status_by(logs(spark, data_dir, "status", "day_of_week"), 404, "day_of_week")


def weekday_endpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.weekday_endpoint_counts(logs(spark, data_dir, "day_of_week", "endpoint"))


def top_endpoint_ties_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_endpoint_ties_per_weekday(logs(spark, data_dir, "day_of_week", "endpoint"))


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_values(logs(spark, data_dir, "host"), "host", 10)


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_values(logs(spark, data_dir, "endpoint"), "endpoint", 20)


def top_error_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints with the most non-200 responses (redirects count as errors)."""
    errors = rp.filter_status(logs(spark, data_dir, "status", "endpoint"), 200, negate=True)
    return rp.top_values(errors, "endpoint", 10)


def top_not_found_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_values(rp.filter_status(logs(spark, data_dir, "status", "endpoint"), 404), "endpoint", 20)


def top_not_found_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_values(rp.filter_status(logs(spark, data_dir, "status", "host"), 404), "host", 20)


def peak_not_found_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.peak_days(logs(spark, data_dir, "status", "date"), 404, "date", 3)


def quietest_not_found_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.quietest_years(logs(spark, data_dir, "status", "year"), 404, 10)


def log_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five requests in time order (NULL times last, then by line)."""
    order = [F.col("ts").asc_nulls_last(), F.col("file_name").asc(), F.col("line_no").asc()]
    return rp.preview(logs(spark, data_dir), 5, order)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw access lines, the cleaned access log and the stored server log."""
    lines, records = (read_table(spark, data_dir, name) for name in ("access_lines", "server_records"))
    shapes = [("access_lines", lines, lines.columns), ("access_log", al.access_log(lines, ["status"]), al.ACCESS_LOG_COLUMNS),
              ("server_records", records, records.columns)]
    rows = [pf.table_shape(df).select(F.lit(name).alias("table_name"), F.col("rows").alias("row_count"),
                                      F.lit(len(columns)).alias("column_count")) for name, df, columns in shapes]
    return rows[0].union(rows[1]).union(rows[2])


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each host, with start, end, length, entry page and exit page."""
    return sessions.visitor_sessions(logs(spark, data_dir, "host", "ts", "endpoint"))


def concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most visits at the same moment of each hour, for sizing servers."""
    return activity.concurrent_visits(visitor_sessions(spark, data_dir))


def click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints that visitors often request one after another."""
    return paths.click_paths(logs(spark, data_dir, "host", "ts", "endpoint"))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with far more or fewer requests than usual at that hour of the week."""
    return activity.unusual_hours(logs(spark, data_dir, "ts"))


def endpoint_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme response sizes of every endpoint."""
    return rp.size_percentiles(logs(spark, data_dir, "endpoint", "content_size"))


def rolling_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly reach for every date, from stored daily summaries."""
    # Repeated lines do not change a sketch, so they stay.
    parsed = al.parse_access_log(access_lines(spark, data_dir)).where("status is not null")
    return reach.rolling_unique_hosts(kept(reach.daily_host_sketches(al.add_calendar(parsed.select("host", "ts"))), "daily-hosts"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hosts come back in the weeks after their first visit."""
    return reach.visitor_retention(logs(spark, data_dir, "host", "date"))


def probing_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most missing endpoints that each host asked for within an hour, a sign of scanning."""
    return probing.probing_hosts(logs(spark, data_dir, "host", "ts", "endpoint", "status"))


def unreadable_line_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the lines without a status look like, as a few patterns with counts."""
    return line_patterns.line_patterns(lines_missing_status(spark, data_dir).select("file_name", "line_no", "value"))
