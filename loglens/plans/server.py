"""Named jobs and reports over the stored server log (``server_records``).

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  The
stored rows are eleven strings; :func:`prepared` types them once per plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import reports as rp
from loglens.operators import server_log as sl
from loglens.session import scratch_path
from loglens.sources.lines import read_parquet, read_table
from loglens.sources.sinks import copy_dataset, write_parquet


def server_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "server_records")


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.prepare_server_log(server_records(spark, data_dir))


# Jobs -------------------------------------------------------------------------


def prepare_server_log_dataset(spark: SparkSession, source: str, target: str) -> str:
    """Read every Parquet file of ``source`` as one table, type it, store it at ``target``."""
    return write_parquet(sl.prepare_server_log(read_parquet(spark, source)), target)


def server_log_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed server-log rows, written as Parquet and read back."""
    target = scratch_path(spark, "server_log")
    write_parquet(prepared(spark, data_dir), target)
    return spark.read.parquet(target)


def copy_log_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored server log on another file system; returns the copy."""
    source = f"{data_dir.rstrip('/')}/server_records.parquet"
    target = scratch_path(spark, "server_records_copy")
    copy_dataset(spark, source, target)
    return spark.read.parquet(target)


# Profiles ---------------------------------------------------------------------


def server_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.server_log_quality(server_records(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.null_counts(prepared(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.constant_columns(prepared(spark, data_dir))


def distinct_http_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.distinct_values(server_records(spark, data_dir), "http_version")


# Reports ----------------------------------------------------------------------


def server_ok_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.status_by(prepared(spark, data_dir), 200, "date")


def server_ok_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.status_by(prepared(spark, data_dir), 200, "hour")


def server_ok_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.status_by(prepared(spark, data_dir), 200, "day_of_week")


def server_top_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_values(prepared(spark, data_dir), "host", 10)


def server_top_ok_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_values(rp.filter_status(prepared(spark, data_dir), 200), "endpoint", 20)


def method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.count_by(prepared(spark, data_dir), "method")


def method_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.count_by(prepared(spark, data_dir), "status", "method")


def method_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.count_by(prepared(spark, data_dir), "host", "method")


def method_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.count_by(prepared(spark, data_dir), "endpoint", "method")
