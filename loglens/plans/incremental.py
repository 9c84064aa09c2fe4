"""Repeatable ingest of access-log lines: every line is stored once, however often it arrives.

A store folder holds three kinds of Parquet data: the lines that each run added
(``lines/run=<id>``, requests apart from rejected lines), a row per file of what the run
read (``ledger/run=<id>``), and the finished runs (``commits``).  Readers only look at
finished runs.  A run that breaks off thus leaves nothing behind that counts, and
repeating it is safe.  One run at a time may write to a store.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from loglens.operators import access_log as al
from loglens.plans.access import ACCESS_LOG_SCHEMA, access_lines
from loglens.plans.ingest import stored_rows
from loglens.session import scratch_path
from loglens.sources.sinks import write_parquet

LEDGER_SCHEMA = "file_name string, lines bigint, last_line bigint, requests bigint, rejected bigint"


def _finished(spark: SparkSession, store: str, part: str) -> list[str]:
    """Folders of ``part`` that belong to finished runs."""
    runs = stored_rows(spark, f"{store}/commits", "run string").collect()
    return sorted(f"{store}/{part}/run={r.run}" for r in runs)


def _stored_lines(spark: SparkSession, store: str) -> DataFrame:
    folders = _finished(spark, store, "lines")
    schema = StructType([*ACCESS_LOG_SCHEMA.fields, StructField("is_request", BooleanType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{store}/lines").parquet(*folders).select(*schema.names)


def stored_requests(spark: SparkSession, store: str) -> DataFrame:
    """The typed requests of all finished runs."""
    return _stored_lines(spark, store).where("is_request").drop("is_request")


def ledger(spark: SparkSession, store: str) -> DataFrame:
    """What was read of each file: lines, the last of them, requests, and lines without a status."""
    folders = _finished(spark, store, "ledger")
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], LEDGER_SCHEMA)
    return rows.groupBy("file_name").agg(*[
        (F.max if c == "last_line" else F.sum)(c).alias(c) for c in ("lines", "last_line", "requests", "rejected")])


def ingest_new_lines(lines: DataFrame, store: str) -> bool:
    """Add the lines that no finished run has read; returns whether there were any.

    ``lines`` may repeat lines of this and earlier runs, and files may have grown.
    """
    spark, run = lines.sparkSession, uuid4().hex
    parsed = al.parse_access_log(lines.select(*al.LINE_KEY, "value")).drop("value").distinct()
    new = parsed.join(_stored_lines(spark, store).select(*al.LINE_KEY), al.LINE_KEY, "left_anti")
    typed = al.add_calendar(new.withColumn("content_size", F.coalesce("content_size", F.lit(0)).cast("bigint"))).select(
        *al.ACCESS_LOG_COLUMNS, F.col("status").isNotNull().alias("is_request"))
    path = write_parquet(typed, f"{store}/lines/run={run}", partition_by=["is_request"])
    added = spark.read.schema(typed.schema).parquet(path).groupBy("file_name").agg(
        F.count("*").alias("lines"), F.max("line_no").alias("last_line"), F.count_if("is_request").alias("requests"),
        F.count_if(~F.col("is_request")).alias("rejected"))
    path = write_parquet(added, f"{store}/ledger/run={run}")
    if spark.read.schema(added.schema).parquet(path).isEmpty():
        return False
    write_parquet(spark.createDataFrame([(run,)], "run string").coalesce(1), f"{store}/commits", mode="append")
    return True


def incremental_log_ingest(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Read the log in ``parts`` runs, each a share of the files, and return the ledger.

    A run that fails then costs one part, and a later call would only add what is new.
    """
    store, lines = scratch_path(spark, "request-store"), access_lines(spark, data_dir)
    for part in range(parts):
        ingest_new_lines(lines.where(F.pmod(F.xxhash64("file_name"), F.lit(parts)) <= part), store)
    return ledger(spark, store)
