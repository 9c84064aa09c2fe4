"""Hosts that try out many missing endpoints in a short time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.activity import hour_of
from loglens.operators.reports import filter_status
from loglens.sources.sinks import kept


def _change(hour: Column, at: Column, endpoints: Column, requests: Column, starts: bool = False) -> Column:
    """From ``at`` on, windows that start in ``hour`` hold so many more endpoints and requests."""
    return F.struct(hour.alias("hour"), at.alias("at"), endpoints.cast("bigint").alias("endpoints"),
                    requests.cast("bigint").alias("requests"), F.lit(starts).alias("starts"))


def probing_hosts(logs: DataFrame) -> DataFrame:
    """Each host's most distinct missing endpoints within an hour, and the first such hour.

    A window lasts one hour from any of the host's 404 answers.  Windows that start in
    one clock hour reach into the next one only, and an endpoint is in them up to its last
    request of the first hour and again from an hour before its first request of the next.
    So each endpoint needs two times per clock hour, and running sums over one host and
    clock hour have a few rows a second, however often a host asks.  Rows without a time
    are left out.
    """
    one_hour, tick = F.expr("interval 1 hour"), F.expr("interval 1 microsecond")
    none, one = F.lit(0), F.lit(1)
    missed = kept(filter_status(logs, 404).where("ts is not null").groupBy("host", "endpoint", "ts").agg(
        F.count("*").alias("n")).withColumn("hour", hour_of("ts")), "missed-requests")

    no_time = F.lit(None).cast("timestamp_ntz")
    times = missed.groupBy("host", "endpoint", "hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    seen = times.select("host", "endpoint", F.explode(F.array(
        F.struct("hour", "last", no_time.alias("next")),
        F.struct((F.col("hour") - one_hour).alias("hour"), no_time.alias("last"), F.col("first").alias("next")))).alias("s")
    ).groupBy("host", "endpoint", "s.hour").agg(F.max("s.last").alias("last"), F.min("s.next").alias("next"))
    left, back = F.col("last") + tick, F.col("next") - one_hour + tick
    endpoints = seen.select("host", F.explode(F.array(
        _change(F.col("hour"), F.when(F.col("last").isNotNull(), F.col("hour")), one, none),
        _change(F.col("hour"), left, -one, none),
        _change(F.col("hour"), F.when(back.isNotNull(), F.greatest(left, back)), one, none))).alias("c"))

    hour, ts, n = F.col("hour"), F.col("ts"), F.col("n")
    requests = missed.select("host", F.explode(F.array(
        _change(hour, hour, none, n),
        _change(hour, ts, none, none, starts=True),
        _change(hour, ts + tick, none, -n),
        _change(hour - one_hour, ts - one_hour + tick, none, n))).alias("c"))

    instants = endpoints.union(requests).where("c.at is not null").groupBy("host", "c.hour", "c.at").agg(
        F.sum("c.endpoints").alias("endpoints"), F.sum("c.requests").alias("requests"), F.max("c.starts").alias("starts"))
    until = Window.partitionBy("host", "hour").orderBy("at")
    windows = instants.select("host", "at", "starts", F.sum("endpoints").over(until).alias("endpoints"),
                              F.sum("requests").over(until).alias("requests")).where("starts")
    most = F.min(F.struct((-F.col("endpoints")).alias("less"), "at", "requests")).alias("most")
    return windows.groupBy("host").agg(most).select(
        "host", (-F.col("most.less")).alias("missing_endpoints"), F.col("most.at").alias("window_start"), "most.requests")
