"""Visits of client hosts: runs of requests without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _timed(logs: DataFrame, pause_minutes: int) -> DataFrame:
    """Requests with a time, each with the start of its clock slot, which is as long as the pause."""
    return logs.where("ts is not null").select("*", F.window("ts", f"{60 * pause_minutes} seconds").start.alias("slot"))


def _request() -> Column:
    return F.struct("ts", "file_name", "line_no", "endpoint")


def _slots(timed: DataFrame, pause_minutes: int, request: Column, *more: Column) -> DataFrame:
    """Per host and slot: first and last request, their number, and the visit's number.

    ``request`` is the struct that stands for a request and begins with ``ts``;
    ``more`` are further aggregates.

    All requests of a host within one slot belong together, so slots are aggregated
    first (combined inside each task) and only slots are put in order per host.  A
    host that sends a third of all requests then has as many rows to order as the
    logs have slots.
    """
    slots = timed.groupBy("host", "slot").agg(
        F.min(request).alias("first"), F.max(request).alias("last"), F.count("*").alias("n"), *more)
    in_order = Window.partitionBy("host").orderBy("slot")
    paused = F.col("first.ts") > F.lag("last.ts").over(in_order) + F.make_dt_interval(secs=F.lit(60 * pause_minutes))
    return slots.withColumn("starts", F.coalesce(paused, F.lit(True)).cast("int")).withColumn(
        "visit", F.sum("starts").over(in_order))


def request_visits(logs: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Requests with a time, each with the number of its visit among those of its host.

    ``visit_requests`` is the number of requests in the visit.  ``slot`` names a stretch
    of the visit, and ``slot_before`` is the last endpoint before it that is not blank.
    Rows without a host are left out.
    """
    # Both sides of the join share one scan and one shuffle of the rows.  For that, the nulls that the join
    # would drop are gone before, and the slot is never null: a filter on it would parse the times again.
    timed = _timed(logs, pause_minutes).where("host is not null").withColumn(
        "slot", F.expr("coalesce(slot, timestamp_ntz'1970-01-01')")).repartition("host", "slot")
    visit = Window.partitionBy("host", "visit")
    earlier = visit.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    last_named = F.max(F.when(F.col("endpoint") != "", _request()))["endpoint"].alias("last_named")
    slots = _slots(timed, pause_minutes, F.struct("ts"), last_named).select(
        "host", "slot", "visit", F.sum("n").over(visit).alias("visit_requests"),
        F.last("last_named", ignorenulls=True).over(earlier).alias("slot_before"))
    return timed.join(slots, ["host", "slot"])


def visitor_sessions(logs: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per visit: a host's requests with no pause above ``pause_minutes``.

    Requests are ordered by ``ts``, then ``file_name`` and ``line_no``; rows without a
    time are left out.
    """
    return _slots(_timed(logs, pause_minutes), pause_minutes, _request()).groupBy("host", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("requests")
    ).select("host", F.col("first.ts").alias("session_start"), F.col("last.ts").alias("session_end"), "requests",
             F.col("first.endpoint").alias("entry_endpoint"), F.col("last.endpoint").alias("exit_endpoint"))
