"""Distinct hosts over any range of days, from small stored summaries, and hosts that come back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's size: about 4 KB, with a standard error of 1.6 %.
SKETCH_BITS = 12


def daily_host_sketches(logs: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of the hosts of each date, whose size does not grow with them.

    Sketches of different days can be merged, and a host seen on several days then
    counts once.  Repeated lines do not change a sketch.
    """
    return logs.where("date is not null").groupBy("date").agg(F.hll_sketch_agg("host", SKETCH_BITS).alias("hosts"))


def unique_hosts_between(sketches: DataFrame, first: str, last: str) -> float:
    """Estimated distinct hosts from ``first`` to ``last`` (dates as yyyy-MM-dd, both included)."""
    merged = sketches.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        F.hll_sketch_estimate(F.hll_union_agg("hosts")))
    return float(merged.first()[0] or 0)


def rolling_unique_hosts(sketches: DataFrame, days: Sequence[int] = (7, 28)) -> DataFrame:
    """Estimated distinct hosts of the last days up to each date that has a sketch.

    Adds ``hosts_<n>d`` for each of ``days``.  Every sketch is sent to the dates whose
    span it falls in, so the work grows with the number of dates only.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("ahead")
    sent = sketches.select("date", "hosts", ahead).select(F.date_add("date", F.col("ahead")).alias("date"), "ahead", "hosts")
    merged = sent.join(sketches.select("date"), "date", "left_semi").groupBy("date").agg(*[
        F.hll_union_agg(F.when(F.col("ahead") < n, F.col("hosts"))).alias(f"_{n}") for n in days])
    return merged.select("date", *[F.hll_sketch_estimate(f"_{n}").cast("double").alias(f"hosts_{n}d") for n in days])


def visitor_retention(logs: DataFrame) -> DataFrame:
    """Hosts that come back in later weeks, by the week (from Monday) of their first visit.

    ``share`` is their part of all hosts that first came in that week.  Requests are
    reduced to the distinct weeks of each host first.  Rows without a date are left out.
    """
    weeks = logs.where("date is not null").select("host", F.trunc("date", "week").alias("week")).distinct()
    since = weeks.select("week", F.min("week").over(Window.partitionBy("host")).alias("first_week"))
    later = F.floor(F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")
    counts = since.groupBy("first_week", later).agg(F.count("*").alias("hosts"))
    newcomers = F.max("hosts").over(Window.partitionBy("first_week"))  # no later week has more of them
    return counts.withColumn("share", F.col("hosts") / newcomers)
