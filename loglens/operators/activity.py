"""Load per clock hour: visits at the same time, and hours unlike others of their kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.sinks import kept


def hour_of(ts: Column | str) -> Column:
    """First instant of the clock hour, in wall-clock time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def concurrent_visits(visits: DataFrame) -> DataFrame:
    """Most visits going on at one moment of each hour, and when that was first the case.

    Visits are active from ``session_start`` to ``session_end``, both included.  Each is
    cut at full hours.  Within an hour, starts and ends are first added up per instant,
    so the running sum has as many rows as there are instants, however many visits.
    """
    one_hour = F.expr("interval 1 hour")
    parts = visits.select("session_start", "session_end", F.explode(
        F.sequence(hour_of("session_start"), hour_of("session_end"), one_hour)).alias("hour_start"))
    start = F.greatest("session_start", "hour_start")
    end = F.when(F.col("session_end") < F.col("hour_start") + one_hour, F.col("session_end"))
    changes = parts.select("hour_start", F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(end.alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))).alias("c"))
    instants = changes.where("c.at is not null").groupBy("hour_start", "c.at").agg(
        F.sum("c.starts").alias("starts"), F.sum("c.ends").alias("ends"))
    until = Window.partitionBy("hour_start").orderBy("at")
    active = F.sum(F.col("starts") - F.col("ends")).over(until) + F.col("ends")
    peak = F.min(F.struct((-F.col("active")).alias("less"), "at"))
    return instants.withColumn("active", active).groupBy("hour_start").agg(
        F.sum("starts").alias("visits"), peak.alias("peak")).select(
            "hour_start", "visits", (-F.col("peak.less")).alias("peak_visits"), F.col("peak.at").alias("peak_at"))


def _median(values: Column) -> Column:
    """Median of an array of numbers."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_hours(logs: DataFrame, weeks: int = 8, least: int = 4, limit: float = 3.0) -> DataFrame:
    """Hours with far more or fewer requests than the same hour in the ``weeks`` before.

    ``usual`` is the median of those earlier hours, without those that had no request;
    at least ``least`` must remain.  ``spread`` is their median distance from it, but at
    least its square root, and ``score`` how many spreads the hour lies away.  Requests
    are counted per hour first; everything after that is as small as the calendar.
    """
    hours = kept(logs.where("ts is not null").groupBy(hour_of("ts").alias("hour_start")).agg(F.count("*").alias("requests")),
                 "hourly-requests")
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda w: F.make_dt_interval(7 * w))).alias("later")
    earlier = hours.select("hour_start", "requests", later).select(
        (F.col("hour_start") + F.col("later")).alias("hour_start"), "requests")
    judged = earlier.groupBy("hour_start").agg(F.collect_list(F.col("requests").cast("double")).alias("before")).where(
        F.size("before") >= least)
    usual = judged.select("hour_start", "before", _median(F.col("before")).alias("usual"))
    spread = F.greatest(_median(F.transform("before", lambda x: F.abs(x - F.col("usual")))), F.sqrt("usual"))
    last = hours.agg(F.max("hour_start")).first()[0]
    scored = usual.where(F.col("hour_start") <= F.lit(last and str(last)).cast("timestamp_ntz")).join(hours, "hour_start", "left").select(
        "hour_start", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"), "usual", spread.alias("spread"))
    score = (F.col("requests") - F.col("usual")) / F.col("spread")
    return scored.withColumn("score", score).where(F.abs("score") > limit)
