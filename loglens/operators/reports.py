"""Traffic reports over a request table (cleaned access log or prepared server log).

Every report is one aggregation with map-side partial aggregation, so a hot
host or endpoint is combined inside each task before the shuffle.  Top-k
reports keep the limit next to the sort, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition (no global sort).  "Best per
group" reports use a min/max over a struct instead of a window, so no group is
ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shared building blocks ------------------------------------------------------


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per distinct key combination (NULL keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranked_top(counts: DataFrame, key: str, k: int, count_col: str = "count",
               ascending: bool = False) -> DataFrame:
    """The first ``k`` rows by count (descending unless ``ascending``), ties by key.

    Adds ``rank`` 1..k.  A NULL key sorts after every other key of equal
    count.  The window runs on at most ``k`` rows, after the limit.
    """
    cnt = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    order = [cnt, F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), key, count_col)


def filter_status(df: DataFrame, code: int, negate: bool = False) -> DataFrame:
    """Rows with status ``code`` (or, with ``negate``, any other non-NULL status)."""
    cond = F.col("status") != code if negate else F.col("status") == code
    return df.where(cond)


def non_null(df: DataFrame, *cols: str) -> DataFrame:
    cond: Column | None = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


# Size statistics ----------------------------------------------------------------


def size_stats(logs: DataFrame) -> DataFrame:
    """min, max, mean, sample deviation of content_size and the row count, one row."""
    s = F.col("content_size")
    return logs.agg(
        F.min(s).alias("min_size"),
        F.max(s).alias("max_size"),
        F.avg(s).alias("mean_size"),
        F.stddev_samp(s).alias("stddev_size"),
        F.count(F.lit(1)).alias("rows"),
    )


def describe_column(df: DataFrame, col: str) -> DataFrame:
    """count, mean, stddev, min, max of one numeric column, one statistic per row."""
    c = F.col(col)
    wide = df.agg(
        F.count(c).cast("double").alias("count"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )
    return wide.unpivot([], ["count", "mean", "stddev", "min", "max"], "summary", "value")


# Status reports -------------------------------------------------------------------


def status_counts(logs: DataFrame) -> DataFrame:
    return count_by(logs, "status")


def status_log_counts(logs: DataFrame) -> DataFrame:
    """status_counts with the natural logarithm of each count."""
    return status_counts(logs).withColumn("log_count", F.log(F.col("count").cast("double")))


def distinct_status_count(logs: DataFrame) -> DataFrame:
    return logs.agg(F.count_distinct("status").alias("statuses"))


def status_total(logs: DataFrame, code: int, name: str) -> DataFrame:
    return logs.agg(F.count_if(F.col("status") == code).alias(name))


def status_by(logs: DataFrame, code: int, key: str) -> DataFrame:
    """Requests with status ``code`` per value of ``key`` (NULL keys left out)."""
    return count_by(non_null(filter_status(logs, code), key), key)


# Hosts and days ---------------------------------------------------------------------


def unique_host_count(logs: DataFrame) -> DataFrame:
    return logs.agg(F.count_distinct("host").alias("hosts"))


def host_days(logs: DataFrame, by: str = "date") -> DataFrame:
    return non_null(logs, by).select(by, "host").distinct()


def daily_unique_hosts(logs: DataFrame, by: str = "date") -> DataFrame:
    """Distinct hosts per day.

    Written as two explicit aggregations: (day, host) pairs first, then a
    count per day.  The first one is partially aggregated on the map side, so
    the second shuffle only carries one row per day and partition.
    """
    pairs = host_days(logs, by)
    return count_by(pairs, by, name="unique_hosts")


def approx_daily_unique_hosts(logs: DataFrame, by: str = "date", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct hosts per day (relative error ``rsd``)."""
    return non_null(logs, by).groupBy(by).agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("approx_unique_hosts")
    )


def daily_requests(logs: DataFrame, by: str = "date") -> DataFrame:
    return count_by(non_null(logs, by), by, name="total_reqs")


def daily_requests_per_host(logs: DataFrame, by: str = "date") -> DataFrame:
    """Requests, distinct hosts and requests per host for each day.

    The join of per-day requests with per-day hosts is one pass: requests
    are counted per (day, host) first, then summed per day, so the same
    pre-aggregated pairs give both totals.
    """
    pairs = non_null(logs, by).groupBy(by, "host").agg(F.count(F.lit(1)).alias("n"))
    daily = pairs.groupBy(by).agg(
        F.sum("n").cast("bigint").alias("total_reqs"),
        F.count(F.lit(1)).alias("total_hosts"),
    )
    return daily.withColumn(
        "avg_reqs", F.col("total_reqs").cast("double") / F.col("total_hosts").cast("double")
    )


def daily_traffic_summary(logs: DataFrame, by: str = "date") -> DataFrame:
    """Per day: requests, distinct hosts, bytes, 200s, 404s and 5xx responses."""
    s = F.col("status")
    pairs = non_null(logs, by).groupBy(by, "host").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("content_size").alias("bytes"),
        F.count_if(s == 200).alias("ok"),
        F.count_if(s == 404).alias("not_found"),
        F.count_if((s >= 500) & (s <= 599)).alias("server_errors"),
    )
    return pairs.groupBy(by).agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("unique_hosts"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.sum("ok").cast("bigint").alias("ok"),
        F.sum("not_found").cast("bigint").alias("not_found"),
        F.sum("server_errors").cast("bigint").alias("server_errors"),
    )


def hourly_status_mix(logs: DataFrame) -> DataFrame:
    """Per hour of day: requests and the count of each status class (2xx .. 5xx).

    Rows without an hour are left out; classes are status div 100.
    """
    cls = F.floor(F.col("status") / 100)
    return non_null(logs, "hour").groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(cls == 2).alias("success"),
        F.count_if(cls == 3).alias("redirect"),
        F.count_if(cls == 4).alias("client_error"),
        F.count_if(cls == 5).alias("server_error"),
    )


# Weekday and endpoint -------------------------------------------------------------


def weekday_endpoint_counts(logs: DataFrame) -> DataFrame:
    return count_by(non_null(logs, "day_of_week"), "day_of_week", "endpoint", name="invocations")


def top_endpoint_per_weekday(logs: DataFrame) -> DataFrame:
    """The busiest endpoint of each weekday; ties go to the smallest endpoint.

    ``min(struct(-invocations, endpoint))`` is an ordinary aggregate with a
    partial step, so the choice is made without gathering a weekday's
    endpoints into one task.
    """
    counts = weekday_endpoint_counts(logs)
    best = counts.groupBy("day_of_week").agg(
        F.min(F.struct((-F.col("invocations")).alias("neg"), F.col("endpoint"))).alias("best")
    )
    return best.select(
        "day_of_week",
        F.col("best.endpoint").alias("endpoint"),
        (-F.col("best.neg")).alias("invocations"),
    )


def top_endpoint_ties_per_weekday(logs: DataFrame) -> DataFrame:
    """Every endpoint tied for the most requests on its weekday.

    The per-weekday maxima hold at most seven rows, so joining them back is
    a broadcast join of a table whose size is bounded by the calendar.
    """
    counts = weekday_endpoint_counts(logs)
    maxima = counts.groupBy("day_of_week").agg(F.max("invocations").alias("invocations"))
    return counts.join(F.broadcast(maxima), ["day_of_week", "invocations"], "inner").select(
        "day_of_week", "endpoint", "invocations"
    )


def top_values(logs: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with rank and count."""
    return ranked_top(count_by(logs, key), key, k)


def peak_days(logs: DataFrame, code: int, by: str = "date", k: int = 3) -> DataFrame:
    return ranked_top(status_by(logs, code, by), by, k)


def quietest_years(logs: DataFrame, code: int, k: int = 10) -> DataFrame:
    return ranked_top(status_by(logs, code, "year"), "year", k, ascending=True)


def broken_links(requests: DataFrame) -> DataFrame:
    """Endpoints answered with 404 and the pages that link to them.

    ``requests`` has endpoint, referrer, status and ts; rows without a
    referring page ('' or '-') are left out.
    """
    linked = filter_status(requests, 404).where(~F.col("referrer").isin("", "-"))
    return linked.groupBy("endpoint", "referrer").agg(
        F.count("*").alias("requests"), F.max("ts").alias("last_seen"))


def agent_traffic(requests: DataFrame) -> DataFrame:
    """Requests, hosts, bytes and errors of each user agent, and its hosts that read robots.txt.

    ``requests`` has agent, host, endpoint, status and content_size.  They are first added
    up per agent and host, so an agent with most of all requests takes no longer.
    """
    reads_rules = F.substring_index("endpoint", "?", 1) == "/robots.txt"
    by_host = requests.groupBy("agent", "host").agg(
        F.count("*").alias("requests"), F.sum(F.coalesce("content_size", F.lit(0))).alias("bytes"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"), F.max(reads_rules).alias("crawler"))
    return by_host.groupBy("agent").agg(
        F.sum("requests").alias("requests"), F.count("*").alias("hosts"),
        *[F.sum(c).alias(c) for c in ("bytes", "not_found", "server_errors")], F.count_if("crawler").alias("crawler_hosts"))


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Requests, not-found answers and server errors per clock hour; works on streams."""
    timed = requests.where("ts is not null and status is not null")
    return timed.groupBy(F.window("ts", "1 hour").start.alias("hour_start")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"))


def size_percentiles(logs: DataFrame, shares: Sequence[float] = (0.5, 0.95, 0.99), accuracy: int = 1_000) -> DataFrame:
    """Requests of each endpoint and its response sizes at ``shares``, as ``p50`` and so on.

    Sizes go into quantile sketches, which tasks fill and merge.  A result is the size
    of one of the endpoint's requests, and its rank is off by 1 / ``accuracy`` at most.
    """
    found = logs.groupBy("endpoint").agg(
        F.count("*").alias("requests"), F.percentile_approx("content_size", list(shares), accuracy).alias("sizes"))
    return found.select("endpoint", "requests", *[F.col("sizes")[i].alias(f"p{round(100 * q)}") for i, q in enumerate(shares)])


def errors_by_hour(requests: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Not-found answers and server errors per clock hour and endpoint, counted for each of ``feeds``.

    ``requests`` has ts, endpoint, status and feed; works on streams.
    """
    failed = requests.where("ts is not null and endpoint != '' and (status = 404 or status between 500 and 599)")
    return failed.groupBy(F.window("ts", "1 hour").start.alias("hour_start"), "endpoint").agg(
        *[F.count_if(F.col("feed") == feed).alias(f"{feed}_errors") for feed in feeds])


def preview(df: DataFrame, n: int = 5, order_by: list[Column] | None = None) -> DataFrame:
    """First ``n`` rows; repeatable only when ``order_by`` is a total order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
