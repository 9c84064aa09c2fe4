"""Report invariants: counts add up, results do not depend on partitioning,
the approximate distinct count stays within its error bound, plans are lean."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir
from loglens.operators import access_log as al
from loglens.operators import reports as rp


def _logs(spark, folder="sf0.01", partitions=None):
    lines = spark.read.parquet(f"{data_dir(folder)}/access_lines.parquet")
    if partitions:
        lines = lines.repartition(partitions)
    return al.access_log(lines)


def test_status_counts_add_up(spark):
    logs = _logs(spark)
    total = logs.count()
    assert rp.status_counts(logs).agg(F.sum("count")).first()[0] == total
    per_day = rp.daily_requests(logs).agg(F.sum("total_reqs")).first()[0]
    assert per_day == logs.where(F.col("date").isNotNull()).count()


def test_results_do_not_depend_on_partitioning(spark):
    a = rp.top_endpoint_per_weekday(_logs(spark, partitions=1)).collect()
    b = rp.top_endpoint_per_weekday(_logs(spark, partitions=13)).collect()
    assert sorted(a) == sorted(b)
    c = rp.daily_traffic_summary(_logs(spark, partitions=3)).collect()
    d = rp.daily_traffic_summary(_logs(spark, partitions=11)).collect()
    assert sorted(c) == sorted(d)


def test_approx_unique_hosts_within_ten_percent(spark):
    for folder in ("sf0.01", "odd"):
        logs = _logs(spark, folder)
        exact = {r.date: r.unique_hosts for r in rp.daily_unique_hosts(logs).collect()}
        approx = {r.date: r.approx_unique_hosts for r in rp.approx_daily_unique_hosts(logs).collect()}
        assert exact.keys() == approx.keys()
        for day, n in exact.items():
            assert abs(approx[day] - n) <= 0.1 * n, (day, n, approx[day])


def test_top_k_plan_has_no_global_sort(spark):
    plan = rp.top_values(_logs(spark, "sf0.001"), "endpoint", 20)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_busiest_endpoint_ties_go_to_smallest(spark):
    rows = [("f", i, f'h - - [0{d}/Mar/2026:10:00:00 -0400] "GET {e} HTTP/1.1" 200 1')
            for i, (d, e) in enumerate([(2, "/b"), (2, "/a"), (2, "/b"), (2, "/a"), (3, "/z")])]
    # Lines made up for the test: Monday 2 March 2026 has a tie between /a and /b.
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = {r.day_of_week: (r.endpoint, r.invocations)
           for r in rp.top_endpoint_per_weekday(al.access_log(df)).collect()}
    assert got == {"Monday": ("/a", 2), "Tuesday": ("/z", 1)}
    ties = sorted((r.day_of_week, r.endpoint) for r in rp.top_endpoint_ties_per_weekday(al.access_log(df)).collect())
    assert ties == [("Monday", "/a"), ("Monday", "/b"), ("Tuesday", "/z")]
