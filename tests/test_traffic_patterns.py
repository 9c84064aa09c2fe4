"""Reports without an exact SQL answer, repeatable ingest, and paths and peaks on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import data_dir, limited_results
from loglens.operators import access_log as al
from loglens.operators import activity, clustering, line_patterns, links, paths, reach, reports
from loglens.operators.sessions import request_visits
from loglens.plans import access, incremental, ingest
from loglens.streaming import consumer


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_size_percentiles_stay_within_one_hundredth(spark, folder):
    path = data_dir(folder)
    sizes = defaultdict(list)
    for r in access.logs(spark, path, "endpoint", "content_size").collect():
        sizes[r.endpoint].append(r.content_size)
    got = access.endpoint_size_percentiles(spark, path).collect()
    assert {r.endpoint: r.requests for r in got} == {k: len(v) for k, v in sizes.items()}
    for r in got:
        of = np.array(sizes[r.endpoint])
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert value in of and (of <= value).mean() >= q - 0.01 and (of < value).mean() <= q + 0.01


def test_size_percentiles_of_a_hot_endpoint(spark):
    rows = spark.range(200_000).select(F.lit("/").alias("endpoint"), (F.xxhash64("id") % 1_000_003).alias("content_size"))
    got, of = reports.size_percentiles(rows.repartition(13)).first(), rows.toPandas().content_size
    for q, value in ((0.5, got.p50), (0.95, got.p95), (0.99, got.p99)):
        assert abs((of <= value).mean() - q) <= 0.01


def test_rolling_hosts_merge_daily_sketches(spark):
    days = [dt.date(2026, 3, 1) + dt.timedelta(i) for i in range(40) if i % 9]
    rows = [(day, f"host{(7 * i + j) % 900}") for i, day in enumerate(days) for j in range(50 + 10 * (i % 5))]
    sketches = reach.daily_host_sketches(spark.createDataFrame([*rows, *rows[:99], (None, "x")], "date date, host string"))
    got = {r.date: r for r in reach.rolling_unique_hosts(sketches).collect()}
    assert sorted(got) == days
    for day, r in got.items():
        for span, value in ((7, r.hosts_7d), (28, r.hosts_28d)):
            exact = len({h for d, h in rows if 0 <= (day - d).days < span})
            assert abs(value - exact) <= 0.1 * exact
    exact = len({h for d, h in rows if dt.date(2026, 3, 5) <= d <= dt.date(2026, 3, 20)})
    assert abs(reach.unique_hosts_between(sketches, "2026-03-05", "2026-03-20") - exact) <= 0.1 * exact
    assert reach.unique_hosts_between(sketches, "2020-01-01", "2020-01-02") == 0


def exact_importance(pairs):
    pages = sorted({p for pair in pairs for p in pair})
    at, n = {p: i for i, p in enumerate(pages)}, len(pages)
    flow = np.zeros((n, n))
    for a, b in pairs:
        flow[at[b], at[a]] = 1
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    return dict(zip(pages, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n)))), flow


@pytest.mark.parametrize("pairs", [
    [("/a", "/b"), ("/b", "/a"), ("/a", "/c"), ("/d", "/a")],  # /c leads nowhere
    [("/a", "/b"), ("/b", "/c"), ("/c", "/a")],  # a circle passes everything on
])
def test_page_importance_solves_the_link_equations(spark, pairs):
    expected, _ = exact_importance(pairs)
    got = {r.page: r for r in links.page_importance(spark.createDataFrame(pairs, "page string, endpoint string")).collect()}
    assert set(got) == set(expected)
    for page, value in expected.items():
        assert abs(got[page].importance - value) <= 0.001 * value
        assert got[page].links_in == sum(b == page for _, b in pairs)


def test_page_importance_of_the_topic(spark):
    path, site = data_dir("sf0.001"), "https://www.site.example"
    rows = ingest.topic_requests(spark.read.parquet(f"{path}/log_messages.parquet")).where("status is not null").collect()
    pairs = {(r.referrer[len(site):], r.endpoint) for r in rows if r.referrer.startswith(site + "/")}
    expected, _ = exact_importance({(a, b) for a, b in pairs if b and a != b})
    got = {r.page: r.importance for r in ingest.page_importance(spark, path).collect()}
    assert set(got) == set(expected) and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[p] - v) <= 0.001 * v for p, v in expected.items())


def test_page_importance_keeps_pages_off_the_driver(spark):
    pairs = spark.range(20_000).selectExpr("sha2(string(id), 256) page", "'/home' endpoint")
    with limited_results(spark, "300k"):
        got = links.page_importance(pairs).where("page = '/home'").first()
    # Each other page has 1 and passes 0.85 of it to the home page.
    assert got.links_in == 20_000 and abs(got.importance - 17_001 / 37_001) < 1e-3


def test_links_are_distinct_and_within_the_site(spark):
    rows = spark.createDataFrame([("s/a", "/b"), ("s/a", "/b"), ("s/b", "/b"), ("s", "/b"), ("sx/a", "/b"), ("s/a", ""), ("-", "/b")],
                                 "referrer string, endpoint string")
    assert [tuple(r) for r in links.site_links(rows, "s").collect()] == [("/a", "/b")]
    assert links.page_importance(links.site_links(rows.where("false"), "s")).count() == 0


def made_up_log(spark, rows):
    """Requests of made-up hosts at minutes after midnight."""
    start = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [("f", i, host, start + dt.timedelta(minutes=m), endpoint) for i, (host, m, endpoint) in enumerate(rows)],
        "file_name string, line_no long, host string, ts timestamp_ntz, endpoint string")


def test_click_paths_pass_over_reloads_and_blanks(spark):
    walk = ["/a", "/a", "", "/a", "/b", "/a", "/b"]
    logs = made_up_log(spark, [(h, m, e) for h in ("x", "y") for m, e in enumerate(walk)] + [("y", 90, "/b"), ("y", 91, "/c")])
    got = {tuple(r.path): r.visits for r in paths.click_paths(logs).collect()}
    assert got == {("/a", "/b"): 2, ("/b", "/a"): 2, ("/a", "/b", "/a"): 2, ("/b", "/a", "/b"): 2, ("/a", "/b", "/a", "/b"): 2}


def paths_by_hand(rows, longest, least_visits):
    """Visits per common path, from (host, minute, endpoint) rows in the order of the log."""
    visits, last = defaultdict(list), {}
    for host, minute, endpoint in sorted((r for r in rows if None not in r[:2]), key=lambda r: r[1]):
        number, before = last.get(host, (0, minute))
        last[host] = number, _ = number + (minute - before > 30), minute
        if endpoint and visits[host, number][-1:] != [endpoint]:
            visits[host, number].append(endpoint)
    found = Counter(p for v in visits.values() for p in {
        tuple(v[i:i + n]) for n in range(2, longest + 1) for i in range(len(v) - n + 1)})
    return {p: n for p, n in found.items() if n >= least_visits}


def test_click_paths_of_long_visits_equal_a_count_by_hand(spark):
    # One host never pauses; others reload pages across half hours, send blanks, or lack a host, time or endpoint.
    rnd = random.Random(5)
    rows = [("busy", 2 * i, rnd.choice(["/a", "/b", "/c", ""])) for i in range(400)]
    rows += [(f"h{i % 9}", 7 * i % 3000, rnd.choice(["/a", "/a", "/b", "/c", "/d", "", None])) for i in range(900)]
    rows += [("slow", 25 * i, "/a" if i % 8 else "/b") for i in range(40)]
    logs = made_up_log(spark, rows).unionByName(made_up_log(spark, [(None, 1, "/a"), (None, 2, "/b")])).unionByName(
        made_up_log(spark, [("h1", 3, "/a")]).withColumn("ts", F.lit(None).cast("timestamp_ntz")))
    got = [(tuple(r.path), r.visits) for r in paths.click_paths(logs, least_share=0, block=7).collect()]
    assert dict(got) == paths_by_hand(rows, 5, 2) and len(got) == len(dict(got))
    assert paths.click_paths(logs.where("false")).isEmpty()


def test_visits_parse_and_shuffle_the_log_once(spark):
    visits = request_visits(access.logs(spark, data_dir("sf0.001"), "host", "ts", "endpoint"))
    visits.collect()
    plan = visits._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_peak_counts_visits_that_touch(spark):
    start = dt.datetime(2026, 3, 1)
    minutes = [(10, 20), (20, 30), (50, 200), (70, 70)]
    visits = spark.createDataFrame([(start + dt.timedelta(minutes=a), start + dt.timedelta(minutes=b)) for a, b in minutes],
                                   "session_start timestamp_ntz, session_end timestamp_ntz")
    got = sorted((r.hour_start.hour, r.visits, r.peak_visits, r.peak_at.hour * 60 + r.peak_at.minute)
                 for r in activity.concurrent_visits(visits).collect())
    assert got == [(0, 3, 2, 20), (1, 2, 2, 70), (2, 1, 1, 120), (3, 1, 1, 180)]


def test_patterns_keep_only_common_pieces(spark):
    rows = spark.createDataFrame([("f", 1, "a b  x"), ("f", 2, "a c  y"), ("g", 1, "q"), ("g", 2, "")],
                                 "file_name string, line_no long, value string")
    got = {r.pattern: (r.lines, r.example) for r in line_patterns.line_patterns(rows).collect()}
    assert got == {"a *  *": (2, "a b  x"), "*": (2, "q")}


def test_repeated_and_broken_runs_store_nothing_twice(spark, tmp_dir):
    lines, store = access.access_lines(spark, data_dir("sf0.001")), f"{tmp_dir}/store"
    early = lines.where("line_no <= 200 or value is null")
    assert incremental.ingest_new_lines(early, store)
    assert not incremental.ingest_new_lines(early, store)
    # A run that breaks off after it has written lines, but before it is finished.
    al.access_log(lines).withColumn("is_request", F.lit(True)).write.partitionBy("is_request").parquet(f"{store}/lines/run=broken")
    assert incremental.ingest_new_lines(lines, store)
    assert not incremental.ingest_new_lines(lines.limit(50), store)
    stored, expected = incremental.stored_requests(spark, store), al.access_log(lines)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
    total = incremental.ledger(spark, store).agg(F.sum("lines"), F.sum("requests")).first()
    assert tuple(total) == (al.distinct_lines(lines).count(), expected.count())


def test_common_errors_survive_a_restart(spark, tmp_dir):
    path = data_dir("sf0.001")
    once = {tuple(r) for r in ingest.errors_on_both_feeds(spark, path).collect()}
    records = ingest.read_table_stream(spark, path, "json_records", "batch_time timestamp_ntz, value string")
    for _ in range(2):  # the second start finds everything read
        ingest.consume_common_errors(ingest.message_stream(spark, path), records, f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    assert {tuple(r) for r in ingest.read_common_errors(spark, f"{tmp_dir}/out").collect()} == once


def test_state_setting_is_restored(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    with consumer.state_on_disk(spark):
        assert "RocksDB" in spark.conf.get(key)
    assert spark.conf.get(key) == before


def test_clustering_drops_single_valued_columns(spark):
    rows = spark.createDataFrame([(f"h{i % 7}", "GET", f"/{i % 5}", 200, 10 * i) for i in range(60)],
                                 "host string, method string, endpoint string, status int, content_size bigint")
    model, labelled = clustering.cluster_requests(rows)
    assert model.stages[1].getInputCols() == ["size_f", "host_index", "endpoint_index"]
    assert labelled.count() == 60 and labelled.select("prediction").distinct().count() == 4
    only_size = rows.withColumn("host", F.lit("h")).withColumn("endpoint", F.lit("/"))
    assert clustering.cluster_requests(only_size)[1].count() == 60
