"""Probing hosts, returning hosts, user agents, compacted stores and the word index, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loglens.functions import fields
from loglens.operators import probing, reach, reports, words
from loglens.plans import ingest
from loglens.streaming import compaction

MISSES = "host string, ts timestamp_ntz, endpoint string, status int"
HOUR = dt.timedelta(hours=1)


def most_missing(rows):
    """Every window of every host, counted one by one."""
    best = {}
    for host in {r[0] for r in rows if r[3] == 404 and r[1]}:
        of = [r for r in rows if r[0] == host and r[3] == 404 and r[1]]
        for start in {r[1] for r in of}:
            seen = [r[2] for r in of if start <= r[1] < start + HOUR]
            best[host] = min(best.get(host, (1,)), (-len(set(seen)), start, len(seen)))
    return {(host, -less, start, n) for host, (less, start, n) in best.items()}


@pytest.mark.parametrize("seed", range(3))
def test_probing_hosts_match_every_window(spark, seed):
    draw = random.Random(seed)
    start = dt.datetime(2026, 3, 28, 22)  # over midnight and a change to summer time
    times = [start + dt.timedelta(minutes=draw.choice([1, 10, 30]) * draw.randrange(40)) for _ in range(60)]
    rows = [(draw.choice(["", "a", "A", "hot", "hot", "hot"]), draw.choice([*times, None]), draw.choice(["", "/x", "/X", "/x?1", "/y", "/z"]),
             draw.choice([404, 404, 404, 200])) for _ in range(300)]
    got = probing.probing_hosts(spark.createDataFrame(rows, MISSES)).collect()
    assert {tuple(r) for r in got} == most_missing(rows)


def test_probing_windows_end_before_the_full_hour(spark):
    start = dt.datetime(2026, 1, 1, 23, 59, 59)
    rows = [("h", start, "/a", 404), ("h", start + HOUR, "/b", 404), ("i", start, "/a", 404),
            ("i", start + HOUR - dt.timedelta(seconds=1), "/b", 404)]
    got = {tuple(r) for r in probing.probing_hosts(spark.createDataFrame(rows, MISSES)).collect()}
    assert got == {("h", 1, start, 1), ("i", 2, start, 2)}
    assert probing.probing_hosts(spark.createDataFrame([], MISSES)).collect() == []


def test_retention_by_first_week(spark):
    day = dt.date(2026, 3, 1)  # a Sunday
    rows = [("a", day), ("a", day + dt.timedelta(1)), ("a", day + dt.timedelta(15)), ("b", day), ("b", day), ("", day + dt.timedelta(3)), ("c", None)]
    got = {tuple(r) for r in reach.visitor_retention(spark.createDataFrame(rows, "host string, date date")).collect()}
    first, second = dt.date(2026, 2, 23), dt.date(2026, 3, 2)
    assert got == {(first, 0, 2, 1.0), (first, 1, 1, 0.5), (first, 3, 1, 0.5), (second, 0, 1, 1.0)}


def test_agents_are_read_as_written(spark):
    start = 'h - - [01/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 '
    # Made-up endings of log lines.
    ends = {'5 "-" "Bot/1.0 (x)"': "Bot/1.0 (x)", '- "r" "-"': "-", '5 "r" ""': "", '5 "r" "open': "", '5 "r"  "two blanks"': "",
            "5": "", '5 "r"': "", '"r" "no size"': "", '5 "" "a" "b"': "a"}
    lines = spark.createDataFrame([(start + e, a) for e, a in ends.items()], "value string, agent string")
    assert lines.where(~fields.agent("value").eqNullSafe(F.col("agent"))).collect() == []


def test_agent_traffic_counts_hosts_that_read_the_rules(spark):
    rows = [("bot", "a", "/robots.txt?x", 200, 7), ("bot", "a", "/robots.txt", 404, None), ("bot", "b", "/robots.txt/", 503, 1),
            ("", "a", "/", 599, None), ("", "", "/", 600, None)]
    got = reports.agent_traffic(spark.createDataFrame(rows, "agent string, host string, endpoint string, status int, content_size bigint"))
    assert got.columns == ["agent", "requests", "hosts", "bytes", "not_found", "server_errors", "crawler_hosts"]
    assert {tuple(r) for r in got.collect()} == {("bot", 3, 2, 8, 1, 1, 1), ("", 2, 2, 0, 0, 1, 0)}


@pytest.fixture
def many_parts(spark):
    """Small shuffles keep all their partitions, as large ones do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, False)
    yield
    spark.conf.unset(name)


def parsed_rows(spark, n):
    hours = F.when(F.col("id") % 7 > 0, F.make_dt_interval(hours=F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id") % 90).cast("int")))
    values = {"partition": F.lit(0), "offset": F.floor(F.col("id") / 2), "line_index": F.lit(1), "host": F.lit("h"),
              "ts": F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz") + hours, "status": F.lit(200)}
    schema = [part.split() for part in ingest.PARSED_MESSAGES_SCHEMA.split(", ")]
    return spark.range(n).select(*[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in schema])


def test_compaction_keeps_all_rows_in_few_files(spark, tmp_dir, many_parts):
    rows = parsed_rows(spark, 4_000)
    rows.repartition(40).write.parquet(f"{tmp_dir}/many")
    stored = ingest.compact_store(spark, f"{tmp_dir}/many", f"{tmp_dir}/few", lines_per_file=500)
    expected = Counter(r.ts and r.ts.date() for r in rows.collect())
    got = {r.date: r for r in compaction.files_per_date(stored).collect()}
    assert {date: r.lines for date, r in got.items()} == expected and None in got
    assert all(1 <= r.files <= -(-r.lines // 500) for r in got.values())
    assert max(r.files for r in got.values()) > 1
    with pytest.raises(AnalysisException):  # never over an existing folder
        ingest.compact_store(spark, f"{tmp_dir}/many", f"{tmp_dir}/few")


def test_compaction_fails_if_rows_differ(spark, tmp_dir, monkeypatch):
    parsed_rows(spark, 50).write.parquet(f"{tmp_dir}/many")
    whole = compaction.compact_by_date
    monkeypatch.setattr(compaction, "compact_by_date", lambda rows, *more: whole(rows, *more).where('"offset" is null or line_index > 1'))
    with pytest.raises(ValueError, match="same rows"):
        ingest.compact_store(spark, f"{tmp_dir}/many", f"{tmp_dir}/few")


def test_index_finds_the_lines_of_a_word(spark, tmp_dir, many_parts):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["market", "market,", "The", "Market"]
    lines = [(f"book{i % 3}", i, " ".join(draw.choices(vocabulary, k=8))) for i in range(900)]
    index = words.word_index(spark.createDataFrame(lines, "file_name string, line_no bigint, value string"), ["THE"])
    path = words.write_word_index(index, f"{tmp_dir}/index")
    stored = spark.read.parquet(path)
    expected, times = defaultdict(list), Counter()
    for book, number, text in lines:
        found = text.lower().split().count("market")
        times[book] += found
        if found:
            expected[book].append(number)
    found = words.look_up(stored, "MARKET")
    assert {r.file_name: (r["count"], r.line_nos) for r in found.collect()} == {b: (times[b], n) for b, n in expected.items()}
    assert words.look_up(stored, "the").isEmpty() and not words.look_up(stored, "market,").isEmpty()
    assert "EqualTo(word,market)" in found._jdf.queryExecution().toString()
    # The parts hold separate ranges of words, so a search can skip all others.
    parts = stored.groupBy(F.col("_metadata.file_path")).agg(F.min("word").alias("low"), F.max("word").alias("high")).orderBy("low").collect()
    assert len(parts) > 1 and all(a.high <= b.low for a, b in zip(parts, parts[1:]))
