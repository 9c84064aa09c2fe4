"""Field rules of access-log lines, on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from loglens.operators import access_log as al

# All log lines in this file are made up for the test.
BASE = '192.0.2.7 - - [05/Mar/2024:14:09:31 -0400] "GET /a HTTP/1.0" 200 512'
TS = dt.datetime(2024, 3, 5, 14, 9, 31)


def parse_one(spark, line):
    df = spark.createDataFrame([(line,)], "value string")
    return al.parse_access_log(df).collect()[0].asDict()


@pytest.mark.parametrize("line,expected", [
    (BASE, dict(host="192.0.2.7", ts=TS, method="GET", endpoint="/a", protocol="HTTP/1.0",
                status=200, content_size=512)),
    (BASE.replace("192.0.2.7", "gateway"), dict(host="gateway")),
    (BASE.replace("192.0.2.7", "web.example.org"), dict(host="web.example.org")),
    (BASE.replace("-0400", "+0530"), dict(ts=TS)),
    (BASE.replace(" 512", " -"), dict(content_size=None, status=200)),
    (BASE.replace(" 512", " 3000000000"), dict(content_size=3000000000)),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET /a"'), dict(method="GET", endpoint="/a", protocol="")),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET /a b HTTP/1.0"'),
     dict(method="", endpoint="", protocol="", status=200, content_size=512)),
    (BASE.replace('"GET /a HTTP/1.0"', '"-"'), dict(method="", endpoint="", protocol="", status=200)),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET  /a"'), dict(method="", endpoint="")),
    (BASE + ' "-" "agent/1.0"', dict(content_size=512)),
    (BASE.replace("05/Mar", "31/Feb"), dict(ts=None, status=200)),
    (BASE.replace("05/Mar", "05/mar"), dict(ts=None)),
    (BASE.replace("14:09:31", "24:09:31"), dict(ts=None)),
    (BASE.replace("14:09:31", "14:09:60"), dict(ts=None)),
    (BASE.replace(" -0400]", "]"), dict(ts=None)),
    (BASE.replace("/a", "/café?q=1%20x"), dict(endpoint="/café?q=1%20x")),
    ("truncated-record", dict(host="", ts=None, method="", status=None, content_size=None)),
    ("", dict(host="", status=None)),
    ("   ", dict(host="", status=None)),
    ("# comment line", dict(host="#", status=None)),
    (BASE.replace("200 512", "200 512\x07"), dict(content_size=512)),
])
def test_field_rules(spark, line, expected):
    got = parse_one(spark, line)
    for key, value in expected.items():
        assert got[key] == value, (key, got)


def test_null_line_gives_null_fields(spark):
    got = parse_one(spark, None)
    assert all(got[k] is None for k in al.PARSED_FIELDS)


def test_cleaned_log_fills_size_and_adds_calendar(spark):
    rows = [("f", 1, BASE), ("f", 1, BASE), ("f", 2, BASE.replace(" 512", " -")),
            ("f", 3, "truncated-record"), ("f", 4, None),
            ("g", 1, BASE.replace("05/Mar", "31/Feb"))]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    out = {(r.file_name, r.line_no): r for r in al.access_log(df).collect()}
    assert sorted(out) == [("f", 1), ("f", 2), ("g", 1)]
    assert out[("f", 2)].content_size == 0
    first = out[("f", 1)]
    assert (first.date, first.year, first.month, first.day, first.hour, first.minute,
            first.second, first.day_of_week) == (dt.date(2024, 3, 5), 2024, 3, 5, 14, 9, 31, "Tuesday")
    bad = out[("g", 1)]
    assert bad.ts is None and bad.date is None and bad.day_of_week is None
    assert al.access_log(df).columns == al.ACCESS_LOG_COLUMNS


def test_time_is_wall_clock_in_any_session_zone(spark):
    line = BASE.replace("05/Mar/2024:14:09:31", "10/Mar/2024:02:30:00")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, value string")
        row = al.access_log(df).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.ts == dt.datetime(2024, 3, 10, 2, 30) and row.hour == 2
    assert row.day_of_week == "Sunday"


def test_quality_profile_counts(spark):
    rows = [("f", 1, BASE), ("f", 1, BASE), ("f", 2, BASE.replace(" 512", " -")),
            ("f", 3, "truncated-record"), ("f", 4, None), ("f", 5, ""),
            ("f", 6, BASE.replace('"GET /a HTTP/1.0"', '"-"'))]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    q = al.access_log_quality(df).collect()[0].asDict()
    assert q == dict(lines=6, repeated_rows=1, null_lines=1, no_status_lines=2, parsed_rows=3,
                     no_size_rows=1, null_ts_rows=0, blank_request_rows=1, blank_protocol_rows=1)


def test_parser_plan_has_no_python(spark):
    df = spark.createDataFrame([("f", 1, BASE)], "file_name string, line_no bigint, value string")
    plan = al.access_log(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_time_pattern_runs_once_in_a_filter(spark, tmp_dir):
    spark.createDataFrame([("f", 1, BASE)], "file_name string, line_no long, value string").write.parquet(tmp_dir + "/t")
    log = al.access_log(spark.read.parquet(tmp_dir + "/t"), ["date"]).where("date is not null")
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all(line.count("[A-Za-z]{3}") <= 1 for line in filters)


def test_size_too_large_for_a_bigint_is_still_a_size(spark):
    lines = spark.createDataFrame([("f", 1, BASE.replace(" 512", " " + "9" * 20)), ("f", 2, BASE.replace(" 512", " -"))],
                                  "file_name string, line_no long, value string")
    assert [r.line_no for r in al.lines_missing_size(lines).collect()] == [2]
    assert al.access_log_quality(lines).first().no_size_rows == 1
