"""Typing of stored server-log rows and the consumer's line rules."""

from __future__ import annotations

import datetime as dt

from loglens.operators import server_log as sl

COLS = ",".join(f"{c} string" for c in sl.SERVER_LOG_STRING_COLUMNS)


def prepare(spark, rows):
    return sl.prepare_server_log(spark.createDataFrame(rows, COLS)).collect()


def test_prepare_types_and_drops_rows_without_month(spark):
    rows = [
        ("198.51.100.77", "2026", "Mar", "05", "14", "09", "GET", "/a", "1.1", "404", "512"),
        ("198.51.100.77", "2026", "Mar", "05", "", "", "GET", '/a"', "", "", ""),
        ("", "2026", "mar", "05", "14", "09", "GET", "/a", "1.1", "200", "1"),
        ("", "", "", "", "", "", "", "", "", "", ""),
        ("10.0.0.1", "2026", "Feb", "31", "01", "02", "POST", "/b", "1.0", "200", "x1"),
        (None, None, "Apr", None, None, None, None, None, None, None, None),
    ]
    out = prepare(spark, rows)
    assert len(out) == 4
    full, no_time, bad_date, nulls = out
    assert full.ts == dt.datetime(2026, 3, 5, 14, 9) and full.day_of_week == "Thursday"
    assert (full.status, full.content_size, full.protocol, full.month) == (404, 512, "HTTP/1.1", 3)
    assert no_time.ts is None and no_time.date == dt.date(2026, 3, 5) and no_time.protocol == ""
    assert no_time.status is None and no_time.endpoint == '/a"'
    assert bad_date.date is None and bad_date.ts is None and bad_date.content_size is None
    assert nulls.month == 4 and nulls.date is None and nulls.protocol is None


def test_constant_columns_and_drop(spark):
    df = spark.createDataFrame([(1, "a", None, "x"), (1, "b", None, "x")], "p int, q string, r string, s string")
    got = {r.column_name: r.value for r in sl.constant_columns(df).collect()}
    assert got == {"p": "1", "r": None, "s": "x"}
    assert sl.drop_constant_columns(df, keep=["s"]).columns == ["q", "s"]
    empty = spark.createDataFrame([], "p int")
    assert sl.constant_columns(empty).count() == 0


def test_parse_server_log(spark):
    # Made-up server-log line for the test.
    line = '198.51.100.77 - - [05/Mar/2026:14:09:31 +0330] "GET /p HTTP/1.1" 200 5120 "ref" "agent" "-"'
    no_proto = '198.51.100.77 - - [05/Mar/2026:14:09:31 +0330] "GET /p" 404 -'
    df = spark.createDataFrame([(line,), (no_proto,)], "value string")
    strict = sl.parse_server_log(df).collect()
    assert (strict[0].year, strict[0].month, strict[0].day) == ("2026", "Mar", "05")
    assert (strict[0].hour, strict[0].minute) == ("14", "09")
    assert strict[0].http_version == "1.1" and strict[0].response_code == "200"
    assert strict[0].bytes == "5120"
    assert strict[1].endpoint == "/p"
    assert strict[1].response_code == "404"
