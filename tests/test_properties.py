"""Round-trip properties: rendered log lines parse back to their fields, and
packed messages decode back to their lines."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators import access_log as al
from loglens.operators import messages as msg

TOKEN = st.text(st.characters(blacklist_characters=' "\n\r', min_codepoint=33, max_codepoint=0x2FF),
                min_size=1, max_size=12)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

RECORD = st.fixed_dictionaries({
    "host": TOKEN,
    "ts": st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 12, 31)),
    "offset": st.sampled_from(["-0400", "+0000", "+0530", "-1200"]),
    "method": st.sampled_from(["GET", "POST", "PUT", "DELETE", "HEAD", "get"]),
    "endpoint": TOKEN,
    "protocol": st.sampled_from(["HTTP/1.0", "HTTP/1.1", ""]),
    "status": st.integers(100, 599),
    "size": st.one_of(st.none(), st.integers(0, 10**12)),
    "tail": st.sampled_from(["", ' "-" "agent/1.0"']),
})


def render(r) -> str:
    # Lines are generated for the test, not taken from real logs.
    stamp = f"{r['ts'].day:02d}/{MONTHS[r['ts'].month - 1]}/{r['ts'].year:04d}:" \
            f"{r['ts'].hour:02d}:{r['ts'].minute:02d}:{r['ts'].second:02d}"
    request = f"{r['method']} {r['endpoint']}" + (f" {r['protocol']}" if r["protocol"] else "")
    size = "-" if r["size"] is None else str(r["size"])
    return f'{r["host"]} - - [{stamp} {r["offset"]}] "{request}" {r["status"]} {size}{r["tail"]}'


@settings(max_examples=5, deadline=None)
@given(st.lists(RECORD, min_size=1, max_size=40))
def test_render_then_parse(spark, records):
    df = spark.createDataFrame([(i, render(r)) for i, r in enumerate(records)], "i int, value string")
    got = {row.i: row for row in al.parse_access_log(df).collect()}
    for i, r in enumerate(records):
        row = got[i]
        assert row.host == r["host"]
        assert row.ts == r["ts"].replace(microsecond=0)
        assert (row.method, row.endpoint, row.protocol) == (r["method"], r["endpoint"], r["protocol"])
        assert row.status == r["status"] and row.content_size == r["size"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(st.characters(blacklist_characters="\n\r"), max_size=20), min_size=1, max_size=60),
       st.integers(1, 7))
def test_pack_then_decode(spark, lines, batch):
    rows = [("f", i + 1, text) for i, text in enumerate(lines)]
    packed = msg.pack_file_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, value string"),
                                 batch_size=batch)
    messages = packed.select(F.lit(0).alias("partition"), F.col("first_line").alias("offset"),
                             F.col("key").cast("binary").alias("key"), "value")
    decoded = [r.line for r in msg.decode_messages(messages).orderBy("offset", "line_index").collect()]
    assert decoded == [t for t in lines if t != ""]
    assert sum(r.line_count for r in packed.collect()) == len(lines)


FIELD_TEXT = st.one_of(st.none(), st.text(max_size=15))
NUMBER = st.one_of(st.none(), st.integers(0, 10**6), st.integers(0, 10**6).map(str), st.just("-"),
                   st.just(""), st.just("12a"))

JSON_RECORD = st.fixed_dictionaries({
    "host": FIELD_TEXT, "method": FIELD_TEXT, "endpoint": FIELD_TEXT, "protocol": FIELD_TEXT,
    "status": NUMBER, "content_size": NUMBER,
    "ts": st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1)),
    "drop": st.sets(st.sampled_from(["host", "protocol", "status", "content_size"])),
    "extra": st.booleans(), "order": st.randoms(use_true_random=False),
})


def _expected_number(v):
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.isdigit() and v.isascii():
        return int(v)
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(JSON_RECORD, min_size=1, max_size=30))
def test_json_records_round_trip(spark, records):
    import json

    from loglens.sources.json_records import parse_json_records
    texts = []
    for r in records:
        stamp = f"{r['ts'].day:02d}/{MONTHS[r['ts'].month - 1]}/{r['ts'].year:04d}:" \
                f"{r['ts'].hour:02d}:{r['ts'].minute:02d}:{r['ts'].second:02d} -0400"
        obj = {k: r[k] for k in ("host", "method", "endpoint", "protocol", "status", "content_size")
               if k not in r["drop"]}
        obj["timestamp"] = stamp
        if r["extra"]:
            obj["referrer"] = "-"
        items = list(obj.items())
        r["order"].shuffle(items)
        texts.append(json.dumps(dict(items)))
    batch = dt.datetime(2026, 3, 5, 10, 0, 10)
    df = spark.createDataFrame([(batch, i, t) for i, t in enumerate(texts)],
                               "batch_time timestamp_ntz, i int, value string")
    got = {row.i: row for row in parse_json_records(df).collect()}
    assert len(got) == len(records)
    for i, r in enumerate(records):
        row = got[i]
        for k in ("host", "method", "endpoint", "protocol"):
            assert getattr(row, k) == (None if k in r["drop"] else r[k]), k
        for k in ("status", "content_size"):
            want = None if k in r["drop"] else _expected_number(r[k])
            if want is not None and k == "status" and want > 2**31 - 1:
                want = None
            assert getattr(row, k) == want, (k, r[k])
        assert row.ts == r["ts"].replace(microsecond=0) and row.batch_time == batch
