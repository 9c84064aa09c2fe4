"""Packing lines into messages and decoding messages back into lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglens.operators import messages as msg
from loglens.operators.ranking import positions_by_number

LINES_SCHEMA = "file_name string, line_no bigint, value string"


def test_pack_2500_lines_into_three_keyed_messages(spark):
    rows = [("a.log", i, f"line {i}") for i in range(1, 2501)]
    packed = msg.pack_file_lines(spark.createDataFrame(rows, LINES_SCHEMA)).orderBy("first_line").collect()
    assert [(r.first_line, r.last_line, r.line_count, r.key) for r in packed] == [
        (1, 1000, 1000, "1000"), (1001, 2000, 1000, "2000"), (2001, 2500, 500, "2500")]
    text = b"".join(bytes(r.value) for r in packed).decode("utf-8")
    assert text == "".join(f"line {i}\n" for i in range(1, 2501))


def test_pack_counts_copies_once_and_skips_gaps(spark):
    # Lines 1..5 and 8..9 (a gap), with a copy of line 2 and a NULL line.
    rows = [("b.log", n, None if n == 4 else f"v{n}") for n in [1, 2, 2, 3, 4, 5, 8, 9]]
    packed = msg.pack_file_lines(spark.createDataFrame(rows, LINES_SCHEMA), batch_size=3)
    got = sorted((r.first_line, r.last_line, r.line_count, bytes(r.value)) for r in packed.collect())
    assert got == [(1, 3, 3, b"v1\nv2\nv3\n"), (4, 8, 3, b"\nv5\nv8\n"), (9, 9, 1, b"v9\n")]


def test_positions_by_number_spans_blocks(spark):
    rows = [("big", n * 3, "x") for n in range(1, 400)] + [("small", n, "y") for n in (5, 7, 11)]
    df = spark.createDataFrame(rows, LINES_SCHEMA)
    out = positions_by_number(df, ["file_name"], "line_no", "pos", block=16).collect()
    by_file = {}
    for r in out:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.pos))
    for name, pairs in by_file.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(1, len(pairs) + 1)), name


def test_decode_messages(spark):
    rows = [
        (0, 0, b"1000", b"a\nb\r\n\nc\n"),
        (0, 1, None, b"x\r\ny\r\n"),
        (0, 2, b"Stop", b"Bye...."),
        (0, 3, b"2000", b"only\n"),
    ]
    df = spark.createDataFrame(rows, "partition int, offset bigint, key binary, value binary")
    got = sorted(tuple(r) for r in msg.decode_messages(df).collect())
    assert got == [(0, 0, 1, "1000", "a"), (0, 0, 2, "1000", "b"), (0, 0, 3, "1000", "c"),
                   (0, 1, 1, None, "x"), (0, 1, 2, None, "y"), (0, 3, 1, "2000", "only")]


def test_pack_then_decode_round_trip(spark):
    rows = [("c.log", i, f"l{i}\r") for i in range(1, 8)]
    packed = msg.pack_file_lines(spark.createDataFrame(rows, LINES_SCHEMA), batch_size=3)
    messages = packed.select(F.lit(0).alias("partition"), F.col("first_line").alias("offset"),
                             F.col("key").cast("binary").alias("key"), "value")
    lines = [r.line for r in msg.decode_messages(messages).orderBy("offset", "line_index").collect()]
    assert lines == [f"l{i}" for i in range(1, 8)]


def test_ordered_messages_runs_are_sorted(spark):
    from loglens.streaming.topics import ordered_messages
    rows = [("hot.log", n, n) for n in range(1, 2001, 7)] + [("cold.log", n, n) for n in (5, 1, 3)]
    df = spark.createDataFrame(rows, "file_name string, first_line bigint, v bigint")
    for split in (True, False):
        out = ordered_messages(df, ["file_name"], "first_line", topic_partitions=3, split_groups=split)
        parts = out.select("file_name", "first_line", "partition",
                           F.spark_partition_id().alias("task")).collect()
        assert len(parts) == len(rows)
        by_task = {}
        for r in parts:
            by_task.setdefault(r.task, []).append((r.file_name, r.first_line))
        for run in by_task.values():
            assert run == sorted(run)
        if not split:
            assert len({r.partition for r in parts if r.file_name == "hot.log"}) == 1
