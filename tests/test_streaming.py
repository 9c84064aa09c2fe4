"""Streams equal batch results, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import data_dir
from loglens.operators.messages import decode_messages
from loglens.plans import ingest
from loglens.sources import json_records
from loglens.streaming import consumer, topics

MESSAGES = "topic string, partition int, offset bigint, timestamp timestamp_ntz, key binary, value binary"


def _message_rows(first_offset, n, lines_per_message=3):
    rows = []
    for i in range(n):
        off = first_offset + i
        body = "".join(f'10.0.0.{off} - - [05/Mar/2026:14:09:{j:02d} -0400] "GET /m{off} HTTP/1.1" 200 {j}\n'
                       for j in range(lines_per_message))
        rows.append(("weblog_lines", 0, off, dt.datetime(2026, 3, 5), str(off).encode(), body.encode()))
    return rows


def test_message_stream_equals_batch_and_survives_restart(spark, tmp_dir):
    # Message bodies are made up for the test.
    topic = os.path.join(tmp_dir, "topic")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    spark.createDataFrame(_message_rows(0, 4), MESSAGES).write.parquet(os.path.join(topic, "part1"))
    ingest.consume_messages_to_parquet(topics.read_topic_folder_stream(spark, topic + "/*"), out, ckpt)
    assert spark.read.parquet(out).count() == 12
    # More messages arrive; the restarted consumer adds only those.
    spark.createDataFrame(_message_rows(4, 2), MESSAGES).write.parquet(os.path.join(topic, "part2"))
    ingest.consume_messages_to_parquet(topics.read_topic_folder_stream(spark, topic + "/*"), out, ckpt)
    # A third run with nothing new changes nothing.
    ingest.consume_messages_to_parquet(topics.read_topic_folder_stream(spark, topic + "/*"), out, ckpt)
    streamed = spark.read.parquet(out)
    batch = consumer.parse_log_stream(spark.read.parquet(topic + "/*"))
    assert streamed.count() == 18
    assert sorted(streamed.select(*consumer.PARSED_MESSAGE_COLUMNS).collect()) == sorted(batch.collect())


def test_message_stream_matches_batch_on_table(spark):
    folder = data_dir("sf0.001")
    streamed = ingest.message_stream_to_parquet(spark, folder)
    batch = consumer.parse_log_stream(spark.read.parquet(f"{folder}/log_messages.parquet"))
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_json_sinks_replay_replaces_batch_output(spark, tmp_dir):
    # Records are made up for the test.
    t = dt.datetime(2026, 3, 5, 14, 9, 40)
    rows = [(t, '{"host": "h", "timestamp": "05/Mar/2026:14:09:31 -0400", "status": 200}'),
            (t, '{"host": "h", "status": "oops'), (t, "{}")]
    batch = spark.createDataFrame(rows, "batch_time timestamp_ntz, value string")
    paths = [os.path.join(tmp_dir, p) for p in ("pq", "copy", "csv", "bad")]
    for _ in range(2):
        consumer.write_batch_to_sinks(batch, 7, *paths[:3], quarantine_path=paths[3],
                                      split=json_records.split_json_records)
    empty = spark.createDataFrame([], "batch_time timestamp_ntz, value string")
    consumer.write_batch_to_sinks(empty, 8, *paths[:3], quarantine_path=paths[3],
                                  split=json_records.split_json_records)
    assert spark.read.parquet(paths[0]).count() == 2
    assert spark.read.parquet(paths[1]).count() == 2
    assert spark.read.parquet(paths[3]).count() == 1
    assert not os.path.exists(os.path.join(paths[0], "batch_id=8"))
    csv_rows = spark.read.text(paths[2]).count()
    assert csv_rows == 2


def test_json_stream_to_sinks_all_sinks_hold_rows_once(spark):
    folder = data_dir("sf0.001")
    result = ingest.json_stream_to_sinks(spark, folder)
    expected = json_records.parse_json_records(spark.read.parquet(f"{folder}/json_records.parquet"))
    assert result.count() == expected.count()
    assert result.select("batch_time", "host", "ts", "status").exceptAll(
        expected.select("batch_time", "host", "ts", "status")).count() == 0


def test_decode_is_streaming_safe(spark, tmp_dir):
    topic = os.path.join(tmp_dir, "t")
    spark.createDataFrame(_message_rows(0, 2), MESSAGES).write.parquet(topic)
    stream = decode_messages(topics.read_topic_folder_stream(spark, topic))
    assert stream.isStreaming
    q = stream.writeStream.format("memory").queryName("decoded_lines").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("decoded_lines").where(F.col("line_index") == 3).count() == 2


def test_kafka_options():
    opts = topics.kafka_options("broker:9092", "weblog_lines", subscribe=True, startingOffsets="earliest")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "weblog_lines",
                    "startingOffsets": "earliest"}
    assert topics.kafka_options("b:1", "t")["topic"] == "t"


def test_table_stream_reads_file_and_folder_layouts(spark, tmp_dir):
    from loglens.sources.lines import read_table_stream
    rows = [(dt.datetime(2026, 3, 5), "{}")]
    schema = "batch_time timestamp_ntz, value string"
    folder_dir = os.path.join(tmp_dir, "folder_layout")
    spark.createDataFrame(rows * 3, schema).write.parquet(os.path.join(folder_dir, "json_records.parquet"))
    file_dir = os.path.join(tmp_dir, "file_layout")
    os.makedirs(file_dir)
    part = [f for f in os.listdir(os.path.join(folder_dir, "json_records.parquet")) if f.endswith(".parquet")][0]
    with open(os.path.join(folder_dir, "json_records.parquet", part), "rb") as src, \
            open(os.path.join(file_dir, "json_records.parquet"), "wb") as dst:
        dst.write(src.read())
    with open(os.path.join(file_dir, "other.parquet"), "wb") as dst:
        dst.write(b"not a table of this job")
    for name, folder in (("folder_rows", folder_dir), ("file_rows", file_dir)):
        stream = read_table_stream(spark, folder, "json_records", schema)
        q = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        q.awaitTermination()
    assert spark.table("folder_rows").count() == 3
    assert spark.table("file_rows").count() == spark.read.parquet(
        os.path.join(file_dir, "json_records.parquet")).count()
