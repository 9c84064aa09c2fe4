"""Requests of all sources in one table, and the check of streamed rows against a batch parse."""

from __future__ import annotations

import pytest

from helpers import data_dir
from loglens.operators.access_log import parse_access_log
from loglens.plans import access, ingest, server
from loglens.session import scratch_path
from loglens.streaming.consumer import parse_log_stream


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_keeps_every_request_with_a_status(spark, folder):
    path = data_dir(folder)
    history = ingest.request_history(spark, path)
    rows = dict(history.groupBy("source").count().collect())
    assert rows["access"] == access.access_log_ingest(spark, path).count()
    assert rows["json"] == ingest.parse_json_records(spark, path).where("status is not null").count()
    assert rows["server"] == server.server_log_prepare(spark, path).where("status is not null").count()
    once = spark.read.parquet(f"{path}/log_messages.parquet").dropDuplicates(["topic", "partition", "key", "value"])
    assert rows["topic"] == parse_log_stream(once).where("status is not null").count()
    archived = parse_access_log(ingest.read_zip_lines(spark, path))
    assert rows["archive"] == archived.where("status is not null").count()
    assert history.where("host is null or method is null or endpoint is null or protocol is null "
                         "or content_size is null").isEmpty()


def test_difference_of_stream_and_batch(spark):
    path = data_dir("sf0.001")
    assert ingest.stream_vs_batch_check(spark, path).isEmpty()

    messages = spark.read.parquet(f"{path}/log_messages.parquet")
    parsed = ingest.message_stream_to_parquet(spark, path)
    lost, repeated = parsed.orderBy("partition", "offset", "line_index").take(2)
    key = "partition = {partition} and offset = {offset} and line_index = {line_index}"
    spoiled = parsed.where(f"not ({key.format(**lost.asDict())})").union(
        parsed.where(key.format(**repeated.asDict())))
    folder = scratch_path(spark, "spoiled")
    spoiled.write.parquet(folder)
    found = ingest.stream_difference(spark, folder, messages).collect()
    assert sorted((r.side, r.line_index) for r in found) == [("batch", lost.line_index), ("stream", repeated.line_index)]

    missing = ingest.stream_difference(spark, scratch_path(spark, "missing"), messages)
    assert missing.where("side = 'batch'").count() == missing.count() == parsed.count()
