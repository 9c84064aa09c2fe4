"""Damaged archives, invalid JSON, CSV text that looks like NULL, and stream controls."""

from __future__ import annotations

import io
import time
import zipfile

import pytest

from helpers import limited_results
from loglens.operators import clustering as cl
from loglens.plans import words
from loglens.sources import archives, sinks
from loglens.sources.json_records import invalid_json_records, parse_json_records
from loglens.sources.lines import read_table_stream
from loglens.streaming import consumer
from loglens.streaming.topics import ordered_messages


def zipped(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return out.getvalue()


def test_damaged_member_is_reported_and_the_rest_is_read(spark, monkeypatch):
    good = zipped({"a.log": b"one\ntwo\r\n\nlast", "empty.log": b""})
    # Deliberately damaged for the test: bytes inside the compressed data are overwritten.
    broken = bytearray(zipped({"b.log": bytes(range(256)) * 40}))
    broken[60:90] = b"\xff" * 30
    table = spark.createDataFrame([("good", bytearray(good)), ("broken", broken), ("cut", bytearray(good[:20]))],
                                  "path string, content binary")
    lines = archives.read_zip_lines(table).orderBy("line_no").collect()
    assert [(r.path, r.line_no, r.value) for r in lines] == [
        ("good", 1, "one"), ("good", 2, "two\r"), ("good", 3, ""), ("good", 4, "last")]
    assert {(r.path, r.member) for r in archives.unreadable_archives(table).collect()} == {
        ("broken", "b.log"), ("cut", None)}
    assert {r.member: r.line_count for r in archives.archive_profile(table).where("path = 'good'").collect()} == {
        "a.log": 4, "empty.log": 0}


@pytest.mark.parametrize("value,valid", [
    ('{"host": "a"}', True), ("{}", True), ('{"host": "a", "host": "b"}', True), ('{"host": "a"} junk', False),
    ('{"host": "a"} {"host": "b"}', False), ("{'host': 'a'}", False), ('{"host": "a"}, {}', False), ("[]", False),
    ('{"host": ', False), ("", False), (None, False)])
def test_only_single_valid_objects_count(spark, value, valid):
    df = spark.createDataFrame([(value,)], "value string")
    assert parse_json_records(df).count() == int(valid)
    assert invalid_json_records(df).count() == int(not valid)


def test_csv_keeps_text_that_looks_like_null(spark, tmp_dir):
    rows = [("\\N",), ("",), (None,), ("\\N x",), ("null",)]
    df = spark.createDataFrame(rows, "a string")
    sinks.write_csv(df, tmp_dir + "/csv")
    assert sorted(map(str, sinks.read_csv(spark, tmp_dir + "/csv", df.schema).collect())) == sorted(
        map(str, df.collect()))


def test_word_report_is_one_ordered_file(spark, tmp_dir, tmp_path):
    (tmp_path / "text.txt").write_text("b b b a a the the the the c\n")
    (tmp_path / "stop.txt").write_text("The\n")
    words.top_words_of_files(spark, str(tmp_path / "text.txt"), str(tmp_path / "stop.txt"), tmp_dir + "/report")
    files = list((tmp_path / "report").glob("*.csv"))
    assert len(files) == 1
    assert files[0].read_text().splitlines() == ["word,count", "b,3", "a,2", "c,1"]


def test_console_sink_stops_after_its_time(spark):
    rows = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    start = time.time()
    query = consumer.run_bounded(consumer.stream_to_console(rows), seconds=3)
    assert not query.isActive and 3 <= time.time() - start < 60


def test_console_sink_keeps_the_batch_off_the_driver(spark, tmp_dir, capsys):
    spark.range(40_000).selectExpr("sha2(string(id), 256) text").write.parquet(tmp_dir + "/rows")
    rows = spark.readStream.schema("text string").parquet(tmp_dir + "/rows")
    with limited_results(spark, "500k"):
        consumer.run_bounded(consumer.stream_to_console(rows, num_rows=3))
    printed = capsys.readouterr().out
    assert "Batch 0: 40000 rows" in printed and "only showing top 3 rows" in printed


@pytest.mark.parametrize("as_folder", [False, True])
def test_table_in_a_store_that_only_spark_reads_is_streamed(spark, tmp_path, as_folder):
    spark.range(5).coalesce(1).write.parquet(str(tmp_path / "parts"))
    part, = (tmp_path / "parts").glob("*.parquet")
    (tmp_path / "in").mkdir()
    (tmp_path / ("parts" if as_folder else part)).rename(tmp_path / "in" / "rows.parquet")
    store = f"lines{as_folder:d}"  # Spark keeps an opened store by its name
    spark.conf.set(f"fs.viewfs.mounttable.{store}.link./in", f"file://{tmp_path}/in")
    try:
        rows = read_table_stream(spark, f"viewfs://{store}/in", "rows", "id bigint")
        consumer.run_bounded(consumer.stream_to_parquet(rows, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    finally:
        spark.conf.unset(f"fs.viewfs.mounttable.{store}.link./in")
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [0, 1, 2, 3, 4]


def test_messages_name_their_partition_and_keep_their_order(spark):
    rows = spark.range(2_000).selectExpr("'f' file_name", "id first_line", "string(id) value")
    # Spark would join partitions as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = ordered_messages(rows, ["file_name"], "first_line", 3).rdd.glom().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    filled = [p for p in parts if p]
    assert len(filled) > 1
    for part in filled:
        assert [r.first_line for r in part] == sorted(r.first_line for r in part)
        assert len({r.partition for r in part}) == 1


def test_unfinished_clustering_is_refused(spark, monkeypatch):
    monkeypatch.setattr(cl, "KMEANS_MAX_ITER", 1)
    rows = spark.range(200).selectExpr("concat('h', id % 7) host", "'GET' method", "concat('/', id % 31) endpoint",
                                       "int(200 + id % 5) status", "id * id content_size")
    with pytest.raises(RuntimeError, match="converge"):
        cl.cluster_requests(rows, k=4)
