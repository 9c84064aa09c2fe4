"""Readers and writers: gzip and plain text lines, CSV round trip, archives, JSON."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from loglens.sources import archives, json_records, lines, sinks


def test_read_lines_numbers_each_file(spark, tmp_dir):
    with gzip.open(os.path.join(tmp_dir, "a.log.gz"), "wt") as fh:
        fh.write("".join(f"a{i}\n" for i in range(1, 1201)))
    with open(os.path.join(tmp_dir, "b.log"), "w") as fh:
        fh.write("".join(f"b{i}\n" for i in range(1, 30001)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = lines.read_lines(spark, [os.path.join(tmp_dir, "a.log.gz"), os.path.join(tmp_dir, "b.log")])
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.value
    assert by_file["a.log.gz"] == {i: f"a{i}" for i in range(1, 1201)}
    assert by_file["b.log"] == {i: f"b{i}" for i in range(1, 30001)}


def test_csv_round_trip_keeps_awkward_text(spark, tmp_dir):
    rows = [("a,b", '"quoted"', "line\nbreak", "", None, dt.datetime(2026, 3, 1, 1, 2, 3), dt.date(2026, 3, 1), 5),
            (" lead", "trail ", "\ttab", "x", "y", None, None, None)]
    schema = "a string, b string, c string, d string, e string, t timestamp_ntz, dd date, n bigint"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tmp_dir, "out")
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        sinks.write_csv(df, path)


def test_copy_dataset_fails_on_existing_target(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    sinks.write_parquet(spark.createDataFrame([("", None)], "a string, b string"), src)
    dst = "file://" + os.path.join(tmp_dir, "dst")
    sinks.copy_dataset(spark, src, dst)
    assert [tuple(r) for r in spark.read.parquet(dst).collect()] == [("", None)]
    with pytest.raises(Exception):
        sinks.copy_dataset(spark, src, dst)


def _zip(members: dict[str, bytes], compression=zipfile.ZIP_DEFLATED) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=compression) as zf:
        for name, data in members.items():
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def test_read_zip_lines(spark):
    # Archive contents are made up for the test.
    good = _zip({"logs/": b"", "logs/a.log": b"l1\nl2\r\nl3\n", "logs/b.log": b"x\ny",
                 "logs/empty.log": b"", "README.txt": b"not a log\n"})
    stored = _zip({"logs/c.log": "é\n".encode()}, compression=zipfile.ZIP_STORED)
    broken = good[: len(good) // 2]
    rows = [("/u/good.zip", dt.datetime(2026, 3, 1), len(good), good),
            ("/u/stored.zip", dt.datetime(2026, 3, 1), len(stored), stored),
            ("/u/broken.zip", dt.datetime(2026, 3, 1), len(broken), broken)]
    df = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
    got = sorted(tuple(r) for r in archives.read_zip_lines(df).collect())
    assert got == [("/u/good.zip", "logs/a.log", 1, "l1"), ("/u/good.zip", "logs/a.log", 2, "l2\r"),
                   ("/u/good.zip", "logs/a.log", 3, "l3"), ("/u/good.zip", "logs/b.log", 1, "x"),
                   ("/u/good.zip", "logs/b.log", 2, "y"), ("/u/stored.zip", "logs/c.log", 1, "é")]
    bad = archives.unreadable_archives(df).collect()
    assert [r.path for r in bad] == ["/u/broken.zip"]


def test_parse_json_records(spark):
    # Records are made up for the test.
    rows = [
        '{"host": "h1", "timestamp": "05/Mar/2026:14:09:31 -0400", "method": "GET", '
        '"endpoint": "/a", "protocol": "HTTP/1.1", "status": 200, "content_size": 512}',
        '{"content_size": "-", "status": "404", "endpoint": "/b", "referrer": "x", '
        '"timestamp": "31/Feb/2026:00:00:00 -0400"}',
        '{"status": null, "content_size": null}',
        "{}",
        '{"host": "h2", "status": 2',
        "[1, 2]",
    ]
    t = dt.datetime(2026, 3, 5, 14, 9, 40)
    df = spark.createDataFrame([(t, v) for v in rows], "batch_time timestamp_ntz, value string")
    got = json_records.parse_json_records(df).orderBy(F.col("status").desc_nulls_last()).collect()
    assert len(got) == 4
    assert got[0].status == 404 and got[0].content_size is None and got[0].ts is None
    assert got[1].ts == dt.datetime(2026, 3, 5, 14, 9, 31) and got[1].content_size == 512
    assert got[1].protocol == "HTTP/1.1" and got[1].batch_time == t
    assert all(r.status is None for r in got[2:])
    bad = [r.value for r in json_records.invalid_json_records(df).collect()]
    assert sorted(bad) == sorted(['{"host": "h2", "status": 2', "[1, 2]"])


def test_archive_files_to_messages_round_trip(spark, tmp_dir):
    from loglens.operators import messages as msg
    # Archive contents are made up for the test.
    lines_a = [f"a line {i}" for i in range(1, 2502)]
    with open(os.path.join(tmp_dir, "one.zip"), "wb") as fh:
        fh.write(_zip({"logs/a.log": ("\n".join(lines_a) + "\n").encode(), "README.txt": b"x"}))
    with open(os.path.join(tmp_dir, "two.zip"), "wb") as fh:
        fh.write(_zip({"logs/b.log": b"b1\nb2"}, compression=zipfile.ZIP_STORED))
    with open(os.path.join(tmp_dir, "bad.zip"), "wb") as fh:
        fh.write(b"PK\x03\x04 not really a zip")
    archived = archives.read_archives(spark, os.path.join(tmp_dir, "*.zip"))
    packed = msg.pack_member_lines(archives.read_zip_lines(archived)).collect()
    by_member = {}
    for r in sorted(packed, key=lambda r: (r.member, r.first_line)):
        by_member.setdefault(r.member, []).append(r)
    assert [(r.first_line, r.line_count) for r in by_member["logs/a.log"]] == [(1, 1000), (1001, 1000), (2001, 501)]
    text = b"".join(bytes(r.value) for r in by_member["logs/a.log"]).decode()
    assert text == "".join(line + "\n" for line in lines_a)
    assert [bytes(r.value) for r in by_member["logs/b.log"]] == [b"b1\nb2\n"]
    bad = archives.unreadable_archives(archived).collect()
    assert [os.path.basename(r.path) for r in bad] == ["bad.zip"]


def test_archive_line_counts_match_python(spark):
    import zipfile as zf_mod

    from helpers import data_dir
    from loglens.plans import ingest
    folder = data_dir("sf0.001")
    got = {(r.path, r.member): (r.line_count, r.readable)
           for r in ingest.archive_line_counts(spark, folder).collect()}
    expected = {}
    for r in spark.read.parquet(f"{folder}/log_archives.parquet").collect():
        try:
            archive = zf_mod.ZipFile(io.BytesIO(bytes(r.content)))
            names = [m for m in archive.infolist() if not m.is_dir() and m.filename.endswith(".log")]
        except zf_mod.BadZipFile:
            expected[(r.path, None)] = (0, False)
            continue
        for m in names:
            text = archive.read(m).decode("utf-8", errors="replace")
            n = len(text.split("\n")) - (1 if text.endswith("\n") else 0) if text else 0
            if n:
                expected[(r.path, m.filename)] = (n, True)
    assert got == expected


def test_ingest_gzip_files_to_parquet(spark, tmp_dir):
    from loglens.operators import access_log as al
    from loglens.plans import access
    # Log lines are made up for the test.
    lines = [f'10.0.0.{i % 7} - - [0{1 + i % 9}/Mar/2026:1{i % 10}:00:00 -0400] "GET /p{i % 5} HTTP/1.1" '
             f'{200 if i % 4 else 404} {i}' for i in range(300)] + ["junk line", ""]
    path = os.path.join(tmp_dir, "access-1.log.gz")
    with gzip.open(path, "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    target = os.path.join(tmp_dir, "table")
    access.ingest_access_log_files(spark, path, target)
    stored = spark.read.parquet(target)
    assert stored.columns == al.ACCESS_LOG_COLUMNS
    table = spark.createDataFrame([(stored.first().file_name, i + 1, v) for i, v in enumerate(lines)],
                                  "file_name string, line_no bigint, value string")
    expected = al.access_log(table)
    assert stored.count() == 300
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    with pytest.raises(Exception):
        access.ingest_access_log_files(spark, path, target)
