"""Generic profiles and cleaning steps."""

from __future__ import annotations

from loglens.operators import profiling as pf


def test_profiles_and_cleaning(spark):
    df = spark.createDataFrame([("a", 1, None), (None, 2, 5), ("", None, None)],
                               "value string, status int, content_size bigint")
    assert tuple(pf.table_shape(df).first()) == (3, 3)
    assert pf.null_line_count(df).first().null_lines == 1
    kept = pf.drop_missing(df, ["status"])
    assert kept.count() == 2
    filled = pf.fill_missing(kept, {"content_size": 0}).orderBy("status").collect()
    assert [r.content_size for r in filled] == [0, 5]
    assert pf.table_shape(spark.createDataFrame([], "a int")).first().rows == 0


def test_command_line_runner_writes_result(spark, tmp_dir):
    import os

    from helpers import data_dir
    from loglens.__main__ import main
    out = os.path.join(tmp_dir, "busiest")
    main(["access.busiest_endpoint_per_weekday", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["day_of_week", "endpoint", "invocations"]
