"""Distributed dense ranking equals a brute-force sort, also with a hot group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loglens.operators.clustering import index_categories
from loglens.operators.ranking import dense_rank_within


def test_dense_rank_matches_sort_with_skewed_groups(spark):
    rnd = random.Random(7)
    rows = [("hot", f"v{i:05d}", rnd.randint(1, 5)) for i in range(3000)]
    rows += [("cold", f"w{i}", rnd.randint(1, 3)) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, value string, frequency bigint").repartition(5)
    order = [F.col("frequency").desc(), F.col("value").asc()]
    got = {(r.g, r.value): r["index"] for r in dense_rank_within(df, ["g"], order).collect()}
    for g in ("hot", "cold"):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        for i, r in enumerate(members):
            assert got[(g, r[1])] == i


def test_index_categories_orders_by_frequency_then_value(spark):
    df = spark.createDataFrame([("b", "GET", "/x"), ("a", "GET", "/x"), ("c", "POST", "/y"),
                                ("c", "GET", "/z")], "host string, method string, endpoint string")
    got = {(r.column_name, r.value): (r.frequency, r["index"]) for r in index_categories(df).collect()}
    assert got[("host", "c")] == (2, 0) and got[("host", "a")] == (1, 1) and got[("host", "b")] == (1, 2)
    assert got[("method", "GET")] == (3, 0) and got[("method", "POST")] == (1, 1)
    assert got[("endpoint", "/x")] == (2, 0)
