"""Shared test helpers: data folders, DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os
from contextlib import contextmanager

import duckdb


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_run(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x if isinstance(x, (int, str)) else str(x))
                 for x in row)


def same_value(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_equal(actual_cols, actual_rows, expected_cols, expected_rows, label=""):
    assert list(actual_cols) == list(expected_cols), f"{label}: columns {actual_cols} != {expected_cols}"
    a = sorted((tuple(canon(x) for x in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(canon(x) for x in r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows != {len(e)} expected"
    for ra, re_ in zip(a, e):
        assert all(same_value(x, y) for x, y in zip(ra, re_)), f"{label}: {ra} != {re_}"


def assert_matches_sql(df, sql: str, folder: str, label: str = "") -> None:
    cols, expected = duckdb_run(sql, folder)
    assert_rows_equal(df.columns, df.collect(), cols, expected, label)


@contextmanager
def limited_results(spark, size: str):
    """Jobs started meanwhile fail if their tasks send more than ``size`` to the driver."""
    conf, key = spark.sparkContext._jsc.sc().conf(), "spark.driver.maxResultSize"
    before = conf.get(key, "1g")
    conf.set(key, size)
    try:
        yield
    finally:
        conf.set(key, before)
