"""Table profiles and generic cleaning steps.

Each profile is one aggregation that returns a single row, so it costs one
pass over the data with partial aggregation and nothing but that row reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``columns`` of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns"))


def null_line_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row: ``null_lines``, the number of raw lines whose text is NULL."""
    return lines.agg(F.count_if(F.col(value_col).isNull()).alias("null_lines"))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where none of ``cols`` is NULL ('' is a value, not a missing one)."""
    return df.dropna(how="any", subset=list(cols))


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column by the given value (e.g. size 0)."""
    return df.fillna(dict(values))
