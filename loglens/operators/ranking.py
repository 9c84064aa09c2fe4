"""Distributed dense positions within groups, without a per-group window.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends a whole group
to one task, which fails when one group (one log file, one category column)
holds a large share of all rows.  The helpers here split each group into
bounded pieces, count the pieces, turn the counts into offsets with a window
over the (small) table of pieces, and add the offset to a position computed
inside each piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

# Upper bound on the rows numbered by one window partition.
DEFAULT_BLOCK_ROWS = 1 << 17


def positions_by_number(df: DataFrame, group_cols: Sequence[str], order_col: str,
                        pos_col: str = "position", block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """1-based position of each row within its group, ordered by a unique integer column.

    The group is cut into blocks of consecutive ``order_col`` values
    (``order_col div block``), and one aggregation gives each block's row
    count and lowest and highest value; a window over that small table turns
    counts into offsets.  In a block without gaps the position is the
    offset plus the distance from the block's lowest value, so no shuffle of
    the rows is needed beyond the join with the block table.  Only blocks
    with gaps are numbered by a window, and such a window partition never
    holds more than ``block`` rows.  ``order_col`` must be unique within a
    group.
    """
    groups = list(group_cols)
    # Keys are made non-nullable so that the block table and the rows keep
    # identical plans and Spark reuses one shuffle of ``df`` for both.
    keys = [F.coalesce(F.col(g), F.lit("")).alias(f"_g{i}") for i, g in enumerate(groups)]
    gkeys = [f"_g{i}" for i in range(len(groups))]
    blk = F.coalesce(F.floor(F.col(order_col) / F.lit(block)), F.lit(0)).alias("_blk")
    with_block = df.select("*", *keys, blk)
    blocks = with_block.groupBy(*gkeys, "_blk").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"))
    earlier = Window.partitionBy(*gkeys).orderBy("_blk")
    offsets = blocks.select(
        *gkeys, "_blk", "_lo",
        (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset"),
        (F.col("_hi") - F.col("_lo") + 1 == F.col("_n")).alias("_dense"),
    )
    rows = with_block.join(offsets, [*gkeys, "_blk"])
    dense = rows.where(F.col("_dense")).select(
        *df.columns,
        (F.col("_offset") + F.col(order_col) - F.col("_lo") + 1).cast("bigint").alias(pos_col))
    inside = Window.partitionBy(*gkeys, "_blk").orderBy(order_col)
    gappy = rows.where(~F.col("_dense")).select(
        *df.columns,
        (F.col("_offset") + F.row_number().over(inside)).cast("bigint").alias(pos_col))
    return dense.unionByName(gappy)


def dense_rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                      pos_col: str = "index", pos_type: str = "int") -> DataFrame:
    """0-based index of each row within its group under a total order ``order``.

    Rows are range-partitioned on (group, order), which balances partitions
    whatever the group sizes, and the partitioned data is checkpointed so
    the partition of every row is fixed.  The index is the number of rows of
    the same group in earlier partitions plus the row's position inside its
    partition.  ``order`` must make rows unique within a group.  Groups of more
    than two thousand million rows need ``pos_type`` "bigint".
    """
    groups = list(group_cols)
    checkpoint_root(df.sparkSession)
    if not groups:
        return _rank_all(df, order, pos_col, pos_type)
    ranged = (df.repartitionByRange(*[F.col(g) for g in groups], *order)
                .select("*", F.spark_partition_id().alias("_part"))
                .checkpoint(eager=True))
    counts = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part")
    offsets = counts.select(
        "_part", *groups, (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset")
    )
    inside = Window.partitionBy("_part", *groups).orderBy(*order)
    local = ranged.select("*", F.row_number().over(inside).alias("_local"))
    return local.join(offsets, ["_part", *groups]).select(
        *df.columns, (F.col("_offset") + F.col("_local") - 1).cast(pos_type).alias(pos_col)
    )


def _rank_all(df: DataFrame, order: Sequence[Column], pos_col: str, pos_type: str) -> DataFrame:
    """0-based index of each row among all rows.

    Rows are numbered where the range partitioning put them; only one count per
    partition is gathered and broadcast.
    """
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
                .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_row") + F.col("_offset")).cast(pos_type).alias(pos_col))
