"""Log lines to topic messages and back.

A producer packs consecutive lines of a log into messages of (by default)
1,000 lines, each line followed by a newline, UTF-8 encoded.  A consumer
splits message values back into lines.  Both directions are plain DataFrame
operations: packing groups lines by batch number (a group never exceeds the
batch size), unpacking is an array split and ``posexplode`` inside the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.access_log import distinct_lines
from loglens.operators.ranking import positions_by_number

DEFAULT_BATCH_LINES = 1000
# Key of the message some producers send after the last batch; it is not log data.
END_MARKER_KEY = "Stop"


def pack_lines(lines: DataFrame, group_cols: Sequence[str], position_col: str,
               line_no_col: str = "line_no", value_col: str = "value",
               batch_size: int = DEFAULT_BATCH_LINES) -> DataFrame:
    """Pack lines into messages of ``batch_size`` consecutive lines per group.

    ``position_col`` is the 1-based, gap-free position of a line in its group
    and decides the batch; ``line_no_col`` orders lines inside a batch and
    gives ``first_line``/``last_line``.  A NULL line is packed as an empty
    line.  Returns the group columns, ``first_line``, ``last_line``,
    ``line_count`` and ``value`` (binary).
    """
    groups = list(group_cols)
    batched = lines.select(
        *groups,
        F.floor((F.col(position_col) - 1) / F.lit(batch_size)).alias("_batch"),
        F.struct(F.col(line_no_col).alias("n"),
                 F.coalesce(F.col(value_col), F.lit("")).alias("text")).alias("_line"),
    )
    packed = batched.groupBy(*groups, "_batch").agg(
        F.min("_line.n").alias("first_line"),
        F.max("_line.n").alias("last_line"),
        F.count(F.lit(1)).cast("int").alias("line_count"),
        F.array_sort(F.collect_list("_line")).alias("_lines"),
    )
    body = F.concat(F.array_join(F.transform("_lines", lambda x: x["text"]), "\n"), F.lit("\n"))
    return packed.select(
        *groups, "first_line", "last_line", "line_count",
        F.encode(body, "UTF-8").alias("value"),
    )


def pack_file_lines(lines: DataFrame, batch_size: int = DEFAULT_BATCH_LINES) -> DataFrame:
    """Messages of the raw line table, keyed by the line number of their last line.

    Copies of a line count once.  Lines of a file are numbered by their
    position among the file's distinct line numbers (gaps in ``line_no`` do
    not shorten a batch), without gathering a file into one task.
    """
    distinct = distinct_lines(lines)
    numbered = positions_by_number(distinct, ["file_name"], "line_no", "_position")
    packed = pack_lines(numbered, ["file_name"], "_position", batch_size=batch_size)
    return packed.select(
        "file_name", "first_line", "last_line", "line_count",
        F.col("last_line").cast("string").alias("key"), "value",
    )


def pack_member_lines(lines: DataFrame, batch_size: int = DEFAULT_BATCH_LINES) -> DataFrame:
    """Unkeyed messages of archive member lines (``path, member, line_no, value``)."""
    packed = pack_lines(lines, ["path", "member"], "line_no", batch_size=batch_size)
    return packed.select("path", "member", "first_line", "line_count", "value")


def delivery_key(messages: DataFrame) -> DataFrame:
    """Add ``digest``, which with topic, partition and key tells a message from others.

    A digest instead of the value keeps shuffles and streaming state small.
    """
    return messages.withColumn("digest", F.sha2("value", 256))


def without_redeliveries(rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Keep the rows (with topic, partition and offset) of each message's first delivery.

    Messages of one topic and partition with equal key and value are one
    message delivered repeatedly.  Filter ``rows`` first: only they and the
    message positions are shuffled, not the message values.
    """
    first = delivery_key(messages).groupBy("topic", "partition", "key", "digest").agg(
        F.min("offset").alias("offset")).select("topic", "partition", "offset")
    return rows.join(first, ["topic", "partition", "offset"], "left_semi")


def decode_messages(messages: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One text row per log line of each message; end-marker messages give none.

    The value is split at line feeds, one trailing carriage return is removed
    from each piece, and empty pieces are dropped.  ``line_index`` is the
    1-based position among the kept lines.  Message columns named in ``extra``
    come first.  Works on streaming DataFrames.
    """
    key = F.col("key").cast("string")
    pieces = F.split(F.col("value").cast("string"), "\n")
    kept = F.filter(F.transform(pieces, lambda p: F.regexp_replace(p, r"\r\z", "")),
                    lambda p: p != "")
    rows = messages.where(~key.eqNullSafe(END_MARKER_KEY)).select(
        *extra, "partition", "offset", key.alias("key"),
        F.posexplode(kept).alias("_pos", "line"),
    )
    return rows.select(
        *extra, "partition", "offset", (F.col("_pos") + 1).cast("int").alias("line_index"), "key", "line"
    )
