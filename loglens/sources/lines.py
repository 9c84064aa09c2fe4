"""Readers for line tables and stored Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: str,
                      max_files: int = 1_000) -> DataFrame:
    """Stream the Parquet table ``name`` of ``data_dir``, oldest files first.

    A table stored as a folder (the usual layout) is streamed from that
    folder; a table stored as one file is streamed from ``data_dir`` with a
    file-name filter, since a stream source needs a folder.  A micro-batch
    takes at most ``max_files`` files.
    """
    folder, file = data_dir.rstrip("/"), f"{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    # Spark names the files, as only it may reach the store.
    first = spark.read.format("binaryFile").load(f"{folder}/{file}").select("path").first()
    if first and first.path.split("/")[-1] == file and first.path.split("/")[-2] != file:
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(f"{folder}/{file}")


def read_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one or many Parquet files or folders as one table."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.parquet(*paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of plain or gzip text files (a list or glob) with their origin.

    Returns ``file_name, line_no, value`` with 1-based line numbers per file.

    Line numbers are computed without a global window and without sending a
    whole file to one task: each file split is numbered by the row id inside
    its task (ids are consecutive within a split), and a split's offset is
    the number of lines in the earlier splits of the same file.  The table
    of split offsets is broadcast, so the text is not shuffled: it has one row
    for each split, about a millionth of the text.  A gzip file is one split.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block")
    offsets = splits.select(
        "file_name", "_block", "_first",
        (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"),
    )
    return raw.join(F.broadcast(offsets), ["file_name", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value",
    )
