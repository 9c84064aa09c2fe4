"""Fewer and larger files for tables that streams have written in many small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.sinks import write_parquet


def compact_by_date(rows: DataFrame, path: str, lines_per_file: int = 1_000_000) -> DataFrame:
    """Store ``rows`` at ``path``, divided by the date of ``ts``, and read them back with ``date``.

    A date gets one file for every ``lines_per_file`` rows at most, begun ones included.
    Rows go to the files by a hash of all their columns, so a busy date is written by
    many tasks, and a repeated task writes the same rows again.  Rows without ``ts``
    form a part of their own.  ``path`` must not exist yet, and ``rows`` have no ``date``.
    """
    dated = rows.withColumn("date", F.to_date("ts"))
    parts = dated.groupBy(F.col("date").alias("_date")).agg(F.ceil(F.count("*") / lines_per_file).alias("_files"))
    placed = dated.join(parts, F.col("date").eqNullSafe(F.col("_date"))).repartition(
        "date", F.pmod(F.xxhash64(*rows.columns), "_files"))
    write_parquet(placed.select(dated.columns), path, partition_by=["date"])
    return rows.sparkSession.read.schema(dated.schema).parquet(path)


def files_per_date(stored: DataFrame) -> DataFrame:
    """Rows of each date in a table of :func:`compact_by_date`, and the files that hold them."""
    files = stored.groupBy("date", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("lines"))
    return files.groupBy("date").agg(F.sum("lines").alias("lines"), F.count("*").alias("files"))
