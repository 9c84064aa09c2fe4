"""Writers: Parquet tables, dataset copies across file systems and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loglens.session import scratch_path

# Text that stands for NULL in CSV exports.  No token of a log line holds a blank,
# and the control character keeps it apart from any written text.
NULL_MARKER = "\\N \x1a"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] | None = None) -> str:
    """Store a table as Parquet; by default fail if ``path`` already exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def kept(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` below the shared checkpoint folder and read it back, so that later steps don't repeat its work."""
    return df.sparkSession.read.schema(df.schema).parquet(write_parquet(df, scratch_path(df.sparkSession, name)))


def copy_dataset(spark: SparkSession, src: str, dst: str) -> str:
    """Republish a Parquet dataset unchanged at ``dst``, any file-system URI.

    The copy is a distributed read and write: every file split is copied by
    its own task, and the target must not exist yet.
    """
    return write_parquet(spark.read.parquet(src), dst)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> str:
    """Distributed CSV export, one file per partition.

    Fields are quoted when needed and embedded line breaks survive, so the
    folder reads back with :func:`read_csv` and the same schema.  NULL is
    written as a marker of its own so that an empty text field stays distinct from a
    missing one.
    """
    (df.write.mode(mode)
       .option("header", header)
       .option("escape", '"')
       .option("nullValue", NULL_MARKER)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .option("dateFormat", "yyyy-MM-dd")
       .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = False) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with an explicit schema."""
    return (spark.read.schema(schema)
            .option("header", header)
            .option("escape", '"')
            .option("nullValue", NULL_MARKER)
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST")
            .csv(path))


def write_report_csv(df: DataFrame, path: str, order_by: Sequence[Column | str],
                     header: bool = True, mode: str = "errorifexists") -> str:
    """A small report as one ordered CSV file (with a header) inside ``path``.

    Meant for reports whose size is bounded by construction, such as top-k
    tables: the rows are gathered into one partition and sorted there.
    """
    (df.coalesce(1).sortWithinPartitions(*order_by)
       .write.mode(mode).option("header", header).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path
