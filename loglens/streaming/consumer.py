"""Structured Streaming consumers for log messages and JSON request records.

All transformations are stateless projections and explodes, so they run the
same way on a stream and on a batch DataFrame.  Exactly-once output comes from
Spark's sinks and checkpoints: the Parquet file sink commits each micro-batch
in its metadata log, and multi-sink jobs overwrite one folder per batch id,
so a replayed micro-batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loglens.functions.fields import calendar_columns
from loglens.operators.access_log import parse_access_log
from loglens.operators.messages import decode_messages
from loglens.sources.sinks import write_csv, write_parquet

PARSED_MESSAGE_COLUMNS = [
    "partition", "offset", "line_index", "host", "ts", "method", "endpoint",
    "protocol", "status", "content_size",
]


def parse_log_stream(messages: DataFrame) -> DataFrame:
    """Topic messages to one parsed request row per log line; nothing is dropped.

    End-marker messages are skipped; every other line is parsed with the
    access-log field rules (status and size NULL when absent, text '').
    """
    lines = decode_messages(messages).withColumnRenamed("line", "value")
    return parse_access_log(lines).select(*PARSED_MESSAGE_COLUMNS)


def run_bounded(writer: DataStreamWriter, seconds: float | None = None) -> StreamingQuery:
    """Start a stream; stop it after ``seconds``, or run it until caught up.

    With ``seconds=None`` the writer is switched to ``availableNow``: it
    processes everything present at start and stops; the source's limits on
    files or offsets bound each micro-batch.  Otherwise the query runs on its own trigger for the given time.
    The query that was started is the one waited on and stopped.
    """
    if seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.start()
        query.awaitTermination(seconds)
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_to_parquet(rows: DataFrame, path: str, checkpoint: str,
                      partition_by: list[str] | None = None) -> DataStreamWriter:
    """Append a stream to a Parquet folder; the checkpoint makes restarts exact."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def stream_to_console(rows: DataFrame, num_rows: int = 20, truncate: bool = False) -> DataStreamWriter:
    """Print each micro-batch of a stream, for watching an ingest run.

    Every row of a batch is computed and counted, and the first ``num_rows`` are shown.
    Only those reach the driver; Spark's own console sink first collects the whole batch there.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)
        try:
            print(f"Batch {batch_id}: {batch.count()} rows")
            batch.show(num_rows, truncate)
        finally:
            batch.unpersist()

    return rows.writeStream.foreachBatch(show).outputMode("append")


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def write_batch_to_sinks(batch: DataFrame, batch_id: int, parquet_path: str, copy_path: str,
                         csv_path: str, quarantine_path: str | None = None,
                         split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None) -> None:
    """Write one micro-batch to Parquet, a second file system and headerless CSV.

    Each sink gets the folder ``batch_id=<id>`` and it is overwritten, so a
    replay after a failure replaces that batch's output.  Empty micro-batches
    write nothing.  With ``split``, the batch is first divided into good rows
    and quarantined rows, which go to ``quarantine_path``.
    """
    good, bad = split(batch) if split else (batch, None)
    good = good.persist()  # parsed once for all three sinks
    try:
        if not good.isEmpty():
            write_parquet(good, batch_folder(parquet_path, batch_id), mode="overwrite")
            write_parquet(good, batch_folder(copy_path, batch_id), mode="overwrite")
            write_csv(good, batch_folder(csv_path, batch_id), header=False, mode="overwrite")
        if bad is not None and quarantine_path and not batch.isEmpty():
            write_parquet(bad, batch_folder(quarantine_path, batch_id), mode="overwrite")
    finally:
        good.unpersist()


def stream_to_sinks(rows: DataFrame, parquet_path: str, copy_path: str, csv_path: str,
                    checkpoint: str, interval: str = "10 seconds",
                    quarantine_path: str | None = None,
                    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None
                    ) -> DataStreamWriter:
    """Every ``interval``, write each non-empty micro-batch to three sinks (see above)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_to_sinks(batch, batch_id, parquet_path, copy_path, csv_path,
                             quarantine_path, split)

    return (rows.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state in RocksDB, so it may outgrow executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stream_updates(rows: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Store the rows that each micro-batch of an aggregated stream adds or changes."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, batch_folder(path, batch_id), mode="overwrite")

    return rows.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)


def latest_rows(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The last stored version of each row of :func:`stream_updates`."""
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_last")).select(
        *keys, *[F.col("_last")[c].alias(c) for c in values])


def drop_batch_id(df: DataFrame) -> DataFrame:
    """Sink folders read back carry the ``batch_id`` folder as a column; drop it."""
    return df.drop("batch_id") if "batch_id" in df.columns else df


def with_calendar(rows: DataFrame, ts: str = "ts") -> DataFrame:
    """Add date, year, month, day, hour, minute, second and day_of_week from ``ts``."""
    return rows.select("*", *calendar_columns(ts))
