"""Message topics: publishing packed log lines and subscribing to them.

Two transports share one record layout (``topic, key, value`` plus, when read,
``partition, offset, timestamp``):

* a Kafka topic, through Spark's ``kafka`` source and sink (the connector
  package must be on the classpath);
* a topic folder of Parquet files with the same columns, for environments
  without a broker.  A file-source stream over the folder behaves like a
  topic read from the earliest offset.

Order is kept per log file: messages are written in line order inside each
Spark task, as contiguous runs of a file (see :func:`ordered_messages`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.sinks import write_parquet

# Record layout of a topic folder; append times are wall-clock, without zone.
MESSAGE_RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp_ntz, key binary, value binary"
)


def kafka_options(servers: str, topic: str | None = None, subscribe: bool = False,
                  **extra: str) -> dict[str, str]:
    """Options for Spark's Kafka source (``subscribe=True``) or sink."""
    opts = {"kafka.bootstrap.servers": servers}
    if topic is not None:
        opts["subscribe" if subscribe else "topic"] = topic
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def ordered_messages(messages: DataFrame, group_cols: list[str], order_col: str,
                     topic_partitions: int | None = None, split_groups: bool = True) -> DataFrame:
    """Messages laid out so each group's messages are written in order.

    With ``split_groups`` (the default) the rows are range-partitioned on the
    group and ``order_col``: every Spark partition holds one contiguous,
    sorted run of messages, and a group holding a large share of all lines
    (one hot log file) is spread over several tasks instead of one.  With
    ``topic_partitions`` each run goes to one topic partition, so order holds
    within a partition and a reader of a split group merges runs by key.

    With ``split_groups=False`` every message of a group goes to the same
    task and topic partition, in order, which a single-partition reader may
    need; that task then carries the whole group.
    """
    groups = [F.col(c) for c in group_cols]
    if split_groups:
        out = messages.repartitionByRange(*groups, F.col(order_col))
        target = F.spark_partition_id()
    else:
        out = messages.repartition(*groups)
        target = F.hash(*groups)
    out = out.sortWithinPartitions(*groups, F.col(order_col))
    if topic_partitions:
        out = out.withColumn("partition", F.pmod(target, F.lit(topic_partitions)).cast("int"))
    return out


def publish_messages(messages: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Write ``key`` (optional), ``value`` and optional ``partition`` rows to a Kafka topic."""
    cols = [c for c in ("key", "value", "partition") if c in messages.columns]
    payload = messages.select(*[
        F.col(c).cast("binary") if c == "key" else F.col(c) for c in cols
    ])
    payload.write.format("kafka").options(**kafka_options(servers, topic, **options)).save()


def publish_to_folder(messages: DataFrame, path: str, topic: str) -> str:
    """Append messages to a topic folder (Parquet with ``topic, key, value``).

    The message's other columns are stored beside them, so the folder keeps
    each message's origin.  Fails if ``path`` already exists.
    """
    key = F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
    rest = [c for c in messages.columns if c not in ("key", "value")]
    records = messages.select(F.lit(topic).alias("topic"), key.alias("key"), "value", *rest)
    return write_parquet(records, path)


def read_message_stream(spark: SparkSession, servers: str, topic: str,
                        offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to a Kafka topic from the ``latest`` or ``earliest`` offset."""
    return (spark.readStream.format("kafka")
            .options(**kafka_options(servers, topic, subscribe=True,
                                     startingOffsets=offsets, **options))
            .load())


def read_topic_folder_stream(spark: SparkSession, path: str, glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the message records stored in a topic folder, oldest files first."""
    reader = spark.readStream.schema(MESSAGE_RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
