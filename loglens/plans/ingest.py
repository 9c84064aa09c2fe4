"""Named ingest jobs: producers, archive readers and stream consumers.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  Where a
job publishes to a topic or streams into sinks, it uses a topic folder and
sink folders below the session's shared checkpoint folder (no broker needed),
runs until caught up, and returns what was stored, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.functions import fields
from loglens.operators import links
from loglens.operators import messages as msg
from loglens.operators import reports as rp
from loglens.operators.access_log import access_log, parse_access_log
from loglens.operators.server_log import parse_server_log, prepare_server_log
from loglens.session import scratch_path
from loglens.sources.archives import archive_profile, read_archives
from loglens.sources.archives import read_zip_lines as zip_lines
from loglens.sources.archives import unreadable_archives as damaged_archives
from loglens.sources.json_records import invalid_json_records
from loglens.sources.json_records import parse_json_records as parse_records
from loglens.sources.json_records import split_json_records
from loglens.sources.lines import read_lines, read_table, read_table_stream
from loglens.sources.sinks import write_parquet
from loglens.streaming import compaction, consumer
from loglens.streaming.topics import (
    MESSAGE_RECORD_SCHEMA,
    ordered_messages,
    publish_messages,
    publish_to_folder,
    read_message_stream,
)

LOG_TOPIC = "weblog_lines"

PARSED_MESSAGES_SCHEMA = (
    "partition int, offset bigint, line_index int, host string, ts timestamp_ntz, method string, "
    "endpoint string, protocol string, status int, content_size bigint"
)
HOURLY_TRAFFIC_SCHEMA = "hour_start timestamp_ntz, requests bigint, not_found bigint, server_errors bigint"
COMMON_ERRORS_SCHEMA = "hour_start timestamp_ntz, endpoint string, topic_errors bigint, json_errors bigint"
PARSED_JSON_STREAM_SCHEMA = (
    "batch_time timestamp_ntz, host string, ts timestamp_ntz, method string, endpoint string, "
    "protocol string, status int, content_size bigint, date date, year int, month int, day int, "
    "hour int, minute int, second int, day_of_week string"
)

PARSED_JSON_STREAM_COLUMNS = [
    "batch_time", "host", "ts", "method", "endpoint", "protocol", "status", "content_size",
    "date", "year", "month", "day", "hour", "minute", "second", "day_of_week",
]


# Producers ----------------------------------------------------------------------


def log_file_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each log file's lines into keyed 1,000-line messages and publish them."""
    packed = msg.pack_file_lines(read_table(spark, data_dir, "access_lines"))
    topic = scratch_path(spark, "topic-file-lines")
    publish_to_folder(ordered_messages(packed, ["file_name"], "first_line"), topic, LOG_TOPIC)
    stored = spark.read.parquet(topic)
    return stored.select("file_name", "first_line", "last_line", "line_count",
                         stored["key"].cast("string").alias("key"), "value")


def publish_log_files(spark: SparkSession, paths: str | list[str], servers: str, topic: str,
                      topic_partitions: int, split_files: bool = True) -> None:
    """Producer job: read log files, pack their lines and publish them to a Kafka topic.

    Messages are keyed by the line number of their last line and sent in
    line order; no end marker is sent.  Each message names its topic
    partition, since Kafka would scatter a file by its keys.  A large file is
    written by several tasks as ordered runs, each within one partition;
    ``split_files=False`` keeps every file in one task and partition.
    """
    packed = msg.pack_file_lines(read_lines(spark, paths))
    publish_messages(ordered_messages(packed, ["file_name"], "first_line", topic_partitions,
                                      split_groups=split_files), servers, topic)


def read_zip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the ``.log`` members of the folder's zipped log archives."""
    return zip_lines(read_table(spark, data_dir, "log_archives"))


def unreadable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives (or members) that cannot be read, reported by path instead of failing."""
    return damaged_archives(read_table(spark, data_dir, "log_archives"))


def archive_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per ``.log`` member of each archive, with unreadable archives listed apart.

    ``path, member, line_count, readable``: readable members with at least
    one line, and one row per unreadable archive or member (``readable``
    false, ``line_count`` 0).
    """
    found = archive_profile(read_table(spark, data_dir, "log_archives"))
    return found.where("error is not null or line_count > 0").select(
        "path", "member", "line_count", F.col("error").isNull().alias("readable"))


def publish_archive_lines(spark: SparkSession, paths: str | list[str], servers: str, topic: str,
                          topic_partitions: int) -> None:
    """Producer job: unpack zipped logs and publish their lines to a Kafka topic, in order."""
    packed = msg.pack_member_lines(zip_lines(read_archives(spark, paths)))
    publish_messages(ordered_messages(packed, ["path", "member"], "first_line", topic_partitions), servers, topic)


def archive_lines_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack zipped logs and publish their lines as unkeyed 1,000-line messages."""
    packed = msg.pack_member_lines(read_zip_lines(spark, data_dir))
    topic = scratch_path(spark, "topic-archive-lines")
    publish_to_folder(ordered_messages(packed, ["path", "member"], "first_line"), topic, LOG_TOPIC)
    return spark.read.parquet(topic).select("path", "member", "first_line", "line_count", "value")


# Consumers ----------------------------------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.decode_messages(read_table(spark, data_dir, "log_messages"))


def parse_server_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic lines parsed into the eleven server-log strings a consumer stores."""
    lines = msg.decode_messages(read_table(spark, data_dir, "log_messages"))
    return parse_server_log(lines.select("partition", "offset", "line_index",
                                         lines["line"].alias("value")))


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "log_messages", MESSAGE_RECORD_SCHEMA)


def consume_messages_to_parquet(messages: DataFrame, path: str, checkpoint: str,
                                seconds: float | None = None) -> None:
    """Parse a message stream and append it to ``path``; resumes from ``checkpoint``."""
    writer = consumer.stream_to_parquet(consumer.parse_log_stream(messages), path, checkpoint)
    consumer.run_bounded(writer, seconds)


def consume_topic_to_parquet(spark: SparkSession, servers: str, topic: str, path: str,
                            checkpoint: str, offsets: str = "earliest",
                            seconds: float | None = None, **options: str) -> None:
    """Consumer job: parse a Kafka topic's log lines into a Parquet folder.

    Starts from the ``earliest`` or ``latest`` offset on the first run and
    from the checkpoint afterwards; runs until caught up, or for ``seconds``.
    Extra Kafka source options (such as ``minPartitions``) pass through.
    """
    messages = read_message_stream(spark, servers, topic, offsets, **options)
    consume_messages_to_parquet(messages, path, checkpoint, seconds)


def message_stream_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offset into Parquet until caught up."""
    path = scratch_path(spark, "parsed-messages")
    consume_messages_to_parquet(message_stream(spark, data_dir), path, path + "-checkpoint")
    return spark.read.schema(PARSED_MESSAGES_SCHEMA).parquet(path)


def stored_rows(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Rows of a sink folder; none if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def row_surplus(first: DataFrame, second: DataFrame) -> DataFrame:
    """Distinct rows that ``first`` has more often (``n`` above 0) or less often than ``second``.

    Both are compared in one shuffle of signed counts.
    """
    both = first.withColumn("n", F.lit(1)).unionByName(second.withColumn("n", F.lit(-1)))
    return both.groupBy(*first.columns).agg(F.sum("n").alias("n")).where("n != 0")


def stream_difference(spark: SparkSession, path: str, messages: DataFrame) -> DataFrame:
    """Rows by which a streamed Parquet folder and a batch parse of the messages differ.

    ``side`` tells which of the two has the row more often; each surplus copy
    is a row.
    """
    streamed = stored_rows(spark, path, PARSED_MESSAGES_SCHEMA)
    batch = consumer.parse_log_stream(messages)
    surplus = row_surplus(streamed, batch)
    side = F.when(F.col("n") > 0, "stream").otherwise("batch")
    return surplus.select(F.explode(F.array_repeat(side, F.abs("n").cast("int"))).alias("side"), *batch.columns)


def stream_vs_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into Parquet and compare it with a batch parse; no rows if all is well."""
    path = scratch_path(spark, "parsed-messages")
    consume_messages_to_parquet(message_stream(spark, data_dir), path, path + "-checkpoint")
    return stream_difference(spark, path, read_table(spark, data_dir, "log_messages"))


def compact_store(spark: SparkSession, path: str, target: str, lines_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite a folder of :func:`consume_messages_to_parquet` as few files per date at ``target``.

    The streamed folder stays as it is.  Fails if the two don't hold the same rows.
    """
    streamed = stored_rows(spark, path, PARSED_MESSAGES_SCHEMA)
    compact = compaction.compact_by_date(streamed, target, lines_per_file)
    if not row_surplus(streamed, compact.drop("date")).isEmpty():
        raise ValueError(f"{target} does not hold the same rows as {path}")
    return compact


def compact_stream_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into Parquet, merge its small files, and list rows and files per date."""
    path = scratch_path(spark, "parsed-messages")
    consume_messages_to_parquet(message_stream(spark, data_dir), path, path + "-checkpoint")
    return compaction.files_per_date(compact_store(spark, path, path + "-compact"))


def single_deliveries(messages: DataFrame) -> DataFrame:
    """A message stream in which each redelivered message comes once."""
    return msg.delivery_key(messages).dropDuplicates(["topic", "partition", "key", "digest"])


def consume_hourly_traffic(messages: DataFrame, path: str, checkpoint: str, seconds: float | None = None) -> None:
    """Count a message stream's requests per hour, each redelivered message once.

    Lines may arrive at any time, so the state, kept on disk, has every hour and a
    digest of every message.  Changed hours are stored below ``path`` with each micro-batch.
    """
    traffic = rp.hourly_traffic(consumer.parse_log_stream(single_deliveries(messages)))
    with consumer.state_on_disk(messages.sparkSession):
        consumer.run_bounded(consumer.stream_updates(traffic, path, checkpoint), seconds)


def read_hourly_traffic(spark: SparkSession, path: str) -> DataFrame:
    """Current counts of :func:`consume_hourly_traffic`."""
    updates = stored_rows(spark, path, HOURLY_TRAFFIC_SCHEMA + ", batch_id bigint")
    return consumer.latest_rows(updates, ["hour_start"])


def topic_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor of requests, not-found answers and server errors per hour of the topic."""
    path = scratch_path(spark, "hourly-traffic")
    consume_hourly_traffic(message_stream(spark, data_dir), path, path + "-checkpoint")
    return read_hourly_traffic(spark, path)


def consume_common_errors(messages: DataFrame, records: DataFrame, path: str, checkpoint: str,
                          seconds: float | None = None) -> None:
    """Count errors per hour and endpoint on two streams: log messages and JSON request records.

    Both feed one aggregation, so it does not matter which is ahead or how late an error
    arrives.  Changed rows are stored below ``path`` with each micro-batch.
    """
    columns = ["ts", "endpoint", "status"]
    topic = consumer.parse_log_stream(single_deliveries(messages)).select(*columns, F.lit("topic").alias("feed"))
    json = parse_records(records).select(*columns, F.lit("json").alias("feed"))
    with consumer.state_on_disk(messages.sparkSession):
        consumer.run_bounded(consumer.stream_updates(
            rp.errors_by_hour(topic.union(json), ["topic", "json"]), path, checkpoint), seconds)


def read_common_errors(spark: SparkSession, path: str) -> DataFrame:
    """Hours and endpoints with errors on both streams of :func:`consume_common_errors`."""
    updates = stored_rows(spark, path, COMMON_ERRORS_SCHEMA + ", batch_id bigint")
    return consumer.latest_rows(updates, ["hour_start", "endpoint"]).where("topic_errors > 0 and json_errors > 0")


def errors_on_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints that fail on the log topic and in the JSON feed within the same hour."""
    path = scratch_path(spark, "common-errors")
    records = read_table_stream(spark, data_dir, "json_records", "batch_time timestamp_ntz, value string")
    consume_common_errors(message_stream(spark, data_dir), records, path, path + "-checkpoint")
    return read_common_errors(spark, path)


def topic_requests(messages: DataFrame) -> DataFrame:
    """Parsed lines of the messages, with topic, referring page and user agent."""
    lines = msg.decode_messages(messages, extra=["topic"]).withColumnRenamed("line", "value")
    return parse_access_log(lines).withColumns(
        {"referrer": fields.referrer("value"), "agent": fields.agent("value")}).drop("value")


def page_importance(spark: SparkSession, data_dir: str, site: str = "https://www.site.example") -> DataFrame:
    """Pages of the site ranked by the links that visitors followed to them."""
    # A link counts once however often it was followed, so redelivered messages change nothing.
    requests = topic_requests(read_table(spark, data_dir, "log_messages")).where("status is not null")
    return links.page_importance(links.site_links(requests, site))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that send visitors to endpoints answering 404, each redelivered message counted once."""
    messages = read_table(spark, data_dir, "log_messages")
    missed = topic_requests(messages).where("status = 404")
    return rp.broken_links(msg.without_redeliveries(missed, messages))


def agent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which programs visit the site, each redelivered message counted once."""
    messages = read_table(spark, data_dir, "log_messages")
    answered = topic_requests(messages).where("status is not null")
    return rp.agent_traffic(msg.without_redeliveries(answered, messages))


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of log files, archives, the topic, JSON records and the stored server log in one table.

    Every request with a status is kept; missing text is '' and a missing size 0.
    """
    messages = read_table(spark, data_dir, "log_messages")
    sources = {
        "access": access_log(read_table(spark, data_dir, "access_lines")),
        "archive": parse_access_log(read_zip_lines(spark, data_dir)),
        "topic": msg.without_redeliveries(topic_requests(messages).where("status is not null"), messages),
        "json": parse_json_records(spark, data_dir),
        "server": prepare_server_log(read_table(spark, data_dir, "server_records")),
    }
    parts = []
    for source, rows in sources.items():
        date = F.col("date") if "date" in rows.columns else F.to_date("ts")
        text = [F.coalesce(c, F.lit("")).alias(c) for c in ("method", "endpoint", "protocol")]
        parts.append(rows.where("status is not null").select(
            F.lit(source).alias("source"), F.coalesce("host", F.lit("")).alias("host"), "ts", *text, "status",
            F.coalesce("content_size", F.lit(0)).cast("bigint").alias("content_size"), date.alias("date")))
    path = write_parquet(reduce(DataFrame.unionByName, parts), scratch_path(spark, "request-history"))
    return spark.read.schema(parts[0].schema).parquet(path)


def stream_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print every micro-batch of parsed message rows; returns the rows printed."""
    rows = consumer.parse_log_stream(message_stream(spark, data_dir))
    consumer.run_bounded(consumer.stream_to_console(rows).option(
        "checkpointLocation", scratch_path(spark, "console-checkpoint")))
    return consumer.parse_log_stream(read_table(spark, data_dir, "log_messages"))


def parse_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_table(spark, data_dir, "json_records"))


def quarantined_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON records set aside because they are not valid JSON objects."""
    return invalid_json_records(read_table(spark, data_dir, "json_records"))


def _json_rows(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    good, bad = split_json_records(records)
    return consumer.with_calendar(good).select(*PARSED_JSON_STREAM_COLUMNS), bad


def json_stream_to_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10 s, parse new JSON records and write each micro-batch to three sinks.

    Runs until caught up; returns the local Parquet sink read back.
    """
    base = scratch_path(spark, "json-sinks")
    records = read_table_stream(spark, data_dir, "json_records",
                                "batch_time timestamp_ntz, value string")
    writer = consumer.stream_to_sinks(
        records, f"{base}/parquet", f"{base}/copy", f"{base}/csv", f"{base}/checkpoint",
        quarantine_path=f"{base}/quarantine", split=_json_rows,
    )
    consumer.run_bounded(writer)
    stored = stored_rows(spark, f"{base}/parquet", PARSED_JSON_STREAM_SCHEMA)
    return consumer.drop_batch_id(stored).select(*PARSED_JSON_STREAM_COLUMNS)
