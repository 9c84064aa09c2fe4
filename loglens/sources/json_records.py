"""JSON request records: typed access-log fields, with invalid records set aside.

Records hold ``host, timestamp, method, endpoint, protocol, status,
content_size`` in any key order and spacing; ``status`` and ``content_size``
may be JSON numbers or strings.  Parsing is ``from_json`` with a declared
schema (no per-batch inference), so it runs the same on batch and stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loglens.functions.fields import digits_to_int, plain_ts

JSON_RECORD_FIELDS = ["host", "timestamp", "method", "endpoint", "protocol", "status",
                      "content_size"]

# Every field is read as text: a JSON number arrives as its literal text, so
# one rule types numbers given either way.
JSON_RECORD_SCHEMA = StructType([StructField(f, StringType()) for f in JSON_RECORD_FIELDS])

PARSED_JSON_COLUMNS = ["batch_time", "host", "timestamp", "ts", "method", "endpoint",
                       "protocol", "status", "content_size"]


def is_json_object(value: str = "value"):
    """True when the text is one valid JSON object (``{}`` included); NULL or False otherwise.

    Text after the object, a second object and single quotes are not valid.
    Repeated keys are, though the strict parser refuses them.
    """
    text = F.col(value)
    keys = F.json_object_keys(text)
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    strict = F.try_parse_json(text).isNotNull() | (F.size(keys) > F.size(F.array_distinct(keys)))
    return keys.isNotNull() & single & strict


def parse_json_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Valid JSON-object records to typed access-log fields; repeats stay repeated.

    Text fields are NULL when absent or null.  ``status`` and
    ``content_size`` are integers written as digits (as a number or a
    string), NULL otherwise.  ``ts`` is the ``timestamp`` text as wall-clock
    time with the offset ignored.  Other columns of ``records`` (such as
    ``batch_time``) are kept.
    """
    others = [c for c in records.columns if c != value_col]
    parsed = records.where(is_json_object(value_col)).select(
        *others, F.from_json(F.col(value_col), JSON_RECORD_SCHEMA).alias("_r")
    )
    return parsed.select(
        *others,
        F.col("_r.host").alias("host"),
        F.col("_r.timestamp").alias("timestamp"),
        plain_ts(F.col("_r.timestamp")).alias("ts"),
        F.col("_r.method").alias("method"),
        F.col("_r.endpoint").alias("endpoint"),
        F.col("_r.protocol").alias("protocol"),
        digits_to_int(F.col("_r.status"), "int").alias("status"),
        digits_to_int(F.col("_r.content_size"), "bigint").alias("content_size"),
    )


def invalid_json_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Records whose text is not a JSON object (cut off, array, scalar), unchanged."""
    return records.where(~F.coalesce(is_json_object(value_col), F.lit(False)))


def split_json_records(records: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(parsed valid records, invalid records) of one DataFrame."""
    return parse_json_records(records, value_col), invalid_json_records(records, value_col)
