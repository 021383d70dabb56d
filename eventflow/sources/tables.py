"""Batch readers for the tables the order jobs consume.

A folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Each reader declares the columns it needs, so scans read only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.codec import payload_text, reject_reason, typed_fields_of, wire_struct
from eventflow.session import use_utc

# Message log envelope, as a Kafka source delivers it.
LOG_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
              "timestamp TIMESTAMP, timestamp_type INT")
ARCHIVE_SCHEMA = "file_path STRING, line_number INT, line STRING, modified_at TIMESTAMP"
STATE_SCHEMA = ("order_id STRING, customer_id STRING, product_id STRING, event_type STRING, "
                "quantity INT, price DOUBLE, event_time TIMESTAMP, updated_at TIMESTAMP")
OFFSETS_SCHEMA = ("query_name STRING, batch_id BIGINT, topic STRING, partition INT, "
                  "end_offset BIGINT, committed_at TIMESTAMP")


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; with a schema, no footer inference."""
    use_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def order_log(spark: SparkSession, folder: str) -> DataFrame:
    """The order topic's message log (``order_messages``)."""
    return read_table(spark, folder, "order_messages", LOG_SCHEMA)


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON-lines archive, one row per line (``archived_event_lines``)."""
    return read_table(spark, folder, "archived_event_lines", ARCHIVE_SCHEMA)


def order_state(spark: SparkSession, folder: str) -> DataFrame:
    """The stored current state of each order (``order_state``)."""
    return read_table(spark, folder, "order_state", STATE_SCHEMA)


def checkpoint_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Offset log of a stopped streaming run (``checkpoint_offsets``)."""
    return read_table(spark, folder, "checkpoint_offsets", OFFSETS_SCHEMA)


def lift_decoded(df: DataFrame, keep: list[str], text, reason: str | None = None,
                 blank_reason: str | None = None) -> DataFrame:
    """Decode ``text`` into the seven event fields, parsing each payload once.

    The payload is parsed into one struct column, and the fields are lifted
    out of it by ``inline``: filters on them then stay above the parse
    instead of being pushed below it, where they would parse the JSON again.
    With ``reason``, that column holds the reject reason of each payload,
    computed from the same parse.
    """
    parsed = df.select(*keep, text.alias("_text"), wire_struct(text).alias("_wire"))
    fields = typed_fields_of(F.col("_wire"))
    if reason:
        fields.append(reject_reason(F.col("_text"), blank_reason, F.col("_wire")).alias(reason))
    return parsed.select(*keep, F.inline(F.array(F.struct(*fields))))


def decode_log(log: DataFrame, *keep: str, reason: str | None = None) -> DataFrame:
    """Decode each message's value into the seven event fields, keeping the
    named envelope columns in front (and, with ``reason``, the reject
    reason).  Nothing is dropped."""
    return lift_decoded(log, list(keep), payload_text(F.col("value")), reason)


def decoded_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the log with its position, create time and the seven
    decoded fields."""
    return decode_log(order_log(spark, folder), "partition", "offset", "timestamp")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_number): a file listed twice counts once."""
    return lines.dropDuplicates(["file_path", "line_number"])


def decoded_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines decoded like log values, each distinct line once, blank
    lines left out."""
    lines = distinct_lines(archive_lines(spark, folder))
    lines = lines.where(F.trim(F.col("line"), F.lit(" \t\r\n")) != "")
    return lift_decoded(lines, ["file_path", "line_number", "modified_at"], F.col("line"))
