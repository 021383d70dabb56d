"""Payload quality: decoding every message, validating it with one reason,
quarantining rejects, and the daily views producers are watched with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.codec import EVENT_FIELDS, KNOWN_EVENT_TYPES, one_value, payload_text
from eventflow.functions.time import utc_date
from eventflow.session import run_folder
from eventflow.sources.tables import decode_log, decoded_log, order_log

VALIDATED_SCHEMA = ("partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY, reason STRING, "
                    "order_id STRING, customer_id STRING, product_id STRING, event_type STRING, quantity INT, "
                    "price DOUBLE, event_time TIMESTAMP, status STRING")


def parse_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into the seven typed fields, with its position."""
    return decoded_log(spark, folder)


def trace_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's topic, partition and offset with its order id and event
    type, as a console consumer shows them; broken payloads give NULLs."""
    two = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("event_type", T.StringType())])
    text = payload_text(F.col("value"))
    j = F.when(one_value(text), F.from_json(text, two, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}))
    return order_log(spark, folder).select("topic", "partition", "offset", j["order_id"].alias("order_id"),
                                           j["event_type"].alias("event_type"))


def validated(log: DataFrame) -> DataFrame:
    """Messages with their decoded fields and reject reason (NULL if valid)."""
    return decode_log(log, "partition", "offset", "timestamp", "value", reason="reason")


def write_validated(rows: DataFrame, path: str) -> None:
    """Write valid events and rejects in one pass, as two folders:
    ``status=valid`` holds typed events, ``status=quarantine`` the raw
    value, position and reason of each reject."""
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    rows.withColumn("status", status).write.partitionBy("status").mode("overwrite").parquet(path)


def validate_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Split messages into valid events and quarantined rejects with one
    reason each; returns every message's position and reason."""
    path = run_folder(spark, "tables", "validated_messages")
    write_validated(validated(order_log(spark, folder)), path)
    return spark.read.schema(VALIDATED_SCHEMA).parquet(path).select("partition", "offset", "reason")


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages and their bytes per UTC day and reason."""
    log = order_log(spark, folder).withColumn("_bytes", F.coalesce(F.length("value"), F.lit(0)))
    rows = decode_log(log, "timestamp", "_bytes", reason="reason").withColumn("date", utc_date(F.col("timestamp")))
    return rows.where(F.col("reason").isNotNull()).groupBy("date", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_bytes").cast("long").alias("bytes"))


def field_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and field, messages whose decoded field is NULL."""
    parsed = decoded_log(spark, folder).withColumn("date", utc_date(F.col("timestamp")))
    counts = parsed.groupBy("date").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count(F.when(F.col(f).isNull(), F.lit(1))).alias(f) for f in EVENT_FIELDS])
    long = counts.unpivot(["date", "messages"], list(EVENT_FIELDS), "field", "null_count")
    return long.select("date", "field", "null_count", "messages")


def unknown_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Event type spellings other than the three known ones, with counts and
    first and last sighting."""
    parsed = decoded_log(spark, folder)
    odd = parsed.where(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*KNOWN_EVENT_TYPES))
    return odd.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
