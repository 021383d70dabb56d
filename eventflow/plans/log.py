"""Health of the message log itself: sizes, offset ranges and gaps, arrival
rates and byte-for-byte resends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import utc_date
from eventflow.operators.sequence import sequence_gaps
from eventflow.sources.tables import archive_lines, checkpoint_offsets, order_log, order_state

INPUT_TABLES = {
    "order_messages": order_log,
    "archived_event_lines": archive_lines,
    "order_state": order_state,
    "checkpoint_offsets": checkpoint_offsets,
}


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each input table, repeated rows included."""
    counts = [read(spark, folder).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, read in INPUT_TABLES.items()]
    return reduce(DataFrame.unionByName, counts)


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, messages, keyed messages,
    tombstones and the range of create times."""
    return order_log(spark, folder).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"), F.count("key").alias("keyed"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("tombstones"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of offsets missing inside each partition's range."""
    return sequence_gaps(order_log(spark, folder), ["topic", "partition"], "offset")


def ingest_rate_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, bytes and active partitions per minute of arrival."""
    log = order_log(spark, folder)
    return log.groupBy(F.date_trunc("minute", F.col("timestamp")).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("bytes"),
        F.count_distinct("partition").alias("partitions"))


def resend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of first sighting: distinct payloads, all their messages,
    resends and the most copies of one payload.

    Copies are grouped by a SHA-256 digest of the value, so the shuffle moves
    32 bytes per message instead of payloads of up to tens of kilobytes."""
    log = order_log(spark, folder).where(F.col("value").isNotNull() & (F.length("value") > 0))
    per_payload = log.groupBy(F.sha2(F.col("value"), 256).alias("_digest")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    return per_payload.groupBy(utc_date(F.col("_first.timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("payloads"), F.sum("_copies").alias("messages"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("resends"), F.max("_copies").alias("max_copies"))
