"""One clean table of all order events, from the archive and the live log, as
the base for analyses that span both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.codec import BLANK, EVENT_COLUMNS, payload_text
from eventflow.functions.time import utc_date
from eventflow.operators.dedupe import EVENT_KEY
from eventflow.session import run_folder
from eventflow.sources.files import read_dataset, write_by_date
from eventflow.sources.tables import archive_lines, distinct_lines, lift_decoded, order_log

#: Where a row came from, in the order in which copies of an event are preferred:
#: archive before log, each by its own order of arrival.
ORIGIN = ("source", "at", "file_path", "partition", "position")
CHECKED_SCHEMA = ("source STRING, at TIMESTAMP, file_path STRING, partition INT, position BIGINT, raw STRING, reason STRING, "
                  "order_id STRING, event_time TIMESTAMP, customer_id STRING, product_id STRING, event_type STRING, quantity INT, "
                  "price DOUBLE, status STRING")
UNIFIED_SCHEMA = ("order_id STRING, event_time TIMESTAMP, customer_id STRING, product_id STRING, event_type STRING, quantity INT, "
                  "price DOUBLE, source STRING, copies BIGINT, date DATE")


def checked_rows(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Archive lines and log messages in one shape, decoded, each with its
    origin, its reject reason (NULL if valid) and, if rejected, its raw text."""
    lines = distinct_lines(lines).select(
        F.lit("archive").alias("source"), F.col("modified_at").alias("at"), "file_path", F.lit(None).cast("int").alias("partition"),
        F.col("line_number").cast("long").alias("position"), F.col("line").alias("raw"))
    log = log.select(F.lit("log").alias("source"), F.col("timestamp").alias("at"), F.lit(None).cast("string").alias("file_path"),
                     "partition", F.col("offset").alias("position"), payload_text(F.col("value")).alias("raw"))
    keep = [*ORIGIN, "raw"]
    rows = lift_decoded(lines, keep, F.col("raw"), "reason", BLANK).unionByName(lift_decoded(log, keep, F.col("raw"), "reason"))
    return rows.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw")))


def unified(valid: DataFrame) -> DataFrame:
    """One row per event: its first copy whole, and the number of copies.

    Both are combinable aggregates, so an event that was sent or archived many
    times is one row per task before the shuffle."""
    rest = [c for c in EVENT_COLUMNS if c not in EVENT_KEY]
    events = valid.groupBy(*EVENT_KEY).agg(F.min(F.struct(*ORIGIN, *rest)).alias("_first"), F.count(F.lit(1)).alias("copies"))
    return events.select(*EVENT_KEY, *(F.col(f"_first.{c}").alias(c) for c in (*rest, "source")), "copies",
                         utc_date(F.col("event_time")).alias("date"))


def unified_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """All valid events of archive and log, each once, written by date.

    Every payload is parsed once: one pass writes valid rows and rejects as two
    folders, ``status=valid`` and ``status=quarantine``, and the table is built
    from the first.  Each run writes new folders, so one that is repeated or
    interrupted leaves earlier tables as they were."""
    checked = run_folder(spark, "tables", "checked_events")
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    checked_rows(archive_lines(spark, folder), order_log(spark, folder)).withColumn("status", status) \
        .write.partitionBy("status").mode("append").parquet(checked)
    valid = spark.read.schema(CHECKED_SCHEMA).parquet(checked).where("status = 'valid'")
    path = run_folder(spark, "tables", "unified_order_events")
    write_by_date(unified(valid), path)
    return read_dataset(spark, path, UNIFIED_SCHEMA)
