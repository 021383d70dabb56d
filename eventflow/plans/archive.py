"""The JSON-lines archive: decoding and validating its lines, finding files
landed twice, and backfilling the three windowed tables from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.codec import BLANK, reject_reason
from eventflow.operators.dedupe import keep_first, with_event_time
from eventflow.plans.orders import cancelled_orders, customer_value, latest_orders
from eventflow.session import checkpoint_root, run_folder
from eventflow.sources.files import OUTPUT_SCHEMAS, read_dataset, write_by_date
from eventflow.sources.tables import archive_lines, decoded_archive, distinct_lines

ARCHIVE_ORDER = ("modified_at", "file_path", "line_number")


def parse_archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines decoded into typed events, each file line once."""
    return decoded_archive(spark, folder)


def validate_archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct archive line with its reject reason ('blank' for empty
    or white-space lines); rejects go to a quarantine table with their path,
    line number and raw line."""
    lines = distinct_lines(archive_lines(spark, folder)).withColumn(
        "reason", reject_reason(F.col("line"), blank_reason=BLANK))
    path = run_folder(spark, "tables", "archive_quarantine")
    lines.where(F.col("reason").isNotNull()).select("file_path", "line_number", "line", "modified_at", "reason") \
        .write.mode("overwrite").parquet(path)
    return lines.select("file_path", "line_number", "reason")


def duplicate_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files listed more than once, or whose content equals another
    path's, with the path they are a copy of.

    A file's content is its set of (line_number, line) pairs.  Sets are
    compared by an order-independent 128-bit fingerprint (two sums of
    independent 64-bit hashes, plus the line count), so no file's lines are
    ever gathered in one place."""
    rows = archive_lines(spark, folder)
    listed = rows.groupBy("file_path", "line_number", "line", "modified_at").agg(F.count(F.lit(1)).alias("_n"))
    h1 = F.xxhash64(F.col("line_number"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_number"), F.lit("content")).cast("decimal(38,0)")
    per_pair = listed.groupBy("file_path", "line_number", "line").agg(
        F.max("_n").alias("_n"), F.min("modified_at").alias("_m"))
    files = per_pair.groupBy("file_path").agg(
        F.max("_n").alias("listings"), F.count_distinct("line_number").alias("lines"),
        F.count(F.lit(1)).alias("_pairs"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"),
        F.min("_m").alias("modified_at"))
    fingerprint = ["_pairs", "_h1", "_h2"]
    groups = files.groupBy(*fingerprint).agg(
        F.count(F.lit(1)).alias("_copies"), F.min(F.struct("modified_at", "file_path")).alias("_orig"))
    out = files.join(groups, fingerprint)
    return out.where((F.col("listings") > 1) | (F.col("_copies") > 1)).select(
        "file_path", "listings", "lines", F.col("_orig.file_path").alias("original"))


def archived_events(spark: SparkSession, folder: str) -> DataFrame:
    """Archive events with an event time, one per (order_id, event_time): the
    first by file modification time, path and line number."""
    return keep_first(with_event_time(decoded_archive(spark, folder)), order=ARCHIVE_ORDER)


def backfill_tables(spark: SparkSession, events: DataFrame, target: str) -> dict[str, str]:
    """Write the three windowed tables for ``events`` under ``target``,
    replacing only the dates the events cover."""
    tables = {"latest_orders": latest_orders(events), "customer_value": customer_value(events),
              "cancelled_orders": cancelled_orders(events)}
    paths = {}
    for name, rows in tables.items():
        paths[name] = f"{target}/{name}"
        write_by_date(rows, paths[name], replace="dates")
    return paths


def rows_by_date(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows per (table, date) of written date-partitioned tables."""
    counts = [read_dataset(spark, p, OUTPUT_SCHEMAS[name]).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), "date", "rows") for name, p in paths.items()]
    return reduce(DataFrame.unionByName, counts)


def backfill_order_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Backfill latest_orders, customer_value and cancelled_orders from the
    archive, with the stream's rules but no watermark; returns the rows
    written per table and date."""
    checkpoint_root(spark)
    target = target or run_folder(spark, "backfill")
    events = archived_events(spark, folder).checkpoint(eager=True)
    return rows_by_date(spark, backfill_tables(spark, events, target))
