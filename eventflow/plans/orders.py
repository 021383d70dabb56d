"""Batch plans over the deduplicated order log: the three windowed tables, the
current state of each order, and the monitoring views derived from them.

Every plan starts from the same kept events: decode each message, keep the
events that carry an event time, keep the first copy per (order_id,
event_time).  No watermark applies in batch: every window is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.time import epoch_floor, seconds_between, utc_date
from eventflow.operators.dedupe import dedupe_events
from eventflow.operators.windows import (
    cancellations_by_window,
    is_cancellation,
    is_value_event,
    event_value,
    latest_by_key,
    latest_by_window,
    tumbling,
    value_by_window,
)
from eventflow.session import run_folder
from eventflow.sources.files import OUTPUT_SCHEMAS, read_dataset, write_by_date
from eventflow.sources.tables import decoded_log

KEPT_COLUMNS = ("order_id", "event_time", "customer_id", "product_id", "event_type", "quantity", "price",
                "partition", "offset")


def kept_events(spark: SparkSession, folder: str) -> DataFrame:
    """The log's events without resends: one per (order_id, event_time), the
    first to arrive, with its seven fields and its partition and offset."""
    return dedupe_events(decoded_log(spark, folder)).select(*KEPT_COLUMNS)


def dedupe_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Remove resent events across the whole log, keeping the first copy."""
    return kept_events(spark, folder)


def _written(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the date-partitioned ``table`` and read it back."""
    path = run_folder(spark, "tables", table)
    write_by_date(rows, path)
    return read_dataset(spark, path, OUTPUT_SCHEMAS[table])


def latest_orders(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    """The latest_orders table over kept events."""
    return latest_by_window(events, "order_id", size)


def customer_value(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    """The customer_value table over kept events."""
    return value_by_window(events, "customer_id", size)


def cancelled_orders(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    """The cancelled_orders table over kept events."""
    return cancellations_by_window(events, size)


def latest_orders_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Latest event of each order per five-minute window, written by date."""
    return _written(spark, "latest_orders", latest_orders(kept_events(spark, folder)))


def customer_value_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Non-cancelled value per customer and five-minute window, written by date."""
    return _written(spark, "customer_value", customer_value(kept_events(spark, folder)))


def cancelled_orders_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation events per five-minute window, written by date."""
    return _written(spark, "cancelled_orders", cancelled_orders(kept_events(spark, folder)))


def current_orders_of(events: DataFrame) -> DataFrame:
    """Current state of each order: the fields of its newest event."""
    return latest_by_key(events, "order_id")


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of each order across all windows."""
    return current_orders_of(kept_events(spark, folder))


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per current status, by the UTC day of their latest event."""
    current = current_orders(spark, folder)
    return current.groupBy(utc_date(F.col("event_time")).alias("date"), F.col("event_type")).agg(
        F.count(F.lit(1)).alias("orders"))


def event_counts_by_window_type(spark: SparkSession, folder: str) -> DataFrame:
    """Kept events and distinct orders per five-minute window and event type."""
    events = kept_events(spark, folder)
    out = events.groupBy(tumbling().alias("window"), F.col("event_type")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(F.col("order_id")).alias("orders"))
    return out.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "event_type", "events", "orders")


def cancellation_ratio_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Share of kept events that are cancellations, per five-minute window."""
    events = kept_events(spark, folder)
    out = events.groupBy(tumbling().alias("window")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_cancellation(), F.lit(1))).alias("cancelled"))
    return out.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "events", "cancelled",
                      (F.col("cancelled") / F.col("events")).cast("double").alias("ratio"))


def product_value_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Non-cancelled value and units per product and five-minute window."""
    return value_by_window(kept_events(spark, folder), "product_id", total="total_value", units="units")


def customer_value_hourly(spark: SparkSession, folder: str, size: str = "60 minutes") -> DataFrame:
    """Customer value over tumbling windows of ``size`` (an hour by default)."""
    return value_by_window(kept_events(spark, folder), "customer_id", size)


def daily_value_of(windowed: DataFrame) -> DataFrame:
    """Roll five-minute customer value up to days: the day's value and the
    number of windows holding a value event.  Windows never cross midnight."""
    return windowed.groupBy("date", "customer_id").agg(
        F.sum("total_order_value").alias("total_value"), F.count(F.lit(1)).alias("windows"))


def daily_customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Daily value per customer, rolled up from the five-minute value."""
    return daily_value_of(customer_value(kept_events(spark, folder)))


def top_customers_by_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest value per day.

    A rank filter over a per-day window lets Spark keep only the top rows of
    each day in every map task before the shuffle, so a day never moves more
    than ``k`` rows per task."""
    daily = daily_customer_value(spark, folder).where(
        F.col("customer_id").isNotNull() & F.col("total_value").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("total_value").desc(), F.col("customer_id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "customer_id", "total_value")


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer over the whole deduplicated log: distinct orders, events,
    cancellations and non-cancelled value."""
    events = kept_events(spark, folder)
    return events.groupBy("customer_id").agg(
        F.count_distinct(F.col("order_id")).alias("orders"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_cancellation(), F.lit(1))).alias("cancellations"),
        F.sum(F.when(is_value_event(), event_value())).alias("total_value"),
    )


def sequence_events(events: DataFrame, key: str = "order_id", time_col: str = "event_time",
                    carry: str = "event_type", split_seconds: int = 60) -> DataFrame:
    """Number each key's events in time order, with the previous event's
    ``carry`` value and the seconds since it.

    A plain window per key would put all events of a busy key in one task.
    Instead events are split into (key, time slice) groups: a small table of
    per-slice counts and last events gives each slice its starting number and
    its predecessor, and numbering within a slice is a window over that slice
    alone.  The largest task is then one slice of one key."""
    sliced = events.withColumn("_slice", epoch_floor(F.col(time_col), split_seconds))
    in_slice = Window.partitionBy(key, "_slice").orderBy(time_col)
    local = sliced.select(
        key, time_col, carry, "_slice",
        F.row_number().over(in_slice).alias("_i"),
        F.lag(F.col(carry)).over(in_slice).alias("_prev_carry"),
        F.lag(F.col(time_col)).over(in_slice).alias("_prev_time"),
    )
    # The per-slice table is derived from the numbered rows themselves, so
    # both sides of the join below share one input and one shuffle.
    slices = local.groupBy(key, "_slice").agg(
        F.max("_i").alias("_n"), F.max(F.struct(F.col(time_col), F.col(carry))).alias("_last"))
    by_slice = Window.partitionBy(key).orderBy("_slice")
    slices = slices.select(
        key, "_slice",
        (F.sum("_n").over(by_slice) - F.col("_n")).alias("_before"),
        F.lag("_last").over(by_slice).alias("_prev"),
    )
    joined = local.join(slices, [key, "_slice"])
    first = F.col("_i") == 1
    prev_time = F.when(first, F.col(f"_prev.{time_col}")).otherwise(F.col("_prev_time"))
    return joined.select(
        key, time_col, carry,
        (F.col("_before") + F.col("_i")).cast("long").alias("seq"),
        F.when(first, F.col(f"_prev.{carry}")).otherwise(F.col("_prev_carry")).alias(f"previous_{carry}"),
        seconds_between(F.col(time_col), prev_time).alias("gap_s"),
    )


def order_event_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's kept events numbered in time order, with the previous
    status and the time since it."""
    events = kept_events(spark, folder).where(F.col("order_id").isNotNull())
    return sequence_events(events)


__all__ = [
    "kept_events", "dedupe_order_events", "latest_orders_by_window", "customer_value_by_window",
    "cancelled_orders_by_window", "current_orders", "order_status_counts", "event_counts_by_window_type",
    "cancellation_ratio_by_window", "product_value_by_window", "customer_value_hourly",
    "daily_customer_value", "top_customers_by_day", "customer_order_summary", "order_event_sequence",
]


def lifecycle_violations(sequenced: DataFrame) -> DataFrame:
    """Events that break the order lifecycle CREATED -> UPDATED -> CANCELLED:
    'after_cancel' for any other event after the first cancellation, and
    'created_again' for a CREATED that is not the order's first event."""
    now = F.col("event_type")
    cancelled = (sequenced.where(now == F.lit("CANCELLED")).groupBy(F.col("order_id").alias("_order"))
                 .agg(F.min("seq").alias("_cancelled")))
    sequenced = sequenced.join(cancelled, F.col("order_id") == F.col("_order"), "left")
    violation = (F.when((F.col("seq") > F.col("_cancelled")) & ~F.coalesce(now == F.lit("CANCELLED"), F.lit(False)),
                        F.lit("after_cancel"))
                 .when((now == F.lit("CREATED")) & (F.col("seq") > 1), F.lit("created_again")))
    return sequenced.withColumn("violation", violation).where(F.col("violation").isNotNull()).select(
        "order_id", "event_time", "event_type", "previous_event_type", "seq", "violation")


def order_lifecycle_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Kept events that break the order lifecycle, with the rule they break."""
    return lifecycle_violations(order_event_sequence(spark, folder))


def cancellation_latency_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of an order's first cancellation: how many orders were
    cancelled, and the least, mean and greatest seconds from the order's
    first event to that cancellation.  Per-order minima are combinable, so a
    busy order costs one partial row per task."""
    events = kept_events(spark, folder).where(F.col("order_id").isNotNull())
    per_order = events.groupBy("order_id").agg(
        F.min("event_time").alias("_first"),
        F.min(F.when(is_cancellation(), F.col("event_time"))).alias("_cancel"))
    cancelled = per_order.where(F.col("_cancel").isNotNull()).withColumn(
        "_latency", seconds_between(F.col("_cancel"), F.col("_first")))
    return cancelled.groupBy(utc_date(F.col("_cancel")).alias("date")).agg(
        F.count(F.lit(1)).alias("cancelled_orders"), F.min("_latency").alias("min_latency_s"),
        F.avg("_latency").alias("avg_latency_s"), F.max("_latency").alias("max_latency_s"))
