"""Approximate views in small fixed memory: distinct counts with
HyperLogLog++ sketches, quantiles with Greenwald-Khanna summaries, and the
heaviest orders of the stream.  All are mergeable partial aggregates, so
each task sends one small sketch per group through the shuffle."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import utc_date
from eventflow.operators.windows import event_value, is_value_event, tumbling
from eventflow.plans.orders import kept_events

RSD = 0.01  # relative standard deviation of the distinct-count sketches
QUANTILE_ACCURACY = 10_000  # percentile_approx accuracy: rank error at most n / accuracy


def approx_distinct_orders_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders per five-minute window, with exact events."""
    events = kept_events(spark, folder)
    out = events.groupBy(tumbling().alias("window")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("order_id", RSD).alias("distinct_orders"))
    return out.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "events", "distinct_orders")


def approx_distinct_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per UTC day of event time."""
    events = kept_events(spark, folder)
    return events.groupBy(utc_date(F.col("event_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("customer_id", RSD).alias("distinct_customers"))


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of event value per day."""
    events = kept_events(spark, folder).where(is_value_event()).withColumn("_v", event_value())
    events = events.where(F.col("_v").isNotNull())
    q = F.percentile_approx("_v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = events.groupBy(utc_date(F.col("event_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def heavy_keys(events: DataFrame, key: str, share: float = 0.0075) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with their counts.

    Counting per key is a combinable aggregate: each task pre-counts its rows,
    so a key holding a third of the data still sends one row per task.  The
    counts are kept (memory, then disk) so that the total, a single number,
    and the filter read them once.  Counts are exact, which meets any error
    bound on them."""
    counts = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_events"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    total = counts.agg(F.sum("est_events")).first()[0] or 0
    return counts.where(F.col("est_events") >= F.lit(total * share)).select(key, "est_events")


def approx_hot_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that dominate the event stream: those holding 0.75% or more of
    the kept events (every order at 1% is found, none below 0.5%)."""
    return heavy_keys(kept_events(spark, folder), "order_id")
