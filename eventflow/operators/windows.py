"""Tumbling event-time windows and the aggregates kept over them.

Windows are epoch-aligned, start included and end excluded.  Each aggregate
groups by the window and a key; Spark's partial aggregation combines rows on
the map side, so a key holding a large share of the events (one busy order or
customer) costs one small partial row per map task, not a hot reduce task.
All aggregates work on batch and on watermarked streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.codec import CANCELLED
from eventflow.functions.time import utc_date

LATEST_FIELDS = ("event_time", "customer_id", "product_id", "event_type", "quantity", "price")


def tumbling(time_col: str = "event_time", size: str = "5 minutes") -> Column:
    """The tumbling window holding each row's event time."""
    return F.window(F.col(time_col), size)


def is_value_event(event_type: Column | None = None) -> Column:
    """Events that carry value: a type that is present and not exactly
    CANCELLED (so 'cancelled' in lower case counts as value)."""
    t = F.col("event_type") if event_type is None else event_type
    return t.isNotNull() & (t != F.lit(CANCELLED))


def is_cancellation(event_type: Column | None = None) -> Column:
    """Events whose type is exactly CANCELLED."""
    t = F.col("event_type") if event_type is None else event_type
    return t == F.lit(CANCELLED)


def event_value() -> Column:
    """price x quantity; NULL when either is NULL, so sums skip it."""
    return F.col("price") * F.col("quantity")


def newest(fields=LATEST_FIELDS) -> Column:
    """Arg-max carrier: the struct of ``fields`` compares field by field, so
    its max is the newest event, ties broken by the following fields."""
    return F.max(F.struct(*[F.col(f) for f in fields])).alias("newest")


def latest_by_window(events: DataFrame, key: str = "order_id", size: str = "5 minutes",
                     time_col: str = "event_time") -> DataFrame:
    """Newest event of each key within each window (cancellations included);
    ``date`` is the UTC date of that event."""
    out = events.groupBy(tumbling(time_col, size).alias("window"), F.col(key)).agg(newest())
    return out.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        F.col(key), *[F.col(f"newest.{f}").alias(f) for f in LATEST_FIELDS],
    ).withColumn("date", utc_date(F.col(time_col)))


def value_by_window(events: DataFrame, key: str = "customer_id", size: str = "5 minutes",
                    time_col: str = "event_time", total: str = "total_order_value",
                    units: str | None = None) -> DataFrame:
    """Sum of price x quantity of value events per window and key.  Every
    event counts: an update adds again, a cancellation takes nothing back.
    ``date`` is the UTC date of the window start."""
    aggs = [F.sum(event_value()).alias(total)]
    if units is not None:
        aggs.append(F.sum(F.col("quantity").cast("long")).alias(units))
    out = events.where(is_value_event()).groupBy(tumbling(time_col, size).alias("window"), F.col(key)).agg(*aggs)
    return out.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        F.col(key), *[F.col(a) for a in [total] + ([units] if units else [])],
    ).withColumn("date", utc_date(F.col("window_start")))


def cancellations_by_window(events: DataFrame, size: str = "5 minutes",
                            time_col: str = "event_time") -> DataFrame:
    """Number of cancellation events per window; windows without one have no
    row.  An order cancelled twice counts twice."""
    out = events.where(is_cancellation()).groupBy(tumbling(time_col, size).alias("window")).agg(
        F.count(F.lit(1)).alias("cancelled_count"))
    return out.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "cancelled_count",
    ).withColumn("date", utc_date(F.col("window_start")))


def latest_by_key(rows: DataFrame, key: str = "order_id", fields=LATEST_FIELDS) -> DataFrame:
    """Newest row per key across all time (the current state of each key)."""
    return rows.groupBy(F.col(key)).agg(newest(fields)).select(
        F.col(key), *[F.col(f"newest.{f}").alias(f) for f in fields])
