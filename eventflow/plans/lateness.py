"""Lateness and arrival timing: what a 10-minute watermark on 30-second
triggers drops, how far events arrive behind their event time, events stamped
ahead of arrival, and keys whose copies disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.codec import CANCELLED
from eventflow.functions.time import arrival_batch, seconds_between, utc_date
from eventflow.operators.dedupe import ARRIVAL_ORDER, EVENT_KEY, with_event_time
from eventflow.operators.joins import computed_once
from eventflow.operators.watermark import batch_schedule, batch_start, with_arrival_watermark
from eventflow.operators.windows import tumbling
from eventflow.sources.tables import decoded_log

TRIGGER_SECONDS = 30
DELAY_SECONDS = 600


def timed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages that carry an event time, every copy."""
    return with_event_time(decoded_log(spark, folder))


def tagged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events with the watermark in force at their arrival and a late flag."""
    return with_arrival_watermark(timed_events(spark, folder), TRIGGER_SECONDS, DELAY_SECONDS)


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events a 10-minute watermark drops as late, with that watermark."""
    return tagged_events(spark, folder).where("late").select(
        "partition", "offset", "order_id", "event_time", "timestamp", "watermark")


def late_events_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Late events and distinct late orders per five-minute window."""
    late = tagged_events(spark, folder).where("late")
    out = late.groupBy(tumbling().alias("window")).agg(
        F.count(F.lit(1)).alias("late_events"), F.count_distinct("order_id").alias("late_orders"))
    return out.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "late_events", "late_orders")


def watermark_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per 30-second arrival batch: messages, events, newest event time, the
    watermark in force and the events it drops."""
    messages = decoded_log(spark, folder).select("timestamp", "event_time", "partition", "offset")
    schedule = computed_once(batch_schedule(messages, TRIGGER_SECONDS, DELAY_SECONDS))
    tagged = with_arrival_watermark(with_event_time(messages), TRIGGER_SECONDS, DELAY_SECONDS, schedule=schedule)
    late = tagged.where("late").groupBy("batch").agg(F.count(F.lit(1)).alias("late_events"))
    out = schedule.join(late, "batch", "left")
    return out.select(batch_start("batch", TRIGGER_SECONDS).alias("batch_start"), "messages", "events",
                      "max_event_time", "watermark", F.coalesce("late_events", F.lit(0)).cast("long").alias("late_events"))


def arrival_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distribution of arrival delay (create time minus event time)."""
    events = timed_events(spark, folder).withColumn(
        "_delay", seconds_between(F.col("timestamp"), F.col("event_time")))
    return events.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("events"), F.min("_delay").alias("min_delay_s"),
        F.avg("_delay").alias("avg_delay_s"), F.max("_delay").alias("max_delay_s"),
        F.count(F.when(F.col("_delay") > DELAY_SECONDS, F.lit(1))).alias("over_10_min"))


def future_events(spark: SparkSession, folder: str, ahead_seconds: int = 60) -> DataFrame:
    """Messages whose event time is more than ``ahead_seconds`` after their
    create time; they push the watermark forward."""
    events = timed_events(spark, folder).withColumn(
        "ahead_s", seconds_between(F.col("event_time"), F.col("timestamp")))
    return events.where(F.col("ahead_s") > ahead_seconds).select(
        "partition", "offset", "order_id", "event_time", "timestamp", "ahead_s")


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Event keys whose copies carry different payloads, which event type the
    key-only dedupe keeps, and whether a cancellation is lost.

    Both steps are combinable aggregates: copies of one version collapse to
    one row per task before any shuffle, however often they were resent."""
    key = list(EVENT_KEY)
    payload = ["customer_id", "product_id", "event_type", "quantity", "price"]
    events = timed_events(spark, folder)
    versions = events.groupBy(*key, *payload).agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("_arrival"))
    per_key = versions.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct(F.col("_arrival"), F.col("event_type"))).alias("_kept"),
        F.max(F.coalesce(F.col("event_type") == F.lit(CANCELLED), F.lit(False))).alias("_any_cancel"))
    kept_type = F.col("_kept.event_type")
    lost = F.col("_any_cancel") & ~F.coalesce(kept_type == F.lit(CANCELLED), F.lit(False))
    return per_key.where(F.col("versions") >= 2).select(
        *key, "versions", kept_type.alias("kept_event_type"), lost.alias("lost_cancellation"))


def watermark_delay_sweep(spark: SparkSession, folder: str,
                          delays_s: tuple[int, ...] = (60, 120, 300, 600, 1200, 1800)) -> DataFrame:
    """For each candidate watermark delay, how many events 30-second
    triggers would drop as late and their share of all events, to choose
    the delay.  One join of the events with the trigger schedule and one
    aggregate answer every candidate at once."""
    events = timed_events(spark, folder).select("timestamp", "event_time")
    schedule = computed_once(batch_schedule(events, TRIGGER_SECONDS, DELAY_SECONDS).select("batch", "seen"))
    tagged = events.withColumn("batch", arrival_batch(F.col("timestamp"), TRIGGER_SECONDS)).join(schedule, "batch")
    counts = tagged.agg(F.count(F.lit(1)).alias("_events"), *[
        F.count(F.when(F.col("event_time") <= F.col("seen") - F.expr(f"INTERVAL {d} SECONDS"), F.lit(1))).alias(f"d{d}")
        for d in delays_s])
    rows = counts.select("_events", F.explode(F.array(*[
        F.struct(F.lit(d).alias("delay_s"), F.col(f"d{d}").alias("late_events")) for d in delays_s])).alias("_d"))
    return rows.select(F.col("_d.delay_s").cast("int").alias("delay_s"), F.col("_d.late_events").alias("late_events"),
                       (F.col("_d.late_events") / F.col("_events")).cast("double").alias("late_share"))
