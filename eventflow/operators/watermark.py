"""Event-time watermarks of a processing-time schedule, computed in batch.

A streaming query that triggers every ``trigger_seconds`` sees the messages
that arrived in each interval as one batch.  The watermark in force during
batch b is the greatest event time seen in earlier batches, cut to whole
milliseconds, minus the delay; an event at or before it is late.  This module
computes that schedule from a recorded log, to audit a watermark setting or
to replay a log with the timing of the original trigger.

The per-batch table has one row per trigger interval of the log's time span,
however many messages arrive, so it is small next to the log.  Its running
maximum is a two-level prefix scan (within blocks of intervals, then across
blocks), so no step sorts the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS_PER_SECOND, arrival_batch, cut_to_millis
from eventflow.operators.joins import computed_once

BLOCK = 2880  # trigger intervals per prefix-scan block (a day of 30-second triggers)


def batch_schedule(messages: DataFrame, trigger_seconds: int = 30, delay_seconds: int = 600,
                   time_col: str = "event_time", arrival_col: str = "timestamp") -> DataFrame:
    """One row per trigger batch holding a message: ``batch``, ``messages``,
    ``events`` (messages with an event time), ``max_event_time``, ``seen``
    (the newest event time of earlier batches, cut to milliseconds) and
    ``watermark``, the watermark in force during the batch (``seen`` minus
    the delay; NULL before any event has been seen)."""
    per_batch = messages.groupBy(arrival_batch(F.col(arrival_col), trigger_seconds).alias("batch")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.col(time_col)).alias("events"),
        F.max(F.col(time_col)).alias("max_event_time"),
    ).withColumn("_block", F.floor(F.col("batch") / BLOCK))
    per_batch = computed_once(per_batch)  # both levels read it, and messages are decoded for it
    earlier_in_block = Window.partitionBy("_block").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("_prefix", F.max("max_event_time").over(earlier_in_block))
    blocks = per_batch.groupBy("_block").agg(F.max("max_event_time").alias("_block_max"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.max("_block_max").over(earlier_blocks).alias("_before_block"))
    seen = cut_to_millis(F.greatest(F.col("_prefix"), F.col("_before_block")))
    watermark = seen - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return per_batch.join(blocks, "_block").select(
        "batch", "messages", "events", "max_event_time", seen.alias("seen"), watermark.alias("watermark"))


def with_arrival_watermark(events: DataFrame, trigger_seconds: int = 30, delay_seconds: int = 600,
                           time_col: str = "event_time", arrival_col: str = "timestamp",
                           schedule: DataFrame | None = None) -> DataFrame:
    """Each event with ``batch`` and the ``watermark`` in force when it
    arrived, and ``late``: its event time is at or before that watermark."""
    if schedule is None:
        schedule = batch_schedule(events, trigger_seconds, delay_seconds, time_col, arrival_col)
    marks = computed_once(schedule.select("batch", "watermark"))
    tagged = events.withColumn("batch", arrival_batch(F.col(arrival_col), trigger_seconds)).join(marks, "batch")
    return tagged.withColumn("late", F.coalesce(F.col(time_col) <= F.col("watermark"), F.lit(False)))


def batch_start(batch: str = "batch", trigger_seconds: int = 30):
    """First instant of a trigger batch."""
    return F.timestamp_micros(F.col(batch) * F.lit(trigger_seconds * MICROS_PER_SECOND))
