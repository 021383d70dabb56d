"""Removing resent events.

An event is identified by ``(order_id, event_time)``; there is no event id.
Of several messages with the same key, the first to arrive is kept whole,
whatever its other fields hold: arrival is ordered by the message create
time, then partition, then offset.

The batch form is one aggregation on the key: the minimum of a struct led by
the arrival order picks the first copy whole.  It is combinable, so each task
keeps one row per key before the shuffle, and a payload resent millions of
times costs one row per task rather than one giant group in one task.  The
key includes the event time, so a busy order spreads over many groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_KEY = ("order_id", "event_time")
ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def keep_first(df: DataFrame, key: Sequence[str] = EVENT_KEY,
               order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``key`` (NULL is a key value like any other): the row that
    is least in ``order``.  Repeating or reordering input rows changes
    nothing as long as ``order`` is a total order on distinct rows."""
    rest = [c for c in df.columns if c not in key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_first")
    picked = df.groupBy(*[F.col(c) for c in key]).agg(first)
    return picked.select(*[F.col(c) if c in key else F.col(f"_first.{c}").alias(c) for c in df.columns])


def with_event_time(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Events that carry an event time; the others can reach no window and
    would otherwise enter dedupe state and never leave it."""
    return events.where(F.col(time_col).isNotNull())


def dedupe_events(events: DataFrame, key: Sequence[str] = EVENT_KEY,
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Batch dedupe of decoded events: events with an event time, one per
    key, the first to arrive."""
    return keep_first(with_event_time(events, key[-1]), key, order)


def dedupe_stream(events: DataFrame, delay: str = "10 minutes", key: Sequence[str] = EVENT_KEY,
                  order: Sequence[str] = ARRIVAL_ORDER, late_before: str | None = None) -> DataFrame:
    """Streaming dedupe that emits each key at once, for update output mode.

    Rows without event time are dropped first.  Copies are combined as in the
    batch dedupe, in each task before the shuffle, so of those in one
    micro-batch the first to arrive is kept whatever the task layout.  Each
    key also remembers the micro-batch that brought it: it is emitted there,
    and copies in later ones change nothing.  Rows at or before the watermark
    (newest event time minus ``delay``) are dropped and state behind it is
    evicted.  ``late_before`` names an optional column holding the watermark
    that was in force when each row arrived, for replays of a recorded log
    whose micro-batches span several triggers of the original schedule.
    """
    events = _on_time(events, key[-1], late_before)
    rest = [c for c in events.columns if c not in key and c not in order]
    picked = (events.withWatermark(key[-1], delay).withColumn("_batch", F.current_timestamp())  # one time a micro-batch
              .groupBy(*key).agg(F.min(F.struct(*order, *rest)).alias("_first"), F.min("_batch").alias("_batch")))
    return picked.where(F.col("_batch") == F.current_timestamp()).select(
        *[F.col(c) if c in key else F.col(f"_first.{c}").alias(c) for c in events.columns])


def _on_time(events: DataFrame, time_col: str, late_before: str | None) -> DataFrame:
    events = with_event_time(events, time_col)
    if late_before is None:
        return events
    return events.where(F.col(late_before).isNull() | (F.col(time_col) > F.col(late_before))).drop(late_before)


def first_arrival_stream(events: DataFrame, delay: str = "10 minutes", key: Sequence[str] = EVENT_KEY,
                         order: Sequence[str] = ARRIVAL_ORDER, late_before: str | None = None) -> DataFrame:
    """Streaming dedupe that keeps the first copy to arrive, exactly.

    The same combinable aggregate as the batch dedupe, under a watermark:
    rows at or before the watermark are dropped as late, copies are combined
    in each task before the state shuffle, and the minimum of a struct led
    by the arrival order picks the first copy whatever the task layout.  A
    key is emitted once, when the watermark passes its event time, so this
    feeds windowed aggregates in append mode (which wait for the watermark
    anyway); ``dedupe_stream`` is the form that emits rows at once."""
    return keep_first(_on_time(events, key[-1], late_before).withWatermark(key[-1], delay), key, order)
