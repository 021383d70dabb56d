"""Event-time helpers: exact integer bucketing of instants and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Index of the epoch-aligned bucket of ``seconds`` holding ``ts``.

    Integer arithmetic on microseconds, so bucket edges are exact."""
    micros = F.unix_micros(ts)
    size = F.lit(seconds * MICROS_PER_SECOND)
    return F.when(micros.isNotNull(), (micros - F.pmod(micros, size)).cast("long") / size).cast("long")


def bucket_start(index: Column, seconds: int) -> Column:
    """First instant of bucket ``index`` of ``seconds``."""
    return F.timestamp_micros(index * F.lit(seconds * MICROS_PER_SECOND))


def arrival_batch(ts: Column, trigger_seconds: int = 30) -> Column:
    """The processing-time batch a message arriving at ``ts`` falls in."""
    return epoch_floor(ts, trigger_seconds)


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds as DOUBLE, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant; sessions run in UTC (see eventflow.session)."""
    return F.to_date(ts)


def cut_to_millis(ts: Column) -> Column:
    """An instant cut to whole milliseconds, as Spark's event-time watermark is."""
    return F.date_trunc("millisecond", ts)
