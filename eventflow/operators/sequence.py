"""Gaps in integer sequences such as the offsets of a log partition.

Each group is cut into fixed ranges of the sequence; gaps inside a range
come from a window over that range alone, gaps between ranges from a small
table of per-range bounds.  A partition with billions of offsets therefore
never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE = 1 << 20


def sequence_gaps(df: DataFrame, group: Sequence[str], seq: str, range_size: int = RANGE) -> DataFrame:
    """Maximal runs of absent values between the least and greatest present
    ``seq`` of each group: ``gap_start``, ``gap_end`` and ``missing``.
    Repeated values are harmless: they differ by zero, which is no gap."""
    values = df.select(*group, seq).withColumn("_range", F.floor(F.col(seq) / range_size))
    inside = Window.partitionBy(*group, "_range").orderBy(seq)
    within = values.select(*group, F.lag(seq).over(inside).alias("_prev"), F.col(seq).alias("_next"))
    bounds = values.groupBy(*group, "_range").agg(F.min(seq).alias("_lo"), F.max(seq).alias("_hi"))
    across = Window.partitionBy(*group).orderBy("_range")
    between = bounds.select(*group, F.lag("_hi").over(across).alias("_prev"), F.col("_lo").alias("_next"))
    edges = within.unionByName(between).where(F.col("_prev").isNotNull() & (F.col("_next") - F.col("_prev") > 1))
    return edges.select(
        *group, (F.col("_prev") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("_prev") - 1).alias("missing"))
