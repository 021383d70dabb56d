"""Upkeep of the tables that the streaming job writes: correcting them from the
whole log, and merging their many small files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.sources.versions import DatedTable, files_for

#: The column that identifies a row within its window, where there is one.
WINDOW_KEY = {"latest_orders": "order_id", "customer_value": "customer_id", "cancelled_orders": None}
RELATIVE = 1e-9
TARGET_BYTES = 128 << 20
#: Most rows of a file of corrected data; the task that writes it sorts them.
FILE_ROWS = 1_000_000


def same_value(a, b, kind: str):
    """Whether two columns are equal, null included; doubles within 1e-9."""
    if kind != "double":
        return a.eqNullSafe(b)
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= RELATIVE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def changes(written: DataFrame, right: DataFrame, key: str | None) -> DataFrame:
    """Rows of ``right`` that ``written`` lacks ('added') or holds with other
    values ('replaced')."""
    keys = ["window_start", *([key] if key else [])]
    old = written.select(*(F.col(c).alias(f"_{c}") for c in written.columns), F.lit(True).alias("_there"))
    joined = right.join(old, reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys)), "left")
    same = reduce(lambda a, b: a & b, (same_value(F.col(c), F.col(f"_{c}"), kind if c == "total_order_value" else "")
                                       for c, kind in right.dtypes if c not in keys))
    return joined.where(F.col("_there").isNull() | ~same).select(
        "window_start", (F.col(key) if key else F.lit(None).cast("string")).alias("id"),
        F.when(F.col("_there").isNull(), "added").otherwise("replaced").alias("change"), "date")


def correct_table(table: DatedTable, name: str, right: DataFrame, closed) -> DataFrame:
    """Make a streamed table hold the rows of ``right``, its batch form, for
    all windows that end by ``closed``; returns the rows written anew.

    Only dates with a difference are written again, as whole dates."""
    right = right.where(F.col("window_end") <= F.lit(closed))
    found = changes(table.read(), right, WINDOW_KEY[name]).checkpoint()
    # A window's rows all lie in its day's folder.
    days = found.groupBy("date").agg(F.count_if(F.col("change") == "added").alias("added")).collect()
    held = {r["date"]: (r["rows"], r["bytes"]) for r in table.files().collect()} if days else {}

    def files(date, added: int) -> int:
        rows, size = held.get(date, (0, 0))
        return 1 + max(size // TARGET_BYTES, (rows + added) // FILE_ROWS)

    table.replace(right, {date: files(date, added) for date, added in days}, closed)
    return found.select(F.lit(name).alias("table"), "window_start", "id", "change")


def compact_table(table: DatedTable, name: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of each date into as few as their size needs; returns
    each date's rows, files and bytes before, and files afterwards."""
    before = table.files().checkpoint()
    sizes = before.collect()  # one row a day
    merged = files_for(sizes, target_bytes)
    rows = table.read()
    table.replace(rows, merged, rows.agg(F.max("window_end")).first()[0] if merged else None)
    after = table.files().select(F.col("date").alias("_date"), F.col("files").alias("files_after"))
    return before.join(after, F.col("date").eqNullSafe(F.col("_date"))).select(
        F.lit(name).alias("table"), "date", "rows", F.col("files").alias("files_before"), F.col("bytes").alias("bytes_before"), "files_after")
