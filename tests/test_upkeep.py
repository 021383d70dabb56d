"""Correcting and compacting tables that a stream goes on appending to."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventflow.plans.upkeep import compact_table, correct_table
from eventflow.sources.files import CANCELLED_ORDERS_SCHEMA, CUSTOMER_VALUE_SCHEMA
from eventflow.sources.versions import DatedTable, committed

DAY = dt.datetime(2024, 1, 1)


def window(minutes, *values):
    start = DAY + dt.timedelta(minutes=minutes)
    return (start, start + dt.timedelta(minutes=5), *values, start.date())


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def counts(spark, tmp_path):
    """A made-up table of cancellations, appended in three triggers."""
    stream = str(tmp_path / "stream")

    def append(*new):
        spark.createDataFrame(list(new), CANCELLED_ORDERS_SCHEMA).coalesce(1).write.mode("append").partitionBy("date").parquet(stream)

    append(window(0, 1))
    append(window(5, 2))
    append(window(1440, 3), window(1445, 4))
    return DatedTable(spark, str(tmp_path / "later"), CANCELLED_ORDERS_SCHEMA, stream), append


def test_correction_writes_only_dates_that_differ(spark, counts):
    table, append = counts
    right = spark.createDataFrame([window(0, 1), window(5, 9), window(10, 7), window(1440, 3), window(1445, 4), window(1450, 5)],
                                  CANCELLED_ORDERS_SCHEMA)
    closed = DAY + dt.timedelta(minutes=1450)
    found = correct_table(table, "cancelled_orders", right, closed)
    assert {tuple(r) for r in found.collect()} == {("cancelled_orders", DAY + dt.timedelta(minutes=5), None, "replaced"),
                                                   ("cancelled_orders", DAY + dt.timedelta(minutes=10), None, "added")}
    assert [r["date"] for r in table.replaced().collect()] == [DAY.date()]
    assert rows(table.read()) == sorted([window(0, 1), window(5, 9), window(10, 7), window(1440, 3), window(1445, 4)], key=str)
    assert correct_table(table, "cancelled_orders", right, closed).count() == 0
    append(window(1450, 5))  # the stream goes on
    assert table.read().count() == 6
    assert correct_table(table, "cancelled_orders", right, closed + dt.timedelta(minutes=5)).count() == 0


def test_compaction_keeps_every_row_and_later_ones(spark, counts):
    table, append = counts
    append(window(10, 2), window(10, 2))  # a repeated row
    before = rows(table.read())
    out = {r["date"]: (r["rows"], r["files_before"], r["files_after"]) for r in compact_table(table, "cancelled_orders").collect()}
    assert out == {DAY.date(): (4, 3, 1), DAY.date() + dt.timedelta(days=1): (2, 1, 1)}
    assert rows(table.read()) == before
    # One byte a file: no date needs fewer files than it has.
    assert {r["files_after"] for r in compact_table(table, "cancelled_orders", 1).collect()} == {1}
    append(window(1455, 6))
    assert rows(table.read()) == sorted([*before, window(1455, 6)], key=str)


def test_interrupted_replacement_changes_nothing(spark, counts, tmp_path):
    table, _ = counts
    before = rows(table.read())
    # What a run leaves that ends while it writes the list of dates.
    (tmp_path / "later" / "lists" / "version=0").mkdir(parents=True)
    assert committed(spark, str(tmp_path / "later" / "lists")) == []
    assert rows(table.read()) == before
    compact_table(table, "cancelled_orders")
    assert committed(spark, str(tmp_path / "later" / "lists")) == [1]
    assert rows(table.read()) == before


def test_null_keys_and_rounding_are_no_difference(spark, tmp_path):
    stream = str(tmp_path / "stream")
    written = spark.createDataFrame([window(0, None, 0.1 + 0.2), window(0, "c", None)], CUSTOMER_VALUE_SCHEMA)
    written.write.partitionBy("date").parquet(stream)
    right = spark.createDataFrame([window(0, None, 0.3), window(0, "c", 1.0)], CUSTOMER_VALUE_SCHEMA)
    table = DatedTable(spark, str(tmp_path / "later"), CUSTOMER_VALUE_SCHEMA, stream)
    found = correct_table(table, "customer_value", right, DAY + dt.timedelta(minutes=5))
    assert rows(found) == [("customer_value", DAY, "c", "replaced")]
    assert rows(table.read()) == rows(right)


def test_each_file_of_a_date_has_its_own_task(spark, tmp_path):
    # Made-up counts per window: one day in eight files.
    day = dt.date(2026, 3, 1)
    rows = spark.range(4000).selectExpr(
        "timestamp_seconds(1772323200 + id * 20) AS window_start", "timestamp_seconds(1772323500 + id * 20) AS window_end",
        "id AS cancelled_count", "DATE '2026-03-01' AS date")
    rows.write.partitionBy("date").parquet(str(tmp_path / "stream"))
    table = DatedTable(spark, str(tmp_path / "table"), CANCELLED_ORDERS_SCHEMA, str(tmp_path / "stream"))
    table.replace(rows, {day: 8}, dt.datetime(2026, 3, 3))
    assert [(r["rows"], r["files"]) for r in table.files().collect()] == [(4000, 8)]


def test_a_day_is_read_and_corrected_in_parts(spark, tmp_path, monkeypatch):
    """No task holds a whole day, which may have most of the table's rows."""
    stream = str(tmp_path / "stream")
    spark.createDataFrame([window(5 * i, i) for i in range(200)], CANCELLED_ORDERS_SCHEMA).repartition(4).write.partitionBy("date").parquet(stream)
    table = DatedTable(spark, str(tmp_path / "later"), CANCELLED_ORDERS_SCHEMA, stream)
    assert table.read().select(F.spark_partition_id()).distinct().count() > 1
    monkeypatch.setattr("eventflow.plans.upkeep.FILE_ROWS", 50, raising=False)
    right = [window(5 * i, i + 1) for i in range(200)]
    correct_table(table, "cancelled_orders", spark.createDataFrame(right, CANCELLED_ORDERS_SCHEMA), DAY + dt.timedelta(days=1))
    assert rows(table.read()) == sorted(right, key=str)
    assert table.files().first()["files"] > 1
