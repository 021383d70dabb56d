import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute
from tables import folder
from eventflow.plans import lateness

UTC = dt.timezone.utc


def _utc(t):
    return t.replace(tzinfo=UTC) if t is not None and t.tzinfo is None else t


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_late_events_match_a_batch_by_batch_replay(spark, name):
    rows = pq.read_table(f"{folder(name)}/order_messages.parquet").to_pylist()
    expected = brute.late_events(brute.parse_log(rows))
    got = {(r["partition"], r["offset"]): _utc(r["watermark"]) for r in lateness.late_events(spark, folder(name)).collect()}
    assert got == expected
    if name == "sf0.01":
        assert expected


def test_watermark_by_batch_totals(spark):
    path = folder("sf0.01")
    batches = lateness.watermark_by_batch(spark, path).collect()
    assert sum(r["late_events"] for r in batches) == lateness.late_events(spark, path).count()
    assert sum(r["messages"] for r in batches) == spark.read.parquet(f"{path}/order_messages.parquet").count()
    ordered = sorted(batches, key=lambda r: r["batch_start"])
    marks = [r["watermark"] for r in ordered if r["watermark"] is not None]
    assert marks == sorted(marks)
    assert ordered[0]["watermark"] is None


def test_late_events_by_window_counts(spark):
    path = folder("sf0.01")
    total = sum(r["late_events"] for r in lateness.late_events_by_window(spark, path).collect())
    assert total == lateness.late_events(spark, path).count()


def test_future_events_are_ahead(spark):
    for r in lateness.future_events(spark, folder("sf0.01")).collect():
        assert r["ahead_s"] > 60
        assert abs((r["event_time"] - r["timestamp"]).total_seconds() - r["ahead_s"]) < 1e-6


def test_conflicting_duplicates_on_made_up_rows(spark):
    from pyspark.sql import functions as F
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    # Made-up copies: key k1 has a cancellation lost behind an earlier CREATED copy.
    rows = [
        ("k1", "CREATED", 1, t0 + dt.timedelta(seconds=1), 0, 1),
        ("k1", "CANCELLED", 1, t0 + dt.timedelta(seconds=2), 0, 2),
        ("k2", "CREATED", 1, t0 + dt.timedelta(seconds=3), 0, 3),
        ("k2", "CREATED", 1, t0 + dt.timedelta(seconds=4), 1, 3),
        (None, "UPDATED", None, t0 + dt.timedelta(seconds=5), 1, 4),
        (None, None, None, t0 + dt.timedelta(seconds=6), 1, 5),
    ]
    df = spark.createDataFrame(rows, "order_id string, event_type string, quantity int, timestamp timestamp, "
                                     "partition int, offset bigint")
    df = df.withColumn("event_time", F.lit(t0)).withColumn("customer_id", F.lit("c")).withColumn(
        "product_id", F.lit("p")).withColumn("price", F.lit(1.0))
    import eventflow.plans.lateness as L
    original = L.timed_events
    L.timed_events = lambda spark, folder: df
    try:
        got = {r["order_id"]: (r["versions"], r["kept_event_type"], r["lost_cancellation"])
               for r in L.conflicting_duplicates(spark, "unused").collect()}
    finally:
        L.timed_events = original
    assert got == {"k1": (2, "CREATED", True), None: (2, "UPDATED", False)}


def test_delay_sweep_agrees_with_late_events(spark):
    path = folder("sf0.01")
    sweep = {r["delay_s"]: r["late_events"] for r in lateness.watermark_delay_sweep(spark, path).collect()}
    assert sweep[600] == lateness.late_events(spark, path).count()
    delays = sorted(sweep)
    assert [sweep[d] for d in delays] == sorted((sweep[d] for d in delays), reverse=True)


def test_schedule_reads_the_messages_once(spark):
    from eventflow.operators.watermark import batch_schedule

    # Made-up messages, ten a trigger; the column that holds their time would show up in a plan that reads them again.
    messages = spark.range(100).selectExpr("timestamp_seconds(id * 3) AS timestamp", "timestamp_seconds(id * 3 - 5) AS event_time")
    schedule = batch_schedule(messages)
    assert "Range" not in schedule._jdf.queryExecution().optimizedPlan().toString()
    assert schedule.count() == 10
