import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from tables import folder
from eventflow.operators.dedupe import dedupe_events
from eventflow.operators.windows import latest_by_key
from eventflow.plans import orders
from eventflow.sources.tables import decoded_log

UTC = dt.timezone.utc


def _utc(t):
    return t.replace(tzinfo=UTC) if t is not None and t.tzinfo is None else t


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request):
    rows = pq.read_table(f"{folder(request.param)}/order_messages.parquet").to_pylist()
    kept = brute.dedupe(brute.parse_log(rows))
    return folder(request.param), kept


def test_dedupe_keeps_first_arrival(spark, case):
    path, kept = case
    got = {(r["order_id"], _utc(r["event_time"])): (r["partition"], r["offset"])
           for r in orders.dedupe_order_events(spark, path).collect()}
    assert got == {(e["order_id"], e["event_time"]): (e["partition"], e["offset"]) for e in kept}


def test_dedupe_ignores_repeats_and_order(spark, case):
    path, _ = case
    events = decoded_log(spark, path)
    noisy = events.unionByName(events.sample(fraction=0.5, seed=7)).orderBy(F.rand(3))
    a, b = dedupe_events(events), dedupe_events(noisy)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_orders(spark, case):
    path, kept = case
    expected = brute.latest_by_window(kept)
    got = orders.latest_orders_by_window(spark, path).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(_utc(r["window_start"]), r["order_id"])]
        assert (_utc(r["event_time"]), r["event_type"], r["price"]) == (e["event_time"], e["event_type"], e["price"])
        assert r["date"] == e["event_time"].date()
        assert _utc(r["window_end"]) - _utc(r["window_start"]) == dt.timedelta(minutes=5)


def test_customer_value(spark, case):
    path, kept = case
    expected = brute.value_by_window(kept)
    got = orders.customer_value_by_window(spark, path).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(_utc(r["window_start"]), r["customer_id"])]
        assert (r["total_order_value"] is None) == (e is None)
        if e is not None:
            assert math.isclose(r["total_order_value"], e, rel_tol=1e-9)
        assert r["date"] == _utc(r["window_start"]).date()


def test_cancelled_orders(spark, case):
    path, kept = case
    got = {_utc(r["window_start"]): r["cancelled_count"] for r in orders.cancelled_orders_by_window(spark, path).collect()}
    assert got == brute.cancelled_by_window(kept)


def test_current_orders_from_windows_equals_from_events(spark, case):
    path, _ = case
    direct = orders.current_orders(spark, path)
    via_windows = latest_by_key(orders.latest_orders_by_window(spark, path), "order_id")
    assert direct.exceptAll(via_windows).count() == 0 and via_windows.exceptAll(direct).count() == 0


def test_hourly_equals_sum_of_five_minute_windows(spark, case):
    path, _ = case
    five = orders.customer_value_by_window(spark, path).groupBy(
        F.window("window_start", "60 minutes").start.alias("window_start"), "customer_id").agg(
        F.sum("total_order_value").alias("v"))
    hourly = orders.customer_value_hourly(spark, path)
    five = five.withColumnRenamed("window_start", "w").withColumnRenamed("customer_id", "c")
    cond = (hourly["window_start"] == five["w"]) & hourly["customer_id"].eqNullSafe(five["c"])
    joined = hourly.join(five, cond, "full_outer").collect()
    assert len(joined) == hourly.count()
    for r in joined:
        a, b = r["total_order_value"], r["v"]
        assert (a is None) == (b is None)
        if a is not None:
            assert math.isclose(a, b, rel_tol=1e-9)


def test_order_event_sequence_matches_a_plain_window(spark, case):
    path, kept = case
    got = {(r["order_id"], _utc(r["event_time"])): (r["seq"], r["previous_event_type"], r["gap_s"])
           for r in orders.order_event_sequence(spark, path).collect()}
    by_order = {}
    for e in kept:
        if e["order_id"] is not None:
            by_order.setdefault(e["order_id"], []).append(e)
    expected = {}
    for oid, evs in by_order.items():
        evs.sort(key=lambda e: e["event_time"])
        for i, e in enumerate(evs):
            prev = evs[i - 1] if i else None
            gap = (e["event_time"] - prev["event_time"]).total_seconds() if prev else None
            expected[(oid, e["event_time"])] = (i + 1, prev["event_type"] if prev else None, gap)
    assert got.keys() == expected.keys()
    for k, (seq, prev_type, gap) in expected.items():
        g = got[k]
        assert g[0] == seq and g[1] == prev_type
        assert (g[2] is None and gap is None) or math.isclose(g[2], gap, abs_tol=1e-6)


def test_sequence_splits_keep_numbering_across_slices(spark):
    rows = [("hot", dt.datetime(2024, 1, 1, 0, 0, s), "T%d" % s) for s in range(0, 59, 3)]
    df = spark.createDataFrame(rows, "order_id string, event_time timestamp, event_type string")
    got = orders.sequence_events(df, split_seconds=5).orderBy("event_time").collect()
    assert [r["seq"] for r in got] == list(range(1, len(rows) + 1))
    assert [r["previous_event_type"] for r in got][1:] == [r[2] for r in rows][:-1]


def test_top_customers_by_day(spark, case):
    path, _ = case
    daily = orders.daily_customer_value(spark, path).where("customer_id is not null and total_value is not null").collect()
    expected = []
    for d in sorted({r["date"] for r in daily}):
        day = sorted([r for r in daily if r["date"] == d], key=lambda r: (-r["total_value"], r["customer_id"]))[:10]
        expected += [(d, i + 1, r["customer_id"]) for i, r in enumerate(day)]
    got = sorted((r["date"], r["rank"], r["customer_id"]) for r in orders.top_customers_by_day(spark, path).collect())
    assert got == expected


def test_every_event_after_a_cancellation_is_listed(spark):
    from eventflow.plans.orders import lifecycle_violations

    types = ["CREATED", "CANCELLED", "UPDATED", "UPDATED", "CANCELLED"]
    rows = [("o", i, t, types[i - 1] if i else None, i + 1) for i, t in enumerate(types)]
    table = spark.createDataFrame(rows, "order_id string, event_time int, event_type string, previous_event_type string, seq long")
    assert sorted((r.seq, r.violation) for r in lifecycle_violations(table).collect()) == [
        (3, "after_cancel"), (4, "after_cancel")]
