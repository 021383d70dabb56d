"""Approximate plans stay within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from tables import folder
from eventflow.operators.windows import event_value, is_value_event
from eventflow.plans import approx, orders


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def path(request):
    return folder(request.param)


def test_distinct_orders_by_window(spark, path):
    exact = orders.kept_events(spark, path).groupBy(F.window("event_time", "5 minutes").start.alias("window_start")).agg(
        F.count_distinct("order_id").alias("exact"))
    rows = approx.approx_distinct_orders_by_window(spark, path).join(exact, "window_start").collect()
    errors = [abs(r["distinct_orders"] - r["exact"]) / r["exact"] if r["exact"] else r["distinct_orders"] for r in rows]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_customers_by_day(spark, path):
    exact = orders.kept_events(spark, path).groupBy(F.to_date("event_time").alias("date")).agg(
        F.count_distinct("customer_id").alias("exact"))
    for r in approx.approx_distinct_customers_by_day(spark, path).join(exact, "date").collect():
        assert abs(r["distinct_customers"] - r["exact"]) <= 0.05 * r["exact"]


def test_value_percentiles_rank_error(spark, path):
    values = orders.kept_events(spark, path).where(is_value_event()).select(
        F.to_date("event_time").alias("date"), event_value().alias("v")).where("v is not null")
    by_day = {}
    for r in values.collect():
        by_day.setdefault(r["date"], []).append(r["v"])
    for r in approx.approx_order_value_percentiles(spark, path).collect():
        vs = by_day[r["date"]]
        n = len(vs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


def test_hot_orders(spark, path):
    counts = orders.kept_events(spark, path).where("order_id is not null").groupBy("order_id").count().collect()
    n = sum(r["count"] for r in counts)
    got = {r["order_id"]: r["est_events"] for r in approx.approx_hot_orders(spark, path).collect()}
    for r in counts:
        if r["count"] >= 0.01 * n:
            assert r["order_id"] in got
        if r["count"] < 0.005 * n:
            assert r["order_id"] not in got
        if r["order_id"] in got:
            assert abs(got[r["order_id"]] - r["count"]) <= 0.001 * n
