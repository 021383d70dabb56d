import datetime as dt

from eventflow.operators.windows import cancellations_by_window, latest_by_window, value_by_window

SCHEMA = ("order_id string, event_time timestamp, customer_id string, product_id string, event_type string, "
          "quantity int, price double")


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_window_edges(spark):
    # Made-up events on both sides of a window edge and across midnight.
    rows = [("o1", dt.datetime(2024, 1, 1, 23, 54, 59, 999999), "c1", "p", "CREATED", 1, 10.0),
            ("o1", dt.datetime(2024, 1, 1, 23, 55), "c1", "p", "UPDATED", 2, 10.0),
            ("o2", dt.datetime(2024, 1, 2, 0, 0), "c1", "p", "CANCELLED", 1, 5.0),
            ("o3", dt.datetime(2024, 1, 2, 0, 1), None, "p", "cancelled", 1, 5.0),
            ("o4", dt.datetime(2024, 1, 2, 0, 2), "c4", "p", None, 1, 5.0),
            ("o5", dt.datetime(2024, 1, 2, 0, 3), "c5", "p", "CREATED", 1, None)]
    events = _events(spark, rows)
    latest = {(r["window_start"], r["order_id"]): (r["window_end"], r["event_type"], r["date"])
              for r in latest_by_window(events).collect()}
    assert latest[(dt.datetime(2024, 1, 1, 23, 50), "o1")] == (dt.datetime(2024, 1, 1, 23, 55), "CREATED", dt.date(2024, 1, 1))
    assert latest[(dt.datetime(2024, 1, 1, 23, 55), "o1")] == (dt.datetime(2024, 1, 2, 0, 0), "UPDATED", dt.date(2024, 1, 1))
    assert latest[(dt.datetime(2024, 1, 2, 0, 0), "o4")][1] is None
    value = {(r["window_start"], r["customer_id"]): (r["total_order_value"], r["date"])
             for r in value_by_window(events).collect()}
    assert value == {(dt.datetime(2024, 1, 1, 23, 50), "c1"): (10.0, dt.date(2024, 1, 1)),
                     (dt.datetime(2024, 1, 1, 23, 55), "c1"): (20.0, dt.date(2024, 1, 1)),
                     (dt.datetime(2024, 1, 2, 0, 0), None): (5.0, dt.date(2024, 1, 2)),
                     (dt.datetime(2024, 1, 2, 0, 0), "c5"): (None, dt.date(2024, 1, 2))}
    cancelled = {r["window_start"]: r["cancelled_count"] for r in cancellations_by_window(events).collect()}
    assert cancelled == {dt.datetime(2024, 1, 2, 0, 0): 1}


def test_hourly_windows_are_epoch_aligned(spark):
    events = _events(spark, [("o1", dt.datetime(2024, 1, 1, 10, 59, 59), "c", "p", "CREATED", 1, 1.0),
                             ("o1", dt.datetime(2024, 1, 1, 11, 0, 0), "c", "p", "UPDATED", 1, 1.0)])
    starts = sorted(r["window_start"] for r in value_by_window(events, size="60 minutes").collect())
    assert starts == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)]
