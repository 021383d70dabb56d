"""The table of all events: which copy stays, and what is counted."""

import datetime as dt
import json

from eventflow.plans.unified import checked_rows, unified
from eventflow.sources.tables import ARCHIVE_SCHEMA, LOG_SCHEMA

DAY = dt.datetime(2024, 1, 1)


def payload(order, price, time="2024-01-01T10:00:00Z", kind="CREATED"):
    return json.dumps({"order_id": order, "customer_id": "C", "product_id": "P", "event_type": kind, "quantity": 1,
                       "price": price, "event_time": time})


def test_archive_wins_and_invalid_copies_displace_nothing(spark):
    # Made-up lines and messages; the price tells which copy was kept.
    lines = [("b.jsonl", 1, payload("A", 2.0), DAY), ("b.jsonl", 1, payload("A", 2.0), DAY), ("a.jsonl", 1, payload("A", 1.0), DAY),
             ("a.jsonl", 2, " ", DAY), ("a.jsonl", 3, payload("B", 3.0, kind="SHIPPED"), DAY)]
    messages = [payload("A", 9.0), payload("B", 4.0, "2024-01-01 11:00:00+01:00"), payload("B", 5.0), None, "{", payload("D", None)]
    log = [(None, None if m is None else m.encode(), "t", 0, i, DAY - dt.timedelta(days=9), 0) for i, m in enumerate(messages)]
    rows = checked_rows(spark.createDataFrame(lines, ARCHIVE_SCHEMA), spark.createDataFrame(log, LOG_SCHEMA))
    got = {r.order_id: (r.price, r.source, r.copies, r.date) for r in unified(rows.where("reason is null")).collect()}
    assert got == {"A": (1.0, "archive", 3, DAY.date()), "B": (4.0, "log", 2, DAY.date())}
    rejects = sorted((r.source, r.position, r.reason, r.raw is None) for r in rows.where("reason is not null").collect())
    assert rejects == [("archive", 2, "blank", False), ("archive", 3, "unknown_event_type", False), ("log", 3, "empty_payload", True),
                       ("log", 4, "malformed", False), ("log", 5, "missing_field", False)]
    assert rows.where("reason is null and raw is not null").count() == 0
