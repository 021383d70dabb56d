import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from tables import folder
from eventflow.functions.codec import EVENT_COLUMNS, decode_event_fields, encode_event, parse_instant, reject_reason
from eventflow.plans.orders import kept_events
from eventflow.sources.tables import decoded_log

UTC = dt.timezone.utc

# Made-up payloads covering each decoding rule.
CASES = [
    ('{"order_id":"o1","customer_id":"c1","product_id":"p1","event_type":"CREATED","quantity":2,"price":10.5,'
     '"event_time":"2024-01-01T23:51:00"}', None, {"quantity": 2, "price": 10.5}),
    (None, "empty_payload", {}),
    ("", "empty_payload", {}),
    ("   ", "malformed", {}),
    ("{bad", "malformed", {}),
    ("[1, 2]", "malformed", {}),
    ("null", "malformed", {}),
    ('{"order_id":"o1","customer_id":"c1","product_id":"p1","event_type":"CREATED","quantity":"2","price":1.0,'
     '"event_time":"2024-01-01T00:00:00"}', "malformed", {"order_id": "o1", "quantity": None, "price": 1.0}),
    ('{"order_id":"o1","customer_id":"c1","product_id":"p1","event_type":"CREATED","quantity":1.5,"price":1.0,'
     '"event_time":"2024-01-01T00:00:00"}', "malformed", {"quantity": None}),
    ('{"order_id":"o1","customer_id":"c1","product_id":"p1","event_type":"CREATED","quantity":1,"price":"NaN",'
     '"event_time":"2024-01-01T00:00:00"}', "malformed", {"price": None}),
    ('{"order_id":"o1","customer_id":"c1","product_id":"p1","event_type":"CREATED","quantity":1,"price":"1.5",'
     '"event_time":"2024-01-01T00:00:00"}', "malformed", {"price": None}),
    ('{"order_id":"o1","customer_id":7,"product_id":"p1","event_type":"CREATED","quantity":1,"price":2,'
     '"event_time":"2024-01-01T00:00:00","note":"x"}', None, {"customer_id": "7", "price": 2.0}),
    ('{"order_id":"o1","product_id":"p1","event_type":"CREATED","quantity":1,"price":2,'
     '"event_time":"2024-01-01T00:00:00"}', "missing_field", {"customer_id": None}),
    ('{"order_id":"o1","customer_id":"c","product_id":"p1","event_type":null,"quantity":1,"price":2,'
     '"event_time":"2024-01-01T00:00:00"}', "missing_field", {"event_type": None}),
    ('{"order_id":"o1","customer_id":"c","product_id":"p1","event_type":"CREATED","quantity":1,"price":2,'
     '"event_time":"nope"}', "bad_event_time", {"event_time": None}),
    ('{"order_id":"o1","customer_id":"c","product_id":"p1","event_type":"cancelled","quantity":1,"price":2,'
     '"event_time":"2024-01-01T00:00:00Z"}', "unknown_event_type", {"event_type": "cancelled"}),
    ('{"order_id":"o1 ","customer_id":"c","product_id":"p1","event_type":" CANCELLED","quantity":-1,"price":2,'
     '"event_time":"2024-01-01T02:00:00+02:00"}', "unknown_event_type",
     {"order_id": "o1 ", "event_time": dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC)}),
]


def test_decode_and_reasons_on_made_up_payloads(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "v string")
    rows = df.select("v", *decode_event_fields(F.col("v")), reject_reason(F.col("v")).alias("reason")).collect()
    for (raw, reason, fields), row in zip(CASES, rows):
        assert row["reason"] == reason, raw
        for name, value in fields.items():
            got = row[name]
            if isinstance(got, dt.datetime):
                got = got.replace(tzinfo=UTC)
            assert got == value, (raw, name)
        assert (brute.decode(raw)[1]) == reason, raw


@pytest.mark.parametrize("text,expected", [
    ("2026-03-01T16:18:12.181501Z", dt.datetime(2026, 3, 1, 16, 18, 12, 181501)),
    ("2026-03-01 15:48:27.267", dt.datetime(2026, 3, 1, 15, 48, 27, 267000)),
    ("2026-03-01T22:23:05.854020+02:00", dt.datetime(2026, 3, 1, 20, 23, 5, 854020)),
    ("2026-03-01T10:00:00", dt.datetime(2026, 3, 1, 10, 0)),
    ("2026-02-30T10:00:00", None),
    ("2026-03-01T24:00:00", None),
    ("2026-03-01", None),
    ("1772323200000", None),
    ("2026-03-01T10:00:00.1234567", None),
    ("", None),
])
def test_parse_instant(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_instant(F.col("s")).alias("t")).first()["t"]
    assert got == expected


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_decoded_log_matches_plain_model(spark, name):
    rows = pq.read_table(f"{folder(name)}/order_messages.parquet").to_pylist()
    expected = {(e["partition"], e["offset"]): e for e in brute.parse_log(rows)}
    got = decoded_log(spark, folder(name)).collect()
    assert len(got) == len(rows)
    for r in got:
        e = expected[(r["partition"], r["offset"])]
        for f in brute.FIELDS:
            value = r[f].replace(tzinfo=UTC) if f == "event_time" and r[f] is not None else r[f]
            assert value == e[f], (r["partition"], r["offset"], f)
    reasons = decoded_log(spark, folder(name)).join(
        spark.read.parquet(f"{folder(name)}/order_messages.parquet").select(
            "partition", "offset", reject_reason(F.col("value").cast("string")).alias("reason")),
        ["partition", "offset"]).select("partition", "offset", "reason").collect()
    for r in reasons:
        assert r["reason"] == expected[(r["partition"], r["offset"])]["reason"]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_encode_then_decode_gives_the_same_events(spark, name):
    events = kept_events(spark, folder(name)).select(*EVENT_COLUMNS)
    back = events.select(encode_event().alias("v")).select(*decode_event_fields(F.col("v")))
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_published_messages_decode_to_the_kept_events(spark):
    from eventflow.plans.publish import publish_order_events

    path = folder("odd")
    messages = publish_order_events(spark, path)
    back = messages.select(*decode_event_fields(F.col("value")))
    events = kept_events(spark, path).select(*EVENT_COLUMNS)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
    assert messages.where(F.col("value").isNull()).count() == 0


def test_only_one_strict_json_object_is_an_event(spark):
    from eventflow.functions.codec import decode_event, payload_text, reject_reason

    # Made-up payloads: the first two are whole, the others broken on purpose.
    good = ('{"order_id":"o","customer_id":"c","product_id":"p","event_type":"CREATED","quantity":1,"price":2.5,'
            '"event_time":"2026-03-01T10:00:00Z"}')
    texts = [good, good.replace('"c"', '"{c}"') + "\n", good + " junk", good + good, good.replace('"', "'"),
             good.replace('00Z"', '00Z\\n"')]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
    text = payload_text(rows["t"])
    got = rows.select(reject_reason(text).alias("r"), decode_event(text)["order_id"].alias("o")).collect()
    assert [r.r for r in got] == [None, None, "malformed", "malformed", "malformed", "bad_event_time"]
    assert [r.o for r in got] == ["o", "o", None, None, None, "o"]
