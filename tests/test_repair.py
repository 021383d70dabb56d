"""Rejected messages damaged in notation, against a plain repair with json."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from eventflow.plans.repair import repaired_messages, repaired_text
from eventflow.functions.codec import wire_struct
from eventflow.sources.tables import LOG_SCHEMA

GOOD = {"order_id": "o", "customer_id": "c", "product_id": "p", "event_type": "CREATED", "quantity": 2, "price": 1.5,
        "event_time": "2024-01-01T00:00:00"}
# Made-up damage, and text that only looks like it.
DAMAGED = [
    GOOD | {"quantity": "3", "price": "1.25e1"}, GOOD | {"quantity": "03"}, GOOD | {"price": "NaN"}, GOOD | {"price": " 1"},
    GOOD | {"event_type": " cancelled\t"}, GOOD | {"event_type": "Updated\r\n"}, GOOD | {"event_type": "shipped $1 \\2 \"x\""},
    GOOD | {"event_type": "straße"}, GOOD | {"event_type": None}, GOOD | {"event_type": "created", "note": 'say "quantity":"5", "event_type":"x"'},
    GOOD | {"quantity": "7", "order_id": "\"price\":\"2\""}, {k: v for k, v in GOOD.items() if k != "price"} | {"quantity": "1"},
]


def repaired(body):
    out = dict(body)
    for key in ("quantity", "price"):
        if isinstance(out.get(key), str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", out[key]):
            out[key] = json.loads(out[key])
    if isinstance(out.get("event_type"), str):
        out["event_type"] = "".join(c.upper() if "a" <= c <= "z" else c for c in out["event_type"].strip(" \t\r\n"))
    return out


def test_only_notation_changes(spark):
    texts = [json.dumps(b, ensure_ascii=i % 2 == 0, separators=(",", ":") if i % 3 else (", ", " : ")) for i, b in enumerate(DAMAGED)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = df.select("i", repaired_text(F.col("text"), wire_struct(F.col("text"))["event_type"]).alias("r")).collect()
    assert {r["i"]: json.loads(r["r"]) for r in got} == {i: repaired(b) for i, b in enumerate(DAMAGED)}


def test_outcomes(spark):
    lines = [json.dumps(b).encode() for b in [GOOD, *DAMAGED[:6]]] + [b'{"quantity":"1"', b"", None]
    rows = [(None, v, "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate(lines)]
    got = {r["offset"]: (r["reason"], r["remaining_reason"]) for r in repaired_messages(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert got == {1: ("malformed", None), 2: ("malformed", "malformed"), 3: ("malformed", "malformed"), 4: ("malformed", "malformed"),
                   5: ("unknown_event_type", None), 6: ("unknown_event_type", None), 7: ("malformed", "malformed"),
                   8: ("empty_payload", "empty_payload"), 9: ("empty_payload", "empty_payload")}
