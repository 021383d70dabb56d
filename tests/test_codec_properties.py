"""Generated payloads decode and validate exactly as the plain-Python model says."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from eventflow.functions.codec import decode_event_fields, reject_reason

UTC = dt.timezone.utc

digits = st.integers(0, 99).map(lambda n: f"{n:02d}")
times = st.one_of(
    st.builds(lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
              st.integers(1990, 2030), digits, digits, st.sampled_from(["T", " ", "t"]), digits, digits, digits,
              st.sampled_from(["", ".1", ".123", ".123456", ".1234567"]),
              st.sampled_from(["", "Z", "+00:00", "+02:00", "-05:30", "+0200", "z"])),
    st.sampled_from(["", "not-a-time", "1772323200000", "2026-03-01"]),
)
ids = st.one_of(st.sampled_from(["OR1", "OR1 ", "C1", "", "é"]), st.integers(-5, 10**12), st.none(),
                st.booleans(), st.lists(st.integers(0, 3), max_size=2))
types = st.sampled_from(["CREATED", "UPDATED", "CANCELLED", "cancelled", " CANCELLED", "SHIPPED", None, 7])
quantities = st.one_of(st.integers(-3, 10), st.sampled_from([2**31 - 1, 2**31, -2**31, 10**20]),
                       st.floats(-5, 5, allow_nan=False), st.sampled_from(["2", None]))
prices = st.one_of(st.floats(-1e6, 1e6, allow_nan=False), st.integers(-10, 10**6), st.sampled_from(["1.5", "n/a", None]))
FIELDS = ("order_id", "customer_id", "product_id", "event_type", "quantity", "price", "event_time")


@st.composite
def payloads(draw):
    values = {"order_id": draw(ids), "customer_id": draw(ids), "product_id": draw(ids), "event_type": draw(types),
              "quantity": draw(quantities), "price": draw(prices), "event_time": draw(st.one_of(times, st.none()))}
    keep = [f for f in FIELDS if draw(st.booleans()) or draw(st.booleans())]
    obj = {f: values[f] for f in keep}
    if draw(st.booleans()):
        obj["schema_version"] = 2
    text = json.dumps(obj, separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    cut = draw(st.sampled_from([None, None, None, 5]))
    return text[:cut] if cut else text


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=50, max_size=150))
def test_generated_payloads_match_the_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", *decode_event_fields(F.col("v")), reject_reason(F.col("v")).alias("reason")).collect()
    for row in rows:
        fields, reason = brute.decode(row["v"])
        assert row["reason"] == reason, row["v"]
        for f in ("order_id", "customer_id", "product_id", "event_type", "quantity", "price"):
            assert row[f] == fields[f], (row["v"], f)
        got = row["event_time"].replace(tzinfo=UTC) if row["event_time"] else None
        assert got == fields["event_time"], row["v"]
