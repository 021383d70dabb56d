"""Plain-Python model of the event rules, used to check the Spark plans on
small tables.  It decodes with the json module and loops over rows."""

from __future__ import annotations

import datetime as dt
import json
import re

FIELDS = ("order_id", "customer_id", "product_id", "event_type", "quantity", "price", "event_time")
KNOWN = ("CREATED", "UPDATED", "CANCELLED")
_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
UTC = dt.timezone.utc


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = _TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = m.group(7)
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(8)
    tz = UTC
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        tz = dt.timezone(sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])))
    try:
        return dt.datetime(y, mo, d, h, mi, s, micros, tzinfo=tz).astimezone(UTC)
    except ValueError:
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def decode(raw):
    """(fields dict, reason) for a payload given as bytes or str."""
    if isinstance(raw, (bytes, bytearray)):
        raw = raw.decode("utf-8")
    empty = {f: None for f in FIELDS}
    if raw is None or raw == "":
        return empty, "empty_payload"
    try:
        obj = json.loads(raw)
    except ValueError:
        return empty, "malformed"
    if not isinstance(obj, dict):
        return empty, "malformed"
    out = {}
    bad = False
    for f in FIELDS[:4]:
        out[f] = _text(obj.get(f))
    q = obj.get("quantity")
    if q is None:
        out["quantity"] = None
    elif isinstance(q, int) and not isinstance(q, bool) and -2**31 <= q < 2**31:
        out["quantity"] = q
    else:
        out["quantity"] = None
        bad = True
    p = obj.get("price")
    if p is None:
        out["price"] = None
    elif isinstance(p, (int, float)) and not isinstance(p, bool):
        out["price"] = float(p)
    else:
        out["price"] = None
        bad = True
    et = obj.get("event_time")
    out["event_time"] = parse_time(et) if isinstance(et, str) else parse_time(_text(et))
    if bad:
        return out, "malformed"
    if any(obj.get(f) is None for f in FIELDS):
        return out, "missing_field"
    if out["event_time"] is None:
        return out, "bad_event_time"
    if obj.get("event_type") not in KNOWN:
        return out, "unknown_event_type"
    return out, None


def parse_log(rows):
    """rows: dicts of the log table; returns decoded events with position."""
    out = []
    for r in rows:
        fields, reason = decode(r["value"])
        out.append(dict(partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"], reason=reason, **fields))
    return out


def dedupe(events):
    best = {}
    for e in events:
        if e["event_time"] is None:
            continue
        k = (e["order_id"], e["event_time"])
        rank = (e["timestamp"], e["partition"], e["offset"])
        if k not in best or rank < best[k][0]:
            best[k] = (rank, e)
    return [v[1] for v in best.values()]


def window_start(t, seconds=300):
    epoch = (t - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
    size = seconds * 1_000_000
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=epoch - epoch % size)


def latest_by_window(kept, seconds=300):
    out = {}
    for e in kept:
        k = (window_start(e["event_time"], seconds), e["order_id"])
        if k not in out or e["event_time"] > out[k]["event_time"]:
            out[k] = e
    return out


def value_by_window(kept, key="customer_id", seconds=300):
    out = {}
    for e in kept:
        t = e["event_type"]
        if t is None or t == "CANCELLED":
            continue
        k = (window_start(e["event_time"], seconds), e[key])
        v = e["price"] * e["quantity"] if e["price"] is not None and e["quantity"] is not None else None
        if k not in out:
            out[k] = v
        elif v is not None:
            out[k] = v if out[k] is None else out[k] + v
    return out


def cancelled_by_window(kept, seconds=300):
    out = {}
    for e in kept:
        if e["event_type"] == "CANCELLED":
            k = window_start(e["event_time"], seconds)
            out[k] = out.get(k, 0) + 1
    return out


def late_events(events, trigger=30, delay=600):
    """(partition, offset) -> watermark for every late message copy."""
    timed = [e for e in events if e["event_time"] is not None]
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    def batch(e):
        return ((e["timestamp"].astimezone(UTC) - epoch) // dt.timedelta(microseconds=1)) // (trigger * 1_000_000)
    by_batch = {}
    for e in timed:
        by_batch.setdefault(batch(e), []).append(e)
    seen = None
    late = {}
    for b in sorted(by_batch):
        wm = None
        if seen is not None:
            wm = seen.replace(microsecond=seen.microsecond // 1000 * 1000) - dt.timedelta(seconds=delay)
        for e in by_batch[b]:
            if wm is not None and e["event_time"] <= wm:
                late[(e["partition"], e["offset"])] = wm
        m = max(e["event_time"] for e in by_batch[b])
        seen = m if seen is None or m > seen else seen
    return late
