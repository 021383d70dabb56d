import collections
import datetime as dt
import hashlib

import pyarrow.parquet as pq
import pytest

from tables import folder
from eventflow.operators.sequence import sequence_gaps
from eventflow.plans import log


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_offset_gaps(spark, name):
    rows = pq.read_table(f"{folder(name)}/order_messages.parquet", columns=["topic", "partition", "offset"]).to_pylist()
    by_part = collections.defaultdict(set)
    for r in rows:
        by_part[(r["topic"], r["partition"])].add(r["offset"])
    expected = set()
    for (topic, part), offs in by_part.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                expected.add((topic, part, a + 1, b - 1, b - a - 1))
    got = {tuple(r) for r in log.offset_gaps(spark, folder(name)).collect()}
    assert got == expected


def test_gaps_across_ranges(spark):
    df = spark.createDataFrame([("t", 0, o) for o in [1, 2, 5, 9, 10, 30, 31]], "topic string, partition int, o bigint")
    got = sorted(tuple(r) for r in sequence_gaps(df, ["topic", "partition"], "o", range_size=8).collect())
    assert got == [("t", 0, 3, 4, 2), ("t", 0, 6, 8, 3), ("t", 0, 11, 29, 19)]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_resend_counts(spark, name):
    rows = pq.read_table(f"{folder(name)}/order_messages.parquet").to_pylist()
    first, copies = {}, collections.Counter()
    for r in rows:
        v = r["value"]
        if not v:
            continue
        h = hashlib.sha256(v).digest()
        copies[h] += 1
        rank = (r["timestamp"], r["partition"], r["offset"])
        if h not in first or rank < first[h]:
            first[h] = rank
    per_day = collections.defaultdict(lambda: [0, 0, 0])
    for h, rank in first.items():
        d = per_day[rank[0].astimezone(dt.timezone.utc).date()]
        d[0] += 1
        d[1] += copies[h]
        d[2] = max(d[2], copies[h])
    got = {r["date"]: (r["payloads"], r["messages"], r["resends"], r["max_copies"])
           for r in log.resend_counts(spark, folder(name)).collect()}
    assert got == {d: (p, m, m - p, c) for d, (p, m, c) in per_day.items()}


def test_table_row_counts(spark):
    got = {r["table"]: r["rows"] for r in log.table_row_counts(spark, folder("odd")).collect()}
    for t, n in got.items():
        assert n == pq.read_metadata(f"{folder('odd')}/{t}.parquet").num_rows


def test_ingest_rate_totals(spark):
    rows = log.ingest_rate_by_minute(spark, folder("odd")).collect()
    assert sum(r["messages"] for r in rows) == pq.read_metadata(f"{folder('odd')}/order_messages.parquet").num_rows
    assert all(r["minute"].second == 0 and r["minute"].microsecond == 0 for r in rows)
