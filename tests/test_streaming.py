"""The streaming job on a small made-up scenario delivered in three parts,
each consumed by an availableNow run on the same checkpoints."""

import datetime as dt
import json

import pytest

from eventflow.sources.files import OUTPUT_SCHEMAS
from eventflow.sources.kafka import folder_stream
from eventflow.sources.tables import LOG_SCHEMA
from eventflow.streaming.job import OrderStreamJob, deduped_events
from eventflow.streaming.upkeep import (
    CURRENT_SCHEMA,
    ChangeLogTable,
    batch_writer,
    current_state_writer,
    newest_per_order,
    start_batch_writer,
)


def ev(order, cust, prod, etype, qty, price, time, drop=()):
    body = {"order_id": order, "customer_id": cust, "product_id": prod, "event_type": etype,
            "quantity": qty, "price": price, "event_time": time}
    return json.dumps({k: v for k, v in body.items() if k not in drop})


# Made-up deliveries: resends, a last-microsecond event, out-of-order and boundary events (1);
# rows late by the watermark, a resend across runs, missing fields, lower-case type, broken JSON (2);
# a far-future event that closes every earlier window (3).
DELIVERIES = [
    [ev("order_1", "cust_1", "prod_1", "CREATED", 2, 10.0, "2024-01-01T23:51:00"),
     ev("order_1", "cust_1", "prod_1", "CREATED", 2, 10.0, "2024-01-01T23:51:00"),
     ev("order_1", "cust_1", "prod_1", "UPDATED", 3, 10.0, "2024-01-01T23:53:00"),
     ev("order_2", "cust_2", "prod_2", "CANCELLED", 1, 50.0, "2024-01-01T23:54:59.999999"),
     ev("order_2", "cust_2", "prod_2", "CREATED", 1, 50.0, "2024-01-01T23:52:00"),
     ev("order_1", "cust_1", "prod_1", "CANCELLED", 3, 10.0, "2024-01-01T23:55:00"),
     ev("order_3", "cust_1", "prod_3", "CREATED", 1, 20.5, "2024-01-02T00:07:00")],
    [ev("order_4", "cust_2", "prod_4", "CREATED", 1, 100.0, "2024-01-01T23:52:30"),
     ev("order_5", "cust_2", "prod_5", "CREATED", 1, 200.0, "2024-01-01T23:56:00"),
     ev("order_6", "cust_2", "prod_6", "CREATED", 1, 400.0, "2024-01-01T23:57:00"),
     ev("order_7", "cust_2", "prod_7", "CREATED", 2, 12.5, "2024-01-01T23:57:00.000001"),
     ev("order_3", "cust_1", "prod_3", "CREATED", 1, 20.5, "2024-01-02T00:07:00"),
     ev("order_8", "cust_3", "prod_8", None, 1, 15.0, "2024-01-02T00:01:00", drop=("event_type",)),
     ev("order_9", "cust_4", "prod_9", "CREATED", 1, None, "2024-01-02T00:02:00", drop=("price",)),
     ev("order_10", "cust_5", "prod_10", "cancelled", 1, 5.0, "2024-01-02T00:03:00"),
     "{bad"],
    [ev("flush", "flush", "flush", "CREATED", 0, 0.0, "2024-01-02T01:00:00")],
]


def deliver(spark, path, lines, start):
    t0 = dt.datetime(2024, 1, 2, 0, 10) + dt.timedelta(minutes=start)
    rows = [(None, line.encode(), "order_events", 0, start * 100 + i, t0 + dt.timedelta(seconds=i), 0)
            for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def read(spark, job, name):
    return spark.read.schema(OUTPUT_SCHEMAS[name]).parquet(job.path(name))


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    src = str(root / "topic")
    job = OrderStreamJob(spark, lambda: folder_stream(spark, src), str(root / "out"), str(root / "ck"),
                         trigger={"availableNow": True})
    table = ChangeLogTable(spark, str(root / "current"), CURRENT_SCHEMA, newest_per_order, compact_every=2)
    counts = []
    for i, lines in enumerate(DELIVERIES):
        deliver(spark, src, lines, i)
        job.start().await_all()
        start_batch_writer(deduped_events(folder_stream(spark, src)), "current", current_state_writer(table),
                           str(root / "ck_current"), {"availableNow": True}, "update").awaitTermination()
        counts.append({n: read(spark, job, n).count() for n in job.names})
    state_rows = [op["numRowsTotal"] for op in job.queries["latest_orders"].lastProgress["stateOperators"]]
    return job, counts, table, state_rows


def test_windows_after_all_deliveries(spark, golden):
    job = golden[0]
    latest = {(r["window_start"].strftime("%H:%M"), r["order_id"]): r["event_type"]
              for r in read(spark, job, "latest_orders").collect()}
    assert latest == {("23:50", "order_1"): "UPDATED", ("23:50", "order_2"): "CANCELLED",
                      ("23:55", "order_1"): "CANCELLED", ("23:55", "order_7"): "CREATED",
                      ("00:00", "order_8"): None, ("00:00", "order_9"): "CREATED",
                      ("00:00", "order_10"): "cancelled", ("00:05", "order_3"): "CREATED"}
    value = {(r["window_start"].strftime("%H:%M"), r["customer_id"]): r["total_order_value"]
             for r in read(spark, job, "customer_value").collect()}
    assert value == {("23:50", "cust_1"): 50.0, ("23:50", "cust_2"): 50.0, ("23:55", "cust_2"): 25.0,
                     ("00:00", "cust_4"): None, ("00:00", "cust_5"): 5.0, ("00:05", "cust_1"): 20.5}
    cancelled = {r["window_start"].strftime("%H:%M"): r["cancelled_count"] for r in read(spark, job, "cancelled_orders").collect()}
    assert cancelled == {"23:50": 1, "23:55": 1}
    dates = {(r["window_start"].strftime("%H:%M"), r["date"]) for r in read(spark, job, "cancelled_orders").collect()}
    assert dates == {("23:50", dt.date(2024, 1, 1)), ("23:55", dt.date(2024, 1, 1))}


def test_windows_are_written_once_when_closed(golden):
    counts = golden[1]
    assert counts[0] == {"latest_orders": 2, "customer_value": 2, "cancelled_orders": 1}
    assert counts[1] == counts[0]


def test_restart_with_no_new_input_writes_nothing(spark, golden):
    job, counts = golden[0], golden[1]
    job.start().await_all()
    assert {n: read(spark, job, n).count() for n in job.names} == counts[-1]


def test_current_state_upkeep(spark, golden):
    table = golden[2]
    current = {r["order_id"]: r["event_type"] for r in table.read().collect()}
    assert current["order_1"] == "CANCELLED" and current["order_2"] == "CANCELLED"
    assert "order_4" not in current and "order_6" not in current and current["order_7"] == "CREATED"
    assert current["flush"] == "CREATED" and None not in current


def test_rocksdb_state_provider_runs_the_job(spark, tmp_path):
    from eventflow.streaming.job import use_rocksdb_state

    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    use_rocksdb_state(spark)
    try:
        src = str(tmp_path / "topic")
        for i, lines in enumerate(DELIVERIES):
            deliver(spark, src, lines, i)
        job = OrderStreamJob(spark, lambda: folder_stream(spark, src), str(tmp_path / "out"), str(tmp_path / "ck"),
                             trigger={"availableNow": True}, names=["cancelled_orders"])
        job.start().await_all()
        # One micro-batch holds all three deliveries, so nothing is late and the
        # 23:50 and 23:55 windows each hold one cancellation.
        assert read(spark, job, "cancelled_orders").count() == 2
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", previous)


def test_state_drains_behind_the_watermark(spark, golden):
    rows = golden[3]
    # Only the far-future event is newer than the final watermark: it is the one
    # key left in the dedupe state, and it has not reached the window state.
    assert sorted(rows) == [0, 1]


def test_first_copy_is_kept_across_files_and_batches(spark, tmp_path):
    # Made-up copies of one event that differ in price; the first to arrive is in the last file.
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for minutes in ((3, 2, 1), (5, 4)):
        for minute in minutes:
            deliver(spark, src, [ev("o", "c", "p", "CREATED", 1, float(minute), "2024-01-02T00:07:00")], minute)
        start_batch_writer(deduped_events(folder_stream(spark, src)), "first_copy", batch_writer(out),
                           str(tmp_path / "ck"), {"availableNow": True}, "update").awaitTermination()
    assert [r["price"] for r in spark.read.parquet(out).collect()] == [1.0]


def test_change_log_compaction_and_replay(spark, tmp_path):
    from eventflow.plans.state import STATE_COLUMNS
    from eventflow.sources.tables import STATE_SCHEMA
    from eventflow.streaming.upkeep import merged_state

    t0 = dt.datetime(2024, 1, 1)
    seed = str(tmp_path / "seed")
    spark.createDataFrame([("a", "c", "p", "CREATED", 1, 1.0, t0, t0), ("b", "c", "p", "CREATED", 1, 1.0, t0, t0)],
                          STATE_SCHEMA).write.parquet(seed)
    table = ChangeLogTable(spark, str(tmp_path / "state"), STATE_SCHEMA, merged_state, seed=seed, compact_every=2)

    def batch(rows):
        return spark.createDataFrame(rows, STATE_SCHEMA)

    late = t0 + dt.timedelta(hours=1)
    table.write(batch([("a", "c", "p", "UPDATED", 2, 1.0, late, late)]), 0)
    table.write(batch([("b", "c", "p", "CANCELLED", 1, 1.0, t0 - dt.timedelta(hours=1), late)]), 1)
    table.write(batch([("b", "c", "p", "CANCELLED", 1, 1.0, t0 - dt.timedelta(hours=1), late)]), 1)
    table.write(batch([("n", "c", "p", "CREATED", 1, 1.0, late, late)]), 2)
    got = {r["order_id"]: (r["event_type"], r["updated_at"]) for r in table.read().collect()}
    assert got == {"a": ("UPDATED", late), "b": ("CREATED", t0), "n": ("CREATED", late)}
    assert [c for c in table.read().columns] == list(STATE_COLUMNS)
    assert {r["order_id"] for r in table.read(through=0).collect()} == {"a", "b"}


def test_command_line_stream_from_a_folder(spark, tmp_path):
    from eventflow.__main__ import main

    src = str(tmp_path / "topic")
    for i, lines in enumerate(DELIVERIES):
        deliver(spark, src, lines, i)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    assert main(["stream", "--folder", src, "--output", out, "--checkpoints", ck, "--available-now"]) == 0
    counts = {n: spark.read.schema(OUTPUT_SCHEMAS[n]).parquet(f"{out}/{n}").count() for n in OUTPUT_SCHEMAS}
    # One run over all deliveries: nothing is late, and the far-future event closes every earlier window.
    assert counts == {"latest_orders": 11, "customer_value": 6, "cancelled_orders": 2}
    assert main(["audit", "--output", out]) == 0
