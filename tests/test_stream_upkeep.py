"""Side tables of the stream: late events, state versions, state from an archive."""

import datetime as dt

import pytest

from eventflow.sources.kafka import folder_stream
from eventflow.sources.tables import ARCHIVE_SCHEMA, STATE_SCHEMA, lift_decoded
from eventflow.streaming.bootstrap import StateBootstrap
from eventflow.streaming.history import CANDIDATE_SCHEMA, candidate_writer, state_versions
from eventflow.streaming.job import OrderStreamJob, decode_stream, deduped_events
from eventflow.streaming.lateness import LateEvents
from eventflow.streaming.upkeep import batch_writer, start_batch_writer
from test_streaming import DELIVERIES, deliver, ev
from pyspark.sql import functions as F

NOW = {"availableNow": True}


def test_late_events_go_to_a_side_table(spark, tmp_path):
    src, on_time = str(tmp_path / "topic"), str(tmp_path / "on_time")
    late = LateEvents(spark, str(tmp_path / "late"), onward=batch_writer(on_time))
    for i, lines in enumerate([*DELIVERIES, [ev("order_7", "c", "p", "UPDATED", 1, 1.0, "2024-01-02T00:50:00")]]):
        deliver(spark, src, lines, i)
        start_batch_writer(decode_stream(folder_stream(spark, src)), "late", late, str(tmp_path / "ck"), NOW).awaitTermination()
    rows = {(r["order_id"], r["watermark"].strftime("%H:%M")) for r in late.read().collect()}
    assert rows == {("order_4", "23:57"), ("order_5", "23:57"), ("order_6", "23:57"), ("order_7", "00:50")}
    assert spark.read.parquet(on_time).count() + late.read().count() == sum(map(len, DELIVERIES)) + 1
    # A repeated micro-batch starts from what the one before it kept, and adds nothing.
    again = decode_stream(spark.read.parquet(src).where("offset >= 300"))
    late(again, 3)
    assert {(r["order_id"], r["watermark"].strftime("%H:%M")) for r in late.read().collect()} == rows


def test_state_versions_and_replay(spark, tmp_path):
    t = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    stored = spark.createDataFrame([("a", "c", "p", "CREATED", 1, 1.0, t(10), t(10)), ("b", "c", "p", "CREATED", 1, 1.0, t(10), t(10))],
                                   STATE_SCHEMA)
    columns = "order_id string, event_time timestamp, customer_id string, product_id string, event_type string, quantity int, price double, timestamp timestamp"
    # Made-up merges: older than the stored state, outdone within its batch, equal, an order not stored, no order.
    merges = [[("a", t(5), t(20)), ("b", t(11), t(20)), ("b", t(12), t(20)), (None, t(1), t(20))],
              [("a", t(15), t(21)), ("b", t(12), t(21)), ("n", t(1), t(21)), ("n", t(2), t(22))]]
    write = candidate_writer(str(tmp_path / "merges"))
    for number in (0, 1, 1):
        write(spark.createDataFrame([(o, e, "c", "p", "UPDATED", 1, 1.0, at) for o, e, at in merges[number]], columns), number)
    out = state_versions(stored, spark.read.schema(CANDIDATE_SCHEMA).parquet(str(tmp_path / "merges")))
    minute = lambda x: x and x.minute
    assert {(r["order_id"], r["version"], minute(r["valid_from"]), minute(r["valid_to"]), minute(r["batch_start"])) for r in out.collect()} == {
        ("a", 1, 10, 15, None), ("a", 2, 15, None, 21), ("b", 1, 10, 12, None), ("b", 2, 12, None, 20), ("n", 1, 1, 2, 21), ("n", 2, 2, None, 22)}


@pytest.mark.parametrize("restarts", [False, True])
def test_bootstrap_hands_over_once(spark, tmp_path, restarts):
    # Made-up archive: a file copied under another name later, and an event that the log repeats.
    lines, topic = str(tmp_path / "lines"), str(tmp_path / "topic")
    old = [ev("o", "archive", "p", "CREATED", 1, 1.0, "2024-01-01T00:00:00"), ev("x", "first", "p", "CREATED", 1, 1.0, "2024-01-01T00:01:00")]
    copy = [ev("x", "copy", "p", "CREATED", 1, 1.0, "2024-01-01T00:01:00")]
    for name, body, day in (("a", old, 1), ("a (1)", copy, 2)):
        spark.createDataFrame([(name, i, line, dt.datetime(2024, 1, day)) for i, line in enumerate(body)], ARCHIVE_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(lines)
    deliver(spark, topic, [ev("o", "log", "p", "CREATED", 1, 1.0, "2024-01-01T00:00:00"), ev("x", "log", "p", "UPDATED", 1, 1.0, "2024-01-01T00:02:00"),
                           ev("n", "log", "p", "CREATED", 1, 1.0, "2024-01-01T00:03:00"), ev(None, "log", "p", "CREATED", 1, 1.0, "2024-01-01T00:03:00")], 0)

    def start():
        archive = lambda: lift_decoded(spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(lines),
                                       ["file_path", "line_number", "modified_at"], F.col("line"))
        return StateBootstrap(spark, str(tmp_path / "state"), str(tmp_path / "ck"), archive, lambda: folder_stream(spark, topic))

    job = start()
    for step in ("read_archive", "hand_over", "read_log"):
        for _ in range(1 + restarts):
            query = getattr(job, step)()
            if query:
                query.awaitTermination()
            job = start() if restarts else job
    assert {(r["order_id"], r["customer_id"], r["source"]) for r in job.read().collect()} == {
        ("o", "archive", "archive"), ("x", "log", "log"), ("n", "log", "log")}


def test_job_runs_on_its_default_trigger(spark, tmp_path):
    src = str(tmp_path / "topic")
    for i, lines in enumerate(DELIVERIES):
        deliver(spark, src, lines, i)
    job = OrderStreamJob(spark, lambda: folder_stream(spark, src), str(tmp_path / "out"), str(tmp_path / "ck"), names=["cancelled_orders"])
    job.start()
    try:
        job.queries["cancelled_orders"].processAllAvailable()  # the second trigger, after 30 seconds, writes the closed windows
        first, *_, last = [p for p in job.queries["cancelled_orders"].recentProgress if p["batchId"] <= 1]
        times = [dt.datetime.fromisoformat(p["timestamp"]) for p in (first, last)]
        assert spark.read.parquet(job.path("cancelled_orders")).count() == 2
        assert 0 < (times[1] - times[0]).total_seconds() <= 31
    finally:
        job.stop()
