import datetime as dt

from pyspark.sql import functions as F

from tables import folder
from eventflow.plans import state
from eventflow.sources.tables import STATE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 12, 0)
RUN = dt.datetime(2024, 2, 1, 0, 0)


def _state(spark, rows):
    return spark.createDataFrame(rows, STATE_SCHEMA)


def _incoming(spark, rows):
    return spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, event_type string, "
                                       "quantity int, price double, event_time timestamp")


def test_merge_rules(spark):
    # Made-up stored rows and incoming events covering each merge rule.
    stored = _state(spark, [
        ("a", "c", "p", "CREATED", 1, 1.0, T0, T0),
        ("b", "c", "p", "CREATED", 1, 1.0, T0, T0),
        ("c", "c", "p", "UPDATED", 1, 1.0, T0, T0),
        ("only", "c", "p", "CREATED", 1, 1.0, T0, T0),
    ])
    incoming = _incoming(spark, [
        ("a", "c2", "p", "CANCELLED", 2, 2.0, T0 + dt.timedelta(minutes=1)),
        ("b", "c2", "p", "CANCELLED", 2, 2.0, T0 - dt.timedelta(minutes=1)),
        ("c", "c2", "p", "CANCELLED", 2, 2.0, T0),
        ("new", "c3", None, "CREATED", None, None, T0),
    ])
    got = {r["order_id"]: r for r in state.merge_state(stored, incoming, RUN).collect()}
    assert got["a"]["event_type"] == "CANCELLED" and got["a"]["updated_at"] == RUN
    assert got["b"]["event_type"] == "CREATED" and got["b"]["updated_at"] == T0
    assert got["c"]["event_type"] == "UPDATED"
    assert got["only"]["updated_at"] == T0
    assert got["new"]["customer_id"] == "c3" and got["new"]["updated_at"] == RUN
    again = state.merge_state(state.merge_state(stored, incoming, RUN), incoming, RUN + dt.timedelta(days=1))
    assert again.exceptAll(state.merge_state(stored, incoming, RUN)).count() == 0


def test_upsert_in_place_and_rerun_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "order_state")
    spark.read.parquet(f"{folder('odd')}/order_state.parquet").write.parquet(path)
    incoming = state.incoming_state(spark, folder("odd"))
    first = state.merge_into_table(spark, path, incoming, RUN).collect()
    second = state.merge_into_table(spark, path, incoming, RUN + dt.timedelta(days=1)).collect()
    assert sorted(first, key=lambda r: r["order_id"]) == sorted(second, key=lambda r: r["order_id"])
    n_state = spark.read.parquet(f"{folder('odd')}/order_state.parquet").select("order_id")
    assert len(first) == n_state.union(incoming.select("order_id")).distinct().count()


def test_changes_are_the_rows_a_merge_replaces(spark):
    changes = state.order_state_changes(spark, folder("odd"))
    stored = spark.read.parquet(f"{folder('odd')}/order_state.parquet")
    inserts = changes.where("change = 'insert'").join(stored, "order_id", "left_semi").count()
    assert inserts == 0
    updates = changes.where("change = 'update'").collect()
    assert all(r["new_event_time"] > r["old_event_time"] for r in updates)


def test_resume_positions(spark):
    path = folder("sf0.01")
    got = state.resume_positions(spark, path).collect()
    log = spark.read.parquet(f"{path}/order_messages.parquet")
    offsets = spark.read.parquet(f"{path}/checkpoint_offsets.parquet")
    assert len(got) == offsets.select("query_name").distinct().count() * log.select("partition").union(
        offsets.select("partition")).distinct().count()
    for r in got:
        n = log.where((F.col("partition") == r["partition"]) & (F.col("offset") >= r["next_offset"])).count()
        assert n == r["remaining"]


def test_resume_positions_on_made_up_offsets(spark, monkeypatch):
    # Made-up offset log: query q1 committed partitions 0 and 2; partition 1 exists only in the log,
    # partition 2 only in the offset log.
    t = dt.datetime(2024, 1, 1)
    offsets = spark.createDataFrame(
        [("q1", 0, "t", 0, 12, t), ("q1", 1, "t", 0, 15, t), ("q1", 0, "t", 2, 40, t), ("q2", 0, "t", 0, 11, t)],
        "query_name string, batch_id bigint, topic string, partition int, end_offset bigint, committed_at timestamp")
    log = spark.createDataFrame([(0, o) for o in range(10, 20)] + [(1, o) for o in (5, 6, 9)],
                                "partition int, offset bigint")
    monkeypatch.setattr(state, "checkpoint_offsets", lambda spark, folder: offsets)
    monkeypatch.setattr(state, "order_log", lambda spark, folder: log)
    got = {(r["query_name"], r["partition"]): (r["last_batch_id"], r["next_offset"], r["remaining"])
           for r in state.resume_positions(spark, "unused").collect()}
    assert got == {
        ("q1", 0): (1, 15, 5), ("q1", 1): (None, 5, 3), ("q1", 2): (0, 40, 0),
        ("q2", 0): (0, 11, 9), ("q2", 1): (None, 5, 3), ("q2", 2): (None, None, 0),
    }
