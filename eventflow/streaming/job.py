"""The order streaming job: one message stream in, three windowed tables out.

Each output is its own streaming query with its own checkpoint, reading the
source by itself: an output that fails or lags changes no other output's
rows, and each recovers from its checkpoint alone.  Per output the plan is

    decode -> drop rows without event time -> [drop rows late for their
    trigger] -> watermark -> dedupe on (order_id, event_time), first arrival
    -> windowed aggregate -> append-only Parquet partitioned by date

The dedupe feeding the windows is a combinable aggregate (the first copy by
create time, partition and offset), chained with the window aggregate; it is
exact whatever the task layout and combines resent copies before shuffling.

Append mode emits a window once, when the watermark passes its end, so every
written row is final.  The Parquet sink's metadata log and the checkpoint make
each micro-batch commit exactly once: a restart resumes from saved offsets
and state with nothing lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.dedupe import ARRIVAL_ORDER, dedupe_stream, first_arrival_stream
from eventflow.plans.orders import cancelled_orders, customer_value, latest_orders
from eventflow.session import use_utc
from eventflow.sources.tables import decode_log

WATERMARK_DELAY = "10 minutes"
WINDOW_SIZE = "5 minutes"
TRIGGER_INTERVAL = "30 seconds"
OUTPUT_NAMES = ("latest_orders", "customer_value", "cancelled_orders")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB off the JVM heap, for dedupe and
    window state that outgrows executor memory.  Takes effect for queries
    started afterwards with a new checkpoint."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

# Event fields each output reads; its dedupe state keeps only these.
FIELDS_USED = {
    "latest_orders": ("customer_id", "product_id", "event_type", "quantity", "price"),
    "customer_value": ("customer_id", "event_type", "quantity", "price"),
    "cancelled_orders": ("event_type",),
}

# Builders of the three outputs from deduplicated events.
AGGREGATES: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "latest_orders": latest_orders,
    "customer_value": customer_value,
    "cancelled_orders": cancelled_orders,
}


def decode_stream(messages: DataFrame, keep: Iterable[str] = ("partition", "offset", "timestamp"),
                  with_reason: bool = False) -> DataFrame:
    """Decode a stream of log messages (Kafka record shape) into typed
    events, permissively: a broken payload gives NULL fields and never stops
    the stream.  Extra columns named in ``keep`` are carried along."""
    keep = [c for c in keep if c in messages.columns]
    return decode_log(messages, *keep, reason="reason" if with_reason else None)


def deduped_events(messages: DataFrame, delay: str = WATERMARK_DELAY, late_before: str | None = None,
                   with_reason: bool = False) -> DataFrame:
    """Decoded, on-time events, one per (order_id, event_time), emitted in
    the micro-batch they arrive in (update output mode): the first copy to
    arrive.  With ``with_reason`` each event also carries
    its raw value and reject reason."""
    keep = ["partition", "offset", "timestamp", "value"] if with_reason else ["partition", "offset", "timestamp"]
    if late_before and late_before in messages.columns:
        keep.append(late_before)
    else:
        late_before = None
    events = decode_stream(messages, keep, with_reason)
    return dedupe_stream(events, delay, late_before=late_before)


def first_arrivals(messages: DataFrame, delay: str = WATERMARK_DELAY, late_before: str | None = None,
                   fields: Iterable[str] = FIELDS_USED["latest_orders"]) -> DataFrame:
    """Decoded on-time events, one per (order_id, event_time): the first
    copy to arrive, emitted once the watermark passes its event time.  Only
    ``fields`` are kept with each event, which keeps the dedupe state small."""
    keep = ["partition", "offset", "timestamp"]
    if late_before and late_before in messages.columns:
        keep.append(late_before)
    else:
        late_before = None
    events = decode_stream(messages, keep).select("order_id", "event_time", *ARRIVAL_ORDER, *fields,
                                                  *([late_before] if late_before else []))
    return first_arrival_stream(events, delay, late_before=late_before)


def order_outputs(messages: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW_SIZE,
                  late_before: str | None = None, names: Iterable[str] = OUTPUT_NAMES) -> dict[str, DataFrame]:
    """The streaming plans of the windowed outputs over a message stream."""
    return {name: AGGREGATES[name](first_arrivals(messages, delay, late_before, FIELDS_USED[name]), size)
            for name in names}


def start_with_partitions(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer``; with ``state_partitions``, its stateful operators get
    that many partitions.  A query keeps the count of its first start in its
    checkpoint, so this only matters for a new checkpoint."""
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_output(rows: DataFrame, name: str, path: str, checkpoint: str, trigger: dict | None = None,
                 partition_by: str | None = "date", state_partitions: int | None = None) -> StreamingQuery:
    """Start an append-only Parquet sink for ``rows`` with its own checkpoint.

    ``trigger`` defaults to a 30-second processing-time trigger; pass
    ``{"availableNow": True}`` to consume what is there and stop."""
    writer = (rows.writeStream.queryName(name).format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer = writer.trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
    return start_with_partitions(writer, rows.sparkSession, state_partitions)


class OrderStreamJob:
    """The three windowed outputs of one message stream, started, awaited and
    stopped together.

    ``source`` builds the message stream (a Kafka subscription or a folder of
    landed log files); it is called once per output, so each output reads the
    source independently.  Outputs go to ``<output_root>/<name>`` and
    checkpoints to ``<checkpoint_root>/<name>``.
    """

    def __init__(self, spark: SparkSession, source: Callable[[], DataFrame], output_root: str,
                 checkpoint_root: str, trigger: dict | None = None, delay: str = WATERMARK_DELAY,
                 size: str = WINDOW_SIZE, late_before: str | None = None,
                 names: Iterable[str] = OUTPUT_NAMES, rocksdb_state: bool = False,
                 state_partitions: int | None = None):
        use_utc(spark)
        if rocksdb_state:
            use_rocksdb_state(spark)
        self.spark = spark
        self.source = source
        self.output_root = output_root.rstrip("/")
        self.checkpoint_root = checkpoint_root.rstrip("/")
        self.trigger = trigger
        self.delay, self.size, self.late_before = delay, size, late_before
        self.names = tuple(names)
        self.state_partitions = state_partitions
        self.queries: dict[str, StreamingQuery] = {}

    def path(self, name: str) -> str:
        return f"{self.output_root}/{name}"

    def start(self) -> OrderStreamJob:
        """Start every output that is not running."""
        for name in self.names:
            if name in self.queries and self.queries[name].isActive:
                continue
            plan = order_outputs(self.source(), self.delay, self.size, self.late_before, [name])[name]
            self.queries[name] = start_output(plan, name, self.path(name), f"{self.checkpoint_root}/{name}",
                                              self.trigger, state_partitions=self.state_partitions)
        return self

    def await_any(self, timeout: float | None = None) -> None:
        """Block until one output stops (or fails, re-raising its error)."""
        self.spark.streams.awaitAnyTermination(timeout)

    def await_all(self) -> None:
        """Block until every output has stopped; with an availableNow
        trigger, that is when the available input is consumed."""
        for q in self.queries.values():
            q.awaitTermination()

    def stop(self) -> None:
        """Stop all outputs together."""
        for q in self.queries.values():
            if q.isActive:
                q.stop()

    def watermarks(self) -> dict[str, str | None]:
        """The event-time watermark each output last reported."""
        out = {}
        for name, q in self.queries.items():
            progress = q.lastProgress or {}
            out[name] = (progress.get("eventTime") or {}).get("watermark")
        return out
