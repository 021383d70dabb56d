"""Per-micro-batch upkeep with ``foreachBatch``: current order state, merges
into a stored state table, validation with a quarantine table, and
republishing clean events.

Every writer here is idempotent per batch id: batch N writes only under
``batch=N``, so a batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.codec import encode_event
from eventflow.operators.windows import LATEST_FIELDS, latest_by_key
from eventflow.plans.state import STATE_COLUMNS, merge_state
from eventflow.streaming.job import start_with_partitions

CURRENT_SCHEMA_COLUMNS = ("order_id", *LATEST_FIELDS)
CURRENT_SCHEMA = ("order_id STRING, event_time TIMESTAMP, customer_id STRING, product_id STRING, "
                  "event_type STRING, quantity INT, price DOUBLE")


class ChangeLogTable:
    """A keyed state table kept merge-on-read, so that each micro-batch
    writes only what it changes.

    Batch N writes its changed rows under ``<path>/changes/batch=<N>``, once:
    a batch replayed after that changes nothing, and one that failed midway
    is written anew.  Every
    ``compact_every`` batches the whole state is also written under
    ``<path>/snapshots/batch=<N>``.  Reading takes the newest committed
    snapshot (or the ``seed`` table) and the changes after it, and ``combine``
    folds them into one row per key.  Writes per batch grow with the batch,
    the state is rewritten only at compaction.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, combine, seed: str | None = None,
                 compact_every: int = 100):
        self.spark, self.path, self.schema, self.seed = spark, path.rstrip("/"), schema, seed
        self.combine, self.compact_every = combine, compact_every

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self, kind: str) -> list[int]:
        fs = self._fs()
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}")
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def _is_committed(self, kind: str, batch_id: int) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}/batch={batch_id}/_SUCCESS")
        return self._fs().exists(path)

    def _base(self, before: int | None) -> tuple[DataFrame | None, int]:
        """The newest snapshot taken before batch ``before``, or the seed."""
        snaps = [b for b in self._committed("snapshots") if before is None or b < before]
        if snaps:
            return self.spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/batch={snaps[-1]}"), snaps[-1]
        if self.seed is not None:
            return self.spark.read.schema(self.schema).parquet(self.seed), -1
        return None, -1

    def read(self, through: int | None = None) -> DataFrame:
        """The state after batch ``through`` (after every batch, if None)."""
        base, since = self._base(None if through is None else through + 1)
        return self._fold(base, since, through)

    def _fold(self, base: DataFrame | None, since: int, through: int | None) -> DataFrame:
        batches = [b for b in self._committed("changes") if b > since and (through is None or b <= through)]
        changes = None
        if batches:
            changes = self.spark.read.schema(self.schema).parquet(
                *[f"{self.path}/changes/batch={b}" for b in batches])
        if changes is None:
            return base if base is not None else self.spark.createDataFrame([], self.schema)
        return self.combine(base, changes)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Record batch ``batch_id``'s changed rows; compact when due."""
        if not self._is_committed("changes", batch_id):
            changes.write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")
        due = self.compact_every and batch_id % self.compact_every == self.compact_every - 1
        if due and not self._is_committed("snapshots", batch_id):
            base, since = self._base(batch_id)
            state = self._fold(base, since, batch_id)
            state.write.mode("overwrite").parquet(f"{self.path}/snapshots/batch={batch_id}")


def newest_per_order(base: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Fold current-order rows: the newest event per order wins."""
    rows = changes if base is None else base.unionByName(changes)
    return latest_by_key(rows, "order_id").select(*CURRENT_SCHEMA_COLUMNS)


def merged_state(base: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Fold stored-state rows: a change replaces the stored row only with a
    strictly later event time; among changes the newest event wins."""
    fields = [c for c in STATE_COLUMNS if c not in ("order_id", "event_time")]
    newest = changes.groupBy("order_id").agg(F.max(F.struct("event_time", *fields)).alias("_n"))
    newest = newest.select("order_id", "_n.event_time", *[F.col(f"_n.{c}").alias(c) for c in fields])
    if base is None:
        return newest.select(*STATE_COLUMNS)
    return merge_state(base, newest).select(*STATE_COLUMNS)


def current_state_writer(table: ChangeLogTable):
    """foreachBatch function recording each batch's newest event per order."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(latest_by_key(batch, "order_id").select(*CURRENT_SCHEMA_COLUMNS), batch_id)

    return apply


def state_merge_writer(table: ChangeLogTable):
    """foreachBatch function recording each batch's newest event per order
    for a merge into a stored state table.  ``updated_at`` is the time of the
    run that first recorded the batch; a replay keeps it."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("order_id").isNotNull())
        changes = latest_by_key(keyed, "order_id").withColumn("updated_at", F.current_timestamp())
        table.write(changes.select(*STATE_COLUMNS), batch_id)

    return apply


def start_batch_writer(rows: DataFrame, name: str, apply, checkpoint: str, trigger: dict | None = None,
                       output_mode: str = "append", state_partitions: int | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its own checkpoint."""
    writer = (rows.writeStream.queryName(name).outputMode(output_mode).foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return start_with_partitions(writer, rows.sparkSession, state_partitions)


def quarantine_writer(path: str):
    """foreachBatch function writing valid events and rejects of a batch,
    as ``<path>/batch=<N>/status=valid|quarantine``; rejects keep their raw
    value, position and reason."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
        batch.withColumn("status", status).write.partitionBy("status").mode("overwrite").parquet(
            f"{path}/batch={batch_id}")

    return apply


def batch_writer(path: str):
    """foreachBatch function writing each batch under ``<path>/batch=<N>``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return apply


def clean_messages(deduped: DataFrame) -> DataFrame:
    """Valid deduplicated events as JSON messages keyed by their event key."""
    return deduped.where(F.col("reason").isNull()).select("order_id", "event_time", encode_event().alias("value"))


def start_publisher(messages: DataFrame, name: str, checkpoint: str, folder: str | None = None,
                    servers: str | None = None, topic: str = "order_events_clean",
                    trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Publish messages to a Kafka topic when ``servers`` is given (a batch
    replayed after a failure is sent again), else to a Parquet folder, where
    each batch counts once."""
    if not servers:
        return start_batch_writer(messages, name, batch_writer(folder), checkpoint, trigger, "update", state_partitions)
    writer = (messages.select(F.col("value").cast("binary").alias("value")).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic))
    writer = writer.queryName(name).outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return start_with_partitions(writer, messages.sparkSession, state_partitions)
