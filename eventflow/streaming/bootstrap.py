"""Order state from nothing: an archive of old events first, then the live log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.dedupe import keep_first, with_event_time
from eventflow.operators.windows import LATEST_FIELDS
from eventflow.streaming.job import deduped_events
from eventflow.streaming.upkeep import ChangeLogTable, start_batch_writer

ORIGIN_ORDER = ("source", "modified_at", "file_path", "line_number")
ORIGIN_SCHEMA = ("order_id STRING, event_time TIMESTAMP, customer_id STRING, product_id STRING, event_type STRING, quantity INT, "
                 "price DOUBLE, source STRING, modified_at TIMESTAMP, file_path STRING, line_number INT")
ORIGIN_COLUMNS = [c.split(" ")[0] for c in ORIGIN_SCHEMA.split(", ")]


def newest_with_origin(base: DataFrame | None, changes: DataFrame) -> DataFrame:
    """One row per order: its newest event.  Of equally new ones the archive's
    stays, and of these the first in its files."""
    rows = changes if base is None else base.unionByName(changes)
    rows = keep_first(rows, order=ORIGIN_ORDER)
    rest = [c for c in ORIGIN_COLUMNS if c not in ("order_id", "event_time")]
    newest = rows.groupBy("order_id").agg(F.max_by(F.struct(*rest), "event_time").alias("_n"), F.max("event_time").alias("event_time"))
    return newest.select("order_id", "event_time", *(F.col(f"_n.{c}").alias(c) for c in rest))


class StateBootstrap:
    """Builds the order state in two streams, each with its own checkpoint.

    ``archive`` and ``log`` make the streams: decoded archive lines with their
    file, line and modification time, and log messages.  The archive is read to
    its end; its state is then written once, as what the log's changes start
    from.  Each step can be stopped and started again: finished micro-batches
    and a finished hand-over are left as they are.
    """

    def __init__(self, spark: SparkSession, path: str, checkpoints: str, archive: Callable[[], DataFrame], log: Callable[[], DataFrame],
                 late_before: str | None = None, state_partitions: int | None = None):
        self.spark, self.path, self.checkpoints = spark, path.rstrip("/"), checkpoints.rstrip("/")
        self.archive, self.log, self.late_before, self.state_partitions = archive, log, late_before, state_partitions
        self.archived = ChangeLogTable(spark, f"{self.path}/archive", ORIGIN_SCHEMA, newest_with_origin)
        # Its first snapshot is the archive's state.
        self.state = ChangeLogTable(spark, f"{self.path}/state", ORIGIN_SCHEMA, newest_with_origin, seed=f"{self.path}/archived")

    def read_archive(self, trigger: dict | None = None):
        """The query that records the archive's events."""
        return start_batch_writer(self._archived_rows(), "bootstrap_archive", self._writer(self.archived), f"{self.checkpoints}/archive",
                                  trigger or {"availableNow": True}, state_partitions=self.state_partitions)

    def _archived_rows(self) -> DataFrame:
        return with_event_time(self.archive()).withColumn("source", F.lit("archive"))

    def hand_over(self) -> None:
        """Write the archive's state, once, for the log to start from."""
        target = f"{self.path}/archived"
        jvm = self.spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(f"{target}/_SUCCESS")
        if not done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
            self.archived.read().write.mode("overwrite").parquet(target)

    def read_log(self, trigger: dict | None = None):
        """The query that merges the log's on-time events into the state."""
        events = deduped_events(self.log(), late_before=self.late_before).withColumns(
            {"source": F.lit("log"), "modified_at": F.lit(None).cast("timestamp"), "file_path": F.lit(None).cast("string"),
             "line_number": F.lit(None).cast("int")})
        return start_batch_writer(events, "bootstrap_log", self._writer(self.state), f"{self.checkpoints}/log",
                                  trigger or {"availableNow": True}, "update", self.state_partitions)

    def _writer(self, table: ChangeLogTable):
        def apply(batch: DataFrame, batch_id: int) -> None:
            rows = batch.where(F.col("order_id").isNotNull()).select(*ORIGIN_COLUMNS)
            table.write(newest_with_origin(None, rows), batch_id)

        return apply

    def read(self) -> DataFrame:
        """The state as it stands, with the source of each order's event."""
        return self.state.read().select("order_id", *LATEST_FIELDS, "source")
