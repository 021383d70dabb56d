"""Keeping the events that the watermark drops, in a table of their own."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import arrival_batch, seconds_between
from eventflow.operators.watermark import batch_schedule, batch_start
from eventflow.sources.versions import committed

LATE_SCHEMA = ("partition INT, offset BIGINT, timestamp TIMESTAMP, order_id STRING, event_time TIMESTAMP, customer_id STRING, "
               "product_id STRING, event_type STRING, quantity INT, price DOUBLE, batch_start TIMESTAMP, watermark TIMESTAMP, delay_s DOUBLE")
LATE_COLUMNS = [c.split(" ")[0] for c in LATE_SCHEMA.split(", ")]


class LateEvents:
    """Splits a stream of decoded messages in two: late events go to a side
    table, all others to ``onward``, a foreachBatch function.

    A message is late if its event time is at or before the watermark of its
    arrival batch: the newest event time of earlier ones minus the delay.  That
    newest event time is kept for each micro-batch, next to the late events of
    it.  Micro-batch N starts from what N - 1 kept and writes only its own
    folders, so a restart, or a repeated micro-batch, loses and repeats nothing.
    """

    def __init__(self, spark: SparkSession, path: str, onward=None, trigger_seconds: int = 30, delay_seconds: int = 600):
        self.spark, self.path, self.onward = spark, path.rstrip("/"), onward
        self.trigger_seconds, self.delay_seconds = trigger_seconds, delay_seconds

    def newest_before(self, batch_id: int):
        """The newest event time of the micro-batches before ``batch_id``."""
        done = [n for n in committed(self.spark, f"{self.path}/newest", "batch") if n < batch_id]
        if not done:
            return None
        return self.spark.read.schema("newest TIMESTAMP").parquet(f"{self.path}/newest/batch={done[-1]}").first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            before = F.lit(self.newest_before(batch_id)).cast("timestamp")
            schedule = batch_schedule(batch, self.trigger_seconds, self.delay_seconds)
            delay = F.expr(f"INTERVAL {int(self.delay_seconds)} SECONDS")
            marks = schedule.select("batch", (F.greatest(F.col("seen"), F.date_trunc("millisecond", before)) - delay).alias("watermark"))
            tagged = batch.withColumn("batch", arrival_batch(F.col("timestamp"), self.trigger_seconds)).join(marks, "batch")
            late = F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
            (tagged.where(late).withColumn("batch_start", batch_start("batch", self.trigger_seconds))
             .withColumn("delay_s", seconds_between(F.col("timestamp"), F.col("event_time"))).select(*LATE_COLUMNS)
             .write.mode("overwrite").parquet(f"{self.path}/late/batch={batch_id}"))
            if self.onward:
                self.onward(tagged.where(~late).select(*batch.columns), batch_id)
            batch.agg(F.greatest(F.max("event_time"), before).alias("newest")).write.mode("overwrite").parquet(
                f"{self.path}/newest/batch={batch_id}")
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        """All late events so far."""
        return self.spark.read.schema(LATE_SCHEMA).parquet(f"{self.path}/late").select(*LATE_COLUMNS)
