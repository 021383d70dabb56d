"""Every version that each order's stored state has had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import arrival_batch
from eventflow.operators.watermark import batch_start
from eventflow.operators.windows import LATEST_FIELDS

CANDIDATE_SCHEMA = ("order_id STRING, event_time TIMESTAMP, customer_id STRING, product_id STRING, event_type STRING, quantity INT, "
                    "price DOUBLE, batch_start TIMESTAMP")
FIELDS = ("customer_id", "product_id", "event_type", "quantity", "price")


def merge_candidates(events: DataFrame, trigger_seconds: int = 30) -> DataFrame:
    """What each merge offers the stored state: of each arrival batch, every
    order's newest event."""
    rows = events.where(F.col("order_id").isNotNull()).withColumn("_batch", arrival_batch(F.col("timestamp"), trigger_seconds))
    newest = rows.groupBy("order_id", "_batch").agg(F.max(F.struct(*LATEST_FIELDS)).alias("_n"))
    return newest.select("order_id", *(F.col(f"_n.{c}").alias(c) for c in LATEST_FIELDS),
                         batch_start("_batch", trigger_seconds).alias("batch_start"))


def candidate_writer(path: str, trigger_seconds: int = 30):
    """foreachBatch function keeping the candidates of each micro-batch in a
    folder of its own: a repeated micro-batch adds none."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_candidates(batch, trigger_seconds).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return apply


def state_versions(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The versions of each order's state, numbered from 1, with the range of
    event time that each was the newest for.

    ``stored`` is the state before the first merge.  A candidate becomes a
    version if it is later than all before it: a running maximum over an
    order's merges, of which there is one a trigger at most, however many
    events the order has."""
    columns = ["order_id", "event_time", *FIELDS, "batch_start"]
    rows = stored.withColumn("batch_start", F.lit(None).cast("timestamp")).select(*columns).unionByName(candidates.select(*columns))
    merges = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("batch_start"))
    before = F.max("event_time").over(merges.rowsBetween(Window.unboundedPreceding, -1))
    versions = rows.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("event_time") > F.col("_before")))
    return versions.select(
        "order_id", F.row_number().over(merges).cast("long").alias("version"), F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(merges).alias("valid_to"), *FIELDS, "batch_start")
