"""Stored order state: merging the log's latest event per order into it,
listing what a merge changes, and where stopped streaming outputs resume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import computed_once
from eventflow.plans.orders import current_orders
from eventflow.session import checkpoint_root, run_folder
from eventflow.sources.tables import STATE_SCHEMA, checkpoint_offsets, order_log, order_state

STATE_FIELDS = ("customer_id", "product_id", "event_type", "quantity", "price", "event_time")
STATE_COLUMNS = ("order_id", *STATE_FIELDS, "updated_at")


def merge_state(stored: DataFrame, incoming: DataFrame, run_time: dt.datetime | None = None,
                with_change: bool = False) -> DataFrame:
    """Upsert ``incoming`` (order_id plus the six state fields) into
    ``stored``: a stored row is replaced only by a strictly later event time,
    and an order new to the state is inserted; replaced and inserted rows get
    ``updated_at`` = ``run_time``, or the incoming row's own ``updated_at``
    when it has one.  One shuffle join on order_id; running it again with the
    same input changes nothing."""
    stamp = F.lit(run_time or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in STATE_COLUMNS])
    if "updated_at" in incoming.columns:
        stamp = F.col("i_updated_at")
        i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in STATE_COLUMNS])
    else:
        i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in ("order_id", *STATE_FIELDS)])
    j = s.join(i, F.col("s_order_id") == F.col("i_order_id"), "full_outer")
    take_new = F.col("i_order_id").isNotNull() & (
        F.col("s_order_id").isNull() | (F.col("i_event_time") > F.col("s_event_time")))
    out = [F.coalesce(F.col("s_order_id"), F.col("i_order_id")).alias("order_id")]
    out += [F.when(take_new, F.col(f"i_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in STATE_FIELDS]
    out.append(F.when(take_new, stamp).otherwise(F.col("s_updated_at")).alias("updated_at"))
    if with_change:
        change = F.when(~take_new, F.lit(None)).when(F.col("s_order_id").isNull(), F.lit("insert")).otherwise(
            F.lit("update"))
        out += [change.alias("change"), F.col("s_event_type").alias("old_event_type"),
                F.col("s_event_time").alias("old_event_time")]
    return j.select(*out)


def merge_into_table(spark: SparkSession, path: str, incoming: DataFrame,
                     run_time: dt.datetime | None = None) -> DataFrame:
    """Merge ``incoming`` into the Parquet state table at ``path`` in place.

    The merged rows are checkpointed to the shared checkpoint folder first,
    which cuts their lineage from the files about to be replaced; a failure
    while overwriting leaves the checkpoint to recover from."""
    checkpoint_root(spark)
    stored = spark.read.schema(STATE_SCHEMA).parquet(path)
    merged = merge_state(stored, incoming, run_time).checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(STATE_SCHEMA).parquet(path)


def seed_state_table(spark: SparkSession, folder: str) -> str:
    """A writable state table seeded from the snapshot in ``folder``."""
    path = run_folder(spark, "state", "order_state")
    order_state(spark, folder).write.mode("overwrite").parquet(path)
    return path


def incoming_state(spark: SparkSession, folder: str) -> DataFrame:
    """The log's current state of each order with an order id."""
    return current_orders(spark, folder).where(F.col("order_id").isNotNull())


def upsert_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log's latest event per order into the stored order state,
    never letting an older event overwrite a newer state."""
    path = seed_state_table(spark, folder)
    return merge_into_table(spark, path, incoming_state(spark, folder))


def order_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders a merge of the log into the stored state inserts or updates,
    with old and new status."""
    merged = merge_state(order_state(spark, folder), incoming_state(spark, folder), with_change=True)
    return merged.where(F.col("change").isNotNull()).select(
        "order_id", "change", "old_event_type", "old_event_time",
        F.col("event_type").alias("new_event_type"), F.col("event_time").alias("new_event_time"))


def resume_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per streaming output and partition: the last committed batch, the
    offset it resumes from and the messages still to read."""
    offsets = checkpoint_offsets(spark, folder)
    log = order_log(spark, folder).select("partition", "offset")
    names = [r[0] for r in offsets.select("query_name").distinct().collect()]
    partitions = offsets.select("partition").union(log.select("partition")).distinct()
    grid = partitions.withColumn("query_name", F.explode(F.array(*[F.lit(n) for n in names])))
    last = offsets.groupBy("query_name", "partition").agg(F.max(F.struct("batch_id", "end_offset")).alias("_last"))
    first = log.groupBy("partition").agg(F.min("offset").alias("_first"))
    positions = grid.join(last, ["query_name", "partition"], "left").join(first, "partition", "left").select(
        "query_name", "partition", F.col("_last.batch_id").alias("last_batch_id"),
        F.coalesce(F.col("_last.end_offset"), F.col("_first")).alias("next_offset"))
    positions = computed_once(positions)
    ahead = log.join(positions, "partition").where(F.col("offset") >= F.col("next_offset"))
    remaining = ahead.groupBy("query_name", "partition").agg(F.count(F.lit(1)).alias("remaining"))
    return positions.join(remaining, ["query_name", "partition"], "left").select(
        "query_name", "partition", "last_batch_id", "next_offset",
        F.coalesce("remaining", F.lit(0)).cast("long").alias("remaining"))
