"""Customer value with each order counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import utc_date
from eventflow.operators.windows import event_value, is_cancellation, tumbling
from eventflow.plans.orders import kept_events, sequence_events
from eventflow.session import run_folder
from eventflow.sources.files import read_dataset, write_by_date

LEDGER_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, customer_id STRING, value_added DOUBLE, "
                 "value_taken_back DOUBLE, date DATE")


def value_ledger(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Value added and taken back per customer and window.

    Each event sets its order's value: price x quantity, or 0 if it cancels
    the order.  The new value goes to the event's customer, and the order's
    former value is taken back from the customer whose event set it, both in
    the event's window.  Events without a type or, cancellations aside, without
    a value set none.  A busy order is read in slices of time (see
    ``sequence_events``)."""
    value = F.when(is_cancellation(), F.lit(0.0)).otherwise(event_value())
    valued = events.where(F.col("order_id").isNotNull() & F.col("event_type").isNotNull()).select(
        "order_id", "event_time", F.struct("customer_id", value.alias("value")).alias("entry")).where("entry.value is not null")
    now, before = F.col("entry"), F.col("previous_entry")
    entries = F.array(F.struct(now["customer_id"].alias("customer_id"), now["value"].alias("added"), F.lit(0.0).alias("taken")),
                      F.when(before.isNotNull(), F.struct(before["customer_id"].alias("customer_id"), F.lit(0.0).alias("added"),
                                                          before["value"].alias("taken"))))
    rows = sequence_events(valued, carry="entry").select("event_time", F.explode(F.array_compact(entries)).alias("_e"))
    out = rows.groupBy(tumbling("event_time", size).alias("window"), F.col("_e.customer_id").alias("customer_id")).agg(
        F.sum("_e.added").alias("value_added"), F.sum("_e.taken").alias("value_taken_back"))
    return out.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "customer_id",
                      "value_added", "value_taken_back").withColumn("date", utc_date(F.col("window_start")))


def customer_value_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Customer value per five-minute window with each order counted once:
    updates replace its earlier value, cancellations take it back."""
    path = run_folder(spark, "tables", "customer_value_ledger")
    write_by_date(value_ledger(kept_events(spark, folder)), path)
    return read_dataset(spark, path, LEDGER_SCHEMA)
