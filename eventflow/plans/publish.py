"""Encoding events back into JSON messages for a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.codec import encode_event
from eventflow.plans.orders import kept_events
from eventflow.session import run_folder
from eventflow.sources.kafka import write_messages


def encoded(events: DataFrame) -> DataFrame:
    """(order_id, event_time, value): each event as a JSON message value."""
    return events.select("order_id", "event_time", encode_event().alias("value"))


def publish_order_events(spark: SparkSession, folder: str, servers: str | None = None,
                         topic: str = "order_events_clean") -> DataFrame:
    """Encode the deduplicated events as JSON messages and publish them,
    unkeyed, to ``topic`` (a Kafka topic when ``servers`` is given, else a
    folder of messages in the Kafka record shape)."""
    messages = encoded(kept_events(spark, folder))
    target = None if servers else run_folder(spark, "topics", topic)
    write_messages(messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")),
                   topic, servers=servers, folder=target)
    return messages
