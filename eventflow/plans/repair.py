"""Rescuing rejected messages that are damaged only in notation."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.codec import EVENT_COLUMNS, payload_text, wire_struct
from eventflow.plans.quality import validated
from eventflow.session import run_folder
from eventflow.sources.kafka import write_messages
from eventflow.sources.tables import lift_decoded, order_log

#: A number in quotes after one of the two keys that hold numbers.
QUOTED_NUMBER = r'(?<!\\)("(?:quantity|price)"\s*:\s*)"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"'
#: The text after the key event_type, with its quotes.
EVENT_TYPE = r'(?<!\\)("event_type"\s*:\s*)"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def repaired_text(text: Column, event_type: Column) -> Column:
    """A JSON object's text with quoted numbers unquoted, and with its event
    type (``event_type``, as decoded) in capitals and without white space around it.
    Everything else stays as written."""
    clean = F.translate(F.trim(event_type, F.lit(" \t\r\n")), string.ascii_lowercase, string.ascii_uppercase)
    quoted = F.regexp_replace(F.to_json(F.array(clean)), r"^\[|\]$", "")
    # In a replacement, backslashes and dollar signs need one in front.
    quoted = F.regexp_replace(quoted, r"([\\$])", r"\\$1")
    text = F.regexp_replace(text, QUOTED_NUMBER, "$1$2")
    return F.when(event_type.isNull(), text).otherwise(F.regexp_replace(text, F.lit(EVENT_TYPE), F.concat(F.lit("$1"), quoted)))


def repaired_messages(log: DataFrame) -> DataFrame:
    """Rejected messages with their reason, the repaired text, the reason that
    remains (NULL if it is now valid) and its decoded fields."""
    rejects = validated(log).where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    text = payload_text(F.col("value"))
    rejects = rejects.withColumn("repaired", repaired_text(text, wire_struct(text)["event_type"]))
    return lift_decoded(rejects, ["partition", "offset", "value", "reason", "repaired"], F.col("repaired"), "remaining_reason")


def repair_rejected_messages(spark: SparkSession, folder: str, servers: str | None = None,
                             topic: str = "order_events") -> DataFrame:
    """Repair rejected messages, publish those that are now valid to ``topic``
    (a folder, without ``servers``), and keep the others in quarantine with
    the reason that remains; returns every rejected message's outcome."""
    path = run_folder(spark, "tables", "repaired_messages")
    valid = F.col("remaining_reason").isNull()
    repaired_messages(order_log(spark, folder)).withColumn(
        "status", F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine"))).write.partitionBy("status").mode("append").parquet(path)
    rows = spark.read.parquet(path)
    messages = rows.where("status = 'valid'").select(F.lit(None).cast("binary").alias("key"), F.col("repaired").cast("binary").alias("value"))
    write_messages(messages, topic, servers=servers, folder=None if servers else run_folder(spark, "topics", topic))
    return rows.select("partition", "offset", "reason", "remaining_reason", *(F.when(valid, F.col(c)).alias(c) for c in EVENT_COLUMNS))
