"""Kafka connectors for the order topic, and their folder stand-ins.

With a broker, messages come from Spark's Kafka source and go to its sink;
the ``spark-sql-kafka-0-10`` package of the running Spark version must be on
the classpath.  Without one, a folder of Parquet files in the Kafka record
shape (key, value, topic, partition, offset, timestamp, timestampType) takes
the topic's place, read by the file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.sources.tables import LOG_SCHEMA


def kafka_source_options(servers: str, topic: str, fail_on_data_loss: bool = False,
                         max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of a subscription to ``topic`` from the earliest offsets.  With
    ``fail_on_data_loss`` False, missing offsets are skipped, not errors;
    ``max_offsets_per_trigger`` caps the batch size while a backlog drains."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest",
               "failOnDataLoss": str(fail_on_data_loss).lower()}
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return options


def kafka_stream(spark: SparkSession, servers: str, topic: str, fail_on_data_loss: bool = False,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of messages in the Kafka record shape."""
    options = kafka_source_options(servers, topic, fail_on_data_loss, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load().withColumnRenamed(
        "timestampType", "timestamp_type")


def folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of log files in the Kafka record shape, as a stream; each
    file is read once, in order of modification time."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_messages(messages: DataFrame, topic: str, servers: str | None = None, folder: str | None = None) -> None:
    """Publish (key, value) messages to ``topic``, or to ``folder``."""
    if servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        messages.write.mode("overwrite").parquet(folder)
