"""Parquet datasets laid out in one folder per date, for batch and stream.

Writers sort nothing and collect nothing: each task writes its own files.
Readers pass the table's schema, so an empty or half-written dataset reads as
empty rather than failing on schema inference, and a filter on the partition
column prunes folders before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LATEST_ORDERS_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, order_id STRING, event_time TIMESTAMP, "
                        "customer_id STRING, product_id STRING, event_type STRING, quantity INT, price DOUBLE, "
                        "date DATE")
CUSTOMER_VALUE_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, customer_id STRING, "
                         "total_order_value DOUBLE, date DATE")
CANCELLED_ORDERS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, cancelled_count BIGINT, date DATE"

# The three windowed output tables and their schemas.
OUTPUT_SCHEMAS = {
    "latest_orders": LATEST_ORDERS_SCHEMA,
    "customer_value": CUSTOMER_VALUE_SCHEMA,
    "cancelled_orders": CANCELLED_ORDERS_SCHEMA,
}


def write_by_date(df: DataFrame, path: str, column: str = "date", replace: str = "all") -> None:
    """Write ``df`` as Parquet with one folder per ``column`` value.

    ``replace='all'`` overwrites the dataset; ``replace='dates'`` replaces only
    the dates present in ``df`` and leaves the others untouched, so a rerun of
    a backfill gives identical tables."""
    # Few files for each date, and several for a large one.
    writer = df.hint("rebalance", column).write.partitionBy(column).mode("overwrite")
    if replace == "dates":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_dataset(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a date-partitioned Parquet dataset with its declared schema."""
    return spark.read.schema(schema).parquet(path)
