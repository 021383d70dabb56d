"""Reading written outputs back: a repeatable preview and a pruned read of
one date."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.plans.orders import latest_orders_by_window


def output_sample(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of latest_orders by window start, then order id
    (NULL first), read back from the written table."""
    table = latest_orders_by_window(spark, folder)
    return table.orderBy(F.col("window_start").asc(), F.col("order_id").asc_nulls_first()).limit(n)


def partitioned_roundtrip(spark: SparkSession, folder: str, day: str = "2026-03-02") -> DataFrame:
    """latest_orders written with one folder per date, read back for one day;
    the filter on the partition column prunes every other folder."""
    table = latest_orders_by_window(spark, folder)
    return table.where(F.col("date") == F.lit(dt.date.fromisoformat(day)))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def audit_outputs(spark: SparkSession, paths: dict[str, str], schemas: dict[str, str]) -> DataFrame:
    """Each output as 'missing' (no folder), 'unreadable' (fails to read with
    its schema), 'empty' or 'populated', with its row count, and an overall
    status: 'all' populated, 'some' or 'none'."""
    rows = []
    for name, path in paths.items():
        if not _exists(spark, path):
            rows.append((name, "missing", None))
            continue
        try:
            table = spark.read.schema(schemas[name]).parquet(path)
            # Counting every column reads it, and so finds one of another type.
            n = table.agg(F.count(F.lit(1)), *(F.count(c) for c in table.columns)).first()[0]
        except Exception:
            rows.append((name, "unreadable", None))
            continue
        rows.append((name, "empty" if n == 0 else "populated", n))
    table = spark.createDataFrame(rows, "output STRING, status STRING, rows BIGINT")
    populated = sum(1 for r in rows if r[1] == "populated")
    overall = "all" if populated == len(rows) else ("some" if populated else "none")
    return table.withColumn("overall", F.lit(overall))


PREVIEW_SCHEMA = ("output STRING, position INT, window_start TIMESTAMP, window_end TIMESTAMP, order_id STRING, event_time TIMESTAMP, "
                  "customer_id STRING, product_id STRING, event_type STRING, quantity INT, price DOUBLE, total_order_value DOUBLE, "
                  "cancelled_count BIGINT, date DATE")


def preview_outputs(spark: SparkSession, paths: dict[str, str], schemas: dict[str, str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of each output by window start, then order or
    customer (NULL first).  Outputs that are missing, unreadable or empty give
    no rows; columns that an output lacks are NULL."""
    rows = spark.createDataFrame([], PREVIEW_SCHEMA)
    populated = audit_outputs(spark, paths, schemas).where("status = 'populated'").collect()  # one row an output
    for name in (r["output"] for r in populated):
        table = spark.read.schema(schemas[name]).parquet(paths[name])
        keys = [F.asc_nulls_first(c) for c in ("window_start", "order_id", "customer_id") if c in table.columns]
        first = table.orderBy(*keys).limit(n)
        rows = rows.unionByName(first.select(F.lit(name).alias("output"), F.row_number().over(Window.orderBy(*keys)).alias("position"), "*"),
                                allowMissingColumns=True)
    return rows


def files_by_date(spark: SparkSession, paths: dict[str, str], schemas: dict[str, str]) -> DataFrame:
    """Data files and rows per date partition of each written table."""
    parts = []
    for name, path in paths.items():
        t = spark.read.schema(schemas[name]).parquet(path)
        parts.append(t.groupBy("date").agg(F.count_distinct(F.col("_metadata.file_path")).alias("files"),
                                           F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), "date", "files", "rows"))
    return reduce(DataFrame.unionByName, parts)


def freshness(spark: SparkSession, paths: dict[str, str], schemas: dict[str, str],
              watermark: dt.datetime | None) -> DataFrame:
    """Per output: the newest window end written, the stream's watermark and
    the lag between them in seconds."""
    wm = F.lit(watermark).cast("timestamp")
    parts = [spark.read.schema(schemas[name]).parquet(path).agg(F.max("window_end").alias("last_window_end"))
             .select(F.lit(name).alias("output"), "last_window_end") for name, path in paths.items()]
    out = reduce(DataFrame.unionByName, parts).withColumn("watermark", wm)
    return out.withColumn("lag_s", (F.unix_micros("watermark") - F.unix_micros("last_window_end")) / F.lit(1e6))
