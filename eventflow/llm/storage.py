"""Intermediate tables, kept where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventflow.session import run_folder

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """The table written once to the shared checkpoint folder and read back,
    so that later steps neither compute it again nor lose it with an
    executor.  What was shuffled for it leaves the executors' disks once the
    table is written."""
    spark = df.sparkSession
    path = run_folder(spark, "llm")
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.mode("append").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
