"""Small derived tables that several steps of a plan read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventflow.session import run_folder


def computed_once(small: DataFrame) -> DataFrame:
    """``small`` computed now and written to the shared checkpoint folder, so
    that every step reads the same rows.  How to join it is left to Spark, which
    goes by its written size: while that is small, the other side of a join
    stays where it is."""
    spark = small.sparkSession
    path = run_folder(spark, "once")
    small.write.mode("append").parquet(path)
    return spark.read.schema(small.schema).parquet(path)
