"""Intermediate tables of the text operators."""

import time

from pyspark.sql import functions as F

from eventflow.llm.storage import saved


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_shuffled_data_is_gone_once_a_table_is_saved(spark):
    before = shuffle_files(spark)
    table = saved(spark.range(1000).repartition(4, "id").withColumn("text", F.col("id").cast("string")))
    deadline = time.time() + 10
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000
