"""Small tables that several steps read."""

from pyspark.sql import functions as F

from eventflow.operators.joins import computed_once


def test_a_small_table_leaves_the_other_side_where_it_is(spark):
    log = spark.range(5_000_000).withColumn("batch", F.col("id") % 10)
    sizes = computed_once(log.groupBy("batch").agg(F.count("id").alias("n")))
    joined = log.join(sizes, "batch")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()
    assert {tuple(r) for r in sizes.collect()} == {(i, 500_000) for i in range(10)}
