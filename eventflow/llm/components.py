"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import saved


def _lowest(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and those it links to."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("_a"), F.least("a", "m").alias("m"))


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots, the
    smallest nodes of their components.

    Alternates two steps until the links form stars: every node links its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Each round halves long chains and adds no links; each is written to the
    shared folder before the next.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.where("b > a").join(_lowest(both), F.col("a") == F.col("_a"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = _lowest(larger)
        smaller = larger.join(lowest, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(smaller.unionByName(lowest.select(F.col("_a").alias("a"), F.col("m").alias("b")))
                      .where("a <> b").distinct())
