"""Corrected and compacted dates of a table that a stream goes on appending to.

The stream's own folder is left as it is.  New data of whole dates is written
beside it, and a small list of the dates replaced so far makes it the table's
content: a reader takes the newest list that was written whole.  A run that is
interrupted leaves files that no list names, and readers never see half a change.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LIST_SCHEMA = "date DATE, folder STRING, files INT, closed TIMESTAMP"


def committed(spark: SparkSession, folder: str, name: str = "version") -> list[int]:
    """Numbers n of the folders ``<folder>/<name>=<n>`` that were written whole."""
    return [n for n, whole in _numbered(spark, folder, name) if whole]


def _numbered(spark: SparkSession, folder: str, name: str) -> list[tuple[int, bool]]:
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    paths = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    return sorted((int(p.getName().split("=", 1)[1]), fs.exists(p.suffix("/_SUCCESS")))
                  for p in paths if p.getName().startswith(f"{name}="))


class DatedTable:
    """A table with one folder per date, whose dates can be replaced.

    ``stream`` is the folder that a streaming job appends to, ``path`` the one
    for replaced dates.  A replaced date is known up to ``closed``, the end of
    its last final window: rows that the stream appends later belong to later
    windows and are read with it.  Files of earlier versions stay.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, stream: str):
        self.spark, self.path, self.schema, self.stream = spark, path.rstrip("/"), schema, stream

    def replaced(self) -> DataFrame:
        """The dates replaced so far, with their folder and number of files."""
        versions = committed(self.spark, f"{self.path}/lists")
        if not versions:
            return self.spark.createDataFrame([], LIST_SCHEMA)
        return self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.path}/lists/version={versions[-1]}")

    def read(self, *extra: Column) -> DataFrame:
        """The table's rows as they stand, with ``extra`` columns of the scan."""
        # Few rows, sent to the table's: those of a day never meet in one task.
        dates = F.broadcast(self.replaced().select(F.col("date").alias("_date"), "folder", "closed"))
        same = F.col("date").eqNullSafe(F.col("_date"))
        rows = (self.spark.read.schema(self.schema).parquet(self.stream).select("*", *extra).join(dates, same, "left")
                .where(F.col("closed").isNull() | (F.col("window_end") > F.col("closed"))).drop(*dates.columns))
        for (folder,) in dates.select("folder").distinct().collect():  # one for each change of the table
            part = self.spark.read.schema(self.schema).parquet(folder).select("*", *extra)
            rows = rows.unionByName(part.join(F.broadcast(dates.where(F.col("folder") == F.lit(folder))), same, "left_semi"))
        return rows

    def files(self) -> DataFrame:
        """(date, rows, files, bytes) of the files that hold each date's rows."""
        rows = self.read(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"))
        by_file = rows.groupBy("date", "_file", "_size").agg(F.count(F.lit(1)).alias("_rows"))
        return by_file.groupBy("date").agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("_size").alias("bytes"))

    def replace(self, rows: DataFrame, files: dict, closed) -> None:
        """Make ``rows`` the content of the dates in ``files``, which says how
        many files each gets at most; other dates stay as they are.  ``closed``
        is the end of the last window that the table is complete for."""
        if not files:
            return
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        first, slots = 0, []
        for date, n in files.items():
            slots.append((date, first, n))
            first += n
        slots = self.spark.createDataFrame(slots, "_date DATE, _first INT, _n INT")
        order = [c for c in rows.columns if c != "date"]
        placed = (rows.join(F.broadcast(slots), F.col("date").eqNullSafe(F.col("_date")))
                  .withColumn("_file", F.col("_first") + F.pmod(F.xxhash64(*order), F.col("_n")).cast("int")))
        # Each file has a task of its own, which so never sorts more than one file's rows.
        (placed.repartitionById(first, F.col("_file")).sortWithinPartitions("date", *order[:2]).drop("_date", "_first", "_n", "_file")
         .write.partitionBy("date").parquet(folder))
        dates = self.spark.createDataFrame([(date, folder, n, closed) for date, n in files.items()], LIST_SCHEMA)
        kept = self.replaced().join(dates.select(F.col("date").alias("_date")), F.col("date").eqNullSafe(F.col("_date")), "left_anti")
        versions = [n for n, _ in _numbered(self.spark, f"{self.path}/lists", "version")]
        kept.unionByName(dates).coalesce(1).write.parquet(f"{self.path}/lists/version={max(versions, default=-1) + 1}")


def files_for(sizes: Iterable, target_bytes: int) -> dict:
    """For (date, files, bytes) rows: dates that hold more files than their
    size needs, with the number they need."""
    needed = {r["date"]: min(r["files"], 1 + r["bytes"] // target_bytes) for r in sizes}
    return {r["date"]: needed[r["date"]] for r in sizes if needed[r["date"]] < r["files"]}
