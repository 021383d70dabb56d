import datetime as dt

from pyspark.sql import functions as F

from tables import folder
from eventflow.plans import archive
from eventflow.sources.files import OUTPUT_SCHEMAS


def test_duplicate_files_on_made_up_listing(spark, monkeypatch):
    t1, t2 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 2, 1)
    # Made-up listing: a.jsonl listed twice, its copy under another name, and an unrelated file.
    rows = [("a.jsonl", 1, "x", t1), ("a.jsonl", 2, "y", t1), ("a.jsonl", 1, "x", t1), ("a.jsonl", 2, "y", t1),
            ("a (1).jsonl", 1, "x", t2), ("a (1).jsonl", 2, "y", t2),
            ("b.jsonl", 1, "x", t1)]
    df = spark.createDataFrame(rows, "file_path string, line_number int, line string, modified_at timestamp")
    monkeypatch.setattr(archive, "archive_lines", lambda spark, folder: df)
    got = {r["file_path"]: (r["listings"], r["lines"], r["original"])
           for r in archive.duplicate_archive_files(spark, "unused").collect()}
    assert got == {"a.jsonl": (2, 2, "a.jsonl"), "a (1).jsonl": (1, 2, "a.jsonl")}


def test_validate_archived_lines_marks_blank(spark):
    reasons = {r["reason"] for r in archive.validate_archived_lines(spark, folder("odd")).collect()}
    assert "blank" in reasons and "empty_payload" not in reasons


def test_backfill_rerun_gives_identical_tables(spark, tmp_path):
    target = str(tmp_path / "tables")
    first = sorted(tuple(r) for r in archive.backfill_order_tables(spark, folder("odd"), target).collect())
    snapshot = spark.read.schema(OUTPUT_SCHEMAS["latest_orders"]).parquet(f"{target}/latest_orders").collect()
    second = sorted(tuple(r) for r in archive.backfill_order_tables(spark, folder("odd"), target).collect())
    assert first == second
    again = spark.read.schema(OUTPUT_SCHEMAS["latest_orders"]).parquet(f"{target}/latest_orders").collect()
    assert sorted(map(tuple, snapshot), key=str) == sorted(map(tuple, again), key=str)


def test_backfill_replaces_only_its_dates(spark, tmp_path):
    target = str(tmp_path / "tables")
    other = spark.createDataFrame([(dt.datetime(2020, 1, 1), 3)], "window_start timestamp, cancelled_count bigint")
    other = other.select("window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
                         "cancelled_count", F.to_date("window_start").alias("date"))
    other.write.partitionBy("date").parquet(f"{target}/cancelled_orders")
    archive.backfill_order_tables(spark, folder("odd"), target)
    kept = spark.read.schema(OUTPUT_SCHEMAS["cancelled_orders"]).parquet(f"{target}/cancelled_orders").where(
        "date = date'2020-01-01'").count()
    assert kept == 1
