
from tables import folder
from eventflow.sources.files import OUTPUT_SCHEMAS, read_dataset
from eventflow.sources.kafka import kafka_source_options
from eventflow.sources.tables import archive_lines


def test_kafka_options_start_early_and_carry_on_past_loss():
    assert kafka_source_options("broker:9092", "order_events") == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "order_events",
        "startingOffsets": "earliest", "failOnDataLoss": "false"}
    strict = kafka_source_options("b:1", "t", fail_on_data_loss=True, max_offsets_per_trigger=10_000)
    assert strict["failOnDataLoss"] == "true" and strict["maxOffsetsPerTrigger"] == "10000"


def test_building_a_plan_starts_no_job(spark):
    from eventflow.plans.archive import parse_archived_lines

    archive_lines(spark, folder("sf0.001"))
    spark.sparkContext.setJobGroup("plan only", "")
    parse_archived_lines(spark, folder("sf0.001"))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan only")


def test_empty_dataset_reads_with_its_schema(spark, tmp_path):
    path = str(tmp_path / "empty")
    (tmp_path / "empty").mkdir()
    df = read_dataset(spark, path, OUTPUT_SCHEMAS["cancelled_orders"])
    assert df.count() == 0 and df.columns == ["window_start", "window_end", "cancelled_count", "date"]


def test_command_line_runs_a_plan(spark, tmp_path):
    from eventflow.__main__ import main

    out = str(tmp_path / "counts")
    assert main(["query", "table_row_counts", "--tables", folder("odd"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4
