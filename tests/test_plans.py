"""Physical plan checks: no Python evaluation and no cross joins anywhere,
columns are pruned at the scans, date filters prune folders, top-k keeps rows
per task, and dedupe combines copies before its one shuffle."""

import pytest

from tables import folder
from eventflow.plans import approx, archive, lateness, log, orders, outputs, quality, state

PLANS = [
    quality.parse_order_messages, quality.trace_order_messages, quality.reject_reason_counts,
    quality.field_null_counts, quality.unknown_event_types, orders.dedupe_order_events, orders.current_orders,
    orders.order_status_counts, orders.event_counts_by_window_type, orders.cancellation_ratio_by_window,
    orders.product_value_by_window, orders.customer_value_hourly, orders.daily_customer_value,
    orders.top_customers_by_day, orders.customer_order_summary, orders.order_event_sequence,
    lateness.arrival_delay_stats, lateness.future_events, lateness.conflicting_duplicates,
    lateness.watermark_delay_sweep, orders.order_lifecycle_violations, orders.cancellation_latency_by_day,
    log.partition_offset_ranges, log.offset_gaps, log.ingest_rate_by_minute, log.resend_counts,
    approx.approx_distinct_orders_by_window, approx.approx_order_value_percentiles,
    state.order_state_changes, archive.parse_archived_lines, archive.duplicate_archive_files,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", PLANS, ids=lambda p: p.__name__)
def test_no_python_or_cross_join_in_plan(spark, plan):
    text = _plan(plan(spark, folder("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark):
    text = _plan(log.partition_offset_ranges(spark, folder("sf0.001")))
    assert "ReadSchema: struct<key:binary,value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in text
    text = _plan(orders.current_orders(spark, folder("sf0.001")))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in text


def test_date_filter_prunes_partitions(spark):
    df = outputs.partitioned_roundtrip(spark, folder("sf0.001"))
    text = _plan(df)
    assert "PartitionFilters: [isnotnull(date" in text and "(date" in text
    files = {r[0] for r in df.selectExpr("_metadata.file_path").distinct().collect()}
    assert files and all("date=2026-03-02" in f for f in files)


def test_top_k_is_limited_before_the_shuffle(spark):
    assert "WindowGroupLimit" in _plan(orders.top_customers_by_day(spark, folder("sf0.001")))


def test_dedupe_combines_copies_before_one_shuffle(spark):
    text = _plan(orders.dedupe_order_events(spark, folder("sf0.001")))
    assert text.count("Exchange hashpartitioning(order_id") == 1
    assert "partial_min" in text
