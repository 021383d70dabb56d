"""Command line: ``spark-submit -m eventflow <command> ...`` or ``python -m eventflow``.

Commands:
  stream    run the three-output order job from Kafka or a folder of log files
  backfill  rebuild the windowed tables from the JSON-lines archive
  audit     report the status and row count of each written output
  query     run a batch plan over a folder of tables and write or show it
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventflow.plans import (
    approx,
    archive,
    backlog,
    ledger,
    lateness,
    log,
    orders,
    outputs,
    publish,
    quality,
    repair,
    state,
)
from eventflow.session import use_utc
from eventflow.sources.files import OUTPUT_SCHEMAS
from eventflow.sources.kafka import folder_stream, kafka_stream
from eventflow.streaming.job import OUTPUT_NAMES, OrderStreamJob

PLAN_MODULES = (quality, orders, lateness, log, approx, state, archive, outputs, publish, ledger, backlog, repair)


def find_plan(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventflow")
    sub = parser.add_subparsers(dest="command", required=True)
    s = sub.add_parser("stream")
    s.add_argument("--servers"), s.add_argument("--topic", default="order_events")
    s.add_argument("--folder", help="folder of log files in the Kafka record shape, instead of Kafka")
    s.add_argument("--output", required=True), s.add_argument("--checkpoints", required=True)
    s.add_argument("--trigger-seconds", type=int, default=30)
    s.add_argument("--available-now", action="store_true", help="consume what is there, then stop")
    s.add_argument("--max-offsets-per-trigger", type=int)
    s.add_argument("--rocksdb", action="store_true", help="keep state in RocksDB")
    b = sub.add_parser("backfill")
    b.add_argument("--tables", required=True), b.add_argument("--target", required=True)
    a = sub.add_parser("audit")
    a.add_argument("--output", required=True)
    q = sub.add_parser("query")
    q.add_argument("name"), q.add_argument("--tables", required=True), q.add_argument("--out")
    args = parser.parse_args(argv)

    spark = use_utc(SparkSession.builder.appName(f"eventflow-{args.command}").getOrCreate())
    if args.command == "stream":
        def source():
            if args.folder:
                return folder_stream(spark, args.folder)
            return kafka_stream(spark, args.servers, args.topic, max_offsets_per_trigger=args.max_offsets_per_trigger)

        trigger = {"availableNow": True} if args.available_now else {"processingTime": f"{args.trigger_seconds} seconds"}
        job = OrderStreamJob(spark, source, args.output, args.checkpoints, trigger=trigger, rocksdb_state=args.rocksdb)
        job.start()
        try:
            job.await_all() if args.available_now else job.await_any()
        finally:
            job.stop()
    elif args.command == "backfill":
        archive.backfill_order_tables(spark, args.tables, args.target).show(200, truncate=False)
    elif args.command == "audit":
        paths = {n: f"{args.output.rstrip('/')}/{n}" for n in OUTPUT_NAMES}
        outputs.audit_outputs(spark, paths, OUTPUT_SCHEMAS).show(truncate=False)
    else:
        df = find_plan(args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
