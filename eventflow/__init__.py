"""eventflow: event-time analytics for order events on Spark tables and streams.

The library decodes JSON order events from a message log or JSON-lines files,
removes resends and late arrivals, tracks the latest state of each order,
computes windowed totals and counts, and writes date-partitioned Parquet.  The
same DataFrame operators serve batch backfills and Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
