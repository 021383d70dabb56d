"""Readers for the order log, the JSON-lines archive and state tables, plus
Kafka and file connectors for streaming."""

from eventflow.sources.tables import (
    archive_lines,
    checkpoint_offsets,
    decoded_archive,
    decoded_log,
    order_log,
    order_state,
    read_table,
)

__all__ = ["archive_lines", "checkpoint_offsets", "decoded_archive", "decoded_log", "order_log",
           "order_state", "read_table"]
