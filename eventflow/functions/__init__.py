"""Column-level functions: the JSON event codec and event-time helpers."""

from eventflow.functions.codec import (
    CANCELLED,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    KNOWN_EVENT_TYPES,
    REJECT_REASONS,
    decode_event,
    decode_event_fields,
    encode_event,
    parse_instant,
    payload_text,
    reject_reason,
)
from eventflow.functions.time import arrival_batch, epoch_floor, seconds_between, utc_date

__all__ = [
    "CANCELLED", "EVENT_FIELDS", "EVENT_SCHEMA", "KNOWN_EVENT_TYPES", "REJECT_REASONS",
    "decode_event", "decode_event_fields", "encode_event", "parse_instant", "payload_text",
    "reject_reason", "arrival_batch", "epoch_floor", "seconds_between", "utc_date",
]
