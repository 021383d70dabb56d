"""Decoding, validating and encoding order events as JSON.

An order event is a flat JSON object with seven fields.  Decoding is
permissive, as a streaming source must be: a field that is absent, JSON
``null`` or of the wrong kind becomes NULL, and a payload that is not a JSON
object gives seven NULLs, but nothing ever raises.  Validation is the strict
path over the same parse: it names the first rule a payload breaks.

Everything here is a Column expression, so it runs inside whole-stage codegen
on the executors and works unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven payload fields, in the order the event tables list them.
EVENT_FIELDS = ("order_id", "customer_id", "product_id", "event_type", "quantity", "price", "event_time")
# The same fields in the order decoded rows carry them: key first.
EVENT_COLUMNS = ("order_id", "event_time", "customer_id", "product_id", "event_type", "quantity", "price")
ID_FIELDS = ("order_id", "customer_id", "product_id", "event_type")

# Event types that count as known; comparison is exact (case and spaces matter).
KNOWN_EVENT_TYPES = ("CREATED", "UPDATED", "CANCELLED")
CANCELLED = "CANCELLED"

# Reject reasons, in the order the rules are applied.
EMPTY_PAYLOAD = "empty_payload"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_EVENT_TIME = "bad_event_time"
UNKNOWN_EVENT_TYPE = "unknown_event_type"
BLANK = "blank"
REJECT_REASONS = (EMPTY_PAYLOAD, MALFORMED, MISSING_FIELD, BAD_EVENT_TIME, UNKNOWN_EVENT_TYPE)

_CORRUPT = "_corrupt_record"

# Fixed wire schema: ids and the raw time as text, quantity INT, price DOUBLE.
WIRE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ID_FIELDS]
    + [
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("event_time", T.StringType()),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

# Typed event fields after decoding.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

# from_json options: permissive, never infer, and no unquoted NaN/Infinity,
# so that a quoted "NaN" price is a wrong-kind value like any other string.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}
# One pair of braces around everything: nothing can follow the object.
_FLAT_OBJECT = r"\A\s*\{[^{}]*\}\s*\z"

# ISO-8601 instants accepted as event times: date, 'T' or space, time with up
# to six fraction digits, and an optional zone of 'Z' or +hh:mm / -hh:mm.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

# Writing event times back: UTC, all six fraction digits.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def payload_text(value: Column) -> Column:
    """The payload as text: binary message values are read as UTF-8."""
    return value.cast("string")


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a TIMESTAMP instant; anything else, or an impossible
    date, gives NULL.  Text without a zone is read as UTC whatever the session
    time zone is."""
    # In text of this form, only a zone can end in Z or have a sign sixth from the end.
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def one_value(text: Column) -> Column:
    """Whether nothing follows the first JSON value of a text.  Only text with
    inner braces is parsed for it, as a list that must then have one item."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return text.rlike(_FLAT_OBJECT) | F.coalesce(F.size(items) == 1, F.lit(False))


def wire_struct(text: Column) -> Column:
    """Permissive JSON parse against the fixed wire schema (no inference);
    NULL where the text is not one JSON value."""
    return F.when(one_value(text), F.from_json(text, WIRE_SCHEMA, JSON_OPTIONS))


def _typed_fields(wire: Column) -> list[Column]:
    return [wire[name].alias(name) for name in ID_FIELDS] + [
        wire["quantity"].alias("quantity"),
        wire["price"].alias("price"),
        parse_instant(wire["event_time"]).alias("event_time"),
    ]


def decode_event_fields(text: Column) -> list[Column]:
    """The seven typed event fields of a JSON payload, as columns.

    Strings are kept as received (case and white space too); a JSON value of
    another kind in a string field becomes its JSON text.  ``quantity`` takes
    JSON integers within INT, ``price`` any JSON number, ``event_time`` the
    instant its ISO-8601 text denotes.
    """
    fields = dict(zip(EVENT_FIELDS, _typed_fields(wire_struct(text))))
    return [fields[name] for name in EVENT_COLUMNS]


def typed_fields_of(wire: Column) -> list[Column]:
    """The seven typed fields, in row order, from an already parsed wire
    struct (see ``wire_struct``)."""
    fields = dict(zip(EVENT_FIELDS, _typed_fields(wire)))
    return [fields[name] for name in EVENT_COLUMNS]


def decode_event(text: Column) -> Column:
    """The seven typed event fields of a JSON payload, as one struct column."""
    return F.struct(*decode_event_fields(text))


def reject_reason(text: Column, blank_reason: str | None = None, wire: Column | None = None) -> Column:
    """The first validation rule the payload breaks, or NULL when it is valid.

    ``empty_payload``: NULL or empty text.  ``malformed``: not a JSON object,
    or a quantity or price of the wrong kind.  ``missing_field``: one of the
    seven fields absent or JSON null.  ``bad_event_time``: event_time not an
    ISO-8601 instant.  ``unknown_event_type``: not exactly one of the three
    known types.  With ``blank_reason``, text that is only white space gets
    that reason instead of ``malformed`` (as archive lines do).  ``wire`` is
    the payload already parsed by ``wire_struct``, to parse it only once.
    """
    wire = wire_struct(text) if wire is None else wire
    fields = _typed_fields(wire)
    empty = text.isNull() | (F.length(text) == 0)
    malformed = wire.isNull() | wire[_CORRUPT].isNotNull()
    missing = F.lit(False)
    for field in fields[:6]:
        missing = missing | field.isNull()
    missing = missing | wire["event_time"].isNull()
    rule = F.when(empty, F.lit(EMPTY_PAYLOAD if blank_reason is None else blank_reason))
    if blank_reason is not None:
        rule = rule.when(F.trim(text, F.lit(" \t\r\n")) == "", F.lit(blank_reason))
    return (
        rule.when(malformed, F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(fields[6].isNull(), F.lit(BAD_EVENT_TIME))
        .when(~wire["event_type"].isin(*KNOWN_EVENT_TYPES), F.lit(UNKNOWN_EVENT_TYPE))
    )


def encode_event(*, order_id="order_id", customer_id="customer_id", product_id="product_id",
                 event_type="event_type", quantity="quantity", price="price",
                 event_time="event_time") -> Column:
    """A JSON object of the seven fields; event_time in UTC with six fraction
    digits, so decoding it gives back the same instant.  NULL fields are
    written as JSON null."""
    cols = {
        "order_id": F.col(order_id), "customer_id": F.col(customer_id),
        "product_id": F.col(product_id), "event_type": F.col(event_type),
        "quantity": F.col(quantity), "price": F.col(price),
        "event_time": F.date_format(F.col(event_time), WIRE_TIME_FORMAT),
    }
    body = F.struct(*[c.alias(n) for n, c in cols.items()])
    return F.to_json(body, {"ignoreNullFields": "false"})
