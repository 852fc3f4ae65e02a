"""Message codec: payload bytes to typed transaction columns, and ledger rows back to JSON.

``inspect_messages`` parses each payload once and derives every per-message fact the other
operators need (decoded fields, conformed types, missing keys, first failing check). It is a
narrow projection: it never shuffles, and Catalyst prunes the facts a caller does not select.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.functions import money, payload, timetext
from cardstream.schema import (
    LOCATION_MAX_CHARS,
    MERCHANT_MAX_CHARS,
    MESSAGE_FIELDS,
    TRANSACTION_TYPE_MAX_CHARS,
)

POSITION = ("partition", "offset")
DECODED_FIELDS = MESSAGE_FIELDS

# Ledger checks in the order they are applied; a message is rejected with the first failure.
REJECT_REASONS = (
    "malformed",
    "missing_key",
    "transaction_id",
    "account_id",
    "amount",
    "merchant",
    "timestamp",
    "location",
    "transaction_type",
)


def _fits(name: str, limit: int) -> Column:
    """Whether a decoded text is there and has at most ``limit`` characters."""
    return F.coalesce(F.char_length(name) <= limit, F.lit(False))


def inspect_messages(messages: DataFrame, quoted_numbers: bool = False) -> DataFrame:
    """Every message with its decoded, conformed and checked columns.

    Input columns: ``partition``, ``offset``, ``log_time``, ``value`` (the log envelope).
    Output adds: ``is_object``, the seven decoded fields (``amount`` as DOUBLE,
    ``timestamp`` as text), ``amount_cents`` DECIMAL(10,2), ``wall_time`` TIMESTAMP_NTZ,
    ``event_time`` TIMESTAMP, ``missing_keys`` and ``reject_reason`` (null when valid).
    With ``quoted_numbers`` the ids and the amount may also be numbers sent as text.
    """
    value, mark = F.col("value"), F.col("_mark")
    envelope = (*POSITION, "log_time", "value")
    marked = messages.select(*envelope, payload.end_mark(value).alias("_mark"))
    elements = marked.select(*envelope, "_mark", payload.parse_elements(value, mark).alias("_elements"))
    parsed = elements.select(*envelope, payload.payload_object(value, F.col("_elements"), mark).alias("_p"))
    p = F.col("_p")
    v = {name: p[name] for name in MESSAGE_FIELDS}
    written = payload.written_decimal(value, "amount")
    if quoted_numbers:
        written = F.coalesce(payload.json_string(v["amount"]).try_cast("decimal(38,2)"), written)
        v |= {name: payload.unquoted_number(v[name]) for name in ("transaction_id", "account_id", "amount")}

    decoded = parsed.select(
        *envelope,
        p.isNotNull().alias("_parsed"),
        payload.json_int32(v["transaction_id"]).alias("transaction_id"),
        payload.json_int32(v["account_id"]).cast("int").alias("account_id"),
        payload.json_double(v["amount"]).alias("amount"),
        payload.json_string(v["merchant"]).alias("merchant"),
        payload.json_string(v["timestamp"]).alias("timestamp"),
        payload.json_string(v["location"]).alias("location"),
        payload.json_string(v["transaction_type"]).alias("transaction_type"),
        money.to_cents(payload.json_decimal(v["amount"], written)).alias("amount_cents"),
        F.when(p.isNotNull(), payload.missing_keys(value, v)).alias("missing_keys"),
        payload.is_json_null(v["location"]).alias("_no_location"),
        payload.is_json_null(v["transaction_type"]).alias("_no_type"),
        F.spark_partition_id().alias("_task"),
    )
    # "_task >= 0" always holds. As it is not deterministic, Catalyst keeps filters on decoded
    # columns above that projection; below it, they would decode every payload a second time.
    is_object = F.col("_parsed") & (F.col("_task") >= 0)
    ts_text = F.col("timestamp")
    wall = timetext.wall_clock(ts_text)
    reason = (
        F.when(~is_object, F.lit("malformed"))
        .when(F.size("missing_keys") > 0, F.lit("missing_key"))
        .when(F.col("transaction_id").isNull(), F.lit("transaction_id"))
        .when(F.col("account_id").isNull(), F.lit("account_id"))
        .when(F.col("amount_cents").isNull(), F.lit("amount"))
        .when(~_fits("merchant", MERCHANT_MAX_CHARS), F.lit("merchant"))
        .when(wall.isNull(), F.lit("timestamp"))
        .when(~F.col("_no_location") & ~_fits("location", LOCATION_MAX_CHARS), F.lit("location"))
        .when(~F.col("_no_type") & ~_fits("transaction_type", TRANSACTION_TYPE_MAX_CHARS), F.lit("transaction_type"))
    )
    return decoded.select(
        *envelope,
        is_object.alias("is_object"),
        *DECODED_FIELDS,
        "amount_cents",
        wall.alias("wall_time"),
        timetext.event_instant(ts_text).alias("event_time"),
        "missing_keys",
        reason.alias("reject_reason"),
    )


def decode_transactions(messages: DataFrame) -> DataFrame:
    """The seven payload fields of every message, keyed by log position.

    A payload that is not UTF-8 JSON holding an object has ``corrupt`` true and null fields.
    Otherwise each field takes its key's value when it has the right JSON kind (integers in
    32-bit range for the ids, any number for ``amount``, strings for the text fields) and is
    null when the key is missing, null, or of another kind. ``timestamp`` stays text.
    """
    return inspect_messages(messages).select(
        *POSITION, *DECODED_FIELDS, (~F.col("is_object")).alias("corrupt")
    )


def with_event_time(messages: DataFrame) -> DataFrame:
    """Decoded fields plus ``event_time``, the timestamp text read as a UTC instant."""
    return inspect_messages(messages).select(*POSITION, *DECODED_FIELDS, "event_time")


def require_keys(messages: DataFrame) -> DataFrame:
    """Which of the seven keys each payload object lacks, in canonical order; null if no object."""
    return inspect_messages(messages).select(*POSITION, "missing_keys")


def conform_types(messages: DataFrame) -> DataFrame:
    """Payload objects with amounts rounded to cents and timestamp text as wall-clock time."""
    return (
        inspect_messages(messages)
        .where("is_object")
        .select(*POSITION, *conformed_fields())
    )


def conformed_fields() -> list[Column]:
    """The seven message fields in their stored types, from ``inspect_messages`` columns."""
    return [
        F.col("transaction_id"),
        F.col("account_id"),
        F.col("amount_cents").alias("amount"),
        F.col("merchant"),
        F.col("wall_time").alias("timestamp"),
        F.col("location"),
        F.col("transaction_type"),
    ]


def transaction_json(df: DataFrame) -> Column:
    """UTF-8 JSON text of the seven message fields of a ledger-shaped frame.

    Nulls are written as JSON null, amounts as exact decimal numbers and timestamps with all
    six fraction digits and no zone, so decoding the text gives back the same row.
    """
    record = F.struct(*[F.col(name) for name in MESSAGE_FIELDS])
    return F.to_json(
        record,
        {"ignoreNullFields": "false", "timestampNTZFormat": timetext.MESSAGE_TIMESTAMP_FORMAT},
    )


def encode_transactions(ledger: DataFrame) -> DataFrame:
    """One JSON message text per ledger row, keyed by transaction id."""
    return ledger.select("transaction_id", transaction_json(ledger).alias("value"))
