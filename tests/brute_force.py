"""Plain-Python model of the message rules, used to check the Spark operators row by row.

It reads each payload with the standard library only, so it shares no code with the
library under test.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

FIELDS = ("transaction_id", "account_id", "amount", "merchant", "timestamp", "location",
          "transaction_type")
TS = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})"
    r"(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?"
)
INT32 = (-(2**31), 2**31 - 1)


def parse(value: bytes | None):
    """The payload object, or None when it is not UTF-8 JSON holding an object."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_float=Decimal, parse_constant=float)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _int32(x):
    if type(x) is int and INT32[0] <= x <= INT32[1]:
        return x
    return None


def _is_number(x):
    return type(x) in (int, float, Decimal)


def _double(x):
    return float(x) if _is_number(x) else None


def _cents(x):
    if not _is_number(x):
        return None
    if isinstance(x, float) and (math.isnan(x) or math.isinf(x)):
        return None
    d = Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 8 else None


def _text(x):
    return x if type(x) is str else None


def wall_clock(text):
    if type(text) is not str:
        return None
    m = TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    if zone and zone != "Z" and (int(zone[1:3]) > 23 or int(zone[4:6]) > 59):
        return None
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0),
                           int((frac or "").ljust(6, "0")))
    except ValueError:
        return None


def event_time(text):
    wall = wall_clock(text)
    if wall is None:
        return None
    zone = TS.fullmatch(text).group(8)
    shift = 0
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        shift = sign * (int(zone[1:3]) * 60 + int(zone[4:6]))
    return wall - dt.timedelta(minutes=shift)


def decode(value):
    """Decoded fields (amount as float, timestamp as text) and the corrupt flag."""
    obj = parse(value)
    if obj is None:
        return dict.fromkeys(FIELDS), True
    return {
        "transaction_id": _int32(obj.get("transaction_id")),
        "account_id": _int32(obj.get("account_id")),
        "amount": _double(obj.get("amount")),
        "merchant": _text(obj.get("merchant")),
        "timestamp": _text(obj.get("timestamp")),
        "location": _text(obj.get("location")),
        "transaction_type": _text(obj.get("transaction_type")),
    }, False


def missing_keys(value):
    obj = parse(value)
    return None if obj is None else [k for k in FIELDS if k not in obj]


def _nullable_text_ok(x, limit):
    return x is None or (type(x) is str and len(x) <= limit)


def reject_reason(value):
    obj = parse(value)
    if obj is None:
        return "malformed"
    if any(k not in obj for k in FIELDS):
        return "missing_key"
    if _int32(obj["transaction_id"]) is None:
        return "transaction_id"
    if _int32(obj["account_id"]) is None:
        return "account_id"
    if _cents(obj["amount"]) is None:
        return "amount"
    m = obj["merchant"]
    if not (type(m) is str and len(m) <= 100):
        return "merchant"
    if wall_clock(obj["timestamp"]) is None:
        return "timestamp"
    if not _nullable_text_ok(obj["location"], 100):
        return "location"
    if not _nullable_text_ok(obj["transaction_type"], 20):
        return "transaction_type"
    return None


def conformed(value):
    """Stored-type fields of a payload object (amount in cents, wall-clock timestamp)."""
    obj = parse(value)
    fields, _ = decode(value)
    return {
        **fields,
        "amount": _cents(obj.get("amount")),
        "timestamp": wall_clock(obj.get("timestamp")),
    }


def alert_candidate(value, threshold=3000.0, high=4000.0):
    """(rounded amount, reason) when the message raises an alert, else None."""
    obj = parse(value)
    if obj is None:
        return None
    if _int32(obj.get("transaction_id")) is None or _int32(obj.get("account_id")) is None:
        return None
    amount = obj.get("amount")
    cents = _cents(amount)
    if cents is None or not float(amount) > threshold:
        return None
    if float(amount) > high:
        return cents, f"High value transaction > {high}"
    return cents, f"Suspicious transaction > {threshold}"
