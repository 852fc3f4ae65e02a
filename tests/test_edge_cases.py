"""Hand-written edge cases of decoding, checks and the two-tier alert rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardstream.config import AlertRule
from cardstream.operators import codec
from envelopes import messages, payload

HIGH = "High value transaction > 4000.0"
LOW = "Suspicious transaction > 3000.0"


def test_label_prints_shortest_decimal():
    assert AlertRule(2500.0, 1e7).high_label == "High value transaction > 10000000.0"
    assert AlertRule(2500.5).low_label == "Suspicious transaction > 2500.5"


def test_event_time_shifts_offsets(spark):
    decoded = codec.with_event_time(
        messages(spark, [payload(timestamp="2025-02-03T10:00:00+02:00"), payload(timestamp="2025-02-03T10:00:00Z")])
    ).orderBy("offset").collect()
    utc = [r["event_time"] for r in decoded]
    assert [t.hour for t in utc] == [8, 10]


def test_offsets_beyond_18_hours_are_no_timestamps(spark):
    feed = messages(spark, [payload(timestamp=f"2025-02-03T10:00:00{zone}") for zone in ("+18:00", "-18:00", "+18:01", "+19:00")])
    rows = codec.inspect_messages(feed).orderBy("offset").collect()
    assert [r["reject_reason"] for r in rows] == [None, None, "timestamp", "timestamp"]
    assert [r["event_time"] is None for r in rows] == [False, False, True, True]


def test_key_names_are_case_sensitive(spark):
    checked = codec.inspect_messages(messages(spark, [payload(amount=KeyError, Amount=5)])).first()
    assert checked["reject_reason"] == "missing_key"
    assert list(checked["missing_keys"]) == ["amount"]
