"""Exact amounts, key presence and zone offsets as written in the payload, and one validity test for each row."""

from decimal import Decimal

import pytest

from cardstream.operators import codec
from cardstream.plans import catalog
from envelopes import messages, payload


def _written(**values) -> bytes:
    """A payload that holds the given JSON texts as they are."""
    text = payload(**dict.fromkeys(values, 987654321)).decode()
    for value in values.values():
        text = text.replace("987654321", value, 1)
    return text.encode()


@pytest.mark.parametrize(
    "text, cents",
    [
        ("1.00499999999999999999e0", "1.00"), ("1.005e0", "1.01"), ("-1.005E0", "-1.01"), ("2.5e-1", "0.25"), ("3E3", "3000.00"),
        ("0.00500000000000000000000000000000000000001", "0.01"), ("5e-3", "0.01"), ("4.9999e-3", "0.00"), ("0e99", "0.00"),
        ("99999999994999999999e-12", "99999999.99"), ("9.9999999995e7", None), ("1e300", None), ("1e999999999", None),
        ("1e-999999999", "0.00"), ("NaN", None), ("-Infinity", None),
    ],
)
def test_amounts_round_as_written(spark, text, cents):
    found = codec.inspect_messages(messages(spark, [_written(amount=text)])).first()
    assert found["amount_cents"] == (cents and Decimal(cents))
    assert found["reject_reason"] == (None if cents else "amount")


def test_quoted_exponents_round_as_written(spark):
    found = codec.inspect_messages(messages(spark, [payload(amount="1.00499999999999999999e0")]), quoted_numbers=True).first()
    assert found["amount_cents"] == Decimal("1.00") and found["reject_reason"] is None


@pytest.mark.parametrize("name", ["merchant", "location", "transaction_type", "account_id"])
def test_keys_count_whatever_their_values_hold(spark, name):
    repeated = _written(**{name: '{"a": 1, "a": 2}'})
    found = codec.inspect_messages(messages(spark, [repeated])).first()
    assert found["missing_keys"] == [] and found["reject_reason"] == name
    without = codec.inspect_messages(messages(spark, [_written(**{name: '{"a": 1, "a": 2}'}).replace(b'"amount"', b'"a"')])).first()
    assert without["missing_keys"] == ["amount"] and without["reject_reason"] == "missing_key"


@pytest.mark.parametrize("zone, fits", [("+18:00", True), ("-18:00", True), ("+18:01", False), ("+19:00", False), ("-23:59", False)])
def test_no_zone_is_over_18_hours_from_utc(spark, zone, fits):
    found = codec.inspect_messages(messages(spark, [payload(timestamp=f"2025-01-01T10:00:00{zone}")])).first()
    assert found["reject_reason"] == (None if fits else "timestamp")
    assert (found["event_time"] is not None) == fits == (found["wall_time"] is not None)


@pytest.mark.parametrize("name", ["first_arrival", "check_constraints", "above_threshold", "reject_reason_counts"])
def test_validity_is_computed_once_for_each_row(spark, tables_small, name):
    plan = getattr(catalog, name)(spark, tables_small)._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count(".isValid()"), plan.count("xxhash64("), plan.count("from_json(ArrayType")) == (1, 1, 1)
