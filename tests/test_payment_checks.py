"""Checks on payments, against plain loops over the same rows and reference SQL."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cardstream.operators import payment_checks, positions
from cardstream.plans import catalog, repair
from cardstream.schema import LEDGER, MESSAGE_FIELDS
from cardstream.sources.store import TableStore
from cardstream.sources.tables import read_table
from envelopes import messages, payload
from oracle import assert_same, duck

T = dt.datetime(2025, 1, 30, 12, 0, 0)
HOUR, WEEK = dt.timedelta(hours=1), dt.timedelta(days=7)
FIELDS = "transaction_id long, account_id int, amount decimal(10,2), merchant string, timestamp timestamp_ntz, location string, transaction_type string"


@pytest.mark.parametrize("query, sql", [
    (catalog.threshold_trial, payment_checks.threshold_trial_sql()), (catalog.merchant_names, payment_checks.MERCHANT_NAMES_SQL),
])
def test_ledger_checks_match_reference_sql(spark, tables_mid, query, sql):
    assert_same(query(spark, tables_mid), duck(tables_mid), sql)


def test_thresholds_without_alerts(spark):
    empty = payment_checks.threshold_trial(spark.createDataFrame([], LEDGER), (5, 5, 1))
    assert sorted(map(tuple, empty.collect())) == [(Decimal(t), 0, None, 0, None, 0) for t in (1, 5)]


def test_merchant_spellings(spark):
    names = ["Caf\u00c9  x", "caf\u00e9 x", "caf\u00e9 x ", "cafe x", "", " \t", "b", "B"]
    got = payment_checks.merchant_names(spark.createDataFrame([(n,) for n in [*names, names[2]]], "merchant string")).collect()
    assert {r["merchant"]: (r["main_merchant"], r["merchant_txn_count"]) for r in got} == {
        names[0]: (names[2], 4), names[1]: (names[2], 4), names[2]: (names[2], 4), "cafe x": ("cafe x", 1),
        "": ("", 2), " \t": ("", 2), "b": ("B", 2), "B": ("B", 2)}


def _made_up(seed, n=400):
    """Payments of two accounts at times that often coincide or lie exactly an hour or a week apart."""
    draw = random.Random(seed)
    for k in range(n):
        at = T + draw.choice([0, 1, 5, 24, 7 * 24]) * draw.randint(-3, 3) * HOUR + draw.choice([0, 0, 1, -1]) * dt.timedelta(microseconds=1)
        town = draw.choice(["a", " A", "b", "c", " ", None])
        yield (k, draw.choice([1, 1, 2]), Decimal(draw.randint(-5000, 20000)) / 100, "m", at, town, draw.choice(["atm", "OFFLINE ", "online", None]))


@pytest.mark.parametrize("seed", [1, 2])
def test_card_in_two_towns_matches_a_loop(spark, seed):
    rows, accounts, want = list(_made_up(seed)), defaultdict(list), set()
    for r in rows:
        if r[6] in ("atm", "OFFLINE ") and (r[5] or "").strip():
            accounts[r[1]].append(r)
    for paid in accounts.values():
        paid.sort(key=lambda r: (r[4], r[0]))
        for a, b in zip(paid, paid[1:]):
            if a[5].strip().lower() != b[5].strip().lower() and b[4] - a[4] <= HOUR:
                want.add((b[0], b[1], b[4], b[5], a[0], a[5], (b[4] - a[4]).total_seconds()))
    got = payment_checks.card_in_two_towns(spark.createDataFrame(rows, FIELDS)).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("seed", [1, 2])
def test_unusual_amounts_match_a_loop(spark, seed):
    rows = list(_made_up(seed))
    frame = spark.createDataFrame(rows, FIELDS)
    got = payment_checks.unusual_amounts(frame.where("transaction_id % 3 = 0"), frame.where("transaction_id % 3 > 0")).collect()
    assert sorted(r["transaction_id"] for r in got) == list(range(0, 400, 3))
    for r in got:
        _, account, amount, _, at, *_ = rows[r["transaction_id"]]
        earlier = [x[2] for x in rows if x[1] == account and dt.timedelta(0) < at - x[4] <= WEEK]
        assert r["earlier_payments"] == len(earlier)
        mean = sum(earlier) / len(earlier) if earlier else None
        assert r["usual_amount"] == (None if mean is None else mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
        if mean is None or mean <= 0:
            assert r["times_usual"] is None
        else:
            assert r["times_usual"] == pytest.approx(float(amount / mean))


def test_displaced_payments(spark, scratch):
    feed = messages(spark, [
        payload(transaction_id=1), payload(transaction_id=1), payload(transaction_id=1, amount=26), payload(transaction_id=1, amount=26),
        payload(transaction_id=2, merchant="x"), payload(transaction_id=2, merchant="x", location=None), b"{bad",
    ])
    from cardstream.operators.quality import valid_transactions

    valid = valid_transactions(feed)
    held = valid.where("offset = 105").selectExpr("1L as id", *MESSAGE_FIELDS, "timestamp as created_at", "timestamp as updated_at")
    found = payment_checks.displaced_payments(valid, held)
    for _ in range(2):
        saved = repair.save_displaced_payments(found, f"{scratch}/review").orderBy("offset").collect()
        assert [(r["offset"], r["differs"]) for r in saved] == [(102, ["amount"]), (104, ["location"])]


def test_payment_checks_over_whole_tables(spark, tables_small):
    new = catalog.new_transactions(spark, tables_small).count()
    assert catalog.unusual_amounts(spark, tables_small).count() == new
    collisions = {r["transaction_id"] for r in catalog.id_collisions(spark, tables_small).where("variants > 1 or in_ledger").collect()}
    displaced = {r["transaction_id"] for r in catalog.displaced_payments(spark, tables_small).collect()}
    stored = {r["transaction_id"] for r in read_table(spark, tables_small, "txn_ledger").collect()}
    assert displaced and displaced <= collisions | stored
    assert catalog.card_in_two_towns(spark, tables_small).where("seconds_apart > 3600").count() == 0


def test_no_lag_is_left_after_a_catch_up(spark, scratch):
    feed, store = messages(spark, [payload(transaction_id=k) for k in (1, 2)]), TableStore(spark, scratch)
    commits = spark.createDataFrame([("ledger-loader", 0, 101, T, None)], repair.COMMITS)
    assert repair.saved_positions(store).count() == 0
    repair.catch_up_ledger(store, feed, commits)
    lag = positions.consumer_lag(feed, commits.union(repair.saved_positions(store))).first()
    assert (lag["committed_offset"], lag["lag"]) == (102, 0)
