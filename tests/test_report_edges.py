"""Report edge cases on small made-up tables."""

import datetime as dt
from decimal import Decimal

from cardstream.operators import reports
from cardstream.schema import ALERTS, LEDGER

T = dt.datetime(2025, 1, 30, 12, 0, 0)


def ledger_rows(spark, rows):
    """Made-up ledger rows: (transaction_id, amount, timestamp, merchant)."""
    data = [(i + 1, tid, 1000001, amt, merchant, ts, None, "online", ts, ts)
            for i, (tid, amt, ts, merchant) in enumerate(rows)]
    return spark.createDataFrame(data, LEDGER)


def test_empty_tables(spark):
    ledger = spark.createDataFrame([], LEDGER)
    alerts = spark.createDataFrame([], ALERTS)
    stats = reports.dashboard_stats(ledger, alerts).first()
    assert (stats["total_transactions"], stats["fraud_alerts"], stats["avg_amount"], stats["alert_status"]) == (
        0, 0, None, "green")
    span = reports.ledger_span(ledger).first()
    assert (span["total"], span["first_ts"], span["last_ts"]) == (0, None, None)
    assert reports.alert_share(ledger, alerts).first()["share"] is None
    assert reports.transactions_per_minute(ledger).count() == 0
    assert reports.alerts_per_minute(alerts).count() == 0
    assert reports.rank_merchants(ledger).count() == 0
    assert reports.merchant_share(ledger).count() == 0


def test_ties_on_one_timestamp_keep_highest_ids(spark):
    ledger = ledger_rows(spark, [(tid, Decimal("1.00"), T, "m") for tid in range(1, 22)])
    got = reports.recent_transactions(ledger).orderBy("position").collect()
    assert [r["transaction_id"] for r in got] == list(range(21, 1, -1))
    assert [r["position"] for r in got] == list(range(1, 21))


def test_mean_is_rounded_once(spark):
    rows = [(i, Decimal("0.01"), T, "m") for i in range(10_000)]
    rows += [(10_000 + i, Decimal("0.00"), T, "m") for i in range(10_001)]
    assert reports.average_amount(ledger_rows(spark, rows)).first()["avg_amount"] == Decimal("0.00")
    pair = [(1, Decimal("1.00"), T, "m"), (2, Decimal("1.01"), T, "m")]
    assert reports.average_amount(ledger_rows(spark, pair)).first()["avg_amount"] == Decimal("1.01")


def test_range_ends_are_inclusive(spark):
    from cardstream.config import ReportRange

    r = ReportRange(dt.datetime(2025, 1, 27), dt.datetime(2025, 2, 3))
    micro = dt.timedelta(microseconds=1)
    ledger = ledger_rows(spark, [(1, Decimal("1"), r.start, "m"), (2, Decimal("1"), r.end, "m"),
                                 (3, Decimal("1"), r.start - micro, "m"), (4, Decimal("1"), r.end + micro, "m")])
    assert sorted(x["transaction_id"] for x in reports.in_time_range(ledger, r).collect()) == [1, 2]
    assert reports.transaction_count(ledger).first()["total"] == 4


def test_merchants_compare_exactly(spark):
    ledger = ledger_rows(spark, [(1, Decimal("2.00"), T, "Brindle & Oak"), (2, Decimal("3.00"), T, "brindle & oak"),
                                 (3, Decimal("4.00"), T, "Brindle & Oak")])
    got = {r["merchant"]: (r["txn_count"], r["avg_amount"], r["rank"]) for r in reports.rank_merchants(ledger).collect()}
    assert got == {"Brindle & Oak": (2, Decimal("3.00"), 1), "brindle & oak": (1, Decimal("3.00"), 2)}
