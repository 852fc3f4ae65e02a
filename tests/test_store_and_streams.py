"""The table store and the streaming jobs: idempotence, recovery and equality with batch."""

import os

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from cardstream.operators import codec
from cardstream.plans import catalog
from cardstream.schema import MESSAGE_FIELDS
from cardstream.sources.tables import read_table
from envelopes import payload

ONCE = {"availableNow": True}


def _fields(rows):
    return sorted(tuple(r[k] for k in MESSAGE_FIELDS) for r in rows)


def test_stream_ledger_rows(spark, tables_small):
    rows = catalog.stream_ledger(spark, tables_small).collect()
    new = catalog.new_transactions(spark, tables_small).collect()
    assert _fields(rows) == _fields(new)
    log_time = {(r["partition"], r["offset"]): r["log_time"] for r in new}
    for r in rows:
        assert r["created_at"] == r["updated_at"] == log_time[(r["partition"], r["offset"])].replace(tzinfo=None)


def test_stream_fraud_alerts_stores_every_candidate(spark, tables_small):
    got = catalog.stream_fraud_alerts(spark, tables_small).collect()
    msgs = read_table(spark, tables_small, "txn_messages").collect()
    want = {(m["partition"], m["offset"]): bf.alert_candidate(m["value"]) for m in msgs}
    want = {k: v for k, v in want.items() if v is not None}
    assert {(r["partition"], r["offset"]): (r["amount"], r["alert_reason"]) for r in got} == want
    stored_max = read_table(spark, tables_small, "alert_log").agg(F.max("id")).first()[0]
    assert min(r["id"] for r in got) > stored_max


def test_append_alerts_and_feed_totals(spark, tables_small):
    alert_log = read_table(spark, tables_small, "alert_log").count()
    linked = catalog.link_alerts(spark, tables_small).where("linked").count()
    assert catalog.append_alerts(spark, tables_small).count() == alert_log + linked
    totals = catalog.feed_totals(spark, tables_small).first()
    ledger = read_table(spark, tables_small, "txn_ledger").count()
    assert totals["total_transactions"] == ledger + catalog.new_transactions(spark, tables_small).count()
    assert totals["fraud_alerts"] == alert_log + linked
    assert totals["alert_share"] == pytest.approx(totals["fraud_alerts"] / totals["total_transactions"])


def test_encode_round_trip(spark, tables_small):
    ledger = read_table(spark, tables_small, "txn_ledger")
    encoded = codec.encode_transactions(ledger)
    as_messages = encoded.select(
        F.lit(0).alias("partition"), F.col("transaction_id").alias("offset"),
        F.current_timestamp().alias("log_time"), F.encode("value", "UTF-8").alias("value"))
    checked = codec.inspect_messages(as_messages)
    assert checked.where(F.col("reject_reason").isNotNull()).count() == 0
    back = checked.select(*codec.conformed_fields()).collect()
    assert _fields(back) == _fields(ledger.collect())


def test_organize_ledger_layout(spark, tables_small):
    organized = catalog.organize_ledger_query(spark, tables_small)
    ledger = read_table(spark, tables_small, "txn_ledger")
    assert organized.count() == ledger.count()
    assert organized.where(F.col("day") != F.col("timestamp").cast("date")).count() == 0
    files = organized.select(F.input_file_name().alias("f")).distinct().collect()
    assert all("/day=" in r["f"] for r in files)


def test_progress(spark, tables_small):
    progress = catalog.stream_ingest_progress(spark, tables_small).collect()
    assert sum(r["received"] for r in progress) == read_table(spark, tables_small, "txn_messages").count()


def test_live_series_trailing_hour(spark, tables_small):
    series = catalog.live_last_hour_series(spark, tables_small).collect()
    assert {r["series"] for r in series} <= {"transactions", "fraud_alerts"}
    assert all(r["count"] > 0 for r in series)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dashboard_panels(spark, tables_small):
    import datetime as dt

    from cardstream.plans.dashboard import dashboard_panels

    ledger = read_table(spark, tables_small, "txn_ledger")
    alerts = read_table(spark, tables_small, "alert_log")
    panels = dashboard_panels(ledger, alerts, as_of=dt.datetime(2025, 2, 2, 18, 0))
    assert panels.stats.first()["total_transactions"] == ledger.count()
    assert panels.recent_transactions.count() == 20
    assert all(r["transactions"] > 0 for r in panels.transactions_per_minute.collect())
