"""Named queries over a folder of stored tables.

Every function takes ``(spark, tables_dir)``, reads ``txn_messages``, ``txn_ledger``,
``alert_log`` and ``offset_commits`` from that folder and returns a DataFrame. Jobs that
write (merges, streams) write under a fresh run folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.config import DEFAULT_AS_OF, DEFAULT_RULE
from cardstream.operators import alerts as alert_ops
from cardstream.operators import codec, ledger as ledger_ops, payment_checks, positions, quality, reports, surveillance
from cardstream.plans import repair
from cardstream.plans.dashboard import dashboard_panels, newest_transactions, panel_rows
from cardstream.plans.ingest import outcome_counts, plan_batch, run_batch, stage_inspected
from cardstream.schema import ALERTS, LEDGER, LEDGER_COLUMNS
from cardstream.sources.feed import FeedSource, ledger_messages, publish_feed
from cardstream.sources.store import TableStore, organize_ledger, write_organized
from cardstream.sources.tables import read_table
from cardstream.streaming import jobs
from cardstream.streaming.snapshots import DaySeries, SnapshotTable


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{shared_folder(spark)}/cardstream-runs/{job}-{uuid.uuid4().hex}"


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "txn_messages")


def _ledger(spark, tables_dir):
    return read_table(spark, tables_dir, "txn_ledger")


def _alerts(spark, tables_dir):
    return read_table(spark, tables_dir, "alert_log")


def _commits(spark, tables_dir):
    return read_table(spark, tables_dir, "offset_commits")


def _stream_path(tables_dir: str, table: str) -> str:
    """A pattern that matches the table alone, whether it is one file or a folder of part files."""
    return f"{tables_dir}/{table[:-1]}[{table[-1]}].parquet"


def _feed(tables_dir: str) -> FeedSource:
    return FeedSource(kind="files", path=_stream_path(tables_dir, "txn_messages"))


def _store(spark, tables_dir, root) -> TableStore:
    return TableStore(spark, root, _ledger(spark, tables_dir), _alerts(spark, tables_dir))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


ONCE = {"availableNow": True}

# ------------------------------------------------------------------ message checks


def decode_transactions(spark, tables_dir):
    """Every message's seven payload fields by log position, with a corrupt flag."""
    return codec.decode_transactions(_messages(spark, tables_dir))


def with_event_time(spark, tables_dir):
    """Decoded messages plus the event time read from the timestamp text as a UTC instant."""
    return codec.with_event_time(_messages(spark, tables_dir))


def require_keys(spark, tables_dir):
    """For every message, the required keys its JSON object lacks (null if not an object)."""
    return codec.require_keys(_messages(spark, tables_dir))


def conform_types(spark, tables_dir):
    """Payload objects with amounts rounded to cents and timestamps as wall-clock time."""
    return codec.conform_types(_messages(spark, tables_dir))


def check_constraints(spark, tables_dir):
    """For every message, whether the ledger accepts it and the first failing check."""
    return quality.check_constraints(_messages(spark, tables_dir))


def rejected_messages(spark, tables_dir):
    """Quarantine rows of the feed, also written to a rejects table of this run."""
    rejects = quality.rejected_messages(_messages(spark, tables_dir))
    store = TableStore(spark, run_folder(spark, "rejected_messages"))
    store.write_batch("rejects", 0, rejects)
    store.commit(0, {})
    return store.rejects()


def valid_transactions(spark, tables_dir):
    """Messages that pass every ledger check, in stored types, repeats kept."""
    return quality.valid_transactions(_messages(spark, tables_dir))


def reject_reason_counts(spark, tables_dir):
    """Number of rejected messages per first failing check."""
    return quality.reject_reason_counts(_messages(spark, tables_dir))


def above_threshold(spark, tables_dir):
    """Messages whose JSON-number amount is strictly above the alert threshold."""
    inspected = codec.inspect_messages(_messages(spark, tables_dir))
    return alert_ops.above_threshold(inspected, DEFAULT_RULE.threshold)


# ------------------------------------------------------------------ ledger


def first_arrival(spark, tables_dir):
    """For each transaction id, the first valid message by (partition, offset)."""
    return ledger_ops.first_arrival(quality.valid_transactions(_messages(spark, tables_dir)))


def new_transactions(spark, tables_dir):
    """First arrivals whose id is not in the stored ledger, whatever its date."""
    first = ledger_ops.first_arrival(quality.valid_transactions(_messages(spark, tables_dir)))
    return ledger_ops.new_transactions(first, _ledger(spark, tables_dir))


def assign_row_ids(spark, tables_dir):
    """New transactions with fresh ledger ids above every stored id."""
    ledger = _ledger(spark, tables_dir)
    new = new_transactions(spark, tables_dir)
    log_positions = _messages(spark, tables_dir).select("partition", "offset")
    with_ids = ledger_ops.assign_row_ids(new, ledger_ops.greatest_id(ledger), log_positions)
    return with_ids.select("transaction_id", "partition", "offset", "id")


def id_collisions(spark, tables_dir):
    """Ids carried by two or more valid messages, their variants, and whether stored."""
    valid = quality.valid_transactions(_messages(spark, tables_dir))
    return ledger_ops.id_collisions(valid, _ledger(spark, tables_dir))


def merge_into_ledger(spark, tables_dir):
    """Insert-only merge of the whole feed as one batch; returns the merged ledger."""
    store = _store(spark, tables_dir, run_folder(spark, "merge_into_ledger"))
    run_batch(store, _messages(spark, tables_dir), 0, mode="ledger")
    return store.ledger()


def organize_ledger_query(spark, tables_dir):
    """Lay the stored ledger out by event day, sorted by account; returns it with ``day``."""
    target = f"{run_folder(spark, 'organize_ledger')}/ledger"
    write_organized(organize_ledger(_ledger(spark, tables_dir)), target, mode="ignore")
    schema = f"{LEDGER.toDDL()}, day DATE"
    return spark.read.schema(schema).parquet(target).select(*LEDGER_COLUMNS, "day")


def encode_transactions(spark, tables_dir):
    """Each stored ledger row as one JSON transaction message text."""
    return codec.encode_transactions(_ledger(spark, tables_dir))


def publish_ledger_feed(spark, tables_dir):
    """Replay the stored ledger as unkeyed JSON messages into a log folder."""
    messages = ledger_messages(_ledger(spark, tables_dir))
    target = FeedSource(kind="files", path=f"{run_folder(spark, 'publish_ledger_feed')}/log")
    publish_feed(messages, target)
    return messages.select("transaction_id", "value")


# ------------------------------------------------------------------ alerts


def _staged_feed(spark, tables_dir, folder):
    """The checked feed, written once under ``folder`` so every branch reads it back."""
    return stage_inspected(codec.inspect_messages(_messages(spark, tables_dir)), f"{folder}/staged")


def link_alerts(spark, tables_dir):
    """Alert candidates of the whole feed, each marked linked or orphan; orphans are quarantined."""
    folder = run_folder(spark, "link_alerts")
    messages, ledger = _messages(spark, tables_dir), _ledger(spark, tables_dir)
    inspected = _staged_feed(spark, tables_dir, folder)
    plan = plan_batch(messages, ledger, ledger_ops.greatest_id(ledger), 0, mode="both", inspected=inspected)
    store = TableStore(spark, folder)
    store.write_batch("rejects", 0, plan.rejects.where(F.col("reject_reason") == "orphan_alert"))
    store.commit(0, {})
    return plan.candidates.select(
        "partition", "offset", "transaction_id", "account_id", "amount", "alert_reason", "linked"
    )


def append_alerts(spark, tables_dir):
    """Append the feed's linked alerts to the stored alert log; returns the whole log."""
    store = _store(spark, tables_dir, run_folder(spark, "append_alerts"))
    run_batch(store, _messages(spark, tables_dir), 0, mode="both")
    return store.alerts()


def ingest_counts(spark, tables_dir):
    """One row accounting for every message of the feed taken as one batch."""
    messages, ledger = _messages(spark, tables_dir), _ledger(spark, tables_dir)
    inspected = _staged_feed(spark, tables_dir, run_folder(spark, "ingest_counts"))
    plan = plan_batch(messages, ledger, 0, 0, mode="both", inspected=inspected)
    return outcome_counts(plan.outcomes)


def feed_totals(spark, tables_dir):
    """Ingest the whole feed, then the stat panels over the resulting ledger and alert log."""
    store = _store(spark, tables_dir, run_folder(spark, "feed_totals"))
    run_batch(store, _messages(spark, tables_dir), 0, mode="both")
    stats = reports.dashboard_stats(store.ledger(), store.alerts())
    return stats.select(
        "total_transactions",
        "fraud_alerts",
        "avg_amount",
        F.try_divide(F.col("fraud_alerts").cast("double"), F.col("total_transactions").cast("double")).alias(
            "alert_share"
        ),
    )


def recent_after_ingest(spark, tables_dir):
    """Ingest the whole feed, then find the 20 newest transactions in the last days of the store."""
    store = TableStore(spark, run_folder(spark, "recent_after_ingest"), _ledger(spark, tables_dir))
    run_batch(store, _messages(spark, tables_dir), 0, mode="ledger")
    return newest_transactions(store)


def merchant_daily_volume(spark, tables_dir):
    """Transactions and rounded mean amount per merchant and event day."""
    return reports.merchant_daily_volume(_ledger(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    """Per log partition and day, valid messages over an hour late and the worst delay."""
    return quality.late_arrivals(_messages(spark, tables_dir))


def alert_reconciliation(spark, tables_dir):
    """Alert log audit against the ledger: orphans, repeats, amount mismatches."""
    return reports.alert_reconciliation(_alerts(spark, tables_dir), _ledger(spark, tables_dir))


# ------------------------------------------------------------------ reports


def dashboard_refresh(spark, tables_dir):
    """One refresh of the dashboard: stores the panels of the last hour, returns the stat row."""
    panels = dashboard_panels(_ledger(spark, tables_dir), _alerts(spark, tables_dir))
    folder = run_folder(spark, "dashboard_refresh")
    panels.transactions_per_minute.write.parquet(f"{folder}/transactions_per_minute")
    panels.alerts_per_minute.write.parquet(f"{folder}/alerts_per_minute")
    panels.recent_transactions.write.parquet(f"{folder}/recent_transactions")
    return panels.stats


def transaction_count(spark, tables_dir):
    """Number of ledger transactions over all history."""
    return reports.transaction_count(_ledger(spark, tables_dir))


def alert_count(spark, tables_dir):
    """Number of stored alerts, repeats included."""
    return reports.alert_count(_alerts(spark, tables_dir))


def average_amount(spark, tables_dir):
    """Exact mean ledger amount rounded once to cents."""
    return reports.average_amount(_ledger(spark, tables_dir))


def ledger_span(spark, tables_dir):
    """Ledger row count with the earliest and latest event time."""
    return reports.ledger_span(_ledger(spark, tables_dir))


def transactions_per_minute(spark, tables_dir):
    """Ledger transactions per event-time minute in the default report range."""
    return reports.transactions_per_minute(_ledger(spark, tables_dir))


def transactions_per_second(spark, tables_dir):
    """Ledger transactions per event-time second in the default report range."""
    return reports.transactions_per_second(_ledger(spark, tables_dir))


def alerts_per_minute(spark, tables_dir):
    """Stored alerts per insert-time minute in the default report range."""
    return reports.alerts_per_minute(_alerts(spark, tables_dir))


def transactions_last_hour(spark, tables_dir):
    """Per-minute ledger transactions over the hour before the default moment."""
    return reports.transactions_last_hour(_ledger(spark, tables_dir))


def alerts_last_hour(spark, tables_dir):
    """Per-minute stored alerts over the hour before the default moment."""
    return reports.alerts_last_hour(_alerts(spark, tables_dir))


def in_time_range(spark, tables_dir):
    """Ledger rows whose event time lies in the default report range, ends included."""
    return reports.in_time_range(_ledger(spark, tables_dir)).select(*LEDGER_COLUMNS)


def merchant_stats(spark, tables_dir):
    """Transaction count and rounded mean amount per exact merchant string."""
    return reports.merchant_stats(_ledger(spark, tables_dir))


def rank_merchants(spark, tables_dir):
    """All merchants ranked by transaction count, then name."""
    return reports.rank_merchants(_ledger(spark, tables_dir))


def merchant_share(spark, tables_dir):
    """Each merchant's share of ledger transactions."""
    return reports.merchant_share(_ledger(spark, tables_dir))


def alert_share(spark, tables_dir):
    """Stored alerts per ledger transaction."""
    return reports.alert_share(_ledger(spark, tables_dir), _alerts(spark, tables_dir))


def alert_status(spark, tables_dir):
    """Alert count and the alert panel colour."""
    return reports.alert_status(_alerts(spark, tables_dir))


def alert_tier_counts(spark, tables_dir):
    """Stored alerts per reason label and their share."""
    return reports.alert_tier_counts(_alerts(spark, tables_dir))


def recent_transactions(spark, tables_dir):
    """The 20 newest ledger transactions by event time with their position."""
    return reports.recent_transactions(_ledger(spark, tables_dir))


def latest_alerts(spark, tables_dir):
    """The 10 most recently inserted alerts with their position."""
    return reports.latest_alerts(_alerts(spark, tables_dir))


def account_transactions(spark, tables_dir):
    """All transactions of the settlement account 1000001 in event-time order."""
    return reports.account_transactions(_ledger(spark, tables_dir))


def panels_at_refresh(spark, tables_dir):
    """The rows of all six dashboard panels, with the series over the hour before the default moment."""
    return panel_rows(_ledger(spark, tables_dir), _alerts(spark, tables_dir), DEFAULT_AS_OF)


# ------------------------------------------------------------------ surveillance and repairs


def account_velocity(spark, tables_dir):
    """Per account, transactions and amount sum of the feed in sliding 10-minute windows."""
    return surveillance.account_velocity(first_arrival(spark, tables_dir))


def alert_delay(spark, tables_dir):
    """Per day, how long after a payment its first alert was stored."""
    return surveillance.alert_delay(_alerts(spark, tables_dir), _ledger(spark, tables_dir))


def alerted_accounts(spark, tables_dir):
    """Accounts with alerts, how many of their transactions were flagged, and when last."""
    return surveillance.alerted_accounts(_alerts(spark, tables_dir), _ledger(spark, tables_dir))


def catch_up_ledger(spark, tables_dir):
    """Load what the ledger loader has not read yet; returns counts and positions per partition."""
    store = _store(spark, tables_dir, run_folder(spark, "catch_up_ledger"))
    return repair.catch_up_ledger(store, _messages(spark, tables_dir), _commits(spark, tables_dir))


def backfill_alerts(spark, tables_dir):
    """Append the alerts that stored transactions above the threshold never got; returns them."""
    return repair.backfill_alerts(_store(spark, tables_dir, run_folder(spark, "backfill_alerts")))


def recover_rejects(spark, tables_dir):
    """Load rejected messages whose only fault is a quoted number; returns the new transactions."""
    store = _store(spark, tables_dir, run_folder(spark, "recover_rejects"))
    return repair.recover_rejects(store, _messages(spark, tables_dir))


def threshold_trial(spark, tables_dir):
    """What alert thresholds from 1,000 to 5,000 would have raised on the stored ledger."""
    return payment_checks.threshold_trial(_ledger(spark, tables_dir))


def merchant_names(spark, tables_dir):
    """Every spelling of a merchant in the ledger with the merchant's main spelling."""
    return payment_checks.merchant_names(_ledger(spark, tables_dir))


def card_in_two_towns(spark, tables_dir):
    """Payments in person within an hour of another one of the account in a different town."""
    return payment_checks.card_in_two_towns(first_arrival(spark, tables_dir))


def unusual_amounts(spark, tables_dir):
    """Each new payment compared with its account's payments of the week before."""
    folder = f"{run_folder(spark, 'unusual_amounts')}/new"
    new_transactions(spark, tables_dir).select("transaction_id", "account_id", "timestamp", "amount").write.parquet(folder)
    return payment_checks.unusual_amounts(spark.read.parquet(folder), _ledger(spark, tables_dir))


def displaced_payments(spark, tables_dir):
    """Payments of the feed whose id belongs to another payment, saved for review."""
    valid = quality.valid_transactions(_messages(spark, tables_dir))
    payments = payment_checks.displaced_payments(valid, _ledger(spark, tables_dir))
    return repair.save_displaced_payments(payments, f"{run_folder(spark, 'displaced_payments')}/review")


# ------------------------------------------------------------------ log positions


def feed_bounds(spark, tables_dir):
    """Per log partition: earliest and end offsets, message count and log-time span."""
    return positions.feed_bounds(_messages(spark, tables_dir))


def committed_positions(spark, tables_dir):
    """Each consumer group's latest saved position per log partition."""
    return positions.committed_positions(_commits(spark, tables_dir))


def consumer_lag(spark, tables_dir):
    """Messages each consumer group has not yet read, per log partition."""
    return positions.consumer_lag(_messages(spark, tables_dir), _commits(spark, tables_dir))


def resume_feed(spark, tables_dir):
    """Log rows the ledger loader group still has to read (latest start policy)."""
    return positions.resume_feed(_messages(spark, tables_dir), _commits(spark, tables_dir))


# ------------------------------------------------------------------ streams


def _ingest_stream(spark, tables_dir, job, mode) -> TableStore:
    root = run_folder(spark, job)
    store = _store(spark, tables_dir, f"{root}/store")
    query = jobs.stream_ingest(spark, _feed(tables_dir), store, f"{root}/checkpoint", mode, trigger=ONCE)
    _await(query)
    return store


def stream_ledger(spark, tables_dir):
    """Run the ledger loader over the log; returns the rows it inserted."""
    return _ingest_stream(spark, tables_dir, "stream_ledger", "ledger").inserted()


def stream_fraud_alerts(spark, tables_dir):
    """Run the fraud detector over the log; returns the alerts it appended."""
    return _ingest_stream(spark, tables_dir, "stream_fraud_alerts", "alerts").appended_alerts()


def stream_ledger_and_alerts(spark, tables_dir):
    """Run both paths over the log; returns each message's outcome."""
    return _ingest_stream(spark, tables_dir, "stream_ledger_and_alerts", "both").outcomes()


def stream_ingest_progress(spark, tables_dir):
    """Run both paths over the log, one file per trigger; returns per-batch counts."""
    root = run_folder(spark, "stream_ingest_progress")
    store = _store(spark, tables_dir, f"{root}/store")
    feed = FeedSource(
        kind="files", path=_stream_path(tables_dir, "txn_messages"), max_files_per_trigger=1
    )
    _await(jobs.stream_ingest(spark, feed, store, f"{root}/checkpoint", "both", trigger=ONCE))
    return store.progress()


def _ledger_stream(spark, tables_dir):
    return jobs.read_table_stream(spark, _stream_path(tables_dir, "txn_ledger"), LEDGER)


def _alert_stream(spark, tables_dir):
    return jobs.read_table_stream(spark, _stream_path(tables_dir, "alert_log"), ALERTS)


def _live_run(spark, job, schema, start, kind=SnapshotTable) -> DataFrame:
    root = run_folder(spark, job)
    table = kind(spark, f"{root}/result", schema)
    _await(start(table, f"{root}/checkpoint"))
    return table.latest()


def stream_transactions_per_minute(spark, tables_dir):
    """Per-minute ledger counts kept current by a stream over the ledger table."""
    stream = _ledger_stream(spark, tables_dir)
    return _live_run(spark, "stream_transactions_per_minute", jobs.SERIES_SCHEMA["transactions"],
                         lambda t, c: jobs.stream_transactions_per_minute(stream, t, c, ONCE), DaySeries)


def stream_alerts_per_minute(spark, tables_dir):
    """Per-minute alert counts kept current by a stream over the alert log."""
    stream = _alert_stream(spark, tables_dir)
    return _live_run(spark, "stream_alerts_per_minute", jobs.SERIES_SCHEMA["fraud_alerts"],
                         lambda t, c: jobs.stream_alerts_per_minute(stream, t, c, ONCE), DaySeries)


def stream_totals(spark, tables_dir):
    """Stat panels and alert colour kept current by streams over both tables."""
    ledger, alerts = _ledger_stream(spark, tables_dir), _alert_stream(spark, tables_dir)
    return _live_run(spark, "stream_totals", jobs.TOTALS_SCHEMA,
                         lambda t, c: jobs.stream_totals(ledger, alerts, t, c, ONCE))


def stream_recent_transactions(spark, tables_dir):
    """The 20 newest ledger rows kept current by a stream over the ledger."""
    stream = _ledger_stream(spark, tables_dir)
    return _live_run(spark, "stream_recent_transactions", jobs.RECENT_SCHEMA,
                         lambda t, c: jobs.stream_recent_transactions(stream, t, c, 20, ONCE))


def stream_merchant_ranking(spark, tables_dir):
    """Merchant ranking kept current by a stream over the ledger."""
    stream = _ledger_stream(spark, tables_dir)
    return _live_run(spark, "stream_merchant_ranking", jobs.RANKING_SCHEMA,
                         lambda t, c: jobs.stream_merchant_ranking(stream, t, c, ONCE))


def live_last_hour_series(spark, tables_dir):
    """Trailing-hour series as of the latest insert time recorded in the tables."""
    ledger, alerts = _ledger(spark, tables_dir), _alerts(spark, tables_dir)
    as_of = ledger.select(F.max("created_at")).scalar()
    return jobs.live_last_hour_series(ledger, alerts, as_of)
