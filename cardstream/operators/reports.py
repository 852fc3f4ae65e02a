"""Monitoring reports over the stored ledger and alert log.

Each report is a DataFrame function; its reference SQL (DuckDB dialect, tables as views
under their stored names) sits beside it as a constant and states the same result.
Stat panels and rankings cover all history; only the series obey a report range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.config import DEFAULT_AS_OF, DEFAULT_RANGE, ReportRange
from cardstream.functions import money, timetext
from cardstream.operators.ordering import number_rows, top_rows
from cardstream.schema import LEDGER_COLUMNS

MESSAGE_COLUMNS_TIMESTAMP_LAST = (
    "transaction_id",
    "account_id",
    "amount",
    "merchant",
    "location",
    "transaction_type",
    "timestamp",
)


def _ntz(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _mean_sql(column: str = "amount") -> str:
    # Exact mean in integer cents, rounded half away from zero once.
    cents = f"CAST({column} * 100 AS HUGEINT)"
    return (
        f"CAST(CASE WHEN count({column}) = 0 THEN NULL ELSE "
        f"sign(sum({cents})) * ((2 * abs(sum({cents})) + count({column})) // (2 * count({column}))) / 100 "
        f"END AS DECIMAL(14,2))"
    )


# ---------------------------------------------------------------- stat panels

TRANSACTION_COUNT_SQL = "SELECT count(*) AS total FROM txn_ledger"


def transaction_count(ledger: DataFrame) -> DataFrame:
    """Number of ledger rows over all history."""
    return ledger.agg(F.count(F.lit(1)).alias("total"))


ALERT_COUNT_SQL = "SELECT count(*) AS total FROM alert_log"


def alert_count(alerts: DataFrame) -> DataFrame:
    """Number of stored alerts, several per transaction and null reasons included."""
    return alerts.agg(F.count(F.lit(1)).alias("total"))


AVERAGE_AMOUNT_SQL = f"SELECT {_mean_sql()} AS avg_amount FROM txn_ledger"


def average_amount(ledger: DataFrame) -> DataFrame:
    """Exact mean ledger amount rounded once to cents; null for an empty ledger."""
    return ledger.agg(
        money.rounded_mean(money.exact_sum(F.col("amount")), F.count("amount")).alias("avg_amount")
    )


LEDGER_SPAN_SQL = (
    "SELECT count(*) AS total, min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM txn_ledger"
)


def ledger_span(ledger: DataFrame) -> DataFrame:
    """Row count and the earliest and latest event time of the ledger."""
    return ledger.agg(
        F.count(F.lit(1)).alias("total"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


ALERT_STATUS_SQL = (
    "SELECT count(*) AS fraud_alerts, CASE WHEN count(*) = 0 THEN 'green' ELSE 'orange' END AS status "
    "FROM alert_log"
)


def status_colour(fraud_alerts: Column) -> Column:
    """Alert panel colour: green without alerts, orange from one alert upward."""
    return F.when(fraud_alerts >= 1, F.lit("orange")).otherwise(F.lit("green"))


def alert_status(alerts: DataFrame) -> DataFrame:
    """Alert count and the panel colour it gives."""
    counted = alert_count(alerts).withColumnRenamed("total", "fraud_alerts")
    return counted.withColumn("status", status_colour(F.col("fraud_alerts")))


ALERT_SHARE_SQL = (
    "SELECT t.n AS transactions, a.n AS alerts, CASE WHEN t.n = 0 THEN NULL ELSE a.n / t.n END AS share "
    "FROM (SELECT count(*) AS n FROM txn_ledger) t, (SELECT count(*) AS n FROM alert_log) a"
)


def alert_share(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Stored alerts per ledger transaction; may exceed 1, null without transactions."""
    counts = ledger.agg(F.count(F.lit(1)).alias("transactions")).select(
        "transactions", alerts.select(F.count(F.lit(1))).scalar().alias("alerts")
    )
    return counts.withColumn(
        "share", F.try_divide(F.col("alerts").cast("double"), F.col("transactions").cast("double"))
    )


DASHBOARD_STATS_SQL = (
    f"SELECT (SELECT count(*) FROM txn_ledger) AS total_transactions, "
    f"(SELECT count(*) FROM alert_log) AS fraud_alerts, "
    f"(SELECT {_mean_sql()} FROM txn_ledger) AS avg_amount, "
    f"CASE WHEN (SELECT count(*) FROM alert_log) = 0 THEN 'green' ELSE 'orange' END AS alert_status"
)


def dashboard_stats(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """The three stat panels and the alert colour in one row, over all history."""
    ledger_stats = ledger.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money.rounded_mean(money.exact_sum(F.col("amount")), F.count("amount")).alias("avg_amount"),
    )
    with_alerts = ledger_stats.select(
        "total_transactions", alerts.select(F.count(F.lit(1))).scalar().alias("fraud_alerts"), "avg_amount"
    )
    return with_alerts.withColumn("alert_status", status_colour(F.col("fraud_alerts")))


# ---------------------------------------------------------------- series

def in_time_range(
    df: DataFrame, report_range: ReportRange = DEFAULT_RANGE, column: str = "timestamp"
) -> DataFrame:
    """Rows whose zoneless ``column`` lies in the range, both ends included.

    When the frame carries a ``day`` partition column (the organised store), the matching
    day predicate is added so whole day folders are pruned before any file is opened.
    """
    ts = F.col(column)
    keep = ts.between(_ntz(report_range.start), _ntz(report_range.end))
    if "day" in df.columns and column == "timestamp":
        keep = keep & F.col("day").between(
            F.lit(report_range.start.date()), F.lit(report_range.end.date())
        )
    return df.where(keep)


def in_time_range_sql(r: ReportRange = DEFAULT_RANGE) -> str:
    return (
        f"SELECT {', '.join(LEDGER_COLUMNS)} FROM txn_ledger "
        f"WHERE timestamp BETWEEN TIMESTAMP '{r.start}' AND TIMESTAMP '{r.end}'"
    )


def _series(df: DataFrame, column: str, bucket, name: str, report_range: ReportRange | None) -> DataFrame:
    rows = df.where(F.col(column).isNotNull())
    if report_range is not None:
        rows = in_time_range(rows, report_range, column)
    return rows.groupBy(bucket(F.col(column)).alias("time")).agg(F.count(F.lit(1)).alias(name))


def transactions_per_minute(ledger: DataFrame, report_range: ReportRange | None = DEFAULT_RANGE) -> DataFrame:
    """Ledger rows per event-time minute inside the range; empty minutes have no row."""
    return _series(ledger, "timestamp", timetext.minute_of, "transactions", report_range)


def transactions_per_second(ledger: DataFrame, report_range: ReportRange | None = DEFAULT_RANGE) -> DataFrame:
    """Ledger rows per event-time second inside the range."""
    return _series(ledger, "timestamp", timetext.second_of, "transactions", report_range)


def alerts_per_minute(alerts: DataFrame, report_range: ReportRange | None = DEFAULT_RANGE) -> DataFrame:
    """Stored alerts per minute of insert time inside the range, repeats included."""
    return _series(alerts, "alert_timestamp", timetext.minute_of, "fraud_alerts", report_range)


def series_sql(table: str, column: str, unit: str, name: str, r: ReportRange | None) -> str:
    where = f"WHERE {column} IS NOT NULL"
    if r is not None:
        where += f" AND {column} BETWEEN TIMESTAMP '{r.start}' AND TIMESTAMP '{r.end}'"
    return (
        f"SELECT date_trunc('{unit}', {column}) AS time, count(*) AS {name} FROM {table} {where} "
        f"GROUP BY 1"
    )


TRANSACTIONS_PER_MINUTE_SQL = series_sql("txn_ledger", "timestamp", "minute", "transactions", DEFAULT_RANGE)
TRANSACTIONS_PER_SECOND_SQL = series_sql("txn_ledger", "timestamp", "second", "transactions", DEFAULT_RANGE)
ALERTS_PER_MINUTE_SQL = series_sql("alert_log", "alert_timestamp", "minute", "fraud_alerts", DEFAULT_RANGE)
TRANSACTIONS_LAST_HOUR_SQL = series_sql(
    "txn_ledger", "timestamp", "minute", "transactions", ReportRange.trailing(DEFAULT_AS_OF)
)
ALERTS_LAST_HOUR_SQL = series_sql(
    "alert_log", "alert_timestamp", "minute", "fraud_alerts", ReportRange.trailing(DEFAULT_AS_OF)
)
TRANSACTIONS_EVERY_MINUTE_SQL = series_sql("txn_ledger", "timestamp", "minute", "transactions", None)
ALERTS_EVERY_MINUTE_SQL = series_sql("alert_log", "alert_timestamp", "minute", "fraud_alerts", None)


def transactions_last_hour(ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-minute ledger rows over the hour ending at ``as_of``, the dashboard default."""
    return transactions_per_minute(ledger, ReportRange.trailing(as_of))


def alerts_last_hour(alerts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-minute stored alerts over the hour ending at ``as_of``."""
    return alerts_per_minute(alerts, ReportRange.trailing(as_of))


# ---------------------------------------------------------------- merchants

MERCHANT_STATS_SQL = (
    f"SELECT merchant, count(*) AS txn_count, {_mean_sql()} AS avg_amount FROM txn_ledger GROUP BY merchant"
)
RANK_MERCHANTS_SQL = (
    f"SELECT merchant, txn_count, avg_amount, "
    f"CAST(row_number() OVER (ORDER BY txn_count DESC, merchant ASC) AS INTEGER) AS rank "
    f"FROM ({MERCHANT_STATS_SQL})"
)
MERCHANT_SHARE_SQL = (
    "SELECT merchant, count(*) AS txn_count, count(*) / (SELECT count(*) FROM txn_ledger) AS share "
    "FROM txn_ledger GROUP BY merchant"
)


def merchant_totals(ledger: DataFrame) -> DataFrame:
    """Per exact merchant string: row count and exact amount sum (mergeable partials)."""
    return ledger.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("txn_count"), money.exact_sum(F.col("amount")).alias("amount_sum"),
        F.count("amount").alias("amount_count"),
    )


def merchant_stats_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "merchant",
        "txn_count",
        money.rounded_mean(F.col("amount_sum"), F.col("amount_count")).alias("avg_amount"),
    )


def merchant_stats(ledger: DataFrame) -> DataFrame:
    """Transaction count and rounded mean amount per exact merchant string."""
    return merchant_stats_from_totals(merchant_totals(ledger))


def rank_stats(stats: DataFrame) -> DataFrame:
    """Rank merchant stats by count descending, then merchant by code point, from 1."""
    ranked = number_rows(stats, [F.desc("txn_count"), F.asc("merchant")], "rank")
    return ranked.select("merchant", "txn_count", "avg_amount", F.col("rank").cast("int"))


def rank_merchants(ledger: DataFrame) -> DataFrame:
    """All merchants ranked by number of ledger transactions, no limit."""
    return rank_stats(merchant_stats(ledger))


def merchant_share(ledger: DataFrame) -> DataFrame:
    """Each merchant's share of ledger rows; the shares sum to 1."""
    total = ledger.select(F.count(F.lit(1))).scalar()
    counts = ledger.groupBy("merchant").agg(F.count(F.lit(1)).alias("txn_count"))
    return counts.withColumn("share", F.col("txn_count") / total)


# ---------------------------------------------------------------- alerts

ALERT_TIER_COUNTS_SQL = (
    "SELECT alert_reason, count(*) AS alerts, count(*) / (SELECT count(*) FROM alert_log) AS share "
    "FROM alert_log GROUP BY alert_reason"
)


def alert_tier_counts(alerts: DataFrame) -> DataFrame:
    """Stored alerts per exact reason label (null reasons in one row) and their share."""
    total = alerts.select(F.count(F.lit(1))).scalar()
    counts = alerts.groupBy("alert_reason").agg(F.count(F.lit(1)).alias("alerts"))
    return counts.withColumn("share", F.col("alerts") / total)


ALERT_RECONCILIATION_SQL = (
    "SELECT (SELECT count(*) FROM alert_log) AS alerts, "
    "(SELECT count(*) FROM alert_log a WHERE a.transaction_id NOT IN (SELECT transaction_id FROM txn_ledger)) AS orphans, "
    "(SELECT count(*) FROM (SELECT transaction_id FROM alert_log GROUP BY 1 HAVING count(*) >= 2)) AS repeated_ids, "
    "(SELECT count(*) FROM alert_log a JOIN txn_ledger l ON a.transaction_id = l.transaction_id "
    " WHERE a.amount IS NULL OR a.amount <> l.amount) AS amount_mismatches"
)


def alert_reconciliation(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Audit of the alert log against the ledger, in one row.

    ``orphans``: alerts whose id is not stored; ``repeated_ids``: ids with two or more
    alerts; ``amount_mismatches``: linked alerts whose amount differs from the ledger's
    (a null alert amount counts as different). One shuffle join on the id, then one
    aggregation; the repeat count needs a per-id aggregation of the alert log.
    """
    stored = ledger.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        F.col("amount").alias("_ledger_amount"),
        F.lit(True).alias("_stored"),
    )
    joined = alerts.select("transaction_id", "amount").join(stored, "transaction_id", "left")
    mismatch = F.col("_stored") & (
        F.col("amount").isNull() | (F.col("amount") != F.col("_ledger_amount"))
    )
    per_row = joined.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("_stored").isNull()).alias("orphans"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("amount_mismatches"),
    )
    repeated = (
        alerts.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    )
    return per_row.select(
        "alerts",
        "orphans",
        repeated.select(F.count(F.lit(1))).scalar().alias("repeated_ids"),
        "amount_mismatches",
    )


# ---------------------------------------------------------------- recent rows

RECENT_TRANSACTIONS_SQL = (
    "SELECT transaction_id, account_id, amount, merchant, location, transaction_type, timestamp, "
    "CAST(row_number() OVER (ORDER BY timestamp DESC, transaction_id DESC) AS INTEGER) AS position "
    "FROM txn_ledger ORDER BY timestamp DESC, transaction_id DESC LIMIT 20"
)
LATEST_ALERTS_SQL = (
    "SELECT id, transaction_id, account_id, amount, alert_reason, alert_timestamp, "
    "CAST(row_number() OVER (ORDER BY alert_timestamp DESC NULLS LAST, id DESC) AS INTEGER) AS position "
    "FROM alert_log ORDER BY alert_timestamp DESC NULLS LAST, id DESC LIMIT 10"
)

def recent_order() -> list[Column]:
    """Newest event time first, ties to the greater transaction id."""
    return [F.desc("timestamp"), F.desc("transaction_id")]


def latest_alert_order() -> list[Column]:
    """Newest insert time first (null times last), ties to the greater id."""
    return [F.desc_nulls_last("alert_timestamp"), F.desc("id")]


def recent_transactions(ledger: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest ledger rows by event time (ties to the greater id), message fields."""
    rows = ledger.select(*MESSAGE_COLUMNS_TIMESTAMP_LAST)
    return top_rows(rows, recent_order(), n)


def latest_alerts(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently inserted alerts (ties to the greater id), all columns."""
    return top_rows(alerts, latest_alert_order(), n)


def account_transactions_sql(account: int = 1000001) -> str:
    return (
        f"SELECT {', '.join(LEDGER_COLUMNS)}, row_number() OVER (ORDER BY timestamp, transaction_id) AS seq "
        f"FROM txn_ledger WHERE account_id = {account}"
    )


def account_transactions(ledger: DataFrame, account: int = 1000001) -> DataFrame:
    """All ledger rows of one account with ``seq`` from 1 in event-time order.

    A hot account can hold a large share of the ledger, so ``seq`` comes from the
    distributed range numbering rather than one window over the account's rows.
    """
    rows = ledger.where(F.col("account_id") == F.lit(account)).select(*LEDGER_COLUMNS)
    return number_rows(rows, [F.asc("timestamp"), F.asc("transaction_id")], "seq")


# ---------------------------------------------------------------- trends

MERCHANT_DAILY_VOLUME_SQL = (
    f"SELECT merchant, CAST(timestamp AS DATE) AS day, count(*) AS txn_count, "
    f"{_mean_sql()} AS avg_amount FROM txn_ledger GROUP BY 1, 2"
)


def merchant_daily_volume(ledger: DataFrame) -> DataFrame:
    """Per exact merchant string and event day: transactions and rounded mean amount.

    On the organised store ``day`` is the partition column, so a day range prunes folders.
    """
    days = ledger if "day" in ledger.columns else ledger.withColumn("day", F.col("timestamp").cast("date"))
    return days.groupBy("merchant", "day").agg(
        F.count(F.lit(1)).alias("txn_count"),
        money.rounded_mean(money.exact_sum(F.col("amount")), F.count("amount")).alias("avg_amount"),
    )
