"""Account activity and alert follow-up: rule inputs and worklists for fraud analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstream.operators.ordering import number_rows


def account_velocity(transactions: DataFrame, length_minutes: int = 10, step_minutes: int = 1) -> DataFrame:
    """Transactions and amount sum per account in sliding windows of event time.

    Windows include their start and exclude their end; windows without a transaction give no row.
    The length must be a multiple of the step, so that rows can be summed per step first and a
    busy account reaches the shuffle as one row per step. The windows are made after the last
    shuffle. All windows with the same first and last step hold the same transactions, so their
    totals are found once, as differences of the account's running totals.
    """
    if length_minutes % step_minutes:
        raise ValueError("the window length must be a multiple of the step")
    steps = transactions.groupBy("account_id", F.window("timestamp", f"{step_minutes} minutes").start.alias("_step")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("amount").alias("_amounts"), F.sum("amount").alias("_sum")
    )
    back, span, one = (
        F.expr(f"INTERVAL '{minutes}' MINUTE") for minutes in (length_minutes - step_minutes, length_minutes, step_minutes)
    )
    order = Window.partitionBy("account_id").orderBy("_step")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = steps.select(
        "*",
        F.lag("_step").over(order).alias("_previous"),
        F.struct(
            F.col("_step").alias("_last"),
            F.lead("_step").over(order).alias("_next"),
            F.sum("_n").over(so_far).alias("_n_upto"),
            F.sum("_amounts").over(so_far).alias("_amounts_upto"),
            F.coalesce(F.sum("_sum").over(so_far), F.lit(0)).alias("_sum_upto"),
        ).alias("_upto"),
    )
    # The steps that share a window with this one and are not before it.
    lasts = F.expr(
        "collect_list(_upto) OVER (PARTITION BY account_id ORDER BY _step "
        f"RANGE BETWEEN CURRENT ROW AND INTERVAL '{length_minutes - step_minutes}' MINUTE FOLLOWING)"
    )
    pairs = running.withColumn("_lasts", lasts).select(
        "account_id", "_step", "_previous", "_n", "_amounts", "_sum", "_upto", F.inline("_lasts")
    )
    pairs = pairs.select(
        "account_id",
        F.greatest(F.col("_last") - back, F.col("_previous") + one).alias("_from"),
        F.least(F.col("_step"), F.col("_next") - span).alias("_to"),
        (F.col("_n_upto") - F.col("_upto._n_upto") + F.col("_n")).alias("transactions"),
        (F.col("_amounts_upto") - F.col("_upto._amounts_upto") + F.col("_amounts")).alias("_priced"),
        (F.col("_sum_upto") - F.col("_upto._sum_upto") + F.coalesce("_sum", F.lit(0))).alias("_total"),
    ).where(F.col("_from") <= F.col("_to"))
    return pairs.select(
        "account_id",
        F.explode(F.sequence("_from", "_to", one)).alias("window_start"),
        "transactions",
        F.when(F.col("_priced") > 0, F.col("_total")).cast("decimal(20,2)").alias("amount_sum"),
    ).select("account_id", "window_start", (F.col("window_start") + span).alias("window_end"), "transactions", "amount_sum")


ALERT_DELAY_SQL = """
WITH delays AS (
    SELECT CAST(first_alert AS DATE) AS day, (epoch_us(first_alert) - epoch_us(l.timestamp)) / 1e6 AS delay
    FROM (SELECT transaction_id, min(alert_timestamp) AS first_alert FROM alert_log GROUP BY 1) a
    JOIN txn_ledger l ON l.transaction_id = a.transaction_id
    WHERE first_alert IS NOT NULL
), ranked AS (
    SELECT day, delay, row_number() OVER (PARTITION BY day ORDER BY delay) AS k, count(*) OVER (PARTITION BY day) AS n
    FROM delays
)
SELECT day, count(*) AS transactions, min(delay) FILTER (WHERE 2 * k >= n) AS median_seconds,
       min(delay) FILTER (WHERE 100 * k >= 95 * n) AS p95_seconds, max(delay) AS max_seconds
FROM ranked GROUP BY day
"""


def alert_delay(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per day: seconds from a payment to its first alert, as median, 95th percentile and greatest.

    Percentiles are delays that occurred. They are found by position in a distributed sort, so a
    day may hold any number of alerts.
    """
    first = alerts.groupBy("transaction_id").agg(F.min("alert_timestamp").alias("_alert")).where("_alert is not null")
    paid = ledger.select(F.col("transaction_id").cast("bigint").alias("transaction_id"), "timestamp")
    delays = first.join(paid, "transaction_id").select(
        F.col("_alert").cast("date").alias("day"),
        F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("_alert")).alias("_delay"),
    )
    placed = number_rows(delays, [F.asc("day"), F.asc("_delay")], "_place")
    days = placed.groupBy("day").agg(
        F.count(F.lit(1)).alias("transactions"), F.min("_place").alias("_first"), F.max("_delay").alias("_max")
    )
    k, n = F.col("_place") - F.col("_first") + 1, F.col("transactions")

    def least_from(percent: int):
        return F.min(F.when(k * 100 >= n * percent, F.col("_delay"))) / 1e6

    return (
        placed.join(days, "day")
        .groupBy("day", "transactions")
        .agg(
            least_from(50).alias("median_seconds"),
            least_from(95).alias("p95_seconds"),
            (F.max("_max") / 1e6).alias("max_seconds"),
        )
    )


ALERTED_ACCOUNTS_SQL = """
SELECT a.account_id, a.alerts, a.flagged_transactions, coalesce(l.n, 0) AS transactions,
       a.flagged_transactions / l.n AS flagged_share, a.last_alert
FROM (SELECT account_id, count(*) AS alerts, count(DISTINCT transaction_id) AS flagged_transactions,
             max(alert_timestamp) AS last_alert FROM alert_log GROUP BY 1) a
LEFT JOIN (SELECT account_id, count(*) AS n FROM txn_ledger GROUP BY 1) l ON l.account_id = a.account_id
"""


def alerted_accounts(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each account with alerts: alerts, distinct flagged transactions, their share, and the last alert.

    The share compares with the account's ledger rows. It is null without any, and may exceed 1, as
    an alert can name another account than the ledger.
    """
    flagged = alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("transaction_id").alias("flagged_transactions"),
        F.max("alert_timestamp").alias("last_alert"),
    )
    stored = ledger.groupBy("account_id").agg(F.count(F.lit(1)).alias("_stored"))
    share = F.col("flagged_transactions").cast("double") / F.col("_stored")
    return flagged.join(stored, "account_id", "left").select(
        "account_id",
        "alerts",
        "flagged_transactions",
        F.coalesce("_stored", F.lit(0)).alias("transactions"),
        share.alias("flagged_share"),
        "last_alert",
    )
