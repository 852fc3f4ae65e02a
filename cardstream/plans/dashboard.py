"""The six monitoring panels, computed together for one refresh."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardstream.config import ReportRange
from cardstream.operators import reports
from cardstream.operators.ordering import newest_rows
from cardstream.schema import LEDGER
from cardstream.sources.store import TableStore

PANEL_ROWS = T.StructType(
    [
        T.StructField("panel", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("value", T.DecimalType(14, 2)),
    ]
    + [LEDGER[name] for name in reports.MESSAGE_COLUMNS_TIMESTAMP_LAST if name != "timestamp"]
)


@dataclass
class Panels:
    stats: DataFrame  # total_transactions, fraud_alerts, avg_amount, alert_status (all history)
    transactions_per_minute: DataFrame  # inside the range
    alerts_per_minute: DataFrame  # inside the range
    recent_transactions: DataFrame  # the 20 newest by event time


def dashboard_panels(
    ledger: DataFrame, alerts: DataFrame, as_of: dt.datetime | None = None,
    report_range: ReportRange | None = None,
) -> Panels:
    """All panels of one refresh. The series use ``report_range``, by default the hour
    before ``as_of`` (now when not given); totals, mean and recent rows cover all history."""
    if report_range is None:
        report_range = ReportRange.trailing(as_of or dt.datetime.now())
    return Panels(
        stats=reports.dashboard_stats(ledger, alerts),
        transactions_per_minute=reports.transactions_per_minute(ledger, report_range),
        alerts_per_minute=reports.alerts_per_minute(alerts, report_range),
        recent_transactions=reports.recent_transactions(ledger),
    )


def panel_rows(ledger: DataFrame, alerts: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The rows of all six panels in one table, each with its panel's title and its position.

    Stat panels have one row with a ``value``, the series one row per minute of the hour before
    ``as_of``, and the newest transactions their message fields.
    """
    panels = dashboard_panels(ledger, alerts, as_of)
    titles = {
        "Total Transactions": "total_transactions",
        "Fraud Alerts": "fraud_alerts",
        "Average Transaction Amount": "avg_amount",
    }
    stats = panels.stats.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(title).alias("panel"), F.lit(1).alias("position"), F.col(name).cast("decimal(14,2)").alias("value"))
                    for title, name in titles.items()
                )
            )
        )
    )

    def series(rows: DataFrame, title: str, count: str) -> DataFrame:
        # An hour has at most 61 minutes, so one task can number them.
        position = F.row_number().over(Window.orderBy("time"))
        return rows.select(F.lit(title).alias("panel"), position.alias("position"), "time", F.col(count).alias("value"))

    recent = panels.recent_transactions.withColumnRenamed("timestamp", "time").withColumn("panel", F.lit("Recent Transactions"))
    rows = stats
    for more in (
        series(panels.transactions_per_minute, "Transactions per Minute", "transactions"),
        series(panels.alerts_per_minute, "Fraud Alerts per Minute", "fraud_alerts"),
        recent,
    ):
        rows = rows.unionByName(more, allowMissingColumns=True)
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in PANEL_ROWS))


def newest_transactions(store: TableStore, n: int = 20, today: dt.date | None = None) -> DataFrame:
    """As ``reports.recent_transactions`` over a store's ledger, opening only its last days."""

    def since(day: dt.date | None) -> DataFrame:
        return store.ledger(day).select(*reports.MESSAGE_COLUMNS_TIMESTAMP_LAST)

    return newest_rows(since, reports.recent_order(), n, today)


def newest_alerts(store: TableStore, n: int = 10, today: dt.date | None = None) -> DataFrame:
    """As ``reports.latest_alerts`` over a store's alert log, opening only its last days."""
    return newest_rows(store.alerts, reports.latest_alert_order(), n, today)
