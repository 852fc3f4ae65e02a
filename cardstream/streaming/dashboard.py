"""Live dashboard over the ingest store, advanced only by committed batches.

A plain file stream over the store's ledger folder would see rows of a batch that has not
committed yet, and see a replayed batch twice. This job streams the commit markers instead:
each micro-batch of markers names newly committed batches, whose rows are read and merged
into the kept report state (per-minute counts, totals, the newest rows, merchant totals).
The state also holds each writing job's last merged batch.
State tables are snapshots keyed by the report stream's own batch id, and a replayed batch
starts from the snapshot before it, so every committed ingest batch is counted once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardstream.config import ReportRange
from cardstream.functions import money
from cardstream.operators import reports
from cardstream.operators.ordering import top_rows
from cardstream.plans.dashboard import panel_rows
from cardstream.schema import ALERT_COLUMNS, LEDGER_COLUMNS
from cardstream.sources.store import BATCH_FIELDS, MARKER, TableStore
from cardstream.streaming.jobs import RECENT_SCHEMA, SERIES_SCHEMA, _trigger
from cardstream.streaming.snapshots import DaySeries, SnapshotTable

TOTAL_PARTS = T.StructType(
    [
        T.StructField("total_transactions", T.LongType()),
        T.StructField("fraud_alerts", T.LongType()),
        T.StructField("amount_sum", T.DecimalType(38, 2)),
        T.StructField("amount_count", T.LongType()),
    ]
)
MERCHANT_PARTS = T.StructType(
    [
        T.StructField("merchant", T.StringType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("amount_sum", T.DecimalType(38, 2)),
        T.StructField("amount_count", T.LongType()),
    ]
)


class StoreDashboard:
    """Report state over a ``TableStore``; ``advance`` merges newly committed batches."""

    def __init__(self, spark: SparkSession, store: TableStore, root: str):
        self.spark = spark
        self.store = store
        root = root.rstrip("/")
        self.minutes = DaySeries(spark, f"{root}/transactions_per_minute", SERIES_SCHEMA["transactions"])
        self.alert_minutes = DaySeries(spark, f"{root}/alerts_per_minute", SERIES_SCHEMA["fraud_alerts"])
        self.totals = SnapshotTable(spark, f"{root}/totals", TOTAL_PARTS)
        self.recent = SnapshotTable(spark, f"{root}/recent_transactions", RECENT_SCHEMA)
        self.merchants = SnapshotTable(spark, f"{root}/merchant_totals", MERCHANT_PARTS)
        self.merged = SnapshotTable(spark, f"{root}/merged_batches", T.StructType(BATCH_FIELDS))

    def _new_rows(self, upto: dict[str, int], epoch: int) -> tuple[DataFrame, DataFrame]:
        after = dict(self.merged.latest_before(epoch).collect())
        self.merged.write(
            self.spark.createDataFrame(
                [(job, max(last, after.get(job, -1))) for job, last in (after | upto).items()],
                T.StructType(BATCH_FIELDS),
            ),
            epoch,
        )
        ledger = self.store.batch_rows("ledger", after, upto).select(*LEDGER_COLUMNS)
        alerts = self.store.batch_rows("alerts", after, upto).select(*ALERT_COLUMNS)
        if not self.totals.has_any_before(epoch):
            # The first state also counts the tables the store was opened on.
            if self.store.ledger_base is not None:
                ledger = self.store.ledger_base.select(*LEDGER_COLUMNS).unionByName(ledger)
            if self.store.alerts_base is not None:
                alerts = self.store.alerts_base.select(*ALERT_COLUMNS).unionByName(alerts)
        return ledger, alerts

    def advance(self, upto: dict[str, int], epoch: int) -> None:
        """Merge the rows of each job's batches up to ``upto`` and store the state as ``epoch``."""
        ledger, alerts = self._new_rows(upto, epoch)
        self.minutes.update(reports.transactions_per_minute(ledger, None), epoch, add=True)
        self.alert_minutes.update(reports.alerts_per_minute(alerts, None), epoch, add=True)
        delta = ledger.agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("amount").cast("decimal(38,2)").alias("amount_sum"),
            F.count("amount").alias("amount_count"),
        ).select(
            "total_transactions",
            alerts.select(F.count(F.lit(1))).scalar().alias("fraud_alerts"),
            "amount_sum",
            "amount_count",
        )
        totals = self.totals.latest_before(epoch).unionByName(delta).agg(
            F.sum("total_transactions").cast("bigint").alias("total_transactions"),
            F.sum("fraud_alerts").cast("bigint").alias("fraud_alerts"),
            F.sum("amount_sum").cast("decimal(38,2)").alias("amount_sum"),
            F.sum("amount_count").cast("bigint").alias("amount_count"),
        )
        self.totals.write(totals, epoch)
        kept = self.recent.latest_before(epoch).drop("position")
        incoming = ledger.select(*reports.MESSAGE_COLUMNS_TIMESTAMP_LAST)
        self.recent.write(top_rows(kept.unionByName(incoming), reports.recent_order(), 20), epoch)
        merchant_delta = reports.merchant_totals(ledger).select(
            "merchant", "txn_count", F.col("amount_sum").cast("decimal(38,2)").alias("amount_sum"), "amount_count"
        )
        merchants = self.merchants.latest_before(epoch).unionByName(merchant_delta).groupBy("merchant").agg(
            F.sum("txn_count").cast("bigint").alias("txn_count"),
            F.sum("amount_sum").cast("decimal(38,2)").alias("amount_sum"),
            F.sum("amount_count").cast("bigint").alias("amount_count"),
        )
        self.merchants.write(merchants, epoch)

    # ------------------------------------------------------------ panels

    def stats(self) -> DataFrame:
        """Total transactions, alerts, exact rounded mean amount and the alert colour."""
        return self.totals.latest().select(
            F.coalesce("total_transactions", F.lit(0)).alias("total_transactions"),
            F.coalesce("fraud_alerts", F.lit(0)).alias("fraud_alerts"),
            money.rounded_mean(F.col("amount_sum"), F.col("amount_count")).alias("avg_amount"),
            reports.status_colour(F.coalesce("fraud_alerts", F.lit(0))).alias("alert_status"),
        )

    def transactions_per_minute(self, report_range: ReportRange | None = None) -> DataFrame:
        return self._in_range(self.minutes, report_range)

    def alerts_per_minute(self, report_range: ReportRange | None = None) -> DataFrame:
        return self._in_range(self.alert_minutes, report_range)

    @staticmethod
    def _in_range(series: DaySeries, report_range: ReportRange | None) -> DataFrame:
        if report_range is None:
            return series.latest()
        days = series.latest(report_range.start.date(), report_range.end.date())
        return reports.in_time_range(days, report_range, "time")

    def recent_transactions(self) -> DataFrame:
        return self.recent.latest()

    def merchant_ranking(self) -> DataFrame:
        return reports.rank_stats(reports.merchant_stats_from_totals(self.merchants.latest()))


def stream_store_dashboard(
    spark: SparkSession,
    store: TableStore,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StoreDashboard, StreamingQuery]:
    """Keep a ``StoreDashboard`` current from the store's commit markers (10 s by default).

    Each trigger collects only the last committed batch of each writing job; the rows
    themselves are read and merged by Spark.
    """
    dashboard = StoreDashboard(spark, store, root)
    schema = T.StructType(MARKER.fields + BATCH_FIELDS)
    markers = spark.readStream.schema(schema).json(store.path("_commits"))

    def apply(batch: DataFrame, epoch: int) -> None:
        upto = dict(batch.groupBy("job").agg(F.max("batch_id")).collect())
        if upto:
            dashboard.advance(upto, epoch)

    writer = markers.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return dashboard, _trigger(writer, trigger).start()


def refresh_panels(
    spark: SparkSession,
    read_tables: Callable[[], tuple[DataFrame, DataFrame]],
    table: SnapshotTable,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Store the rows of all six panels anew every 10 seconds, as of the current time.

    ``read_tables`` gives the ledger and the alert log as they stand at each refresh. The stream
    itself only carries clock ticks.
    """

    def apply(_: DataFrame, refresh: int) -> None:
        table.write(panel_rows(*read_tables()), refresh)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return _trigger(ticks.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), trigger).start()
