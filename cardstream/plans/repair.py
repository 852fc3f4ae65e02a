"""Repairs of a store: catching up after a stop, alerts that were never raised, recovered rejects.

Each repair is a batch of its own job, so it never takes a batch id of a running ingest stream. Its
rows count once its commit marker is written; a repair that failed before that starts over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.config import DEFAULT_RULE, AlertRule
from cardstream.operators import ledger as ledger_ops
from cardstream.operators import positions
from cardstream.operators.alerts import alert_reason
from cardstream.operators.codec import POSITION, inspect_messages
from cardstream.operators.quality import rejects_from_inspected, valid_from_inspected
from cardstream.plans.ingest import late_alerts, run_batch, stage_inspected
from cardstream.schema import ALERT_COLUMNS
from cardstream.sources.store import TableStore, is_written, remove_folder

RANGES = "partition int, start_offset bigint, next_offset bigint"
COMMITS = "group_id string, partition int, committed_offset bigint, commit_time timestamp, member_id string"


def _plan_ranges(store: TableStore, messages: DataFrame, commits: DataFrame, group: str, start: str) -> DataFrame:
    """Per log partition, what the next catch-up reads: from the saved position to the log's end."""
    begin = positions.resume_positions(messages, commits, group, start)
    bounds = positions.feed_bounds(messages).select("partition", "earliest", "end")
    last = store.last_batch(store.job)
    if last >= 0:
        saved = store.spark.read.schema(RANGES).parquet(store.batch_path("_ranges", last))
        # A log partition that is new since then is read from its beginning.
        begin = bounds.join(saved, "partition", "left").select(
            "partition", F.coalesce("next_offset", "earliest").alias("resume_offset")
        )
    return bounds.join(begin, "partition").select(
        "partition", F.col("resume_offset").alias("start_offset"), F.greatest("resume_offset", "end").alias("next_offset")
    )


def catch_up_ledger(
    store: TableStore, messages: DataFrame, commits: DataFrame, group: str = "ledger-loader", start: str = "latest"
) -> DataFrame:
    """Load all that a consumer group has not read; returns counts and positions per log partition.

    The first run starts at the group's saved positions, a later one where the last ended. The range
    to read is written before the batch and becomes the saved position with its commit marker, after
    all rows are stored. A run that failed in between is repeated over the same range. A store serves
    one group.
    """
    store = store.for_job("catch_up")
    batch_id = store.last_batch("catch_up") + 1
    planned = store.batch_path("_ranges", batch_id)
    if not is_written(store.spark, planned):
        _plan_ranges(store, messages, commits, group, start).write.mode("overwrite").parquet(planned)
    ranges = store.spark.read.schema(RANGES).parquet(planned)
    unread = (
        messages.join(F.broadcast(ranges), "partition")
        .where((F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("next_offset")))
        .select(*messages.columns)
    )
    run_batch(store, unread, batch_id, mode="ledger", job="catch_up")
    outcome = F.col("ledger_outcome")
    counts = store.batch_rows("outcomes", {"catch_up": batch_id - 1}, {"catch_up": batch_id}).groupBy("partition").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(outcome == "inserted").alias("inserted"),
        F.count_if(outcome == "duplicate").alias("duplicates"),
        F.count_if(outcome == "rejected").alias("rejected"),
    )
    return ranges.join(counts, "partition", "left").fillna(0, ["received", "inserted", "duplicates", "rejected"])


def save_displaced_payments(payments: DataFrame, folder: str) -> DataFrame:
    """Add payments to the review table in ``folder``, unless they are there; returns the whole table."""
    spark = payments.sparkSession
    if is_written(spark, folder):
        stored = spark.read.schema(payments.schema).parquet(folder)
        payments = payments.join(stored.select(*POSITION), list(POSITION), "left_anti").select(*payments.columns)
    payments.write.mode("append").parquet(folder)
    return spark.read.schema(payments.schema).parquet(folder)


def saved_positions(store: TableStore, group: str = "ledger-loader") -> DataFrame:
    """Where the last catch-up ended, in the form of a consumer group's commits."""
    store = store.for_job("catch_up")
    last = store.last_batch("catch_up")
    if last < 0:
        return store.spark.createDataFrame([], COMMITS)
    at = store.marker("catch_up", last)["committed_at"]
    ranges = store.spark.read.schema(RANGES).parquet(store.batch_path("_ranges", last))
    return ranges.select(
        F.lit(group).alias("group_id"), "partition", F.col("next_offset").alias("committed_offset"),
        F.lit(at).alias("commit_time"), F.lit("catch_up").alias("member_id"),
    )


def backfill_alerts(store: TableStore, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Append an alert for each stored transaction above the threshold that has none; returns them.

    Any stored alert of a transaction counts, whatever it says. Ids follow the ledger's row ids.
    """
    store = store.for_job("backfill")
    batch_id = store.last_batch("backfill") + 1
    ledger_after, alerts_after = store.max_ids()
    ledger, alerts = store.ledger(), store.alerts()
    missed = ledger.where(F.col("amount") > F.lit(rule.threshold)).join(
        alerts.select("transaction_id"), "transaction_id", "left_anti"
    )
    least = ledger.select(F.min("id")).scalar()
    rows = missed.select(
        (F.col("id") - least + 1 + F.lit(alerts_after)).cast("bigint").alias("id"),
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        "account_id",
        "amount",
        alert_reason(F.col("amount"), rule).alias("alert_reason"),
        F.localtimestamp().alias("alert_timestamp"),
        *(F.lit(None).cast(kind).alias(name) for name, kind in zip(POSITION, ("int", "bigint"), strict=True)),
    )
    written, taken = store.write_rows("alerts", batch_id, rows, top=F.max("id"))
    store.commit(batch_id, {"ledger_max_id": ledger_after, "alerts_max_id": taken["top"] or alerts_after})
    return (rows.limit(0) if written is None else written).select(*ALERT_COLUMNS)


def recover_rejects(store: TableStore, messages: DataFrame) -> DataFrame:
    """Load rejected messages whose only fault is a number sent as text; returns the new transactions.

    Transactions that are stored or have a message valid as sent are not added again. Messages with
    any other fault go to the rejects table with the reason they were first rejected for, unless they
    are there already. Recovered messages no longer count as rejects, and alerts that waited for a
    recovered transaction are stored. A second run adds nothing.
    """
    store = store.for_job("recovery")
    batch_id = store.last_batch("recovery") + 1
    staged = store.batch_path("_staged", batch_id)
    inspected = stage_inspected(inspect_messages(messages), staged)
    rejects = rejects_from_inspected(inspected)
    recovered = valid_from_inspected(inspect_messages(rejects, quoted_numbers=True))
    known = ledger_ops.stored_ids(store.ledger()).union(ledger_ops.stored_ids(valid_from_inspected(inspected)))
    kept = store.batch_path("_recovered", batch_id)
    ledger_ops.new_transactions(ledger_ops.first_arrival(recovered), known).write.mode("overwrite").parquet(kept)
    new = store.spark.read.parquet(kept)

    ledger_after, alerts_after = store.max_ids()
    at = list(POSITION)
    unstored = rejects.join(store.rejects().select(*at, "reject_reason"), [*at, "reject_reason"], "left_anti")
    store.write_rows("rejects", batch_id, unstored.join(recovered.select(*at), at, "left_anti"))
    store.write_rows("recovered", batch_id, recovered)
    inserted, ledger = store.write_rows("ledger", batch_id, ledger_ops.ledger_rows(new, ledger_after), top=F.max("id"))
    late, n_late = (None, 0) if inserted is None else late_alerts(store, inserted, alerts_after)
    if late is not None:
        store.write_rows("alerts", batch_id, late)
    store.commit(
        batch_id, {"ledger_max_id": ledger["top"] or ledger_after, "alerts_max_id": alerts_after + n_late, "alerts_stored": n_late}
    )
    remove_folder(store.spark, staged)
    return new.select(*ledger_ops.TRANSACTION_COLUMNS)
