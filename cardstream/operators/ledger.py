"""Ledger maintenance: first arrival per id, skipping stored ids, row ids and audit stamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstream.functions import timetext
from cardstream.operators.codec import POSITION
from cardstream.schema import LEDGER_COLUMNS, MESSAGE_FIELDS

TRANSACTION_COLUMNS = (*MESSAGE_FIELDS, "partition", "offset", "log_time")


def first_arrival(valid: DataFrame) -> DataFrame:
    """One row per transaction id: the valid message with the lowest (partition, offset).

    Planned as a top-1-per-key window: Spark computes a partial group limit before the
    shuffle on ``transaction_id``, so repeats within a task are dropped map-side.
    """
    order = Window.partitionBy("transaction_id").orderBy("partition", "offset")
    return (
        valid.withColumn("_arrival", F.row_number().over(order))
        .where(F.col("_arrival") == 1)
        .select(*TRANSACTION_COLUMNS)
    )


def stored_ids(ledger: DataFrame) -> DataFrame:
    """The key column of a stored ledger, as BIGINT."""
    return ledger.select(F.col("transaction_id").cast("bigint").alias("transaction_id"))


def new_transactions(first: DataFrame, ledger: DataFrame) -> DataFrame:
    """First arrivals whose id is not stored in ``ledger``, whatever the stored row's date.

    Only the id column of ``ledger`` is read, and ``first`` is evaluated once.
    """
    return first.join(stored_ids(ledger), "transaction_id", "left_anti")


def greatest_id(table: DataFrame) -> Column:
    """Scalar subquery: the greatest ``id`` of a stored table, 0 when it is empty."""
    return table.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()


def assign_row_ids(rows: DataFrame, after: Column | int, positions: DataFrame | None = None) -> DataFrame:
    """Add ``id``: unique, above ``after``, increasing with offset within a log partition.

    ``id = after + 1 + (offset - first_offset[p]) * P + slot[p]`` where P is the number of
    log partitions and ``slot`` the partition's rank among them. ``positions`` gives the
    ``(partition, offset)`` pairs of the whole batch (by default ``rows`` itself); any set
    covering the rows' partitions whose least offsets do not exceed theirs keeps ids unique
    and ordered. Taking it from the batch's log positions avoids evaluating ``rows`` twice.
    Only a per-partition summary (one row per log partition) is broadcast; no global window
    or sort over the rows is needed and the result does not depend on task layout. Gaps
    appear where messages were rejected or deduplicated.
    """
    after_col = after if isinstance(after, Column) else F.lit(after).cast("bigint")
    source = rows if positions is None else positions
    bounds = source.groupBy("partition").agg(F.min("offset").alias("_first_offset"))
    slots = Window.orderBy("partition")
    bounds = bounds.select(
        "partition",
        "_first_offset",
        (F.row_number().over(slots) - 1).cast("bigint").alias("_slot"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint").alias("_partitions"),
    )
    ident = (
        after_col
        + F.lit(1)
        + (F.col("offset") - F.col("_first_offset")) * F.col("_partitions")
        + F.col("_slot")
    )
    return (
        rows.join(F.broadcast(bounds), "partition")
        .withColumn("id", ident)
        .drop("_first_offset", "_slot", "_partitions")
    )


def stamp_audit(rows: DataFrame, clock: Column, columns=("created_at", "updated_at")) -> DataFrame:
    """Fill insert-time audit columns from ``clock`` (a TIMESTAMP_NTZ column or expression)."""
    return rows.withColumns({name: clock for name in columns})


def ledger_rows(
    new_rows: DataFrame, after: Column | int, positions: DataFrame | None = None
) -> DataFrame:
    """Ledger-shaped rows for new transactions, with source positions kept.

    Ids follow ``assign_row_ids``; ``created_at`` and ``updated_at`` are the message's log
    time as UTC wall-clock time (nothing is ever updated, so they stay equal).
    """
    with_ids = assign_row_ids(new_rows, after, positions)
    stamped = stamp_audit(with_ids, timetext.utc_wall_clock(F.col("log_time")))
    return stamped.select(*LEDGER_COLUMNS, *POSITION)


def id_collisions(valid: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ids carried by two or more valid messages, how many distinct variants, and if stored.

    Variants compare the seven conformed fields exactly, null equal to null. Counted in two
    hash aggregations: per (id, fields), then per id.
    """
    per_variant = valid.groupBy(*MESSAGE_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = (
        per_variant.groupBy("transaction_id")
        .agg(F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("messages") >= 2)
    )
    stored = stored_ids(ledger).withColumn("in_ledger", F.lit(True))
    return per_id.join(stored, "transaction_id", "left").select(
        "transaction_id",
        F.col("messages").cast("bigint"),
        F.col("variants").cast("bigint"),
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
    )
