"""Positions of rows in a total order, computed without a single-task global window."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(
    df: DataFrame, order: list[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order``, which must be a total order.

    The rows are range-partitioned and sorted on ``order`` over ``partitions`` tasks (the
    session's shuffle partitions by default), tagged with their task and rank inside it,
    and shifted by the row counts of the earlier tasks. Only one count per task is
    broadcast, so no task ever holds more than its own range, even for a hot key.

    The tagged rows are checkpointed to the session's checkpoint folder before they are
    counted: range bounds come from sampling, and two evaluations could otherwise cut the
    ranges differently. The checkpoint also survives the loss of an executor.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .withColumn("_task", F.shiftright("_row_tag", _ROW_BITS))
        .checkpoint(eager=True)
    )
    per_task = tagged.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    local = F.col("_row_tag") - F.shiftleft(F.col("_task"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(starts), "_task")
        .withColumn(name, F.col("_start") + local + F.lit(1))
        .drop("_row_tag", "_task", "_start")
    )


def top_rows(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position; planned as a top-k."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


_LONGEST_LOOK_BACK = 1 << 14  # days


def newest_rows(
    since: Callable[[dt.date | None], DataFrame], order: list[Column], n: int, today: dt.date | None = None
) -> DataFrame:
    """The first ``n`` rows in ``order``, newest first, from as few of the last days as hold them.

    ``since`` gives the rows from a day on, or all rows for None; on tables laid out by day it opens
    only the folders of these days. It is asked for one day before ``today``, then for 2, 4, 8 and so
    on, until there are ``n`` rows. Rows dated later than ``today`` are always among them.
    """
    days, today = 1, today or dt.date.today()
    while days <= _LONGEST_LOOK_BACK:
        rows = since(today - dt.timedelta(days=days))
        if len(rows.select(F.lit(1)).take(n)) == n:
            return top_rows(rows, order, n)
        days *= 2
    return top_rows(since(None), order, n)
