"""Results tables that keep the latest answer of a streaming report.

``SnapshotTable`` stores the whole answer at each refresh, ``DaySeries`` only the days that changed.

Each micro-batch overwrites its own ``batch_id=<n>`` folder with the whole result, then
writes a marker; readers take the newest marked batch. A replayed batch rewrites the same
folder, so the visible result never mixes two attempts. Of the results written in one run,
the newest two stay: the one to read, and the one that a replay starts from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardstream.sources.store import path_exists, remove_folder


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def _committed(self) -> list[int]:
        marker_schema = T.StructType(
            [T.StructField("rows", T.LongType()), T.StructField("batch_id", T.LongType())]
        )
        if not path_exists(self.spark, f"{self.root}/_commits"):
            return []
        rows = self.spark.read.schema(marker_schema).json(f"{self.root}/_commits").collect()
        return sorted(int(r["batch_id"]) for r in rows)

    def write(self, result: DataFrame, batch_id: int) -> None:
        """Store the full result of one micro-batch, then mark it committed."""
        result.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.root}/batch_id={batch_id}"
        )
        rows = self.spark.read.schema(self.schema).parquet(f"{self.root}/batch_id={batch_id}").count()
        self.spark.createDataFrame([(rows,)], "rows bigint").coalesce(1).write.mode(
            "overwrite"
        ).json(f"{self.root}/_commits/batch_id={batch_id}")
        self._written.append(batch_id)
        while len(self._written) > 2:
            old = self._written.pop(0)
            remove_folder(self.spark, f"{self.root}/_commits/batch_id={old}")
            remove_folder(self.spark, f"{self.root}/batch_id={old}")

    def latest(self) -> DataFrame:
        """The newest committed result; empty before the first batch commits."""
        return self.latest_before(None)

    def latest_before(self, batch_id: int | None) -> DataFrame | None:
        """The newest result committed by a batch before ``batch_id`` (any, when None).

        A replayed batch starts from the state its first attempt started from, so merging
        its rows again never counts them twice. Empty before the first commit.
        """
        batches = [b for b in self._committed() if batch_id is None or b < batch_id]
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch_id={batches[-1]}")

    def has_any_before(self, batch_id: int) -> bool:
        return any(b < batch_id for b in self._committed())


class DaySeries:
    """Counts per minute, stored by calendar day; a refresh writes only the days that it changes.

    ``schema`` names the time, which is never null, and the count. Each refresh writes its days under
    its own ``batch_id=<n>`` folder, and a small table says which batch wrote each day last. Of the days
    written in one run, a replaced one stays until the next refresh has been stored.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.days = SnapshotTable(
            spark, f"{self.root}/days", T.StructType([T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])
        )
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def _folder(self, day: dt.date, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}/day={day}"

    def _read(self, days: dict[dt.date, int]) -> DataFrame:
        if not days:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(self._folder(*written) for written in days.items()))

    def update(self, changes: DataFrame, batch_id: int, add: bool = False) -> None:
        """Store new counts of some minutes; with ``add``, increase their stored counts instead.

        A replayed batch starts from what stood before its first attempt.
        """
        time, count = self.schema.fieldNames()
        folder = f"{self.root}/_changes/batch_id={batch_id}"
        changes.select(time, count).write.mode("overwrite").parquet(folder)
        changes = self.spark.read.schema(self.schema).parquet(folder)
        changed = [r[0] for r in changes.select(F.col(time).cast("date")).distinct().collect()]
        before = dict(self.days.latest_before(batch_id).collect())
        stored = self._read({day: before[day] for day in changed if day in before})
        if add:
            merged = stored.union(changes).groupBy(time).agg(F.sum(count).alias(count))
        else:
            merged = stored.join(changes, time, "left_anti").union(changes)
        merged = merged.withColumn("day", F.col(time).cast("date")).repartition("day")
        merged.write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/batch_id={batch_id}")
        after = before | dict.fromkeys(changed, batch_id)
        self.days.write(self.spark.createDataFrame(sorted(after.items()), self.days.schema), batch_id)

        old = [folder, *self._replaced]
        self._replaced = [f for day in changed if day in before and (f := self._folder(day, before[day])) in self._written]
        self._written |= {self._folder(day, batch_id) for day in changed}
        for path in old:
            remove_folder(self.spark, path)

    def latest(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """The series so far, or its days from ``first`` to ``last``; other days are not opened."""
        days = dict(self.days.latest().collect())
        return self._read({d: n for d, n in days.items() if (first or d) <= d <= (last or d)})
