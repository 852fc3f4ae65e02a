"""An idempotent Parquet table store for the ledger, alerts, rejects and message outcomes.

Without a transactional table format, every micro-batch writes its own folder per table,
``<table>/job=<job>/batch_id=<n>/``, overwriting it when the batch is replayed, and then a
commit marker ``_commits/job=<job>/batch_id=<n>/`` holding the batch's counts and the greatest
ids. Readers only see batches with a marker, so a batch that failed halfway is invisible until
its replay completes.

A loader and a detector can share a store, each with its own checkpoint and its own batch ids.
Two jobs that fill the same table (two loaders, or a loader and the combined job) must not run
at the same time. A job's batches commit in order from 0 without gaps, so its last committed
batch says which rows count.

The store may sit on top of tables stored before it existed (``ledger_base`` and
``alerts_base``); those are read, never written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardstream.schema import ALERT_COLUMNS, ALERTS, LEDGER, LEDGER_COLUMNS, REJECTS

POSITION_FIELDS = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]

STORED_LEDGER = T.StructType(LEDGER.fields + POSITION_FIELDS)
STORED_ALERTS = T.StructType(ALERTS.fields + POSITION_FIELDS)
OUTCOMES = T.StructType(
    POSITION_FIELDS
    + [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("ledger_outcome", T.StringType()),
        T.StructField("alert_reason", T.StringType()),
        T.StructField("alert_outcome", T.StringType()),
    ]
)
POSITIONS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
    ]
)
# Alerts whose transaction has not arrived yet.
WAITING = T.StructType(
    POSITION_FIELDS
    + [T.StructField("log_time", T.TimestampType())]
    + [ALERTS[name] for name in ("transaction_id", "account_id", "amount", "alert_reason")]
)
MARKER = T.StructType(
    [
        T.StructField("received", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("duplicates", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("alert_candidates", T.LongType()),
        T.StructField("alerts_stored", T.LongType()),
        T.StructField("alerts_orphan", T.LongType()),
        T.StructField("ledger_max_id", T.LongType()),
        T.StructField("alerts_max_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Why an alert without its transaction is among the rejects.
ORPHAN_REASON = "orphan_alert"

# The ingest jobs: the ledger loader, the fraud detector, or both in one pass.
INGEST_JOBS = ("ledger", "alerts", "both")
# All jobs that write to a store. Repairs number their batches apart from the ingest streams.
JOBS = (*INGEST_JOBS, "catch_up", "backfill", "recovery")

BATCH_FIELDS = [T.StructField("job", T.StringType()), T.StructField("batch_id", T.LongType())]

# Store tables: the stored schema, and the time by whose day the folder is laid out.
TABLE_LAYOUT = {
    "ledger": (STORED_LEDGER, "timestamp"),
    "alerts": (STORED_ALERTS, "alert_timestamp"),
    "rejects": (REJECTS, None),
    "outcomes": (OUTCOMES, None),
    "positions": (POSITIONS, None),
    "waiting": (WAITING, None),
    "recovered": (T.StructType(POSITION_FIELDS), None),
}


def organize_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``day``, the calendar date of the zoneless event time."""
    return ledger.withColumn("day", F.col("timestamp").cast("date"))


def write_organized(ledger: DataFrame, path: str, mode: str = "ignore", counted: Callable | None = None) -> None:
    """Write ledger rows partitioned by event day and sorted by account within each day.

    Rows are range-partitioned on (day, account_id, transaction_id): each task writes one
    contiguous slice of a day, files come out sorted by account, and a hot account is split
    across tasks by transaction id instead of landing in one task. ``mode="ignore"`` creates
    the table only if it is absent. ``counted`` may add observed counts to the sorted rows.
    """
    organized = ledger if "day" in ledger.columns else organize_ledger(ledger)
    keys = ["day", "account_id", "transaction_id"]
    ordered = organized.repartitionByRange(*keys).sortWithinPartitions(*keys)
    (counted(ordered) if counted else ordered).write.mode(mode).partitionBy("day").parquet(path)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` has completed."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has written in this run."""
    files, hadoop_path = _file_system(spark, folder)
    files.delete(hadoop_path, True)


def _from_day(rows: DataFrame, time: str, since: dt.date | None) -> DataFrame:
    """Rows from a day on; a ``day`` column, as of an organized table, saves opening earlier folders."""
    if since is None:
        return rows
    rows = rows.where(F.col(time) >= F.lit(since).cast("timestamp_ntz"))
    return rows.where(F.col("day") >= F.lit(since)) if "day" in rows.columns else rows


class TableStore:
    """Ledger, alerts, rejects and outcomes under ``root``, on top of optional base tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ledger_base: DataFrame | None = None,
        alerts_base: DataFrame | None = None,
        job: str = "both",
    ):
        if job not in JOBS:
            raise ValueError(f"job must be one of {JOBS}")
        self.job = job
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_base = ledger_base
        self.alerts_base = alerts_base
        self._last = dict.fromkeys(JOBS, -1)

    def for_job(self, job: str) -> TableStore:
        """The same store, as another job writes to it."""
        store = TableStore(self.spark, self.root, self.ledger_base, self.alerts_base, job)
        store._last = self._last
        return store

    def has_batches(self) -> bool:
        """Whether any job has committed a batch."""
        return any(self.last_batch(job) >= 0 for job in JOBS)

    # ------------------------------------------------------------ layout

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch_id: int) -> str:
        return f"{self.path(table)}/job={self.job}/batch_id={batch_id}"

    def ensure(self) -> None:
        """Create every store table as an empty dataset if it is absent."""
        for table, (schema, _) in TABLE_LAYOUT.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(
                f"{self.path(table)}/_schema"
            )

    # ------------------------------------------------------------ markers

    def last_batch(self, job: str) -> int:
        """The job's last committed batch, -1 before the first.

        The steps double until they pass the end, then halve: a few looks find the last of any
        number of batches.
        """
        last, step = self._last[job], 1
        while self._has_marker(job, last + step):
            last += step
            step *= 2
        while step > 1:
            step //= 2
            if self._has_marker(job, last + step):
                last += step
        self._last[job] = last
        return last

    def _has_marker(self, job: str, batch_id: int) -> bool:
        return is_written(self.spark, f"{self.path('_commits')}/job={job}/batch_id={batch_id}")

    def marker(self, job: str, batch_id: int) -> dict:
        """The counts and greatest ids that a committed batch recorded."""
        path = f"{self.path('_commits')}/job={job}/batch_id={batch_id}"
        return self.spark.read.schema(MARKER).json(path).first().asDict()

    def is_committed(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch(self.job)

    def commit(self, batch_id: int, counts: dict) -> None:
        row = {name: counts.get(name) for name in MARKER.fieldNames()}
        row["committed_at"] = dt.datetime.now(dt.timezone.utc)
        marker = self.spark.createDataFrame([row], MARKER)
        marker.coalesce(1).write.mode("overwrite").json(self.batch_path("_commits", batch_id))

    def progress(self) -> DataFrame:
        """Per committed batch: the counts its commit marker recorded."""
        schema = T.StructType(BATCH_FIELDS + MARKER.fields)
        if all(self.last_batch(job) < 0 for job in JOBS):
            return self.spark.createDataFrame([], schema)
        markers = self.spark.read.schema(schema).json(self.path("_commits"))
        return markers.select(*schema.fieldNames())

    # ------------------------------------------------------------ reads

    def batch_rows(
        self, table: str, after: dict[str, int], upto: dict[str, int], since: dt.date | None = None
    ) -> DataFrame:
        """Rows that each job's batches above ``after`` and up to ``upto`` wrote to ``table``.

        With ``since``, only the folders of that day and later ones are opened.
        """
        schema, by_day = TABLE_LAYOUT[table]
        full = T.StructType(
            schema.fields + BATCH_FIELDS + ([T.StructField("day", T.DateType())] if by_day else [])
        )
        wanted = F.lit(False)
        for job in JOBS:
            in_range = (F.col("batch_id") > after.get(job, -1)) & (F.col("batch_id") <= upto.get(job, -1))
            wanted |= (F.col("job") == job) & in_range
        if since is not None:
            wanted &= F.col("day") >= F.lit(since)
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(full).parquet(self.path(table)).where(wanted).select(*schema.fieldNames())

    def _committed_rows(self, table: str, since: dt.date | None = None) -> DataFrame:
        """Rows of committed batches; folders of other batches are listed but never read."""
        return self.batch_rows(table, {}, {job: self.last_batch(job) for job in JOBS}, since)

    def inserted(self) -> DataFrame:
        """Ledger rows this store inserted, with their source positions."""
        return self._committed_rows("ledger").select(*STORED_LEDGER.fieldNames())

    def appended_alerts(self) -> DataFrame:
        """Alert rows this store appended, with their source positions."""
        return self._committed_rows("alerts").select(*STORED_ALERTS.fieldNames())

    def ledger(self, since: dt.date | None = None) -> DataFrame:
        """The whole ledger, base rows and every committed inserted row, or what happened from a day on."""
        own = self._committed_rows("ledger", since).select(*LEDGER_COLUMNS)
        if self.ledger_base is None:
            return own
        return _from_day(self.ledger_base, "timestamp", since).select(*LEDGER_COLUMNS).unionByName(own)

    def alerts(self, since: dt.date | None = None) -> DataFrame:
        """The whole alert log, base rows and every committed appended row, or what was stored from a day on."""
        own = self._committed_rows("alerts", since).select(*ALERT_COLUMNS)
        if self.alerts_base is None:
            return own
        return _from_day(self.alerts_base, "alert_timestamp", since).select(*ALERT_COLUMNS).unionByName(own)

    def _late_alerts(self) -> DataFrame | None:
        """Source positions of stored alerts that had to wait for their transaction; None if none can have."""
        last = {job: self.last_batch(job) for job in JOBS}
        if sum(last.values()) + len(JOBS) < 2 or not path_exists(self.spark, self.path("waiting")):
            return None
        waited = self._committed_rows("waiting").select("partition", "offset")
        return self._committed_rows("alerts").select("partition", "offset").join(waited, ["partition", "offset"], "left_semi")

    def rejects(self) -> DataFrame:
        """Rejected messages not recovered since, and alerts whose transaction has not arrived so far."""
        rows, late = self._committed_rows("rejects").select(*REJECTS.fieldNames()), self._late_alerts()
        if self.last_batch("recovery") >= 0:
            recovered = self._committed_rows("recovered").withColumn("_recovered", F.lit(True))
            orphan = F.col("reject_reason") == ORPHAN_REASON
            rows = rows.join(recovered, ["partition", "offset"], "left").where(F.col("_recovered").isNull() | orphan)
            rows = rows.select(*REJECTS.fieldNames())
        if late is None:
            return rows
        late = late.withColumn("reject_reason", F.lit(ORPHAN_REASON))
        return rows.join(late, ["partition", "offset", "reject_reason"], "left_anti").select(*REJECTS.fieldNames())

    def outcomes(self) -> DataFrame:
        """What became of each message so far; an alert may have been stored in a later batch than its message."""
        rows, late = self._committed_rows("outcomes").select(*OUTCOMES.fieldNames()), self._late_alerts()
        if late is None:
            return rows
        found = rows.join(late.withColumn("_late", F.lit("stored")), ["partition", "offset"], "left")
        return found.withColumn("alert_outcome", F.coalesce("_late", "alert_outcome")).select(*OUTCOMES.fieldNames())

    def positions(self) -> DataFrame:
        """Per log partition, the next offset this job reads: one past its greatest stored offset.

        Positions are written by each batch just before its commit marker, so they only
        ever cover messages whose rows are already stored.
        """
        own = {self.job: self.last_batch(self.job)}
        return self.batch_rows("positions", {}, own).groupBy("partition").agg(
            F.max("next_offset").alias("next_offset")
        )

    def max_ids(self) -> tuple[int, int]:
        """Greatest ledger and alert ids so far: from each job's last marker, else the bases."""
        last = {job: self.last_batch(job) for job in JOBS}
        markers = [self.marker(job, batch_id) for job, batch_id in last.items() if batch_id >= 0]
        if markers:
            return max(m["ledger_max_id"] for m in markers), max(m["alerts_max_id"] for m in markers)
        ledger_max = alerts_max = 0
        if self.ledger_base is not None:
            ledger_max = self.ledger_base.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        if self.alerts_base is not None:
            alerts_max = self.alerts_base.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        return int(ledger_max), int(alerts_max)

    # ------------------------------------------------------------ writes

    def write_batch(self, table: str, batch_id: int, rows: DataFrame, **counts: Column) -> dict:
        """Write one batch's rows for ``table``, replacing a half-written earlier attempt.

        Returns the number of ``rows`` and the aggregates ``counts``, both taken while writing.
        """
        schema, by_day = TABLE_LAYOUT[table]
        taken = Observation()

        def counted(out: DataFrame) -> DataFrame:
            return out.observe(taken, F.count(F.lit(1)).alias("rows"), *(c.alias(name) for name, c in counts.items()))

        out, target = rows.select(*schema.fieldNames()), self.batch_path(table, batch_id)
        if table == "ledger":
            write_organized(out, target, mode="overwrite", counted=counted)
        elif by_day:
            # A batch holds rows of few insert days, so they need no shuffle.
            dated = counted(out).withColumn("day", F.col(by_day).cast("date"))
            dated.write.mode("overwrite").partitionBy("day").parquet(target)
        else:
            counted(out).write.mode("overwrite").parquet(target)
        return taken.get

    def write_rows(self, table: str, batch_id: int, rows: DataFrame, **counts: Column) -> tuple[DataFrame | None, dict]:
        """As ``write_batch``, also giving the written rows; keep no folder when there are none.

        Later steps use the written rows instead of recomputing their plan. The folder removed for an
        empty result is the one this call has just written.
        """
        taken = self.write_batch(table, batch_id, rows, **counts)
        if not taken["rows"]:
            remove_folder(self.spark, self.batch_path(table, batch_id))
            return None, taken
        return self.read_batch(table, batch_id), taken

    def read_batch(self, table: str, batch_id: int) -> DataFrame:
        schema, by_day = TABLE_LAYOUT[table]
        full = T.StructType(schema.fields + ([T.StructField("day", T.DateType())] if by_day else []))
        return self.spark.read.schema(full).parquet(self.batch_path(table, batch_id))
