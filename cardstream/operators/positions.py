"""Message-log positions: partition bounds, consumer-group commits, lag and resume points."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START_POLICIES = ("latest", "earliest")

FEED_BOUNDS_SQL = (
    'SELECT "partition", min("offset") AS earliest, max("offset") + 1 AS "end", count(*) AS messages, '
    "min(log_time) AS first_log_time, max(log_time) AS last_log_time FROM txn_messages GROUP BY 1"
)

COMMITTED_POSITIONS_SQL = (
    'SELECT group_id, "partition", committed_offset, commit_time, member_id FROM ('
    'SELECT *, row_number() OVER (PARTITION BY group_id, "partition" '
    "ORDER BY commit_time DESC, committed_offset DESC) AS rn FROM offset_commits) WHERE rn = 1"
)

CONSUMER_LAG_SQL = (
    f'SELECT c.group_id, c."partition", c.committed_offset, b."end", '
    f'(SELECT count(*) FROM txn_messages m WHERE m."partition" = c."partition" '
    f'AND m."offset" >= c.committed_offset) AS lag '
    f'FROM ({COMMITTED_POSITIONS_SQL}) c JOIN ({FEED_BOUNDS_SQL}) b ON b."partition" = c."partition"'
)


def feed_bounds(messages: DataFrame) -> DataFrame:
    """Per log partition: least offset, end offset (greatest + 1), count and log-time span."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("end"),
        F.count(F.lit(1)).alias("messages"),
        F.min("log_time").alias("first_log_time"),
        F.max("log_time").alias("last_log_time"),
    )


def committed_positions(commits: DataFrame) -> DataFrame:
    """Each group's saved position per partition: its latest commit, even a rewind.

    The latest commit is the greatest commit_time, ties to the greater offset. Computed as
    a max over (commit_time, committed_offset, member_id) structs, which combines map-side.
    """
    latest = F.max(F.struct("commit_time", "committed_offset", "member_id")).alias("_latest")
    return commits.groupBy("group_id", "partition").agg(latest).select(
        "group_id",
        "partition",
        F.col("_latest.committed_offset").alias("committed_offset"),
        F.col("_latest.commit_time").alias("commit_time"),
        F.col("_latest.member_id").alias("member_id"),
    )


def latest_offsets(commits: DataFrame) -> DataFrame:
    """Each group's saved offset per partition, as ``committed_positions`` picks it, without
    carrying the other commit columns through the aggregation."""
    latest = F.max(F.struct("commit_time", "committed_offset")).alias("_latest")
    return commits.groupBy("group_id", "partition").agg(latest).select(
        "group_id", "partition", F.col("_latest.committed_offset").alias("committed_offset")
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages each group has not read yet, per partition present in the log.

    The distinct saved offsets of a partition cut its log into stretches. Each log row is
    counted once, in the stretch that starts at the greatest saved offset at or below it; a
    group's lag is the sum of the stretches from its own position on. So the rows counted do
    not grow with the number of groups. One row per log partition is broadcast.
    """
    saved = latest_offsets(commits)
    cuts = saved.groupBy("partition").agg(F.collect_set("committed_offset").alias("cuts"))
    start = F.array_max(F.filter("cuts", lambda cut: cut <= F.col("offset")))
    stretches = (
        messages.select("partition", "offset")
        .join(F.broadcast(cuts), "partition")
        .groupBy("partition", start.alias("start"))
        .agg(F.count(F.lit(1)).alias("messages"), (F.max("offset") + 1).alias("end"))
    )
    logs = stretches.groupBy("partition").agg(
        F.max("end").alias("end"), F.collect_list(F.struct("start", "messages")).alias("stretches")
    )
    unread = F.filter("stretches", lambda s: s["start"] >= F.col("committed_offset"))
    lag = F.aggregate(unread, F.lit(0).cast("bigint"), lambda total, s: total + s["messages"])
    return saved.join(logs, "partition").select(
        "group_id", "partition", "committed_offset", "end", lag.alias("lag")
    )


def resume_positions(messages: DataFrame, commits: DataFrame, group: str, start: str) -> DataFrame:
    """Per log partition, the first offset the group reads next.

    A partition without a commit by the group starts at its earliest offset under
    ``earliest`` and at its end under ``latest``.
    """
    if start not in START_POLICIES:
        raise ValueError(f"start policy must be one of {START_POLICIES}, got {start!r}")
    saved = (
        committed_positions(commits.where(F.col("group_id") == F.lit(group)))
        .select("partition", "committed_offset")
    )
    bounds = feed_bounds(messages).select("partition", "earliest", "end")
    fallback = F.col("earliest") if start == "earliest" else F.col("end")
    return bounds.join(saved, "partition", "left").select(
        "partition", F.coalesce("committed_offset", fallback).alias("resume_offset")
    )


def resume_feed(
    messages: DataFrame, commits: DataFrame, group: str = "ledger-loader", start: str = "latest"
) -> DataFrame:
    """Log rows the group still has to read: offsets at or above its saved position.

    The group's positions (one row per log partition) are broadcast and the log is read
    once: under ``latest`` a partition without a commit gives nothing (inner join), under
    ``earliest`` it gives every row (left join).
    """
    if start not in START_POLICIES:
        raise ValueError(f"start policy must be one of {START_POLICIES}, got {start!r}")
    saved = latest_offsets(commits.where(F.col("group_id") == F.lit(group))).select(
        "partition", "committed_offset"
    )
    how = "inner" if start == "latest" else "left"
    joined = messages.join(F.broadcast(saved), "partition", how)
    keep = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.where(keep).select("partition", "offset", "log_time", "value")


def resume_feed_sql(group: str = "ledger-loader", start: str = "latest") -> str:
    fallback = 'b.earliest' if start == "earliest" else 'b."end"'
    positions = COMMITTED_POSITIONS_SQL.replace(
        "FROM offset_commits", f"FROM offset_commits WHERE group_id = '{group}'"
    )
    return (
        f'SELECT m."partition", m."offset", m.log_time, m.value FROM txn_messages m '
        f'JOIN ({FEED_BOUNDS_SQL}) b ON b."partition" = m."partition" '
        f'LEFT JOIN ({positions}) c ON c."partition" = m."partition" '
        f'WHERE m."offset" >= coalesce(c.committed_offset, {fallback})'
    )


# What Spark's Kafka source takes for a partition's first and end offset.
_KAFKA_OFFSETS = {"earliest": -2, "latest": -1}


def kafka_starting_offsets(saved: DataFrame, topic: str, partitions: list[int], start: str = "latest") -> str:
    """``startingOffsets`` JSON for Spark's Kafka source, which must name every partition of the topic.

    ``saved`` has the next offset to read (``partition``, ``next_offset``). Listed partitions without
    one begin as ``start`` says, and saved positions of partitions that the topic no longer has are
    left out. There is one row per log partition to collect, whatever the data's size.
    """
    if start not in START_POLICIES:
        raise ValueError(f"start policy must be one of {START_POLICIES}, got {start!r}")
    known = {r["partition"]: r["next_offset"] for r in saved.select("partition", "next_offset").collect()}
    return json.dumps({topic: {str(p): int(known.get(p, _KAFKA_OFFSETS[start])) for p in sorted(partitions)}})
