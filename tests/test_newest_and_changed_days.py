"""Reports that open or write only some days of their tables, and positions for all log partitions."""

import datetime as dt
import json
from pathlib import Path

import pytest

from cardstream.operators import positions
from cardstream.plans.dashboard import newest_transactions
from cardstream.sources.store import TableStore
NOON = dt.datetime(2024, 3, 1, 12, 0)


def _opened(rows) -> set[str]:
    """Days whose files the plan of ``rows`` reads."""
    found, plans = set(), [rows._jdf.queryExecution().sparkPlan()]
    while plans:
        plan = plans.pop()
        if plan.getClass().getSimpleName() == "FileSourceScanExec":
            listed = plan.selectedPartitions()
            parts = listed.toPartitionArray() if hasattr(listed, "toPartitionArray") else listed
            found |= {str(p.toPath()).split("day=")[1].split("/")[0] for p in parts if "day=" in str(p.toPath())}
        plans += [plan.children().apply(k) for k in range(plan.children().size())]
    return found


def test_empty_store_has_no_newest_rows(spark, scratch):
    assert newest_transactions(TableStore(spark, scratch)).count() == 0


def _written_days(root, batch_id):
    return {p.name for p in Path(root, f"batch_id={batch_id}").glob("day=*")}


def test_topic_positions_name_every_partition(spark):
    saved = spark.createDataFrame([(0, 7), (2, 0), (9, 4)], "partition int, next_offset bigint")
    for start, code in (("latest", -1), ("earliest", -2)):
        got = json.loads(positions.kafka_starting_offsets(saved, "t", [2, 1, 0], start))
        assert got == {"t": {"0": 7, "1": code, "2": 0}}
    with pytest.raises(ValueError):
        positions.kafka_starting_offsets(saved, "t", [0], "newest")
