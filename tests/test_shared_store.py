"""Several jobs on one store, and work that must not grow with the number of batches."""

import os
from cardstream.sources.store import TableStore
from cardstream.streaming.snapshots import SnapshotTable

ONCE = {"availableNow": True}


def _rows(df):
    return sorted(df.collect(), key=str)


def test_last_batch_takes_few_looks(spark, scratch, monkeypatch):
    for count in (0, 1, 2, 3, 7, 8, 500, 100_000):
        looks = []

        def has_marker(self, job, batch_id):
            looks.append(batch_id)
            return batch_id < count

        monkeypatch.setattr(TableStore, "_has_marker", has_marker)
        store = TableStore(spark, scratch)
        assert store.last_batch("ledger") == count - 1
        assert len(looks) <= 40
        looks.clear()
        assert store.last_batch("ledger") == count - 1
        assert len(looks) == 1


def test_old_snapshots_go(spark, scratch):
    table = SnapshotTable(spark, scratch, spark.range(1).schema)
    for batch_id in range(4):
        table.write(spark.range(batch_id), batch_id)
    assert table.latest().count() == 3 and table.latest_before(3).count() == 2
    assert sorted(f for f in os.listdir(scratch) if f.startswith("batch")) == ["batch_id=2", "batch_id=3"]
