"""Distributed numbering and row ids do not depend on how rows are spread over tasks."""

from pyspark.sql import functions as F

from cardstream.operators.ledger import assign_row_ids
from cardstream.operators.ordering import number_rows, top_rows


def test_number_rows_with_hot_key(spark):
    # One account holds a third of the rows; ties are broken by the second column.
    rows = [(1 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "account long, tid long").repartition(7)
    got = number_rows(df, [F.asc("account"), F.desc("tid")], "seq", partitions=16).collect()
    want = sorted(rows, key=lambda r: (r[0], -r[1]))
    assert sorted((r["seq"], r["account"], r["tid"]) for r in got) == [
        (i + 1, a, t) for i, (a, t) in enumerate(want)
    ]


def test_top_rows_positions(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(100)], "k long, v long")
    got = top_rows(df, [F.desc("k"), F.desc("v")], 7).orderBy("position").collect()
    assert [(r["k"], r["v"], r["position"]) for r in got] == [
        (4, 99, 1), (4, 94, 2), (4, 89, 3), (4, 84, 4), (4, 79, 5), (4, 74, 6), (4, 69, 7)
    ]


def test_row_ids_ignore_task_layout(spark):
    rows = [(p, 1000 * p + o * 3) for p in range(4) for o in range(50)]
    base = spark.createDataFrame(rows, "partition int, offset long")
    a = {(r[0], r[1]): r[2] for r in assign_row_ids(base.repartition(1), 500).collect()}
    b = {(r[0], r[1]): r[2] for r in assign_row_ids(base.repartition(9, "offset"), 500).collect()}
    assert a == b
    assert len(set(a.values())) == len(a) and min(a.values()) > 500
    for p in range(4):
        ids = [a[(p, 1000 * p + o * 3)] for o in range(50)]
        assert ids == sorted(ids)


def test_scale_settings():
    from cardstream.config import scale_settings

    small = scale_settings(10 * 2**20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * 2**40, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
