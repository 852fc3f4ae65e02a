"""Physical-plan properties the queries rely on for large inputs."""

import inspect as pyinspect
import os

import pytest

from cardstream.operators import reports
from cardstream.plans import catalog
from cardstream.sources.store import organize_ledger, write_organized
from cardstream.sources.tables import read_table


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_rows_are_a_top_k(spark, tables_small):
    plan = executed(catalog.recent_transactions(spark, tables_small))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_first_arrival_limits_before_the_shuffle(spark, tables_small):
    plan = executed(catalog.first_arrival(spark, tables_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_each_payload_is_parsed_once(spark, tables_small):
    df = catalog.valid_transactions(spark, tables_small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType") == 1


def test_report_range_prunes_day_folders(spark, tables_small, scratch):
    target = os.path.join(scratch, "ledger")
    write_organized(organize_ledger(read_table(spark, tables_small, "txn_ledger")), target)
    plan = executed(reports.transactions_per_minute(spark.read.parquet(target)))
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "PushedFilters: [IsNotNull(timestamp)" in plan


def test_scans_read_only_needed_columns(spark, tables_small):
    plan = executed(catalog.merchant_stats(spark, tables_small))
    assert "ReadSchema: struct<amount:decimal(10,2),merchant:string>" in plan


SKIP = {"shared_folder", "run_folder"}


@pytest.mark.parametrize(
    "name",
    sorted(n for n, f in vars(catalog).items()
           if pyinspect.isfunction(f) and not n.startswith("_") and n not in SKIP
           and f.__module__ == catalog.__name__),
)
def test_no_python_evaluation(spark, tables_small, name):
    plan = executed(getattr(catalog, name)(spark, tables_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node
