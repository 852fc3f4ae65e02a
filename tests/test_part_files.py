"""Tables stored as folders of part files, payloads with text around the object, and one rounding."""

import pytest
from pyspark.sql import functions as F

from cardstream.functions.money import rounded_mean
from cardstream.operators.codec import inspect_messages
from cardstream.plans import catalog

OBJECT = (
    '{"transaction_id": 1, "account_id": 2, "amount": %s, "merchant": "m", "timestamp": '
    '"2025-01-01T10:00:00", "location": null, "transaction_type": null}'
)


@pytest.mark.parametrize("query", ["stream_ledger", "stream_totals", "stream_merchant_ranking"])
def test_streams_read_folders_of_part_files(spark, tables_small, tmp_path, query):
    for table in ("txn_messages", "txn_ledger", "alert_log"):
        rows = spark.read.parquet(f"{tables_small}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    run = getattr(catalog, query)
    found, expected = run(spark, str(tmp_path)), run(spark, tables_small)
    columns = [c for c in expected.columns if c != "id"]
    assert expected.count() > 0
    assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, expected.select(columns).collect()))


def test_only_a_whole_object_is_valid_and_amounts_round_once(spark):
    whole = OBJECT % "2.5"
    # Made-up payloads: text after the object, two objects, stray brackets, and no object.
    bad = [whole + " junk", whole + "{}", whole + "," + whole, whole + "]", whole + "}", "[" + whole + "]", "null", "5", "", " "]
    amounts = {"2.6749999999999999999": "2.67", "2.675": "2.68", "-0.005": "-0.01", "12": "12.00"}
    payloads = [(0, k, text) for k, text in enumerate(bad)] + [(1, k, OBJECT % a) for k, a in enumerate(amounts)]
    messages = spark.createDataFrame(payloads, "partition int, offset long, text string").select(
        "partition", "offset", F.current_timestamp().alias("log_time"), F.col("text").cast("binary").alias("value")
    )
    rows = inspect_messages(messages).orderBy("partition", "offset").collect()
    assert [r.reject_reason for r in rows] == ["malformed"] * len(bad) + [None] * len(amounts)
    assert [str(r.amount_cents) for r in rows[len(bad) :]] == list(amounts.values())


def test_mean_of_wide_sums_is_rounded_once(spark):
    row = spark.range(1).select(rounded_mean(F.lit("100.00").cast("decimal(38,2)"), F.lit(20001)).alias("mean")).first()
    assert str(row["mean"]) == "0.00"
