"""Stages of the corpus pipeline on small tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_shards_keep_the_order_of_the_mix(spark, scratch):
    rows = [(k, f"text {k * 7919 % 1000}", "a" if k % 4 else "b") for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix_by_source(spark, docs, "").write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    place = {r["doc_id"]: r["mix_position"] for r in mixed.collect()}
    corpus_pipeline.spread_over_shards(spark, mixed, "").write.parquet(f"{scratch}/shards")
    found = spark.read.parquet(f"{scratch}/shards").collect()
    assert sorted(r["doc_id"] for r in found) == list(range(1000))
    for shard in range(24):
        own = sorted((r["position"], place[r["doc_id"]]) for r in found if r["shard"] == shard)
        assert [p for p, _ in own] == list(range(len(own))) and own == sorted(own, key=lambda x: x[1])


def test_one_row_of_each_group_of_copies_is_kept(spark):
    text, other = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    rows = [(1, text), (1, text), (None, text), (2, text), (2, other), (None, "c d"), (None, "c d"), (3, None), (3, "")]
    docs = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "doc_id long, text string, corpus_row long")
    found = corpus_pipeline.keep_one_of_copies(spark, docs, "").collect()
    kept = [(1, text), (2, other), (None, "c d"), (3, None), (3, "")]
    assert sorted(map(str, found)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in kept)


@pytest.fixture()
def tables(spark, tables_small, scratch):
    """The small tables, with documents that have columns of names the operators use themselves."""
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    names = ("score", "block", "n_words", "row_number", "slot", "contaminated", "node")
    docs = docs.select("*", *(F.concat(F.lit(f"{n}-"), "doc_id").alias(n) for n in names))
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables_small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    return scratch, docs


def test_all_stages_keep_columns_and_whole_texts(spark, tables):
    folder, docs = tables
    before = {r["doc_id"]: r for r in docs.collect()}
    shards = corpus_pipeline.run(spark, folder)
    assert shards.columns == [*docs.columns, "shard", "position"]
    found = shards.collect()
    assert len({r["doc_id"] for r in found}) == len(found) > len(before) // 2
    assert all(tuple(r)[:-2] == tuple(before[r["doc_id"]]) for r in found)


def test_names_that_the_pipeline_adds_are_refused(spark, scratch):
    spark.createDataFrame([(1, "a", 2)], "doc_id long, text string, shard int").write.parquet(f"{scratch}/documents.parquet")
    with pytest.raises(ValueError, match="shard"):
        corpus_pipeline.run(spark, scratch)
