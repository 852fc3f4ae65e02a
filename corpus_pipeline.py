"""From raw documents to training shards.

Texts of low quality go, one text of each group of near copies stays, and documents with benchmark
passages go. The rest is mixed by source and spread over shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm import decontamination, near_duplicates, pu_quality, sharding, source_mixing
from cardstream.llm.batches import ensure_checkpoint_folder


#: Numbers the rows between the first two stages.
ROW = "corpus_row"
#: What the last stages add.
POSITIONS = ("mix_position", "shard", "position")


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``used`` columns as they are and all others in one, so that no operator meets a column of its own name."""
    others = F.struct(F.lit(None).alias("none"), *(c for c in docs.columns if c not in used))
    return docs.select(*used, others.alias("set_aside"))


def _put_back(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs``, in their order."""
    return rows.select(*(F.col(c) if c in used else F.col("set_aside")[c].alias(c) for c in docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, and number the others' rows.

    Null and empty texts are scored like any other, and repeated rows all stay or all go. A table
    without rows stays empty.
    """
    scored = pu_quality.score_quality(_set_aside(docs, "text"), pu_quality.fit_on_tables(spark, docs, sf_dir))
    good = _put_back(scored.where("predicted = 1"), docs, "text")
    return good.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the row with the least id, and of those the first.

    Ids may repeat or be null, so rows are told apart by their stored number. Texts without words are
    copies of nothing and stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    found = near_duplicates.find_near_duplicates(docs.select(key.alias("key"), "text"), key="key")
    dropped = found.where(f"component_id.{ROW} <> key.{ROW}").select(f"key.{ROW}")
    return docs.join(dropped, ROW, "left_anti").select(*docs.columns).drop(ROW)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in a benchmark; texts without words stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    marked = decontamination.mark_contamination(_set_aside(docs, "text"), benchmark)
    return _put_back(marked.where("not contaminated"), docs, "text")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents by ``mix_position``, so that every stretch has the sources' target weights.

    Documents without a source count as one more source.
    """
    used = ("doc_id", "source")
    mixed = source_mixing.mix_sources(_set_aside(docs, *used))
    mixed = mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position")
    placed = docs.withColumn("mix_position", F.lit(0))
    return _put_back(mixed, placed, *used, "mix_position")


def spread_over_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document a shard and its ``position`` there; shards are nearly equal in bytes.

    Positions keep the order of the mix, and the documents are written in that order. Equal texts share
    a shard; null texts count as empty ones.
    """
    sized = docs.select("mix_position", sharding.text_group().alias("_text_group"), sharding.text_size().alias("_size"))
    placed = sharding.assign_shards(sized, "_text_group", "_size").select("mix_position", "shard")
    placed = sharding.number_slots(placed, "mix_position").withColumnRenamed("slot", "position")
    placed = docs.join(placed, "mix_position").drop("mix_position")
    return placed.repartitionByRange("shard", "position").sortWithinPartitions("shard", "position")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_by_source),
    ("sharding", spread_over_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored and read by the next stage.

    Columns beyond those that the stages read pass through unchanged, whatever their names. Only the
    names of what the pipeline itself adds are refused.
    """
    ensure_checkpoint_folder(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    if taken := {ROW, *POSITIONS} & set(docs.columns):
        raise ValueError(f"documents must not have columns that the pipeline adds: {', '.join(sorted(taken))}")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
