"""Spread groups of rows over shards of nearly equal bytes by largest differencing.

A partial partition is a set of groups dealt to as many parts as there are shards. Again and again,
the two partial partitions with the largest spread are combined, the heavy parts of one with the
light parts of the other, until one is left. Tasks first do this for their own groups. What each task
is left with is one small row of part sizes, and these rows are combined in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cardstream.llm.batches import ensure_checkpoint_folder, saved
from cardstream.operators.ordering import number_rows

SHARDS = 24
#: Bytes that each row takes besides its text.
ROW_BYTES = 8


def difference(parts: np.ndarray, shards: int) -> np.ndarray:
    """Give each entry of ``parts`` a shard; entries of one row never share one.

    A row is a partial partition: the sizes of up to ``shards`` parts. A single group is a row of one.
    """
    n, width = parts.shape
    if not n:
        return np.zeros((0, width), np.int64)
    order = np.argsort(parts, axis=1, kind="stable")
    sizes: dict[int, np.ndarray] = {}

    def take(node: int) -> np.ndarray:
        if node >= n:
            return sizes.pop(node)
        row = np.zeros(shards, np.int64)
        row[shards - width :] = parts[node, order[node]]
        return row

    spread = parts.max(axis=1) - (parts.min(axis=1) if width == shards else 0)
    queue = [(-int(s), k) for k, s in enumerate(spread)]
    heapq.heapify(queue)
    children, places = np.zeros((max(n - 1, 1), 2), np.int64), np.zeros((max(n - 1, 1), shards), np.int16)
    for k in range(n - 1):
        a, b = heapq.heappop(queue)[1], heapq.heappop(queue)[1]
        both = take(a) + take(b)[::-1]
        place = np.argsort(both, kind="stable")
        both = both[place]
        sizes[n + k] = both - both[0]
        children[k], places[k] = (a, b), place
        heapq.heappush(queue, (-int(both[-1] - both[0]), n + k))

    # Walk back from the last combination: each one passes the shards of its parts to its halves.
    labels, found = {2 * n - 2: np.arange(shards)}, np.zeros((n, width), np.int64)
    for node in range(2 * n - 2, n - 1, -1):
        label, place = labels.pop(node), places[node - n]
        heavy = np.empty(shards, np.int64)
        heavy[place] = label
        labels[int(children[node - n, 0])], labels[int(children[node - n, 1])] = heavy, heavy[::-1]
    for node, label in labels.items():
        found[node, order[node]] = label[shards - width :]
    return found


def assign_shards(rows: DataFrame, group: str, size: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to each row, with nearly equal sums of ``size``.

    Rows with an equal ``group`` stay together whatever their number, so a shard is only larger than
    the others if one group alone is. Rows without a group form one. Sizes must not be negative or
    null. A column named ``shard`` is replaced.
    """
    rows = rows.drop("shard")
    groups = rows.groupBy(F.col(group).alias("_shard_group")).agg(F.sum(size).alias("_size"))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        if len(table):
            part = difference(table["_size"].to_numpy()[:, None], shards)[:, 0]
            task = np.full(len(part), TaskContext.get().partitionId())
            table = table.append_column("_task", pa.array(task)).append_column("_part", pa.array(part))
            yield from table.combine_chunks().to_batches()

    groups = groups.repartition("_shard_group")
    kind = groups.schema["_shard_group"].dataType.simpleString()
    schema = to_arrow_schema(groups.schema)
    dealt = saved(groups.mapInArrow(combine, f"_shard_group {kind}, _size long, _task long, _part long"))
    left = dealt.groupBy("_task", "_part").agg(F.sum("_size").alias("size")).collect()
    tasks = sorted({r["_task"] for r in left})
    sizes = np.zeros((len(tasks), shards), np.int64)
    for r in left:
        sizes[tasks.index(r["_task"]), r["_part"]] = r["size"]
    found = difference(sizes, shards)
    named = [(task, part, int(found[k, part])) for k, task in enumerate(tasks) for part in range(shards)]
    named = rows.sparkSession.createDataFrame(named, "_task long, _part long, shard int")
    placed = dealt.join(F.broadcast(named), ["_task", "_part"]).select("_shard_group", "shard")
    return rows.join(placed, F.col(group).eqNullSafe(F.col("_shard_group"))).drop("_shard_group")


def number_slots(rows: DataFrame, key: str) -> DataFrame:
    """Add ``slot``: the place of each row in its ``shard`` by ``key``, from 0 without gaps."""
    ensure_checkpoint_folder(rows.sparkSession)
    numbered = number_rows(rows.drop("slot"), [F.col("shard"), F.col(key)], "_place")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("shard").agg(F.count("*").alias("n"))
    starts = starts.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    return numbered.join(F.broadcast(starts), "shard").withColumn("slot", F.col("_place") - F.col("_first") - 1).drop("_place", "_first")


def text_group(text: str = "text") -> Column:
    """Equal for equal texts; 32 bytes whatever the length."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def text_size(text: str = "text") -> Column:
    """Bytes that a row with this text takes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; equal texts share a shard, and shards are equal in bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select("doc_id", text_size().alias("size"), crc.alias("text_crc32"), text_group().alias("text_group"))
    placed = number_slots(assign_shards(rows, "text_group", "size").drop("text_group"), "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
