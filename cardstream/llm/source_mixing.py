"""Interleave sources of documents so that every stretch of the result has the target weights.

The documents of a source are cut into blocks. With weight w, block i may take a slot from floor(i/w)
on (its release) and must have one by ceil((i+1)/w) (its deadline). Giving each slot to the released
block with the earliest deadline meets all deadlines, so at any point each source is less than one
block away from its share. The schedule is made for all blocks, with exact fractions for the weights,
so no deviation adds up however long the mix is; placing the documents is left to joins and sorts.
"""

from __future__ import annotations

import heapq
import itertools
import uuid
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstream.llm.batches import ensure_checkpoint_folder

#: Rows of a source that stay together.
BLOCK_ROWS = 64
#: Without given weights, large sources are damped: weights follow the row counts to this power.
DAMPING = 0.7

_BINS = 4096
#: Slots that the driver holds and sends to all tasks at most; more are stored in parts and joined.
HELD_SLOTS = 500_000
_SLOTS = "_of_k int, _of_block long, slot long, release long, deadline long"


def block_slots(blocks: dict, weights: dict) -> Iterator[tuple[object, int, int, int, int]]:
    """Source and number of each block in the order of the mix, with its slot, release and deadline.

    ``blocks`` has the number of blocks of each source. Sources without weight follow after all
    others, in equal parts. Only one block of each source is held at a time.
    """
    exact = {k: Fraction(weights[k]) for k in blocks}
    weighted = {k: w for k, w in exact.items() if w > 0} or dict.fromkeys(blocks, Fraction(1))
    total = sum(weighted.values())
    # Slots from one block of a source to the next, as numerator and denominator.
    steps = {k: (total / w).as_integer_ratio() for k, w in weighted.items()}
    placed = dict.fromkeys(weighted, 0)
    releases = [(0, n, k) for n, k in enumerate(sorted(weighted, key=str)) if blocks[k]]
    heapq.heapify(releases)
    ready: list = []
    slot = 0
    while releases or ready:
        if not ready:
            slot = max(slot, releases[0][0])
        while releases and releases[0][0] <= slot:
            release, n, k = heapq.heappop(releases)
            over, under = steps[k]
            heapq.heappush(ready, (-(-(placed[k] + 1) * over // under), n, release, k))
        deadline, n, release, k = heapq.heappop(ready)
        yield k, placed[k], slot, release, deadline
        placed[k] += 1
        if placed[k] < blocks[k]:
            over, under = steps[k]
            heapq.heappush(releases, (placed[k] * over // under, n, k))
        slot += 1
    if rest := {k: n for k, n in blocks.items() if k not in weighted}:
        for k, block, *times in block_slots(rest, dict.fromkeys(rest, 1)):
            yield k, block, *(slot + t for t in times)


def _stored_slots(spark: SparkSession, rows: Iterator[tuple]) -> DataFrame:
    """The slots as a table in the shared checkpoint folder, written in parts."""
    ensure_checkpoint_folder(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/slots-{uuid.uuid4().hex}"
    for part in itertools.batched(rows, HELD_SLOTS):
        spark.createDataFrame(list(part), _SLOTS).write.mode("append").parquet(folder)
    return spark.read.schema(_SLOTS).parquet(folder)


def mix_sources(
    docs: DataFrame, weights: dict | None = None, key: str = "doc_id", source: str = "source", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``block``, ``release``, ``deadline``, ``slot`` and ``mix_position`` to each row.

    Sorting by ``mix_position`` gives the mix. Every row appears once. A source that has run out
    leaves its slots empty, and the others go on in their proportions. Within a source, rows are
    shuffled by a hash of ``key``; rows with equal keys stay together. Rows without a source are a
    source of their own. ``weights`` maps sources to parts of any scale; sources that it leaves out
    get the least weight in it. Columns of these names are replaced.

    Spark's driver plans one slot for each block in order, and holds a fixed number of them at a time.
    """
    made = ("block", "release", "deadline", "slot", "mix_position")
    docs = docs.drop(*made)
    order = F.xxhash64(F.lit("mix"), key)
    tagged = docs.withColumns({"_order": order, "_bin": F.pmod(order, F.lit(_BINS)), "_source": F.col(source)})
    bins = tagged.groupBy("_source", "_bin").agg(F.count("*").alias("_n"))
    counts = {r["_source"]: r["n"] for r in bins.groupBy("_source").agg(F.sum("_n").alias("n")).collect()}
    if weights is None:
        weights = {k: n**DAMPING for k, n in counts.items()}
    weights = {k: weights.get(k, min(weights.values(), default=1.0)) for k in counts}
    blocks = {k: -(-n // block_rows) for k, n in counts.items()}
    names = {k: n for n, k in enumerate(blocks)}
    sources = docs.sparkSession.createDataFrame([(k, n) for k, n in names.items()], bins.select("_source", F.lit(0).alias("_k")).schema)
    slots = ((names[k], *row) for k, *row in block_slots(blocks, weights))
    if sum(blocks.values()) <= HELD_SLOTS:
        plan = F.broadcast(docs.sparkSession.createDataFrame(list(slots), _SLOTS))
    else:
        plan = _stored_slots(docs.sparkSession, slots)

    earlier = Window.partitionBy("_source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.select("_source", "_bin", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    starts = starts.withColumnsRenamed({"_source": "_of", "_bin": "_in"})
    starts = starts.join(F.broadcast(sources), F.col("_of").eqNullSafe(F.col("_source"))).drop("_source")
    placed = tagged.join(starts, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_bin") == F.col("_in")))
    rank = F.row_number().over(Window.partitionBy("_source", "_bin").orderBy("_order", key))
    number = F.col("_start") + rank - 1
    placed = placed.withColumn("_number", number).withColumn("block", F.floor(F.col("_number") / block_rows))
    placed = placed.join(plan, (F.col("_k") == F.col("_of_k")) & (F.col("block") == F.col("_of_block")))
    placed = placed.withColumn("mix_position", F.col("slot") * block_rows + F.col("_number") % block_rows)
    return placed.select(*docs.columns, *made)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block, slot times and position of every document in the mix of all sources."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs)
