"""Near-duplicate texts by SimHash: fingerprints of word shingles that differ in few bits.

All fingerprints are compared with each other, exactly, tile by tile with exclusive-or and bit counts.
They are sorted by the population counts of their halves, quarters and bytes, so the fingerprints of a
tile have similar counts. Two fingerprints differ in at least as many bits as the counts of their parts
do, so pairs of tiles whose counts are further apart are skipped unread. Large blocks are dealt to
tasks, and each task cuts them into small tiles. What remains still grows with the square of the
distinct fingerprints, with an ever smaller factor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm import text_arrays
from cardstream.llm.batches import add_text_columns, saved
from cardstream.llm.components import components

SHINGLE_WORDS = 3
#: Fingerprints that differ in at most this many bits are linked.
RADIUS = 3

#: Fingerprints are dealt to tasks in this many blocks at least and at most, and of this size between.
_LEAST_BLOCKS, _BLOCK_SIZE, _MOST_BLOCKS = 16, 1 << 22, 1024
#: Side lengths of the tiles that are compared at once.
_TILE = (256, 1024)
#: Links that a task gathers before it reduces them.
_HELD_LINKS = 1_000_000

#: Parts of a fingerprint whose bits are counted, as widths and lowest bits: halves, quarters and bytes.
_PARTS = [(width, low) for width in (32, 16, 8) for low in range(64 - width, -1, -width)]
#: The counts of every second part follow from those of the wider parts.
_SORTED_BY = [k for k, (width, low) in enumerate(_PARTS) if width == 32 or low // width % 2]


def fingerprint_text(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is the majority among the hashes of its shingles, repeats included."""
    found = text.translate(text_arrays.LOWER_ASCII).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(found)) - 1
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[last:].tolist(), strict=False)),
        np.uint64,
        len(found) - last,
    )
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(column: pa.Array) -> list:
    found = np.zeros(len(column), np.uint64)
    for texts in text_arrays.chunks(column):
        data, offsets = texts.data.tobytes(), texts.offsets.tolist()
        for k in range(len(texts)):
            found[texts.rows.start + k] = fingerprint_text(data[offsets[k] : offsets[k + 1]])
    return [pa.array(found.view(np.int64))]


def _populations(fingerprints: np.ndarray) -> np.ndarray:
    """How many bits are set in each part of each fingerprint."""
    masked = [fingerprints >> np.uint64(low) & np.uint64((1 << width) - 1) for width, low in _PARTS]
    return np.bitwise_count(np.stack(masked, axis=1)).astype(np.int64)


def near_tiles(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray, radius: int) -> np.ndarray:
    """Which pairs of tiles can hold fingerprints within ``radius``, from the bounds of their parts' counts."""
    apart = {width: np.zeros((len(low_a), len(low_b)), np.int64) for width, _ in _PARTS}
    for k, (width, _) in enumerate(_PARTS):
        above, below = low_a[:, None, k] - high_b[None, :, k], low_b[None, :, k] - high_a[:, None, k]
        apart[width] += np.maximum(0, np.maximum(above, below))
    return np.all([total <= radius for total in apart.values()], axis=0)


def _tile_bounds(fingerprints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    begins = np.arange(0, len(fingerprints), size)
    counts = _populations(fingerprints)
    return begins, np.minimum.reduceat(counts, begins), np.maximum.reduceat(counts, begins)


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tie every linked value to the least one of its component; no more links than values are left."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while np.any(root[a] != root[b]):
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while np.any(root[root] != root):
            root = root[root]
    tied = root != np.arange(len(nodes))
    return nodes[tied], nodes[root[tied]]


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among two sorted lists that connect all different fingerprints within ``radius`` of each other."""
    (begins_a, *bounds_a), (begins_b, *bounds_b) = _tile_bounds(a, _TILE[0]), _tile_bounds(b, _TILE[1])
    links, held = [(a[:0], a[:0])], 0
    for i, j in zip(*np.nonzero(near_tiles(*bounds_a, *bounds_b, radius)), strict=True):
        x, y = a[begins_a[i] : begins_a[i] + _TILE[0]], b[begins_b[j] : begins_b[j] + _TILE[1]]
        row, column = np.divmod(np.flatnonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= radius), len(y))
        other = x[row] != y[column]
        links.append((x[row[other]], y[column[other]]))
        held += np.count_nonzero(other)
        if held > _HELD_LINKS:
            links = [_stars(*(np.concatenate(side) for side in zip(*links, strict=True)))]
            held = len(links[0][0])
    return _stars(*(np.concatenate(side) for side in zip(*links, strict=True)))


def _population(k: int) -> Column:
    """How many bits are set in the ``k``-th part of ``fingerprint``."""
    width, low = _PARTS[k]
    return F.bit_count(F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1)))


def _deal(bounds: list, radius: int) -> list[tuple[int, int, bool]]:
    """Which sorted pieces (``piece``, count, least and greatest populations) are compared in which task.

    Pieces that follow each other form blocks of equal size. Each block has a task of its own, stays
    there for half of its pairs and visits the other blocks' tasks for the rest.
    """
    if not bounds:
        return []
    sizes = np.array([r[1] for r in bounds], np.int64)
    blocks = min(_MOST_BLOCKS, max(_LEAST_BLOCKS, -(-int(sizes.sum()) // _BLOCK_SIZE)))
    _, begins, block = np.unique((np.cumsum(sizes) - sizes) * blocks // sizes.sum(), return_index=True, return_inverse=True)
    counts = np.array([r[2:] for r in bounds], np.int64)
    low = np.minimum.reduceat(counts[:, : len(_PARTS)], begins)
    high = np.maximum.reduceat(counts[:, len(_PARTS) :], begins)
    i, j = np.nonzero(np.triu(near_tiles(low, high, low, high, radius)))
    stays = (i + j) % 2 == 1
    home, visitor = np.where(stays, i, j), np.where(stays, j, i)
    return [(r[0], int(h), bool(h != v)) for h, v in zip(home, visitor, strict=True) for r in bounds[slice(*np.searchsorted(block, [v, v + 1]))]]


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``node``, ``least``) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` holds each ``fingerprint`` once. Only bounds of population counts, one row for each of
    at most 1,024 sorted pieces, pass through Spark's driver.
    """
    pieces = min(_MOST_BLOCKS, max(_LEAST_BLOCKS, -(-distinct.count() // _BLOCK_SIZE)))
    order = [*(_population(k) for k in _SORTED_BY), F.col("fingerprint")]
    placed = distinct.select("fingerprint").repartitionByRange(pieces, *order).sortWithinPartitions(*order)
    placed = saved(placed.withColumn("piece", F.spark_partition_id()))
    sides = [f(_population(k)).alias(f"{f.__name__}{k}") for f in (F.min, F.max) for k in range(len(_PARTS))]
    bounds = placed.groupBy("piece").agg(F.count("*").alias("size"), *sides).orderBy("piece").collect()
    visits = distinct.sparkSession.createDataFrame(_deal(bounds, radius), "piece int, home int, visits boolean")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            homes, visiting = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            fingerprints = batch.column(2).to_numpy().view(np.uint64)
            cuts = np.flatnonzero((homes[1:] != homes[:-1]) | (visiting[1:] != visiting[:-1])) + 1
            for first, last in zip([0, *cuts], [*cuts, len(homes)], strict=True):
                if first == last:
                    continue
                part = fingerprints[first:last]
                if homes[first] != home:
                    home, own = homes[first], np.zeros(0, np.uint64)
                if not visiting[first]:
                    own = np.concatenate([own, part])
                nodes, least = close_pairs(part, own, radius)
                if len(nodes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes.view(np.int64)), pa.array(least.view(np.int64))], names=["node", "least"]
                    )

    dealt = placed.join(F.broadcast(visits), "piece").select("home", "visits", "fingerprint")
    dealt = dealt.repartition("home").sortWithinPartitions("home", "visits", *order)
    return dealt.mapInArrow(compare, "node long, least long")


def find_similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """One row for each row of ``docs``: its ``key``, ``fingerprint`` (long) and ``component_id``.

    Texts are linked when their fingerprints differ in at most ``radius`` bits. ``component_id`` is the
    least key that links reach. Null texts and texts without words have the fingerprint 0, which is
    linked like any other. Repeated rows all stay. A null key never names a component of several rows
    unless all are null. Other columns of ``docs`` are not used, whatever their names.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = saved(add_text_columns(rows, "text", "fingerprint long", _fingerprints, keep_text=False))
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("key").alias("least_key")))
    roots = components(link_fingerprints(distinct, radius), "node", "least").withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least_key").alias("component_id"))
    named = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("key").alias(key), "fingerprint", F.coalesce("component_id", "key").alias("component_id")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents in hexadecimal digits, and the near copies they reveal."""
    found = find_similar_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
