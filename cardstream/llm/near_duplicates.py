"""Near-duplicate texts: an exact Jaccard join on sets of word shingles.

Equal sets are one node from the start. The join then has two steps.

1. Grouping, over all nodes. The shingles of a set are dealt to parts by their hash. Two similar
   sets differ in few shingles, and there are more parts than that, so at least one part is equal
   in both. Sets with an equal part meet in one group; nothing similar is ever kept apart.
   Shingles that very many texts use are set aside first, so that a common passage ties nothing.
2. The join, within each group. Shingles are ordered by rarity and index lists are cut into blocks
   by set size and position, so that whole blocks are skipped whose sets cannot reach the needed
   overlap. Relations between sets save further work: sets that are known to be connected are not
   compared, and the overlap of a set with a candidate is bounded by that of a very similar set,
   which often decides without a comparison.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm import text_arrays
from cardstream.llm.batches import add_text_columns, saved
from cardstream.llm.components import components

SHINGLE_WORDS = 5
#: Least similarity in percent.
SIMILAR = 80
#: Up to this many grouped sets, their ids are sent to all tasks; beyond it, tables are joined.
BROADCAST_SETS = 3_000_000

#: Parts that a task gathers before it sends them on.
_HELD_PARTS = 500_000
#: Counters in each row for finding common shingles.
_COUNTERS = 1 << 18

_SET_COLUMNS = "n_shingles long, node long"

#: Sets are dealt to parts by size class; classes grow by half.
_CLASSES = [1, 2]
while _CLASSES[-1] < 1 << 40:
    _CLASSES.append(max(_CLASSES[-1] + 1, _CLASSES[-1] * 3 // 2))
_CLASS_STARTS = np.array(_CLASSES)


def _needed(a: int, b: int, similar: int) -> int:
    """Least overlap of two similar sets of these sizes."""
    return -(-similar * (a + b) // (100 + similar))


def _set_hash(shingles: np.ndarray) -> int:
    prefix = text_arrays.prefix_hashes(shingles)
    one = text_arrays.span_hashes(prefix, np.array([0]), np.array([len(shingles)]))
    return int(one.view(np.int64)[0])


def part_hashes(
    shingles: np.ndarray, similar: int, common: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a set's parts, and their weights. Similar sets share parts of at least weight 1.

    Shingles flagged in ``common`` are set aside in both sets alike, which never adds a difference.
    A set that mostly consists of them has too many empty parts. It is dealt whole as well, as a
    similar set may have none but empty ones in common with it; then parts of a single shingle are
    left out where possible.
    """
    found, weights, n = [], [], len(shingles)
    rare = shingles if common is None else shingles[~_is_common(shingles, common)]
    size_class = int(np.searchsorted(_CLASS_STARTS, n, side="right")) - 1
    # The larger set of a pair decides how many parts there are, so a set also serves the class above.
    while _CLASSES[size_class] * similar <= n * 100:
        largest = _CLASSES[size_class + 1] - 1
        # Sets of unequal size may differ by one shingle more than two of the largest size.
        differing = 2 * largest * (100 - similar) // (100 + similar)
        spare = 2 + differing // 5
        parts = differing + 1 + spare
        for kind, values in enumerate((rare, shingles)):
            place = (values >> np.uint64(20)) % np.uint64(parts)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, place, text_arrays.mix(values + np.uint64(2 * size_class + kind)))
            counts = np.bincount(place, minlength=parts)
            hashes = text_arrays.mix(sums + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            # As many parts as the spare ones may be left out: one more than that is equal.
            levels = (2, 1)[1 - kind :]
            left_out = [counts < least for least in levels if np.count_nonzero(counts < least) <= spare]
            kept = hashes[~left_out[0]] if left_out else hashes if kind else hashes[counts > 0]
            # A set that leaves out less than it might can be similar to one that leaves out more.
            surely_shared = 1 + spare - np.count_nonzero(left_out[0]) if len(left_out) == len(levels) else 1
            found.append(kept)
            weights.append(np.full(len(kept), 1 / surely_shared))
            if left_out:
                break
        size_class += 1
    return np.concatenate(found), np.concatenate(weights)


def _is_common(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    low = (shingles % np.uint64(_COUNTERS)).astype(np.int64)
    high = (shingles >> np.uint64(40)).astype(np.int64) % _COUNTERS
    return common[0][low] & common[1][high]


def common_shingles(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """Flags for shingles that stand out by their use in all documents.

    Uses are counted in two rows of counters, whose number does not grow with the corpus. A shingle
    is common if both of its counters are far above the usual ones.
    """
    slices = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _COUNTERS), np.int64)
        for batch in batches:
            for texts in text_arrays.chunks(batch.column(0), lower=True):
                sets = np.concatenate(text_arrays.shingle_sets(texts, words))
                totals[0] += np.bincount((sets % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS)
                totals[1] += np.bincount((sets >> np.uint64(40)).astype(np.int64) % _COUNTERS, minlength=_COUNTERS)
        parts = [x.tobytes() for x in totals.reshape(slices, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array(parts)], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["slice", "counts"]
        )

    schema = "slice int, counts binary"
    added = docs.select(text).mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()
    totals = np.zeros((slices, 2 * _COUNTERS // slices), np.int64)
    for r in added:
        totals[r["slice"]] = np.frombuffer(r["counts"], np.int64)
    usual = np.median(totals)
    spread = 1.5 * np.median(np.abs(totals - usual)) + 1
    return (totals > usual + 8 * spread + 8).reshape(2, _COUNTERS)


def _measure_sets(words: int) -> Callable[[pa.Array], list]:
    """A function that gives the number of shingles of each text, and the hash of their set."""

    def measure(column: pa.Array) -> list:
        sizes, nodes = [], []
        for texts in text_arrays.chunks(column, lower=True):
            for shingles in text_arrays.shingle_sets(texts, words):
                sizes.append(len(shingles))
                nodes.append(_set_hash(shingles) if len(shingles) else None)
        return [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]

    return measure


def _texts_of(docs: DataFrame, text: str, words: int, sets: DataFrame) -> DataFrame:
    """The texts whose set is a ``node`` of ``sets``, with the columns of both."""
    few = sets.count() <= BROADCAST_SETS
    texts = add_text_columns(docs.select(text), text, _SET_COLUMNS, _measure_sets(words))
    return texts.join(F.broadcast(sets) if few else sets, "node")


def _group_links(docs: DataFrame, text: str, words: int, similar: int) -> tuple[DataFrame, DataFrame]:
    """Links (``node``, ``least``) that bring all similar sets into one component, and the linked texts.

    Texts that merely quote the same passage also have some equal parts. A set whose parts shared
    with any other weigh less than 1 is similar to none. Such sets are found first, and groups are then
    formed of the others alone, so that no link runs through a set that is left out. The texts of those
    are stored with their ``node``, so that later steps neither read nor hash the rest again.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, text, words))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt, nodes, held = [], [], 0
            for texts in text_arrays.chunks(batch.column(0), lower=True):
                for shingles in text_arrays.shingle_sets(texts, words):
                    if len(shingles):
                        dealt.append(part_hashes(shingles, similar, common.value))
                        nodes.append(np.full(len(dealt[-1][0]), _set_hash(shingles)))
                        held += len(nodes[-1])
                if held >= _HELD_PARTS:
                    yield _tied(dealt, nodes)
                    dealt, nodes, held = [], [], 0
            if dealt:
                yield _tied(dealt, nodes)

    rows = "part long, node long, weight double"

    def shared_parts(texts: DataFrame) -> DataFrame:
        dealt = texts.select(text).mapInArrow(deal, rows)
        return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(_shared_parts, rows)

    weighed = shared_parts(docs).groupBy("node").agg(F.sum("weight").alias("total"))
    similar_sets = saved(weighed.where("total > 0.999").select("node"))
    texts = saved(_texts_of(docs, text, words, similar_sets).select("node", text))
    shared = saved(shared_parts(texts).select("part", "node"))
    least = shared.groupBy("part").agg(F.min("node").alias("least"))
    return shared.join(least, "part").select("node", "least").distinct(), texts


def _batch(parts: np.ndarray, nodes: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts), pa.array(nodes), pa.array(weights)], names=["part", "node", "weight"])


def _tied(dealt: list[tuple[np.ndarray, np.ndarray]], nodes: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of part, set and weight to send on.

    Copies of a set are sent once. Where a part is shared by many sets that met here, only the two
    with the least hashes go on with it; each other set is tied to the least one by a part of their
    own, which carries the weight of all that the set shares here.
    """
    parts, weights, every = (np.concatenate(x) for x in ([d[0] for d in dealt], [d[1] for d in dealt], nodes))
    order = np.lexsort((every, parts))
    parts, weights, every = parts[order], weights[order], every[order]
    new = np.concatenate(([True], (parts[1:] != parts[:-1]) | (every[1:] != every[:-1])))
    parts, weights, every = parts[new], weights[new], every[new]
    begins = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1])))
    sizes = np.diff(np.append(begins, len(parts)))
    place = np.arange(len(parts)) - np.repeat(begins, sizes)
    least, rest = np.repeat(every[begins], sizes), place > 1
    pairs, of_pair = np.unique(np.stack([every[rest], least[rest]], axis=1), axis=0, return_inverse=True)
    total = np.bincount(of_pair.ravel(), weights[rest], len(pairs))
    ties = text_arrays.mix(pairs[:, 0].view(np.uint64) + text_arrays.mix(pairs[:, 1].view(np.uint64)))
    return _batch(
        np.concatenate([parts[~rest], ties, ties]).view(np.int64),
        np.concatenate([every[~rest], pairs[:, 0], pairs[:, 1]]),
        np.concatenate([weights[~rest], total, np.zeros(len(pairs))]),
    )


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by part, those whose part occurs with more than one set."""
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for batch in batches:
        rows = [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns, strict=True)]
        parts, nodes, _ = rows
        begins = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1])))
        ends = np.append(begins[1:], len(parts))
        several = np.minimum.reduceat(nodes, begins) != np.maximum.reduceat(nodes, begins)
        keep = np.repeat(several, ends - begins)
        last = begins[-1]
        if several[-1]:
            # The part may go on in the next batch; two of its sets without weight stand for it.
            ends_of_run = [last + np.argmin(nodes[last:]), last + np.argmax(nodes[last:])]
            held = [parts[ends_of_run], nodes[ends_of_run], np.zeros(2)]
        else:
            held = [x[last:] for x in rows]
        yield _batch(*(x[keep] for x in rows))


class _Joined:
    """Components of a group's sets; sets that are already connected need no comparison."""

    def __init__(self, n: int) -> None:
        self.above = list(range(n))

    def root(self, k: int) -> int:
        while self.above[k] != k:
            self.above[k] = self.above[self.above[k]]
            k = self.above[k]
        return k

    def tie(self, a: int, b: int) -> None:
        a, b = sorted((self.root(a), self.root(b)))
        self.above[b] = a


def join_sets(sets: list[np.ndarray], similar: int) -> list[int]:
    """For each set, the place of its component's first set in order of size."""
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    everything, uses = np.unique(np.concatenate(sets), return_counts=True)
    rarity = np.empty(len(everything), np.int64)
    rarity[np.argsort(uses, kind="stable")] = np.arange(len(everything))
    ranked = [np.sort(rarity[np.searchsorted(everything, sets[k])]).astype(np.int32) for k in order]
    # Shingles of a single set come first in every order; they only count for positions.
    lone = int(np.count_nonzero(uses == 1))
    joined = _Joined(len(sets))
    # shingle -> (set size, position) -> component when listed -> sets
    lists: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    answers: list[dict[int, int]] = [{} for _ in sets]

    def overlap(a: np.ndarray, b: np.ndarray) -> int:
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        return int(np.count_nonzero(b[at] == a))

    for k, shingles in enumerate(ranked):
        n = len(shingles)
        mine, twin = answers[k], None
        probed = n - _needed_at_least(n, similar) + 1
        shared = int(np.searchsorted(shingles, lone))
        for position, shingle in enumerate(shingles[shared:probed].tolist(), shared):
            for (size, other_position), block in lists.get(shingle, {}).items():
                needed = _needed(n, size, similar)
                if size * 100 < similar * n or min(n - position, size - other_position) < needed:
                    continue
                for listed, members in block.items():
                    if joined.root(listed) == joined.root(k):
                        continue
                    for other in members:
                        if other in mine:
                            continue
                        if twin is not None and other in answers[twin[0]]:
                            known = answers[twin[0]][other]
                            if known + twin[1] < needed:
                                continue
                            if known - twin[2] >= needed:
                                joined.tie(k, other)
                                break
                        mine[other] = common = overlap(shingles, ranked[other])
                        if common >= needed:
                            joined.tie(k, other)
                            if twin is None:
                                twin = (other, n - common, size - common)
                            break
        for position, shingle in enumerate(shingles[shared : n - _needed(n, n, similar) + 1].tolist(), shared):
            lists[shingle][n, position][joined.root(k)].append(k)
    found = [0] * len(sets)
    for k, place in enumerate(order):
        found[place] = order[joined.root(k)]
    return found


def _needed_at_least(n: int, similar: int) -> int:
    """Least overlap of a set with any similar set that is not larger."""
    return -(-similar * n // 100)


def _join_groups(rows: DataFrame, words: int, similar: int) -> DataFrame:
    """Exact components (``node``, ``root``) from rows of ``grp``, ``node`` and ``text``."""

    def solve(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        roots = [nodes[k] for k in join_sets(sets, similar)] if len(nodes) > 1 else nodes
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], names=["node", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, sets = None, [], []
        for batch in batches:
            groups, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for texts in text_arrays.chunks(batch.column(2), lower=True):
                for k, shingles in enumerate(text_arrays.shingle_sets(texts, words), texts.rows.start):
                    if groups[k] != group:
                        if nodes:
                            yield solve(nodes, sets)
                        group, nodes, sets = groups[k], [], []
                    if not nodes or nodes[-1] != ids[k]:
                        nodes.append(ids[k])
                        sets.append(shingles)
        if nodes:
            yield solve(nodes, sets)

    return rows.repartition("grp").sortWithinPartitions("grp", "node").mapInArrow(run, "node long, root long")


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    similar: int = SIMILAR,
) -> DataFrame:
    """One row for each row of ``docs``: its ``key``, ``n_shingles`` and ``component_id``.

    Texts are linked when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``similar`` percent; a shorter text is a single shingle. ``component_id`` is the least key
    that links reach. Null and empty texts have no shingles and are linked to nothing, so they keep
    their own key. Copies share a component whatever their number. A null key never names a
    component of several rows unless all are null. Other columns of ``docs`` are not used.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    links, texts = _group_links(rows, "text", words, similar)
    grouped = components(links, "node", "least").select("node", F.col("root").alias("grp"))
    sized = saved(add_text_columns(rows, "text", _SET_COLUMNS, _measure_sets(words), keep_text=False))
    texts = texts.join(grouped, "node")
    roots = _join_groups(texts.select("grp", "node", "text"), words, similar)

    least = sized.where("node is not null").groupBy("node").agg(F.min("key").alias("least"))
    least = least.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    named = least.groupBy("root").agg(F.min("least").alias("component_id"))
    named = least.join(named, "root").select("node", "component_id")
    return sized.join(named, "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: 4-word shingles, similarity 85 percent or more."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_near_duplicates(docs, words=4, similar=85)
    return found.select("doc_id", "n_shingles", "component_id")
