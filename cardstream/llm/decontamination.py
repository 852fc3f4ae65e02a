"""Find passages of benchmark items in documents with a prefix-filtered join.

An item is cut into windows of 13 words (a shorter item is one window). A document can only hold a
window if it holds all of the window's shingles, so the rarest of them is enough to look for: it is
the window's prefix. Shingles are ranked by how often all documents use them. Where a prefix occurs
in a document, its place in the window fixes where the window would have to begin and end; if that
lies within the document, the whole window is compared.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm import text_arrays
from cardstream.llm.batches import add_text_columns, saved

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
#: Tasks hold the index of at most about this many bytes of items; more items take more passes.
INDEX_BYTES = 16_000_000


def _words(texts: text_arrays.Texts) -> text_arrays.Words:
    return text_arrays.words(texts, text_arrays.ALPHANUMERIC)


class _Windows:
    """Distinct windows of a slice of items, and the shingles that lead to them.

    All of it is held in arrays, about 100 bytes for each word of the items.
    """

    def __init__(self, items: pa.Table) -> None:
        self.names = items["item"].to_pylist()
        hashes, item = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for texts in text_arrays.chunks(items["text"].combine_chunks(), lower=True):
            found = _words(texts)
            hashes.append(found.hashes)
            item.append(found.text + texts.rows.start)
        none = np.zeros(0, np.int64)
        words = text_arrays.Words(np.concatenate(hashes), none, none, np.concatenate(item))
        size_of = np.minimum(WINDOW_WORDS, np.bincount(words.text, minlength=len(self.names)))

        sizes, values, begins = [none], [np.zeros(0, np.uint64)], [none]
        for size in np.unique(size_of[size_of > 0]).tolist():
            first = words.windows(size)
            first = first[size_of[words.text[first]] == size]
            sizes.append(np.full(len(first), size))
            values.append(words.window_hashes(first, size))
            begins.append(first)
        sizes, values, begins = (np.concatenate(x) for x in (sizes, values, begins))
        order = np.lexsort((begins, values, sizes))
        sizes, values, begins = sizes[order], values[order], begins[order]
        new = np.ones(len(order), bool)
        new[1:] = (sizes[1:] != sizes[:-1]) | (values[1:] != values[:-1])
        self.sizes, self.hashes, self._begins = sizes[new], values[new], begins[new]
        self._items, self._first_item = words.text[begins], np.append(np.flatnonzero(new), len(new))

        # The shingle that begins at each word, and all of them by their number of words.
        step_of = np.minimum(SHINGLE_WORDS, size_of)
        self._shingles = np.zeros(len(words.text), np.uint64)
        self._starts: dict[int, np.ndarray] = {}
        self.tables: dict[int, np.ndarray] = {}
        for step in np.unique(step_of[step_of > 0]).tolist():
            first = words.windows(step)
            self._starts[step] = first = first[step_of[words.text[first]] == step]
            self._shingles[first] = words.window_hashes(first, step)
            self.tables[step] = np.unique(self._shingles[first])
        self.by_step: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}

    def items(self, window: int) -> set[str]:
        """Names of the items that have a window."""
        return {self.names[k] for k in self._items[self._first_item[window] : self._first_item[window + 1]]}

    def choose_prefixes(self, uses: dict[int, np.ndarray]) -> None:
        """Index each window under its rarest shingle; ``uses`` has those of each table in all documents."""
        weights = np.zeros(len(self._shingles), np.int64)
        for step, first in self._starts.items():
            weights[first] = uses[step][np.searchsorted(self.tables[step], self._shingles[first])]
        steps = np.minimum(SHINGLE_WORDS, self.sizes)
        best = self._begins
        for k in range(1, WINDOW_WORDS - SHINGLE_WORDS + 1):
            other = np.where(k <= self.sizes - steps, self._begins + k, best)
            rarer = weights[other] < weights[best]
            rarer |= (weights[other] == weights[best]) & (self._shingles[other] < self._shingles[best])
            best = np.where(rarer, other, best)
        for step in self.tables:
            windows = np.flatnonzero(steps == step)
            windows = windows[np.argsort(self._shingles[best[windows]], kind="stable")]
            prefixes, first = np.unique(self._shingles[best[windows]], return_index=True)
            self.by_step[step] = (prefixes, np.append(first, len(windows)), (best - self._begins)[windows], windows)
        del self._shingles, self._starts, self._begins, self.tables

    def occurrences(self, words: text_arrays.Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of all window occurrences in a chunk, and which window each one is."""
        begins, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        total = len(words.text)
        for step, (prefixes, first, places, ids) in self.by_step.items():
            at = words.windows(step)
            row, known = _find(prefixes, words.window_hashes(at, step))
            at, row = at[known], row[known]
            counts = first[row + 1] - first[row]
            entry = np.repeat(first[row] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            begin, window = np.repeat(at, counts) - places[entry], ids[entry]
            last = begin + self.sizes[window] - 1
            inside = (begin >= 0) & (last < total)
            begin, window, last = begin[inside], window[inside], last[inside]
            inside = words.text[begin] == words.text[last]
            begin, window = begin[inside], window[inside]
            for size in np.unique(self.sizes[window]):
                of_size = self.sizes[window] == size
                b, w = begin[of_size], window[of_size]
                same = words.window_hashes(b, int(size)) == self.hashes[w]
                begins.append(b[same])
                windows.append(w[same])
        return np.concatenate(begins), np.concatenate(windows)


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _shingle_uses(docs: DataFrame, text: str, tables: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often all documents use each shingle of the tables."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {step: np.zeros(len(table), np.int64) for step, table in tables.items()}
        for batch in batches:
            for texts in text_arrays.chunks(batch.column(0), lower=True):
                words = _words(texts)
                for step, table in tables.items():
                    at, known = _find(table, words.window_hashes(words.windows(step), step))
                    totals[step] += np.bincount(at[known], minlength=len(table))
        for step, total in totals.items():
            used = np.flatnonzero(total)
            columns = [np.full(len(used), step, np.int32), used, total[used]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["step", "place", "uses"])

    counted = docs.select(text).mapInArrow(count, "step int, place long, uses long").groupBy("step", "place")
    rows = counted.agg(F.sum("uses").alias("uses")).toArrow()
    step_of, place, n = (rows[c].to_numpy() for c in ("step", "place", "uses"))
    uses = {step: np.zeros(len(table), np.int64) for step, table in tables.items()}
    for step, total in uses.items():
        total[place[step_of == step]] = n[step_of == step]
    return uses


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", keep_text: bool = True
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (places of words inside any occurrence of a window, from 0),
    ``hit_items`` (ids of items with such windows, as text) and ``contaminated`` to each row.

    ``contaminated``: at least one word in twenty is hit. Words are runs of digits, letters and
    non-ASCII characters; the case of A-Z does not count. Null and empty texts have no words and
    are clean; items without words are ignored, items without an id go by the empty one. Repeated
    rows are judged alike, and columns of these names are replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / INDEX_BYTES))
    marked = docs.withColumns({"hit_words": F.lit(None).cast("array<int>"), "hit_items": F.lit(None).cast("array<string>")})
    for k in range(passes):
        windows = _Windows(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow())
        windows.choose_prefixes(_shingle_uses(docs, text, windows.tables))
        index = docs.sparkSession.sparkContext.broadcast(windows)
        last = k == passes - 1
        marked = add_text_columns(
            marked, text, "n_words long, _words array<int>, _items array<string>",
            lambda column, index=index: _measure(column, index.value), keep_text or not last,
        )
        for name, new in (("hit_words", "_words"), ("hit_items", "_items")):
            marked = marked.withColumn(name, F.array_union(F.coalesce(name, F.array().cast(marked.schema[name].dataType)), new))
        marked = marked.drop("_words", "_items")
        if not last:
            marked = saved(marked)
    hits = F.size("hit_words")
    return marked.withColumn("contaminated", (hits > 0) & (20 * hits >= F.col("n_words")))


def _measure(column: pa.Array, windows: _Windows) -> list:
    n_words = np.zeros(len(column), np.int64)
    hit_words: list = [[]] * len(column)
    hit_items: list = [[]] * len(column)
    for texts in text_arrays.chunks(column, lower=True):
        words = _words(texts)
        n_words[texts.rows] = np.bincount(words.text, minlength=len(texts))
        begins, found = windows.occurrences(words)
        if not len(begins):
            continue
        change = np.zeros(len(words.text) + 1, np.int64)
        np.add.at(change, begins, 1)
        np.add.at(change, begins + windows.sizes[found], -1)
        hit = np.flatnonzero(np.cumsum(change[:-1]))
        first = np.searchsorted(words.text, np.arange(len(texts)))
        items = defaultdict(set)
        for text, window in np.unique(np.stack([words.text[begins], found]), axis=1).T.tolist():
            items[text].update(windows.items(window))
        for text, names in items.items():
            low, high = np.searchsorted(words.text[hit], [text, text + 1])
            hit_words[texts.rows.start + text] = (hit[low:high] - first[text]).tolist()
            hit_items[texts.rows.start + text] = sorted(names)
    return [pa.array(n_words), pa.array(hit_words, pa.list_(pa.int32())), pa.array(hit_items, pa.list_(pa.string()))]


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many words lie in benchmark passages and which items they come from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), keep_text=False)
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
