"""Periodic runs: stretches of a text that say the same words over and over.

A run has a smallest period and holds it at least four times. Runs of short periods are found by
comparing the words with themselves at each small lag. For longer periods, every scale takes the
hashes of ``k`` words at each position, and of each window of them the least, the minimizer. Inside a
run with a period between ``k / 2`` and ``k`` these minimizers return at exactly the period's distance,
so neighbouring equal minimizers propose the period and a place, from where the run is extended to
both sides. No run is missed, and work grows with the text's length times the number of scales.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.llm import text_arrays
from cardstream.llm.batches import add_text_columns

#: Least number of words and of periods in a run.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Periods up to this one are found by direct comparison.
_SHORT = 8

_RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _over_windows(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` consecutive values, by doubling."""
    size, found = 1, values
    while 2 * size <= width:
        found, size = choose(found[:-size], found[size:]), 2 * size
    rest = width - size
    return choose(found[: len(found) - rest], found[rest:]) if rest else found


def _equal_minimizers(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of neighbouring occurrences of one minimizer, and their distances."""
    least = _over_windows(np.minimum, hashes, width)
    around = np.zeros(len(hashes) + width - 1, np.uint64)
    around[width - 1 : width - 1 + len(least)] = least
    chosen = np.flatnonzero(_over_windows(np.maximum, around, width) == hashes)
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    same = hashes[chosen[1:]] == hashes[chosen[:-1]]
    return chosen[:-1][same], np.diff(chosen)[same]


def _extend(prefix: np.ndarray, places: np.ndarray, lags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches around ``places`` in which each value equals the one ``lags`` later."""

    def reach(limit: np.ndarray, step: int) -> np.ndarray:
        low, high = np.zeros_like(limit), limit
        while np.any(low < high):
            middle = (low + high + 1) // 2
            starts = places - middle if step < 0 else places
            ends = starts + middle
            same = text_arrays.span_hashes(prefix, starts, ends) == text_arrays.span_hashes(prefix, starts + lags, ends + lags)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    return places - reach(places, -1), places + reach(len(prefix) - 1 - places - lags, 1)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows of start, end and period of all runs among hashed words; no text exceeds ``longest`` words."""
    found = []

    def keep(starts: np.ndarray, ends: np.ndarray, periods: np.ndarray | int) -> None:
        ends = ends + periods
        long_enough = ends - starts >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
        rows = np.stack([starts, ends, np.broadcast_to(periods, starts.shape)], axis=1)
        found.append(rows[long_enough])

    for lag in range(1, min(_SHORT, longest // LEAST_PERIODS) + 1):
        same = np.zeros(len(words) - lag + 2, np.int8)
        same[1:-1] = words[lag:] == words[:-lag]
        turns = np.diff(same)
        keep(np.flatnonzero(turns == 1), np.flatnonzero(turns == -1), lag)
    size, prefix = 2 * _SHORT, None
    while LEAST_PERIODS * (size // 2 + 1) <= longest:
        prefix = text_arrays.prefix_hashes(words) if prefix is None else prefix
        first = np.arange(len(words) - size + 1)
        places, lags = _equal_minimizers(text_arrays.span_hashes(prefix, first, first + size), size // 2 + 1)
        of_scale = (lags > size // 2) & (lags <= size)
        keep(*_extend(prefix, places[of_scale], lags[of_scale]), lags[of_scale])
        size *= 2
    if not found:
        return np.zeros((0, 3), np.int64)
    rows = np.unique(np.concatenate(found), axis=0)
    # A stretch also has the multiples of its period; the smallest comes first.
    new = np.ones(len(rows), bool)
    new[1:] = np.any(rows[1:, :2] != rows[:-1, :2], axis=1)
    rows = rows[new]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _runs_and_rest(column: pa.Array) -> list:
    """For each text, its runs, and its words without what the runs repeat."""
    counts, rows, collapsed = [], [np.zeros((0, 3), np.int64)], []
    for texts in text_arrays.chunks(column):
        found = text_arrays.words(texts)
        of_text = np.bincount(found.text, minlength=len(texts))
        # A mark that equals nothing else stands between texts, so no run passes from one to the next.
        marked = text_arrays.mix(np.arange(len(found.text) + len(texts), dtype=np.uint64) + np.uint64(1 << 40))
        marked[np.arange(len(found.text)) + found.text] = found.hashes
        runs = find_runs(marked, int(of_text.max(initial=0)))
        begins = np.concatenate(([0], np.cumsum(of_text + 1)))
        text = np.searchsorted(begins[1:], runs[:, 0], side="right")
        counts.append(np.bincount(text, minlength=len(texts)))
        rows.append(np.stack([runs[:, 0] - begins[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1))
        repeats = np.zeros(len(marked) + 1, np.int64)
        np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeats, runs[:, 1], -1)
        first_time = np.cumsum(repeats) == 0
        data, offsets = texts.data.tobytes(), texts.offsets.tolist()
        for k in range(len(texts)):
            own = data[offsets[k] : offsets[k + 1]].split()
            if counts[-1][k]:
                own = compress(own, first_time[begins[k] : begins[k + 1]].tolist())
            collapsed.append(b" ".join(own))
    ends = np.concatenate([[0], *counts]).cumsum()
    rows = np.concatenate(rows)
    values = pa.StructArray.from_arrays([pa.array(rows[:, k].copy()) for k in range(3)], fields=list(_RUN_TYPE))
    return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), pa.array(collapsed, pa.binary()).cast(pa.string())]


def add_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, sorted by start and period, and ``collapsed``, the text without their repeats.

    Words are what blanks and ASCII control characters from tab to carriage return part, and runs are
    given in word numbers from 0. ``collapsed`` joins the words with one space; of each run only the
    first period stays. Null and empty texts have no runs and an empty ``collapsed``. Other columns pass
    through, apart from two of these names, which are replaced. Repeated rows all stay.
    """
    return add_text_columns(docs, text, f"runs {_RUNS}, collapsed string", _runs_and_rest)


def strongest_run(runs: Column) -> Column:
    """The run that holds its period most often; of equals the first, and the one of smallest period."""

    def stronger(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.when(F.size(runs) > 0, F.aggregate(runs, F.get(runs, F.lit(0)), stronger))


def describe_runs(found: DataFrame) -> DataFrame:
    """For each document with ``runs`` and ``collapsed``: how many runs, the strongest, and digests of all."""
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = F.col("strongest")
    return found.withColumn("strongest", strongest_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(best[name].alias(name) for name in ("start", "length", "period")),
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
