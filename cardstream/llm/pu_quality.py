"""Text quality from trusted good texts and unlabelled web text.

Positive-unlabelled learning needs no examples of bad text. Twelve measures of a whole text
(case, digits, marks, repeats, lengths) are cut into bins; an additive logistic model over the
bins is trained on the non-negative unbiased risk. With P the trusted texts, U the unlabelled
ones, p the share of good texts among U and L the logistic loss, that risk is

    p * mean_P L(good) + max(0, mean_U L(bad) - p * mean_P L(bad)).

The share p is estimated first: U holds at least p times the trusted mass of any region, so p is
at most the least ratio U(region) / P(region) over regions of high score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm import text_arrays
from cardstream.llm.batches import add_text_columns

#: Fitting takes at most about this many texts of each kind; scoring covers every text.
FIT_TEXTS = 20_000
#: A text is good from this probability on.
GOOD_FROM = 0.7

#: Bins are narrow at both ends, where bad texts lie.
_TAIL = (0.002, 0.005, 0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.25)
_QUANTILES = (*_TAIL, 0.5, *(1 - q for q in reversed(_TAIL)))
_BINS = len(_QUANTILES)
_MEASURES = 12
_STEPS = 400
#: Kinds of bytes that are counted, besides the remaining ones, which are kind 0.
_BYTE_KINDS = (
    b"",
    bytes(range(65, 91)),
    bytes(range(97, 123)),
    bytes(range(48, 58)),
    b".,;:?'\"()-",
    b"#$%&*+/@^`~",
    b"|<>{}[]\\_=",
    b"!",
    b"\n",
)
_KIND_OF_BYTE = np.zeros(256, np.int64)
for _kind, _bytes in enumerate(_BYTE_KINDS):
    _KIND_OF_BYTE[list(_bytes)] = _kind


@dataclass
class QualityModel:
    """Bin edges of each measure, a weight for each bin, and the estimated share of good texts."""

    edges: np.ndarray
    weights: np.ndarray
    good_share: float

    def probabilities(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_logits(_bins(measures, self.edges), self.weights)))


def measure_texts(column: pa.Array) -> np.ndarray:
    """The measures of each text, one row a text; they never depend on language or source."""
    rows = np.zeros((len(column), _MEASURES), np.float32)
    for texts in text_arrays.chunks(column):
        n = len(texts)
        found = text_arrays.words(texts)
        text_of_byte = np.repeat(np.arange(n) * len(_BYTE_KINDS), np.diff(texts.offsets))
        kinds = np.bincount(text_of_byte + _KIND_OF_BYTE[texts.data], minlength=n * len(_BYTE_KINDS))
        other, upper, lower, digits, plain, odd, bars, shouts, lines = kinds.reshape(n, -1).T
        size = np.maximum(np.diff(texts.offsets), 1)
        count = np.bincount(found.text, minlength=n)
        words = np.maximum(count, 1)
        again = np.flatnonzero((found.hashes[1:] == found.hashes[:-1]) & (found.text[1:] == found.text[:-1]))
        hashes, text = text_arrays.sorted_within_texts(found.hashes, found.text, n), found.text
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        distinct = np.bincount(text[new], minlength=n)
        length = np.bincount(found.text, found.ends - found.starts, n)
        longest = np.zeros(n)
        np.maximum.at(longest, found.text, found.ends - found.starts)
        rows[texts.rows] = np.column_stack(
            [
                np.log1p(count),
                length / words,
                upper / np.maximum(upper + lower, 1),
                digits / size,
                plain / words,
                odd / words,
                bars / words,
                np.bincount(found.text[again], minlength=n) / words,
                distinct / words,
                shouts / words,
                lines / words,
                np.log1p(longest),
            ]
        )
    return rows


def _bins(measures: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Index of each measure's bin in the flat list of weights."""
    return np.column_stack(
        [np.searchsorted(edges[k], measures[:, k], side="right") + k * (_BINS + 1) for k in range(_MEASURES)]
    )


def _logits(bins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[bins].sum(axis=1) + weights[-1]


def _train(trusted: np.ndarray, unlabelled: np.ndarray, good_share: float | None) -> np.ndarray:
    """Weights that minimise the non-negative risk, or without a share, trusted against unlabelled."""
    weights = np.zeros(_MEASURES * (_BINS + 1) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def slope(bins: np.ndarray, pull: np.ndarray) -> np.ndarray:
        total = np.bincount(bins.ravel(), np.repeat(pull, _MEASURES), len(weights))
        total[-1] = pull.sum()
        return total / len(bins)

    for step in range(1, _STEPS + 1):
        p = 1 / (1 + np.exp(-_logits(trusted, weights)))
        u = 1 / (1 + np.exp(-_logits(unlabelled, weights)))
        if good_share is None:
            gradient = slope(trusted, p - 1) + slope(unlabelled, u)
        else:
            as_bad = slope(unlabelled, u) - good_share * slope(trusted, p)
            risk = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + good_share * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
            # A negative part means that the model has begun to learn single texts by heart.
            gradient = good_share * slope(trusted, p - 1) + as_bad if risk >= 0 else good_share * slope(trusted, p - 1)
        gradient = gradient + 1e-4 * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def estimate_good_share(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the share of good texts among the unlabelled from both kinds' bins.

    A rough model is trained on one half of the rows and gives the regions for the other half, so
    that it cannot fit the noise it is measured on. The slack for sampling error is added, as an
    estimate that is too high loses fewer good texts than one that is too low.
    """
    found = []
    for half in (0, 1):
        rough = _train(trusted[half::2], unlabelled[half::2], None)
        good, other = (_logits(x[1 - half :: 2], rough) for x in (trusted, unlabelled))
        if not len(good) or not len(other):
            return 0.99
        cuts = np.quantile(good, np.linspace(0, 0.2, 100))
        of_good = (good[:, None] >= cuts).mean(axis=0)
        of_other = (other[:, None] >= cuts).mean(axis=0)
        slack = 0.1 / np.sqrt(len(good)) + 0.1 / np.sqrt(len(other))
        found.append(np.min((of_other + slack) / of_good))
    return float(np.clip(np.mean(found), 0.01, 0.99))


def fit_arrays(trusted: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit a model on the measures of trusted and of unlabelled texts."""
    both = np.concatenate([trusted, unlabelled])
    edges = np.quantile(both, _QUANTILES, axis=0).T
    trusted, unlabelled = _bins(trusted, edges), _bins(unlabelled, edges)
    good_share = estimate_good_share(trusted, unlabelled)
    return QualityModel(edges, _train(trusted, unlabelled, good_share), good_share)


def fit(texts: DataFrame, text: str = "text", trusted: str = "trusted") -> QualityModel | None:
    """Fit on the rows of ``texts``: those with a true ``trusted`` flag, and all others as unlabelled.

    The caller bounds the number of rows, see ``fit_sample``. Without rows of both kinds nothing
    can be learned and the result is None.
    """
    flagged = texts.select(F.col(trusted).alias("trusted"), F.col(text).alias("text"))
    measured = add_text_columns(
        flagged, "text", "measures array<float>", lambda column: [_as_lists(measure_texts(column))], keep_text=False
    ).toArrow()
    flags = measured["trusted"].to_numpy(zero_copy_only=False).astype(bool)
    measures = measured["measures"].combine_chunks().flatten().to_numpy().reshape(-1, _MEASURES)
    if flags.all() or not flags.any():
        return None
    return fit_arrays(measures[flags], measures[~flags])


def _as_lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def fit_sample(docs: DataFrame, good: DataFrame, usable: Column, key: str = "doc_id", limit: int = FIT_TEXTS) -> DataFrame:
    """Texts to fit on: about ``limit`` of the ``good`` ids at most, and as many of the others.

    Rows are drawn by a hash of ``key`` among those where ``usable`` holds, so the draw is the
    same on each run. The unlabelled texts are a draw from all texts, good ones included; a text
    drawn twice gives a row of each kind. The ids are broadcast; their number is bounded by ``limit``.
    """
    def share(n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("fit"), key), F.lit(1 << 30)) < int((1 << 30) * min(1.0, limit / max(n, 1)))

    ids = good.where(F.col(key).isNotNull() & usable).select(key).distinct()
    ids = ids.where(share(ids.count())).withColumn("trusted", F.lit(True))
    rows = docs.where(usable).select(key, "text").join(F.broadcast(ids), key, "left")
    trusted = F.when(F.col("trusted"), F.array(F.lit(True))).otherwise(F.array())
    unlabelled = F.when(share(docs.count()), F.array(F.lit(False))).otherwise(F.array())
    return rows.select("text", F.explode(F.concat(trusted, unlabelled)).alias("trusted"))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score``, the probability that a whole text is good, and ``predicted``, 1 or 0.

    Null counts as empty, and empty texts are scored like others. Without a model every text
    scores 1. Rows are judged one by one, so repeated rows get equal scores. Columns that are
    already named ``score`` or ``predicted`` are replaced.
    """
    def measure(column: pa.Array) -> list:
        if model is None or not len(column):
            found = np.ones(len(column))
        else:
            found = model.probabilities(measure_texts(column)).astype(np.float64)
        return [pa.array(found), pa.array((found >= GOOD_FROM).astype(np.int32))]

    return add_text_columns(docs, text, "score double, predicted int", measure, keep_text)


def held_out(key: str = "doc_id") -> Column:
    """A quarter of all documents, whose labels are never used for fitting."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def fit_on_tables(spark: SparkSession, docs: DataFrame, tables_dir: str) -> QualityModel | None:
    """Fit on the ``labels`` table's good documents and on other documents as unlabelled."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return fit(fit_sample(docs, labels.where("quality = 1"), ~held_out()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out from fitting."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, fit_on_tables(spark, docs, tables_dir), keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
