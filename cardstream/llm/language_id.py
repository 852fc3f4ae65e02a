"""Language of a text by known words first, and by ever shorter character n-grams for the rest.

A word that the model knows adds its log frequency in each language. A word that it does not know
is looked up by its n-grams of the longest size of which at least one is known; their mean counts
for the word. The model keeps every word and n-gram of the texts that it is fitted on, each with only
the languages that use it. A sample of fixed size therefore bounds the model, however large the
corpus is and however many languages it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm import text_arrays
from cardstream.llm.batches import add_text_columns

#: Fitting takes about this many labelled texts at most, in equal parts from all languages.
FIT_TEXTS = 40_000
#: Seen this often, a word or n-gram counts in a language that does not use it.
_UNSEEN = 0.5
#: Sizes of character n-grams in the order of backing off.
GRAM_SIZES = (5, 4, 3, 2, 1)
UNKNOWN = "und"

#: Lower-cased words: runs of a-z and non-ASCII characters.
_LETTERS = text_arrays.byte_table(separators=bytes(b for b in range(128) if not 97 <= b <= 122))
_AT_START, _AT_END = np.uint64(0x9FB21C651E98DF25), np.uint64(0xA0761D6478BD642F)


@dataclass
class Entries:
    """Words, or n-grams of one size, with their log frequencies.

    ``hashes`` are sorted. Entry i is used in the languages ``langs[begins[i]:begins[i + 1]]``, where its
    log frequency exceeds the ``unseen`` one of the language by as much as ``gains`` says.
    """

    hashes: np.ndarray
    begins: np.ndarray
    langs: np.ndarray
    gains: np.ndarray
    unseen: np.ndarray

    @staticmethod
    def count(lang: np.ndarray, hashes: np.ndarray, n: np.ndarray, languages: int) -> Entries:
        """Entries from the number of times that each language uses each hash."""
        order = np.lexsort((lang, hashes))
        lang, hashes, n = lang[order], hashes[order], n[order]
        values, begins = np.unique(hashes, return_index=True)
        totals = np.bincount(lang, n, languages) + _UNSEEN * max(1, len(values))
        return Entries(values, np.append(begins, len(hashes)), lang, np.log(n / _UNSEEN + 1), np.log(_UNSEEN / totals))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``hashes`` among the entries, and which of them are there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def add_logs(self, total: np.ndarray, text: np.ndarray, at: np.ndarray, weight: np.ndarray) -> None:
        """Add the weighted log frequencies of the entries ``at`` to the rows ``text`` of ``total``."""
        texts, languages = total.shape
        total += np.bincount(text, weight, texts)[:, None] * self.unseen
        uses = self.begins[at + 1] - self.begins[at]
        place = np.arange(uses.sum()) + np.repeat(self.begins[at] - np.cumsum(uses) + uses, uses)
        cell = np.repeat(text, uses) * languages + self.langs[place]
        total += np.bincount(cell, self.gains[place] * np.repeat(weight, uses), texts * languages).reshape(total.shape)


@dataclass
class LanguageModel:
    """What was learned of each size; size 0 stands for whole words."""

    languages: list[str]
    entries: dict[int, Entries]


class _Chunk:
    """Words of a chunk and, on demand, the character n-grams of some of them."""

    def __init__(self, texts: text_arrays.Texts) -> None:
        self.n = len(texts)
        self.prefix = text_arrays.prefix_hashes(texts.data)
        starts, ends, self.text = text_arrays.spans(texts, _LETTERS)
        self.words = text_arrays.span_hashes(self.prefix, starts, ends)
        # Characters begin at bytes that do not continue a UTF-8 sequence.
        leads = np.flatnonzero((texts.data & 0xC0) != 0x80)
        self.first, self.last = np.searchsorted(leads, starts), np.searchsorted(leads, ends)
        self.leads = np.append(leads, len(texts.data))

    def grams(self, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-grams of the given words, and the place of each one's word in ``word``.

        N-grams at the start and at the end of a word differ from those inside.
        """
        counts = np.maximum(self.last[word] - self.first[word] - size + 1, 0)
        owner = np.repeat(np.arange(len(word)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        char = self.first[word][owner] + inside
        hashes = text_arrays.span_hashes(self.prefix, self.leads[char], self.leads[char + size])
        hashes = hashes + _AT_START * (inside == 0) + _AT_END * (inside == counts[owner] - 1)
        return hashes, owner


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = FIT_TEXTS) -> LanguageModel:
    """Learn word and n-gram frequencies from about ``texts`` labelled texts, of each language equally many.

    Rows without a language or text are left out. Texts are drawn by their hash, so the draw is
    the same on each run, and repeated texts are drawn together.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.lower(text).alias("text"))
    rows = rows.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {})
    shares = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, texts / len(languages) / sizes[k]))))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_of_row = np.searchsorted(languages, batch.column("lang").to_numpy(zero_copy_only=False).astype(str))
            for part in text_arrays.chunks(batch.column("text")):
                chunk = _Chunk(part)
                lang_of_word = lang_of_row[part.rows][chunk.text]
                every = np.arange(len(chunk.words))
                for size in (0, *GRAM_SIZES):
                    hashes, owner = chunk.grams(every, size) if size else (chunk.words, every)
                    for k in np.unique(lang_of_word):
                        values, counts = np.unique(hashes[lang_of_word[owner] == k], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(values), k, np.int32)),
                                pa.array(np.full(len(values), size, np.int32)),
                                pa.array(values.view(np.int64)),
                                pa.array(counts.astype(np.int64)),
                            ],
                            names=["lang", "size", "hash", "n"],
                        )

    counted = drawn.mapInArrow(count, "lang int, size int, hash long, n long")
    table = counted.groupBy("lang", "size", "hash").agg(F.sum("n").alias("n")).toArrow()
    lang, size, hashes, n = (table[c].to_numpy() for c in table.column_names)
    hashes = hashes.view(np.uint64)
    entries = {s: Entries.count(*(x[size == s] for x in (lang, hashes, n)), len(languages)) for s in (0, *GRAM_SIZES)}
    return LanguageModel(languages, entries)


def _log_likelihoods(texts: text_arrays.Texts, model: LanguageModel) -> np.ndarray:
    """Summed evidence of a chunk's words, one row a text and one column a language."""
    chunk = _Chunk(texts)
    total = np.zeros((chunk.n, len(model.languages)))
    at, known = model.entries[0].find(chunk.words)
    model.entries[0].add_logs(total, chunk.text[known], at[known], np.ones(known.sum()))
    left = np.flatnonzero(~known)
    for size in GRAM_SIZES:
        hashes, owner = chunk.grams(left, size)
        at, known = model.entries[size].find(hashes)
        at, owner = at[known], owner[known]
        found = np.bincount(owner, minlength=len(left))
        model.entries[size].add_logs(total, chunk.text[left[owner]], at, 1 / found[owner])
        left = left[found == 0]
    return total


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language (0 to 1), to each row.

    Null texts, texts without any letter, and all texts if nothing was learned give ``und`` with
    score 0. Equal evidence goes to the language first in the alphabet. Repeated rows all stay and get
    equal results. Columns that already have these names are replaced.
    """
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    lowered = docs.withColumns({"lang_pred": letters, "score": F.lower(text)})
    model_there = docs.sparkSession.sparkContext.broadcast(model)

    def measure(column: pa.Array) -> list:
        model = model_there.value
        names, scores = [None] * len(column), np.zeros(len(column))
        if model.languages:
            for texts in text_arrays.chunks(column):
                logs = _log_likelihoods(texts, model)
                best = logs.argmax(axis=1)
                scores[texts.rows] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                names[texts.rows] = [model.languages[k] for k in best]
        return [pa.array(names, pa.string()), pa.array(scores)]

    rest = [c for c in lowered.columns if keep_text or c != text]
    found = add_text_columns(
        lowered.select(*rest).withColumnRenamed("lang_pred", "_has_letter").withColumnRenamed("score", "_lowered"),
        "_lowered", "lang_pred string, score double", measure, keep_text=False,
    )
    known = F.col("_has_letter") & F.col("lang_pred").isNotNull()
    return found.withColumns(
        {"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(known, F.col("score")).otherwise(0.0)}
    ).drop("_has_letter")


def held_out(key: str = "doc_id") -> Column:
    """A quarter of all documents, whose language labels are never used for fitting."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, and whether its label was held out from fitting."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(docs.where(~held_out()))
    found = predict_language(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
