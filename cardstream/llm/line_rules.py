"""Quality rules on whole texts, and removal of lines that many documents of a host share.

Lines are normalised (ASCII case, digits and blanks do not count) and hashed. A line found in more
than a set number of different texts of one host is boilerplate there: it goes from all texts but
one, so that no passage vanishes from the corpus. Long lines hardly recur by chance, so few texts are
enough for them, and those of all hosts count together. A document that loses most of its words that way
is depleted and rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardstream.llm import text_arrays
from cardstream.llm.batches import add_text_columns, saved

#: A line in more different texts of one host than this is boilerplate.
MOST_TEXTS = 20
#: A line of this many words is long; it is boilerplate in more different texts of all hosts than this.
LONG_WORDS = 50
MOST_TEXTS_LONG = 2
#: A document is depleted when less than this share of its words is left.
LEAST_LEFT = 0.3
#: Up to this many removed lines (8 bytes each), they are sent to all tasks; beyond it, tables are joined.
BROADCAST_LINES = 4_000_000

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_DIGITS_ALIKE = np.arange(256, dtype=np.uint8)
_DIGITS_ALIKE[48:58] = 48
_DIGITS_ALIKE[65:91] += 32
_NOT_NEWLINE = text_arrays.byte_table(separators=b"\n")

_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "text_hash long, lines array<struct<hash: long, words: int>>"
)


def _groups(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal values of a text together, and where each group begins in it."""
    order = np.lexsort((values, text))
    new = np.ones(len(order), bool)
    new[1:] = (values[order][1:] != values[order][:-1]) | (text[order][1:] != text[order][:-1])
    return order, np.flatnonzero(new)


def _lines(texts: text_arrays.Texts, found: text_arrays.Words) -> tuple[np.ndarray, ...]:
    """Starts, ends and texts of the lines that hold a word, and hashes and words of the normalised lines."""
    starts, ends, line_text = text_arrays.spans(texts, _NOT_NEWLINE)
    low, high = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)
    full = high > low
    starts, ends, line_text, low, high = (x[full] for x in (starts, ends, line_text, low, high))
    alike = text_arrays.Texts(texts.rows, _DIGITS_ALIKE[texts.data], texts.offsets)
    hashes = text_arrays.span_hashes(text_arrays.prefix_hashes(text_arrays.words(alike).hashes), low, high)
    return starts, ends, line_text, hashes, high - low


def measure_texts(column: pa.Array) -> list[pa.Array]:
    """The rule measures of each text, its hash, and its distinct normalised lines with their words."""
    counts = np.zeros((6, len(column)), np.int64)
    line_hashes, line_words, line_counts = [], [], []
    for texts in text_arrays.chunks(column):
        n = len(texts)
        prefix = text_arrays.prefix_hashes(texts.data)
        found = text_arrays.words(texts)
        lead = (texts.data & 0xC0) != 0x80
        chars = np.concatenate(([0], np.cumsum(lead)))
        symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[texts.data])))

        first = found.windows(3)
        repeated = first[text_arrays.repeated_in_text(found.window_hashes(first, 3), found.text[first])]
        in_repeat = np.zeros(len(found.text), bool)
        for k in range(3):
            in_repeat[repeated + k] = True

        starts, ends, line_text, line, n_words = _lines(texts, found)
        exact = text_arrays.span_hashes(prefix, starts, ends)
        order, begins = _groups(exact, line_text)
        again = np.bincount(line_text, minlength=n) - np.bincount(line_text[order][begins], minlength=n)

        order, begins = _groups(line, line_text)
        line_hashes.append(line[order][begins].view(np.int64))
        line_words.append(n_words[order][begins])
        line_counts.append(np.bincount(line_text[order][begins], minlength=n))

        spans = texts.offsets
        counts[:, texts.rows] = [
            np.bincount(found.text, minlength=n),
            np.bincount(found.text, chars[found.ends] - chars[found.starts], n).astype(np.int64),
            symbols[spans[1:]] - symbols[spans[:-1]],
            again,
            np.bincount(found.text[in_repeat], minlength=n),
            text_arrays.span_hashes(prefix, spans[:-1], spans[1:]).view(np.int64),
        ]
    hashes, words, per_text = (
        np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (line_hashes, line_words, line_counts)
    )
    lines = pa.StructArray.from_arrays([pa.array(hashes), pa.array(words.astype(np.int32))], names=["hash", "words"])
    offsets = np.concatenate(([0], np.cumsum(per_text))).astype(np.int32)
    return [*(pa.array(x) for x in counts), pa.ListArray.from_arrays(pa.array(offsets), lines)]


def remove_lines(column: pa.Array, removed: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Texts without the lines whose normalised hashes ``removed`` lists, and their numbers of words."""
    parts, counts = [pa.array([], pa.large_binary())], [np.zeros(0, np.int64)]
    listed, of_text = pc.list_flatten(removed).to_numpy(), pc.list_parent_indices(removed).to_numpy().astype(np.uint64)
    listed = np.sort(listed.view(np.uint64) ^ text_arrays.mix(of_text + np.uint64(1)))
    for texts in text_arrays.chunks(column):
        if len(listed):
            starts, ends, line_text, line, _ = _lines(texts, text_arrays.words(texts))
            line = line ^ text_arrays.mix((line_text + texts.rows.start).astype(np.uint64) + np.uint64(1))
            gone = listed[np.minimum(np.searchsorted(listed, line), len(listed) - 1)] == line
            starts, ends, line_text = starts[gone], ends[gone], line_text[gone]
            # A line goes with the newline after it, the last one of a text with that before it.
            first, last = texts.offsets[line_text], texts.offsets[line_text + 1]
            starts = np.where(ends == last, np.maximum(starts - 1, first), starts)
            marks = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(marks, starts, 1)
            np.add.at(marks, np.minimum(ends + 1, last), -1)
            kept = np.cumsum(marks[:-1]) == 0
            offsets = np.concatenate(([0], np.cumsum(kept)))[texts.offsets]
            texts = text_arrays.Texts(texts.rows, texts.data[kept], offsets)
        counts.append(np.bincount(text_arrays.spans(texts, text_arrays.NON_BLANK)[2], minlength=len(texts)))
        buffers = [None, pa.py_buffer(texts.offsets.astype(np.int64)), pa.py_buffer(texts.data.tobytes())]
        parts.append(pa.Array.from_buffers(pa.large_binary(), len(texts), buffers))
    left = pa.concat_arrays(parts).cast(column.type)
    return pc.if_else(column.is_null(), pa.scalar(None, column.type), left), pa.array(np.concatenate(counts))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Remove boilerplate lines from ``text``; add the rule measures, ``base_failed``, ``left_words`` and ``kept``.

    The measures are those of the whole text: ``n_words`` and ``word_chars`` count words and their
    characters, ``n_symbols`` the characters #*$%&|<>, ``n_dup_lines`` lines equal to an earlier one,
    and ``n_repeat_words`` words in three-word windows that occur again in the text. ``base_failed``:
    fewer than 50 words, or more than half of them in such windows. ``left_words`` counts the words of
    the text that is returned; ``kept`` is false for rows that failed, or have less than the least
    share left.

    Null and empty texts have no words and fail. Rows without a host share one. Copies of a text
    count once for a line, so copies alone never make boilerplate. Columns of these names are
    replaced.
    """
    place = F.xxhash64(F.col(host), "text_hash").alias("_place")
    measured = add_text_columns(docs.select(text, host), text, _MEASURES, measure_texts, keep_text=False)
    lines = saved(measured.select(place, "text_hash", F.col(host).alias("host"), F.explode("lines").alias("line")))
    long = F.col("line.words") >= LONG_WORDS
    line = F.when(long, F.xxhash64("line.hash")).otherwise(F.xxhash64("host", "line.hash"))
    most = F.when(long, MOST_TEXTS_LONG).otherwise(MOST_TEXTS)
    lines = lines.select("_place", "text_hash", F.col("line.hash").alias("hash"), line.alias("line"), most.alias("most"))
    common = (
        lines.groupBy("line")
        .agg(F.count_distinct("text_hash").alias("texts"), F.min("text_hash").alias("keeper"), F.max("most").alias("most"))
        .where("texts > most")
        .select("line", "keeper")
    )
    removed = lines.join(common, "line").where("text_hash <> keeper")
    removed = saved(removed.groupBy("_place").agg(F.collect_set("hash").alias("_removed")))
    # Each text counts as three more lines, for its own hash and the row around it.
    few = (removed.agg(F.sum(F.size("_removed") + 3)).first()[0] or 0) <= BROADCAST_LINES

    measured = add_text_columns(docs, text, _MEASURES, measure_texts).withColumn("_place", place)
    measured = measured.drop("lines", "text_hash", "base_failed", "left_words", "kept")
    measured = measured.join(F.broadcast(removed) if few else removed, "_place", "left").drop("_place")
    fields = [f for f in measured.schema.fields if f.name != "_removed"]
    result = T.StructType([*fields, T.StructField("left_words", T.LongType())])
    names = result.names

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, n_words = remove_lines(batch.column(text), batch.column("_removed"))
            columns = [left if f.name == text else batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*columns, n_words], names=names)

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.col("left_words") >= LEAST_LEFT * F.col("n_words"))
    judged = measured.mapInArrow(clean, result).withColumn("base_failed", failed).withColumn("kept", kept)
    return judged.select(*(f.name for f in fields), "base_failed", "left_words", "kept")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures, verdict and remaining text of every document; its source takes the place of a host."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge_documents(docs).select("doc_id", *measures, "base_failed", "kept", "left_words", "text")
