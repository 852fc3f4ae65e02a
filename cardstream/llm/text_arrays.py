"""Words of many texts as flat numpy arrays, for operators that run inside Arrow batches.

A UTF-8 text is read as bytes. A table of 256 flags says which bytes belong to words; all
others separate them. Words become 64-bit hashes, so shingles, repeats and set sizes are
computed for a whole chunk of texts at once. With distinct words in the billions, a false
match between two of a text's shingles stays far below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in chunks of about this many bytes, so a task's memory does not depend
#: on how many rows a batch holds. A longer text is a chunk of its own.
CHUNK_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def byte_table(is_word: str | bytes | None = None, separators: bytes = b"") -> np.ndarray:
    """Flags for the 256 byte values: all true but ``separators``."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Blank and the five ASCII control characters from tab to carriage return separate words.
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
NON_BLANK = byte_table(separators=BLANKS)
#: Only a-z, 0-9 and every non-ASCII character belong to words.
ALPHANUMERIC = byte_table(
    separators=bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
)
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _BASE_INVERSE
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers[:n], _inverse_powers[:n]


@dataclass
class Texts:
    """A chunk of texts: their bytes end to end, and where each begins and ends."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the first 0, 1, 2, ... values, from which those of spans follow."""
    powers, _ = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return sums


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of values; equal spans give equal hashes wherever they stand."""
    _, inverse = _power_tables(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def chunks(column: pa.Array, lower: bool = False) -> Iterator[Texts]:
    """Cut a binary column into chunks of whole texts; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        start, size = int(offsets[first]), int(offsets[last] - offsets[first])
        part = memoryview(data)[start : start + size] if size else b""
        if lower:
            part = bytes(part).translate(LOWER_ASCII)
        yield Texts(slice(first, last), np.frombuffer(part, np.uint8), offsets[first : last + 1] - start)
        first = last


@dataclass
class Words:
    """The words of a chunk in order: their hashes, byte spans, and the text each belongs to."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def windows(self, n: int) -> np.ndarray:
        """First words of all windows of ``n`` words that stay within a text."""
        if len(self.text) < n:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.text[: len(self.text) - n + 1] == self.text[n - 1 :])

    def window_hashes(self, first: np.ndarray, n: int) -> np.ndarray:
        """One hash for each window of ``n`` words, from the words and their order."""
        total = np.full(len(first), n, np.uint64)
        for k in range(n):
            total = mix(total * np.uint64(0xD6E8FEB86659FD93) + self.hashes[first + k])
        return total


def spans(texts: Texts, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and texts of the longest runs of flagged bytes; runs end with their text."""
    inside = table[texts.data]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    before[texts.offsets] = False
    after[texts.offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(texts.offsets[1:], starts, side="right")


def words(texts: Texts, table: np.ndarray = NON_BLANK) -> Words:
    """All words of a chunk, hashed."""
    starts, ends, text = spans(texts, table)
    return Words(span_hashes(prefix_hashes(texts.data), starts, ends), starts, ends, text)


def repeated_in_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Flag the values that occur twice or more in their text."""
    keys = values ^ mix(text.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def sorted_within_texts(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sort each text's values; ``text`` ascends and numbers the ``n`` texts."""
    values = values.copy()
    cuts = np.searchsorted(text, np.arange(n + 1))
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        values[first:last].sort()
    return values


def shingle_sets(texts: Texts, n: int) -> list[np.ndarray]:
    """Each text's distinct ``n``-word shingles as sorted hashes.

    A text of fewer words has its whole sequence as its only shingle; one without words has none.
    """
    found = words(texts)
    first = found.windows(n)
    hashes = found.window_hashes(first, n)
    cuts = np.searchsorted(found.text[first], np.arange(len(texts) + 1))
    counts = np.bincount(found.text, minlength=len(texts))
    begins = np.concatenate(([0], np.cumsum(counts)))
    sets = []
    for k in range(len(texts)):
        if 0 < counts[k] < n:
            one = found.window_hashes(np.array([begins[k]]), int(counts[k]))
            sets.append(one)
            continue
        values = np.sort(hashes[cuts[k] : cuts[k + 1]])
        sets.append(values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values)
    return sets
