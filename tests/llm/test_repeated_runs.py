"""Periodic runs against brute force on short random texts, and on odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardstream.llm import repeated_runs


def _slow_runs(words):
    """Every stretch that has a period and cannot be extended, with its smallest period."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - start >= max(6, 4 * p):
                found.setdefault((start, end + p), p)
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def _texts():
    draw = random.Random(3)
    for n in (5, 6, 7, 40, 150, 400):
        for letters in (1, 2, 3, 50):
            text = [f"{draw.randrange(letters)}" for _ in range(n)]
            for _ in range(draw.randrange(4)):
                a, p = draw.randrange(n), draw.randrange(1, 1 + n // 4)
                end = min(n, a + draw.randrange(1, 9) * p)
                for k in range(a + p, end):
                    text[k] = text[k - p]
            yield text
    unit = [f"u{k}" for k in range(700)]
    yield ["x", *unit * 5, *unit[:3], "y"]
    yield ["a b c".split()[k % 3] for k in range(5000)]


@pytest.mark.parametrize("short", [8, 1])
def test_runs_match_brute_force(spark, monkeypatch, short):
    # With a least lag of 1, the minimizers find nearly all periods themselves.
    monkeypatch.setattr(repeated_runs, "_SHORT", short)
    texts = list(_texts())
    docs = spark.createDataFrame([(k, " \n".join(t), k) for k, t in enumerate(texts)], "doc_id long, text string, runs int")
    column = pa.array([" \n".join(t) for t in texts])
    runs, rest = repeated_runs._runs_and_rest(column)
    for text, own, left in zip(texts, runs.to_pylist(), rest.to_pylist(), strict=True):
        expected = _slow_runs(text)
        assert [tuple(r.values()) for r in own] == expected
        gone = {k for a, n, p in expected for k in range(a + p, a + n)}
        assert left == " ".join(w for k, w in enumerate(text) if k not in gone)
    if short == 8:
        found = {r["doc_id"]: r for r in repeated_runs.add_runs(docs).collect()}
        assert [[tuple(r) for r in found[k]["runs"]] for k in range(len(texts))] == [_slow_runs(t) for t in texts]


def test_odd_rows(spark):
    # Made-up texts.
    texts = [None, "", " \x0b ", "a a a a a", "a a a a a a", "é é é é é é b b b b b b b", "a b a b a b a b a"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "z z z z z z")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeated_runs.describe_runs(repeated_runs.add_runs(docs)).collect()}
    assert [found[k]["n_runs"] for k in [*range(7), None]] == [0, 0, 0, 0, 1, 2, 1, 1]
    assert found[0][2:6] == (None,) * 4 and found[0]["runs_sha256"] == found[3]["runs_sha256"]
    assert found[5][2:6] == (6, 7, 1, 7000) and found[6][2:6] == (0, 9, 2, 4500)
    kept = {r["doc_id"]: r["collapsed"] for r in repeated_runs.add_runs(docs).collect()}
    assert (kept[0], kept[2], kept[5], kept[6]) == ("", "", "é b", "a b")
    assert repeated_runs.add_runs(docs.limit(0)).count() == 0


def test_equal_words_of_neighbouring_texts_form_no_run():
    words = np.full(3, 7, np.uint64)
    assert len(repeated_runs.find_runs(words, 3)) == 0
