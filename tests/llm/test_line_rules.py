"""Removal of lines that many texts share."""

import pyarrow as pa

from cardstream.llm import line_rules


def test_boilerplate_lines_leave_the_text(spark):
    names = [chr(97 + k // 26) + chr(97 + k % 26) for k in range(30)]
    own = [" ".join(f"{name}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(60)) for name in names]
    rows = [(k, "h", f"Menu {100 + k}\n{x}\n\nfoot é") for k, x in enumerate(own)] + [(99, "h", None)]
    found = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    texts = {r["doc_id"]: r["text"] for r in found}
    whole = [k for k, x in enumerate(own) if texts[k] == rows[k][2]]
    assert len(whole) == 1 and texts[99] is None
    assert all(texts[k] == f"{x}\n" for k, x in enumerate(own) if k not in whole)
    assert all(r["left_words"] == len((r["text"] or "").split()) for r in found)


def test_removed_lines_take_their_newline():
    texts = pa.array(["a\nb\nc", "b", None, "", "c\nb"])
    hashes = line_rules.measure_texts(pa.array(["b"]))[-1][0].as_py()
    hashes = [x["hash"] for x in hashes]
    left, words = line_rules.remove_lines(texts, pa.array([hashes, hashes, None, None, None], pa.list_(pa.int64())))
    assert left.to_pylist() == ["a\nc", "", None, "", "c\nb"] and words.to_pylist() == [2, 0, 0, 0, 2]


def test_long_lines_count_over_all_hosts(spark):
    passage, short = " ".join(["word"] * 50), " ".join(["word"] * 49)
    rows = [(k, f"h{k}", f"{line}\n{name}") for k, (line, name) in enumerate([(passage, "a"), (passage, "b"), (passage, "c"), (short, "d"), (short, "e"), (short, "f")])]
    found = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    left = {r["doc_id"]: r["left_words"] for r in found}
    assert sorted(left[k] for k in range(3)) == [1, 1, 51] and [left[k] for k in range(3, 6)] == [50, 50, 50]
