"""Links between near copies of a passage that other texts quote in part."""

from cardstream.llm import near_duplicates


def test_quoting_texts_do_not_part_near_copies(spark):
    passage = [f"p1x{k}" for k in range(22)]
    # Each quoting text shares one part with both copies, and its set has a lesser hash than theirs.
    quotes = {2: (1, 2, 11), 3: (7, 17, 18), 8: (7, 11, 12), 9: (11, 14, 19), 188: (0, 7, 8)}
    texts = [" ".join([*passage, "a"]), " ".join([*passage, "b"])]
    texts += [" ".join(f"q{n}x{k}" if k in own else word for k, word in enumerate(passage)) for n, own in quotes.items()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = near_duplicates.find_near_duplicates(docs, words=4, similar=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6}
