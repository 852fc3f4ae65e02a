"""SimHash fingerprints and their links against brute force."""

import random

import numpy as np
import xxhash

from cardstream.llm import simhash

WORDS = [f"w{k}" for k in range(300)]
# Made-up texts: copies in other case and spacing, near copies, short, empty and missing ones.
TEXTS = [
    " ".join(WORDS), " \n".join(WORDS).upper(), " ".join(WORDS[:299]), " ".join([*WORDS[:150], "x", *WORDS[150:]]), "a b", "A\tB ",
    "a", "a b c a b c a b c", "", " \x0b", None, "é Ü ß", "É Ü ß", " ".join(WORDS[::-1]), " ".join(WORDS * 900),
]


def _slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _slow_components(keys, fingerprints, radius=3):
    root = list(range(len(keys)))
    for a in range(len(keys)):
        for b in range(a):
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius and root[a] != root[b]:
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    return {keys[k]: min(keys[j] for j in range(len(keys)) if root[j] == root[k]) for k in range(len(keys))}


def test_texts_match_brute_force(spark):
    docs = spark.createDataFrame([(k + 5, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, fingerprint int")
    found = {r["doc_id"]: r for r in simhash.find_similar_texts(docs).collect()}
    slow = [_slow_fingerprint(t) for t in TEXTS]
    assert [found[k + 5]["fingerprint"] % (1 << 64) for k in range(len(TEXTS))] == slow
    assert {k: r["component_id"] for k, r in found.items()} == _slow_components([k + 5 for k in range(len(TEXTS))], slow)


def test_blocks_and_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_TILE", (16, 32))
    monkeypatch.setattr(simhash, "_HELD_LINKS", 50)
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(700)]
    # Chains and dense groups of near fingerprints, and pairs that differ by one bit too many.
    values += [v ^ sum(1 << b for b in draw.sample(range(64), draw.choice([1, 2, 3, 4]))) for v in values[:300]]
    values += [values[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)]
    values = sorted(set(values))
    rows = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    links = simhash.link_fingerprints(rows).collect()
    place, root = {v: k for k, v in enumerate(values)}, list(range(len(values)))
    for r in links:
        a, b = (root[place[x % (1 << 64)]] for x in r)
        root = [min(a, b) if r == max(a, b) else r for r in root]
    expected = _slow_components(list(range(len(values))), values)
    assert dict(enumerate(root)) == expected


def test_no_rows_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "d e f"), (3, "d e f")], "doc_id long, text string")
    found = [(r["doc_id"], r["component_id"]) for r in simhash.find_similar_texts(docs).collect()]
    assert sorted(found, key=str) == [(3, 3), (3, 3), (None, None), (None, None)]
    assert simhash.find_similar_texts(docs.limit(0)).count() == 0
