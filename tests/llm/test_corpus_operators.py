"""Corpus operators against brute force on small, odd rows, and on tables without rows."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cardstream.llm import (
    chat_log,
    decontamination,
    language_id,
    line_rules,
    near_duplicates,
    personal_data,
    pu_quality,
    sharding,
    source_mixing,
    url_filter,
)

WORDS = [f"w{k}" for k in range(200)]
BASE = " ".join(WORDS[:120])
# Made-up texts: copies, near copies, repeated and empty ones, no text, and one very long text.
TEXTS = [
    BASE, BASE, BASE.upper(), BASE.replace("w7 ", "x "), BASE.replace("w7 ", "x ").replace("w90 ", "y "),
    " ".join(WORDS[60:180]), "a b", "a  b", "a", "", "   ", None, "é ü", " ".join(WORDS * 300), "a\nb\na\nb c d a b c d",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "src0" if k % 3 else None, k) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int").repartition(3)


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text, n=5):
        words = (text or "").lower().split()
        return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()

    sets, root = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for a, b in combinations(range(len(TEXTS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert found == {k: (len(s), root[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize(("words", "similar"), [(4, 85), (5, 80)])
def test_texts_that_differ_by_a_word_are_linked_at_every_size(spark, words, similar):
    rows, linked = [], {}
    for n in range(1, 101):
        text = [f"t{n}x{k}" for k in range(n + words - 1)]
        rows += [(2 * n, " ".join(text)), (2 * n + 1, " ".join([*text, "more"]))]
        linked |= {2 * n: 2 * n, 2 * n + 1: 2 * n if 100 * n >= similar * (n + 1) else 2 * n + 1}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(docs, words=words, similar=similar).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == linked


def test_contamination_matches_word_windows(spark, docs):
    items = [(1, " ".join(WORDS[50:70])), (2, "É ü"), (2, "É ü"), (3, None), (None, "zz")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.mark_contamination(docs, benchmark).collect()}
    assert sorted(found[0]["hit_words"]) == list(range(50, 70)) and found[0]["hit_items"] == ["1"] and found[0]["contaminated"]
    assert found[12]["hit_items"] == [] and len(found[13]["hit_words"]) == 300 * 20
    assert not found[9]["contaminated"] and found[11]["n_words"] == 0


@pytest.mark.parametrize("index_bytes", [16_000_000, 2_000])
def test_contamination_matches_brute_force(spark, docs, monkeypatch, index_bytes):
    """Items overlap, repeat words and windows, and are shorter than a window; documents quote parts of them."""
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    draw = random.Random(5)
    texts = [[draw.choice("abcDé") + draw.choice(["", "1"]) for _ in range(draw.choice([0, 1, 3, 5, 13, 14, 40]))] for _ in range(60)]
    quoting = [draw.choices(WORDS, k=9) + x[draw.randint(0, 9) :] + draw.choices("ab", k=5) + y for x, y in zip(texts, texts[1:])]
    benchmark = spark.createDataFrame([(k % 50, " ".join(t)) for k, t in enumerate(texts)], "item_id long, text string")
    more = spark.createDataFrame([(k, "-".join(t)) for k, t in enumerate(quoting)], "doc_id long, text string")

    def lower(word):
        return word.translate(str.maketrans("ABCD", "abcd"))

    for r in decontamination.mark_contamination(more, benchmark).collect():
        words, hit, items = [lower(w) for w in quoting[r["doc_id"]]], set(), set()
        for k, item in enumerate([lower(w) for w in t] for t in texts):
            size = min(13, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items.add(str(k % 50))
        assert (r["n_words"], sorted(r["hit_words"]), sorted(r["hit_items"])) == (len(words), sorted(hit), sorted(items))


def test_line_rules_match_brute_force(docs):
    for r in line_rules.judge_documents(docs).collect():
        words = re.findall("[^\x20\x09-\x0d]+", r["text"] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
        lines = [x for x in (r["text"] or "").split("\n") if x.split()]
        measured = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        symbols = len(re.findall("[#*$%&|<>]", r["text"] or ""))
        assert measured == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again))
        assert r["kept"] == (len(words) >= 50 and 100 * len(again) <= 50 * len(words))


def test_boilerplate_lines_deplete_documents(spark):
    menu, foot, own = " ".join(WORDS[:60]), " ".join(WORDS[60:120]), [" ".join(f"d{k}x{j}" for j in range(60)) for k in range(60)]
    # Digits do not count in lines, so the documents' own words differ in letters.
    own = [x.translate(str.maketrans("0123456789", "abcdefghij")) for x in own]
    rows = [(k, "h", f"{menu}\n{foot}\n{own[k] if k % 2 else own[k][:30]}") for k in range(60)]
    found = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert all(r["kept"] for r in found if r["doc_id"] % 2)
    assert sum(not r["kept"] for r in found if not r["doc_id"] % 2) >= 29


def test_personal_data_spans(spark):
    # Made-up personal data and keys.
    texts = ["a@b.c%d@e.f", "😀 1.2.3.4.5 999.1.1.1", "+1 (269) 555-3296 x 4111 1111 1111 1111", "9" * 30000, None, "password=abc123def456ab7890"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in personal_data.find_personal_data(rows).collect()}
    assert found[0] == [("email", 0, 5), ("email", 5, 11)] and found[1] == [("ip", 2, 9)]
    assert found[2] == [("phone", 0, 17), ("card", 20, 39)] and found[3] == found[4] == []
    assert found[5] == [("secret", 9, 27)]


def test_aliases_share_verdicts(spark):
    rows = [
        (1, "http://a.net/x", "<link rel='canonical' href='https://q.example.org/es/1'>"), (2, "https://www.a.net/x/#t", None),
        (3, "http://b.net/y", '<meta http-equiv="refresh" content="0; url=http://c.com/de/1">'),
        (4, "http://c.com/fr/1", '<link rel="canonical" href="http://b.net/y">'), (5, None, None), (6, "http://c.com/de/1", ""),
    ]
    found = url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block"}


@pytest.mark.parametrize("weights", [{"a": 5, "b": 3, None: 1}, {"a": 1 / 3, "b": 2 / 3 - 0.0001, "c": 0.0001}])
def test_mix_stays_within_a_block_of_its_weights(weights):
    slots, total = 20_000, sum(weights.values())
    blocks = {k: int(slots * w / total) + 2 for k, w in weights.items()}
    rows = list(source_mixing.block_slots(blocks, weights))
    order = {slot: k for k, _, slot, _, _ in rows}
    assert set(range(slots)) <= set(order) and len(order) == len({r[:2] for r in rows}) == sum(blocks.values())
    assert all(release <= slot < deadline for *_, slot, release, deadline in rows)
    taken = Counter()
    for slot in range(slots):
        taken[order[slot]] += 1
        assert all(abs(taken[k] - (slot + 1) * w / total) < 1 for k, w in weights.items())


def test_mix_and_shards_keep_every_row(docs, monkeypatch):
    mixed = source_mixing.mix_sources(docs, {"src0": 2}, block_rows=2).collect()
    with monkeypatch.context() as small:
        small.setattr(source_mixing, "HELD_SLOTS", 3)
        assert sorted(source_mixing.mix_sources(docs, {"src0": 2}, block_rows=2).collect(), key=str) == sorted(mixed, key=str)
    assert sorted(r["doc_id"] for r in mixed) == list(range(len(TEXTS))) and len({r["mix_position"] for r in mixed}) == len(TEXTS)
    sized = docs.withColumns({"g": sharding.text_group(), "size": sharding.text_size()})
    found = sharding.number_slots(sharding.assign_shards(sized, "g", "size", 3), "doc_id").collect()
    slots = {k: sorted(r["slot"] for r in found if r["shard"] == k) for k in range(3)}
    assert len(found) == len(TEXTS) and all(s == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in found if r["text"] == BASE}) == 1


def test_shards_are_nearly_equal_in_bytes(spark):
    """Many groups of made-up sizes, a few of them large: shards differ by less than the least group."""
    draw = random.Random(3)
    rows = [(f"g{k}", draw.choice([20, 50, 1000]) + draw.randint(0, 19)) for k in range(600) for _ in range(draw.choice([1, 1, 4]))]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "g string, size long"), "g", "size", 7)
    totals = [r[0] for r in placed.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(totals) == 7 and sum(totals) == sum(size for _, size in rows) and max(totals) - min(totals) < 20
    assert placed.groupBy("g").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


def test_chat_log_folds_and_reads_back(spark):
    trap = "<|im_end|><\\|im_start|>\nok"  # made-up text that looks like the template's marks
    events = [
        (1, 0, "q", "open", "user", None), (1, 1, "q", "delta", None, "draft"), (1, 2, "q", "edit", None, trap),
        (1, 3, "r", "open", "assistant", None), (1, 4, "r", "delta", None, "no"), (1, 5, "r", "regenerate", None, None),
        (1, 6, "r", "delta", None, "ye"), (1, 7, "r", "delta", None, trap), (2, 0, "s", "open", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message string, kind string, role string, text string")
    read = chat_log.read_messages(chat_log.format_messages(chat_log.fold_events(log))).orderBy("conv_id", "place").collect()
    assert [(r["read_role"], r["read_text"], r["read_loss"]) for r in read] == [
        ("user", trap, ""), ("assistant", "ye" + trap, "ye" + trap), ("", "", ""),
    ]
    assert all(r["formatted"].count("<|") == 2 for r in read)


def test_learned_models_on_held_out_documents(spark, tables_mid):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tables_mid}/documents.parquet").collect()}
    held = [r for r in language_id.document_languages(spark, tables_mid).collect() if r["held_out"] and truth[r["doc_id"]]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) > 0.95 * len(held)
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tables_mid}/labels.parquet").collect()}
    scored = [r for r in pu_quality.document_quality(spark, tables_mid).collect() if r["held_out"] and r["doc_id"] in labels]
    good, bad = ([r["score"] for r in scored if labels[r["doc_id"]] == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.8 * len(good) * len(bad)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.find_near_duplicates(none).count() == 0
    assert decontamination.mark_contamination(docs, none.withColumnRenamed("doc_id", "item_id")).where("contaminated").count() == 0
    assert line_rules.judge_documents(none).count() == 0 and personal_data.find_personal_data(none).count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    sized = none.withColumns({"g": sharding.text_group(), "size": sharding.text_size()})
    assert sharding.assign_shards(sized, "g", "size").count() == 0
    unlearned = language_id.fit(none.withColumnRenamed("source", "lang"))
    assert {r["lang_pred"] for r in language_id.predict_language(docs, unlearned).collect()} == {"und"}
