"""Repairs of conversations against every possible list of edits, and across chunk borders."""

import hashlib
import heapq
import random

from cardstream.llm import conversation_repair
from cardstream.llm.conversation_repair import repair_conversations, repaired_messages, report_repairs

# Made-up messages with all kinds of faults.
TEXTS = ["Yes.", "No!", "cut off", "", " \n", None, "Well? ", "é"]
ROLES = ["user", "assistant", "system", "tool", None]
COLUMNS = "conv_id long, turn long, role string, text string"


def _faults(rows):
    seen, found = set(), []
    for role, text in rows:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        again = (role, text) in seen
        seen.add((role, text))
        found.append("blank" if not bare else "duplicate" if again else None if bare[-1] in ".!?" else "truncated")
    return found


def _cheapest(rows):
    """Least cost, then least edits, by trying all edits in order of their cost."""
    faults, queue, done = _faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, edits, k, initials, lines = heapq.heappop(queue)
        rest = initials[1:] if initials[:1] == "s" else initials
        if rest != ("ua" * len(rest))[: len(rest)] or len(rest) > len(rows) + 3 or (k, len(rest), initials[:1]) in done:
            continue
        done.add((k, len(rest), initials[:1]))
        if k == len(rows) and (not initials or (rest and len(rest) % 2 == 0)):
            return cost, edits, "\n".join(lines)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, edits + "I", k, initials + role[0], (*lines, f"{role}:")))
        if k < len(rows):
            (own, text), fault = rows[k], faults[k]
            heapq.heappush(queue, (cost + 3, edits + "D", k + 1, initials, lines))
            if fault in (None, "truncated"):
                more = fault == "truncated"
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, edits + "R", k + 1, initials + role[0], (*lines, f"{role}:{text}")))
                if own and own[0] in "sua":
                    heapq.heappush(queue, (cost + more, edits + "K", k + 1, initials + own[0], (*lines, f"{own}:{text}")))


def _conversations(draw, count, longest):
    return {c: [(draw.choice(ROLES[: draw.choice([2, 5])]), draw.choice(TEXTS[: draw.choice([2, 8])]) if draw.random() < 0.6 else f"{n}.")
                for n in range(draw.randrange(1, longest))] for c in range(count)}


def test_repairs_match_all_edits(spark):
    talks = _conversations(random.Random(1), 150, 9)
    rows = [(c, 2 * n, role, text) for c, talk in talks.items() for n, (role, text) in enumerate(talk)]
    repaired = repair_conversations(spark.createDataFrame(rows, COLUMNS).repartition(3)).cache()
    found = {r["conv_id"]: r for r in report_repairs(repaired).collect()}
    lines = {}
    for r in repaired_messages(repaired).orderBy("conv_id", "place", "step").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for c, talk in talks.items():
        cost, edits, result = _cheapest(talk)
        r, faults = found[c], _faults(talk)
        initials = [(role or " ")[0] for role, _ in talk]
        assert (r["cost"], r["audit"]) == (cost, edits), talk
        assert "\n".join(lines.get(c, [])) == result
        assert r["repaired_sha256"] == hashlib.sha256(result.encode()).hexdigest()
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r["gaps"] == len(talk) - 1


def test_chunks_join_without_a_trace(spark):
    draw = random.Random(2)
    talks = _conversations(draw, 12, 40) | {50: _conversations(draw, 1, 2)[0] * 2}
    # Deleted messages pass the guess on unchanged, so several fix-up passes are needed.
    talks[51] = [("user", f"{n}.") for n in range(3)] + [("user", "")] * 300 + [(draw.choice(ROLES), f"{n}.") for n in range(900)]
    rows = [(c, n, role, text) for c, talk in talks.items() for n, (role, text) in enumerate(talk)]
    messages = spark.createDataFrame(rows, COLUMNS)
    whole, parts = (sorted(report_repairs(repair_conversations(messages, n)).collect()) for n in (1, 9))
    assert whole == parts and len(whole) == len(talks)


def test_missing_values_and_conversations(spark):
    rows = [(None, None, "user", "Hi."), (None, None, "assistant", "Yes."), (1, None, None, None), (1, 4, "user", "Hi."), (1, 9, "user", "Hi.")]
    messages = spark.createDataFrame(rows, COLUMNS)
    every = spark.createDataFrame([(None,), (1,), (2,), (2,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:8] for r in report_repairs(repair_conversations(messages), every).collect()}
    # Without turns, messages are taken by role: the assistant's comes first.
    assert found == {None: (0, 0, 0, 0, 0, 4, "IKKI"), 1: (4, 1, 1, 0, 2, 8, "DKDI"), 2: (0, 0, 0, 0, 0, 0, "")}
    none = repair_conversations(messages.limit(0))
    assert none.count() == 0 and report_repairs(none, every).count() == 3
    assert conversation_repair.repaired_messages(none).count() == 0
