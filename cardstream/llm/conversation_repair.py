"""Repair of conversations whose messages were lost, emptied, cut off, repeated or given a wrong role.

A sound conversation is empty, or an optional system message and then turns of user and assistant.
Each damaged conversation gets the cheapest edits that make it sound, found by the Viterbi algorithm
over its messages in order. Its state is the role of the last message kept.

Long conversations are cut into chunks that run in parallel. The costs behind a chunk are not known
at first, so each chunk starts from a guess. Only the differences between the costs of the states
matter, and after a few messages these rarely depend on the guess. Fix-up passes rerun those chunks
whose guess was wrong by more than a constant, until none is. The costs from behind then lead the way
through each chunk from the front, and the least of all cheapest lists of edits is read off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.llm.batches import saved

#: What edits cost, by their initials: delete, insert, keep, rerole. A truncated message that stays costs more.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 3, 2, 0, 2, 1

#: States: nothing yet, or the role of the last message.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_BY_INITIAL = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
#: The message that may follow in each state, if its role is free to choose.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

#: Costs by state when no message is left: what is missing must be inserted.
_AT_END = (0, 2 * INSERT, INSERT, 0)

_BLANKS = " \t\n\x0b\x0c\r"


def _keeps(state: int, role: int) -> bool:
    """Whether a message of this role may follow as it is."""
    return role == _NEXT[state] or (state == _START and role == _SYSTEM)


@cache
def _costs_before(kind: int, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Costs by state before a message from those behind it. Kinds are role + 4 * (1 truncated, 2 must go)."""
    fault, role = divmod(kind, 4)
    costs = []
    for state in range(4):
        ways = [DELETE + behind[state]]
        if fault < 2:
            if _keeps(state, role):
                ways.append(KEEP + fault * TRUNCATED + behind[role])
            ways.append(REROLE + fault * TRUNCATED + behind[_NEXT[state]])
        costs.append(min(ways))
    once = [min(costs[s], INSERT + costs[_NEXT[s]]) for s in range(4)]
    return tuple(min(costs[s], INSERT + once[_NEXT[s]]) for s in range(4))


@cache
def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The same costs less their minimum; costs that differ only by a constant become equal."""
    return tuple(c - min(costs) for c in costs)


@cache
def _relative_before(kind: int, behind: tuple[int, ...]) -> tuple[int, ...]:
    return _relative(_costs_before(kind, behind))


@cache
def _edits(kind: int, state: int, behind: tuple[int, ...]) -> tuple[str, str, int]:
    """The least cheapest edits up to and with a message, the roles that they set, and the state after them."""
    fault, role = divmod(kind, 4)
    edits, roles = "", ""
    while True:
        left, follows = _costs_before(kind, behind)[state], _NEXT[state]
        if left == DELETE + behind[state]:
            return edits + "D", roles, state
        if left == INSERT + _costs_before(kind, behind)[follows]:
            edits, roles, state = edits + "I", roles + "sua"[follows - 1], follows
            continue
        if fault < 2 and _keeps(state, role) and left == KEEP + fault * TRUNCATED + behind[role]:
            return edits + "K", roles + "sua"[role - 1], role
        return edits + "R", roles + "sua"[follows - 1], follows


def _edits_at_end(state: int) -> tuple[str, str]:
    roles = ""
    while state not in (_START, _ASSISTANT):
        state = _NEXT[state]
        roles += "sua"[state - 1]
    return "I" * len(roles), roles


def _backward(kinds: bytearray, behind: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Relative costs behind each message, and last those before the first one."""
    found = [behind]
    for kind in reversed(kinds):
        found.append(_relative_before(kind, found[-1]))
    return found


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, bool, list[int], bytearray]]:
    """Each conversation's part of a chunk: chunk, whether it is the first and the last there, places, kinds."""
    current, first, places, kinds = None, True, [], bytearray()
    for batch in batches:
        for chunk, conv_id, place, kind in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (chunk, conv_id) != current:
                if current is not None:
                    yield current[0], first, chunk != current[0], places, kinds
                    first = chunk != current[0]
                current, places, kinds = (chunk, conv_id), [], bytearray()
            places.append(place)
            kinds.append(kind)
    if current is not None:
        yield current[0], first, True, places, kinds


def _per_chunk(rows: DataFrame, run: Callable, columns: str) -> DataFrame:
    return rows.repartition("chunk").sortWithinPartitions("chunk", "place").mapInArrow(run, columns)


def _batch(columns: list, names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def _join_chunks(rows: DataFrame) -> tuple[dict[int, tuple[int, ...]], dict[int, int]]:
    """Costs behind each chunk that ends within a conversation, and states before those that begin in one.

    Spark's driver sees a few numbers for each chunk, and there are no more chunks than tasks.
    """
    ends = rows.groupBy("chunk").agg(
        F.min_by("conv_id", "place").alias("first"), F.max_by("conv_id", "place").alias("last"), F.min("place").alias("place")
    )
    ends = ends.orderBy("place").collect()
    follower = {a["chunk"]: b["chunk"] for a, b in zip(ends, ends[1:], strict=False) if a["last"] == b["first"]}
    if not follower:
        return {}, {}
    behind = dict.fromkeys(follower, _AT_END)
    before: dict[int, tuple[int, ...]] = {}

    def costs_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, first, last, _, kinds in _slices(batches):
            if first:
                found = _backward(kinds, behind.get(chunk, _AT_END) if last else _AT_END)[-1]
                yield _batch([[chunk], [list(found)]], "chunk costs")

    unsure = list(follower.values())
    while unsure:
        for r in _per_chunk(rows.where(F.col("chunk").isin(unsure)), costs_before, "chunk long, costs array<long>").collect():
            before[r["chunk"]] = tuple(r["costs"])
        wrong = [chunk for chunk, after in follower.items() if behind[chunk] != before[after]]
        behind |= {chunk: before[follower[chunk]] for chunk in wrong}
        unsure = [chunk for chunk in wrong if chunk in before]

    def states_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, first, last, _, kinds in _slices(batches):
            if last:
                costs, reached = _backward(kinds, behind[chunk]), list(range(4)) if first else [_START] * 4
                for k, kind in enumerate(kinds):
                    reached = [_edits(kind, state, costs[-2 - k])[2] for state in reached]
                yield _batch([[chunk], [reached]], "chunk states")

    found = _per_chunk(rows.where(F.col("chunk").isin(list(follower))), states_after, "chunk long, states array<long>")
    after = {r["chunk"]: r["states"] for r in found.collect()}
    entered: dict[int, int] = {}
    for end in ends:
        if end["chunk"] in follower:
            entered[follower[end["chunk"]]] = after[end["chunk"]][entered.get(end["chunk"], _START)]
    return behind, entered


def _fault(text: Column) -> tuple[Column, Column]:
    """Whether a text is blank, and whether it breaks off without a full stop, question or exclamation mark."""
    written = F.rtrim(F.coalesce(text, F.lit("")), F.lit(_BLANKS))
    return written == "", ~F.right(written, F.lit(1)).isin(".", "?", "!")


def repair_conversations(messages: DataFrame, chunks: int | None = None) -> DataFrame:
    """Every message with the edits that repair its conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not used. Messages
    are taken by ``turn``, null first, then by role and text. Added are

    - ``place``: their order, over all conversations;
    - ``fault``: the first that applies of ``blank`` (no text but white space), ``duplicate`` (role and
      text stood earlier in the conversation) and ``truncated`` (no ``.``, ``?`` or ``!`` at the end);
    - ``edits``: initials of the edits up to this message, such as ``IK`` for a message inserted before
      it. Blank and duplicate messages are always deleted. What must follow a last message comes with it.
    - ``roles``: initials of the roles of the messages that stay or come in.

    Of equally cheap edits, those whose initials come first in ASCII order are taken. Roles count by
    their initials, and a role that is null or begins otherwise must be changed. Messages without a
    ``conv_id`` form one conversation. ``chunks`` sets the number of tasks that share the messages.
    """
    key = F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role"), "role", "text")
    blank, truncated = _fault(F.col("text"))
    rows = messages.select("conv_id", "turn", "role", "text", F.unhex(F.md5(key)).alias("key"))
    order = ("conv_id", "turn", "role", "text")
    rows = (rows.repartitionByRange(chunks, *order) if chunks else rows.repartitionByRange(*order)).sortWithinPartitions(*order)
    rows = saved(rows.select("*", F.spark_partition_id().alias("chunk"), F.monotonically_increasing_id().alias("place")))
    repeated = rows.groupBy("key").agg(F.min("place").alias("earliest"), F.count("*").alias("times")).where("times > 1")
    rows = rows.join(repeated.select("key", "earliest"), "key", "left").withColumn(
        "fault",
        F.when(blank, "blank").when(F.col("place") > F.col("earliest"), "duplicate").when(truncated, "truncated"),
    )
    role, fault = F.lit(0), F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    for initial, number in _BY_INITIAL.items():
        role = F.when(F.left("role", F.lit(1)) == initial, number).otherwise(role)
    kinds = saved(rows.select("chunk", "conv_id", "place", (role + fault).alias("kind")))
    behind, entered = _join_chunks(kinds)

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, held = [], 0
        for chunk, first, last, places, kinds in _slices(batches):
            goes_on = last and chunk in behind
            costs = _backward(kinds, behind[chunk] if goes_on else _AT_END)
            state, edits, roles = entered.get(chunk, _START) if first else _START, [], []
            for k, kind in enumerate(kinds):
                more, set_to, state = _edits(kind, state, costs[-2 - k])
                edits.append(more)
                roles.append(set_to)
            if not goes_on:
                more, set_to = _edits_at_end(state)
                edits[-1] += more
                roles[-1] += set_to
            made.append((places, edits, roles))
            held += len(places)
            if held > 10_000:
                yield _batch([sum(column, []) for column in zip(*made, strict=True)], "place edits roles")
                made, held = [], 0
        if made:
            yield _batch([sum(column, []) for column in zip(*made, strict=True)], "place edits roles")

    traced = _per_chunk(kinds, trace, "place long, edits string, roles string")
    return rows.join(traced, "place").select("conv_id", "turn", "role", "text", "place", "fault", "edits", "roles")


def repaired_messages(repaired: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id``, ``place`` and ``step`` for their order, ``role`` and ``text``.

    Kept messages stay as they are, inserted ones have an empty text.
    """
    stays = F.filter(F.split("edits", ""), lambda e: e.isin("K", "I", "R"))
    steps = F.zip_with(stays, F.split("roles", ""), lambda e, r: F.when(e.isNotNull(), F.struct(e.alias("edit"), r.alias("initial"))))
    rows = repaired.select("conv_id", "place", "role", "text", F.posexplode(steps).alias("step", "made")).where("made is not null")
    role = F.when(F.col("made.edit") == "K", F.col("role")).when(F.col("made.initial") == "u", "user").otherwise("assistant")
    text = F.when(F.col("made.edit") == "I", "").otherwise(F.col("text"))
    return rows.select("conv_id", "place", "step", role.alias("role"), text.alias("text"))


class _Tally:
    """What a conversation's messages, taken in order, add up to."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit: list[str] = []
        self.between, self.digest = b"", hashlib.sha256()

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edits: str, roles: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.turns == 0 else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        initial = (role or "")[:1]
        self.illegal += self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au")
        self.last_initial = initial
        if fault:
            self.faults[fault] += 1
        self.cost += TRUNCATED if fault == "truncated" and "D" not in edits else 0
        self.audit.append(edits)
        set_to = iter(roles)
        for edit in edits:
            self.cost += {"D": DELETE, "I": INSERT, "K": KEEP, "R": REROLE}[edit]
            if edit != "D":
                number = _BY_INITIAL[next(set_to)]
                line = f"{role if edit == 'K' else _ROLES[number]}:{'' if edit == 'I' else text}"
                self.digest.update(self.between + line.encode())
                self.between = b"\n"

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def report_repairs(repaired: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, what the repair costs, all edits, and a digest of the result.

    ``gaps`` counts turn numbers that are missing between the first and the last, and ``illegal`` the
    neighbours whose roles may not follow each other. The digest is the SHA-256 of the repaired messages
    as lines of ``role:text``. ``conversations`` may list every ``conv_id``; those without messages then
    have zeros, no edits and the digest of an empty text. Messages of a conversation stream through one
    task, as the digest demands; it holds their edits, but not their texts.
    """
    schema = f"conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, repaired_sha256 string"
    names = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv_id, *message in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Tally(conv_id)
                current.add(*message)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
                done = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(current.row(), types, strict=True)], names)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    found = ordered.select("conv_id", "turn", "role", "text", "fault", "edits", "roles").mapInArrow(add_up, schema)
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").alias("every")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS]
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    joined = every.join(found, F.col("every").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("every").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)
