"""Rebuild conversations from their event log and format them for training.

The log has one row for each event: ``conv_id``, ``seq`` (order within the conversation),
``message`` (id within the conversation), ``kind``, ``role`` and ``text``. Kinds are

- ``open``: a message begins; only this event names the role;
- ``delta``: streamed text that is added at the end of the message;
- ``edit``: the text so far is replaced by this one;
- ``regenerate``: the text so far is discarded, and new deltas follow.

Messages are folded one by one, so a conversation of any length is spread over all tasks, and a
conversation's training text is its formatted messages in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``message``, ``place`` (their first ``seq``), ``role``, ``text``.

    Only the events from a message's last edit or regeneration on form its text. Events of one
    ``seq`` are taken in the order edit, regenerate, open, delta, then by text. Null texts add
    nothing, a message without an ``open`` event has an empty role, and unknown kinds are ignored.
    """
    rank = F.when(F.col("kind") == "edit", 0).when(F.col("kind") == "regenerate", 1).when(F.col("kind") == "open", 2).otherwise(3)
    event = F.struct("seq", rank.alias("rank"), F.coalesce("text", F.lit("")).alias("text"))
    known = events.where(F.col("kind").isin("open", "delta", "edit", "regenerate"))
    folded = known.groupBy("conv_id", "message").agg(
        F.min("seq").alias("place"),
        F.coalesce(F.max(F.when(F.col("kind") == "open", F.col("role"))), F.lit("")).alias("role"),
        F.max(F.when(rank < 2, F.struct("seq", rank.alias("rank")))).alias("reset"),
        F.array_sort(F.collect_list(event)).alias("events"),
    )

    def counts(x: Column) -> Column:
        late = F.col("reset").isNull() | (F.struct(x["seq"], x["rank"]) >= F.col("reset"))
        return late & x["rank"].isin(0, 3)

    text = F.array_join(F.transform(F.filter("events", counts), lambda x: x["text"]), "")
    return folded.select("conv_id", "message", "place", "role", text.alias("text"))


def escape(text: Column) -> Column:
    """Break up control strings: ``<|`` gets a backslash inside, ``<\\|`` a second one, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_messages(messages: DataFrame) -> DataFrame:
    """Add ``formatted``, and ``loss_start`` and ``loss_end``: the characters of it to learn from.

    These are the assistant's texts without the marks around them; other roles have an empty span
    at 0. Null roles and texts count as empty. A line break in a role becomes a blank.
    """
    role = escape(F.translate(F.coalesce("role", F.lit("")), "\n", " "))
    head, body = F.concat(F.lit(TURN_START), role, F.lit("\n")), escape(F.coalesce("text", F.lit("")))
    learned = F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False))
    return messages.withColumns(
        {
            "formatted": F.concat(head, body, F.lit(TURN_END)),
            "loss_start": F.when(learned, F.length(head)).otherwise(0),
            "loss_end": F.when(learned, F.length(head) + F.length(body)).otherwise(0),
        }
    )


def read_messages(formatted: DataFrame) -> DataFrame:
    """Add ``read_role``, ``read_text`` and ``read_loss``, recovered from the formatted text alone."""
    inside = F.expr(f"substring(formatted, {len(TURN_START) + 1}, length(formatted) - {len(TURN_START) + len(TURN_END)})")
    learned = F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")
    return formatted.withColumns(
        {
            "read_role": unescape(F.substring_index(inside, "\n", 1)),
            "read_text": unescape(F.regexp_replace(inside, r"^[^\n]*\n", "")),
            "read_loss": unescape(learned),
        }
    )
