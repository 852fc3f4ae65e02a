"""Ledger admission checks: which messages can be stored, and quarantine for the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.functions import timetext
from cardstream.operators.codec import POSITION, conformed_fields, inspect_messages


def check_constraints(messages: DataFrame) -> DataFrame:
    """Per message: ``valid`` and the first failing check as ``reject_reason`` (null if valid).

    Checks, in order: malformed (not a UTF-8 JSON object), missing_key, transaction_id and
    account_id (JSON integers in 32-bit range), amount (finite JSON number fitting
    DECIMAL(10,2) after rounding to cents), merchant (string of at most 100 characters),
    timestamp (ISO text naming a real date and time), location and transaction_type (null or
    a string of at most 100 and 20 characters). Text is never trimmed or case-folded.
    """
    return inspect_messages(messages).select(
        *POSITION, F.col("reject_reason").isNull().alias("valid"), "reject_reason"
    )


def valid_transactions(messages: DataFrame) -> DataFrame:
    """Messages passing every check, with fields in their stored types and their log time.

    Repeats are kept; deduplication is the ledger's job.
    """
    return valid_from_inspected(inspect_messages(messages))


def valid_from_inspected(inspected: DataFrame) -> DataFrame:
    return inspected.where(F.col("reject_reason").isNull()).select(
        *POSITION, *conformed_fields(), "log_time"
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Quarantine rows: every invalid message with its untouched bytes and the reason."""
    return rejects_from_inspected(inspect_messages(messages))


def rejects_from_inspected(inspected: DataFrame) -> DataFrame:
    return inspected.where(F.col("reject_reason").isNotNull()).select(
        *POSITION, "log_time", "value", "reject_reason"
    )


def reject_reason_counts(messages: DataFrame) -> DataFrame:
    """Number of rejected messages per first failing check."""
    return (
        inspect_messages(messages)
        .where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def late_arrivals(messages: DataFrame, lateness_minutes: int = 60) -> DataFrame:
    """Valid messages whose event time is more than ``lateness_minutes`` before log time.

    Per log partition and log day: how many arrived late and the greatest delay in
    seconds. Reports have no watermark, so this sizes how far back late rows reach.
    """
    inspected = inspect_messages(messages).where(F.col("reject_reason").isNull())
    delay = F.unix_seconds(F.col("log_time")) - F.unix_seconds(F.col("event_time"))
    exact = F.unix_micros(F.col("log_time")) - F.unix_micros(F.col("event_time"))
    late = inspected.where(F.col("event_time").isNotNull() & (exact > F.lit(lateness_minutes * 60_000_000)))
    return late.groupBy("partition", timetext.utc_wall_clock(F.col("log_time")).cast("date").alias("log_day")).agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.max(delay).alias("max_delay_seconds"),
    )
