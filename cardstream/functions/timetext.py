"""Reading ISO-8601 timestamp text and moving between instants and wall clocks.

Accepted text: ``YYYY-MM-DD``, then ``T`` or one space, ``HH:MM``, optional ``:SS`` with an
optional fraction of 1 to 6 digits, and an optional zone: ``Z`` or ``+HH:MM`` / ``-HH:MM``.
The text must name a real calendar date and time. Nothing here depends on the session zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d)"
    r"(?::([0-5]\d)(\.\d{1,6})?)?"
    r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)

# Output format of timestamps in JSON messages: microseconds always written, no zone.
MESSAGE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def _matches(text: Column) -> Column:
    return F.coalesce(text.rlike(TIMESTAMP_PATTERN), F.lit(False))


def wall_clock(text: Column) -> Column:
    """TIMESTAMP_NTZ of the date and time written in the text, any zone offset dropped.

    The pattern check fixes the accepted shapes; Spark's own cast then reads the text (it
    drops a zone suffix when casting to TIMESTAMP_NTZ) and rejects dates such as 30 February.
    """
    return F.when(_matches(text), text.try_cast("timestamp_ntz"))


def event_instant(text: Column) -> Column:
    """TIMESTAMP instant of the text: zoneless text is UTC, an offset shifts it to UTC."""
    has_zone = text.rlike(ZONE_SUFFIX)
    absolute = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(_matches(text), absolute.try_cast("timestamp"))


def utc_wall_clock(instant: Column) -> Column:
    """TIMESTAMP_NTZ showing the UTC wall-clock time of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def wall_micros(ts: Column) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since the start of 1970 on the same wall clock."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)


def minute_of(ts: Column) -> Column:
    """Start of the minute holding ``ts``, same type, no zone shift."""
    return F.window(ts, "1 minute").start


def second_of(ts: Column) -> Column:
    """Start of the second holding ``ts``, same type, no zone shift."""
    return F.window(ts, "1 second").start
