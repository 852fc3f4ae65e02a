"""Settings of the jobs: alert thresholds, report ranges and store locations."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from cardstream.schema import ALERT_REASON_MAX_CHARS


def float_label(x: float) -> str:
    """Shortest decimal text of a float with at least one fractional digit: 4000.0, 2500.5."""
    text = format(Decimal(repr(float(x))), "f")
    return text if "." in text else text + ".0"


@dataclass(frozen=True)
class AlertRule:
    """Two-tier amount rule: above ``threshold`` raises an alert, above ``high`` the upper tier.

    Both comparisons are strict and use the unrounded amount. The order of the two values is
    not checked: with ``high <= threshold`` every alert is in the upper tier.
    """

    threshold: float = 3000.0
    high: float = 4000.0

    def __post_init__(self):
        for label in (self.high_label, self.low_label):
            if len(label) > ALERT_REASON_MAX_CHARS:
                raise ValueError(f"alert reason longer than {ALERT_REASON_MAX_CHARS} characters: {label}")

    @property
    def high_label(self) -> str:
        return f"High value transaction > {float_label(self.high)}"

    @property
    def low_label(self) -> str:
        return f"Suspicious transaction > {float_label(self.threshold)}"


DEFAULT_RULE = AlertRule()


@dataclass(frozen=True)
class ReportRange:
    """Inclusive zoneless wall-clock range of the dashboard series."""

    start: dt.datetime = dt.datetime(2025, 1, 27)
    end: dt.datetime = dt.datetime(2025, 2, 3)

    @classmethod
    def trailing(cls, as_of: dt.datetime, span: dt.timedelta = dt.timedelta(hours=1)) -> "ReportRange":
        """The range ending at ``as_of`` and reaching ``span`` back, the dashboard default."""
        return cls(as_of - span, as_of)


DEFAULT_RANGE = ReportRange()
DEFAULT_AS_OF = dt.datetime(2025, 2, 2, 18, 0, 0)
REFRESH_EVERY = "10 seconds"


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 256 * 2**20) -> dict[str, str]:
    """Spark settings sized for a job reading ``input_bytes`` on ``cores`` executor cores.

    Shuffles get enough partitions that each holds about ``partition_bytes`` (at least two
    per core), AQE coalesces small ones and splits skewed join partitions at run time, and
    broadcasts stay below a fixed size whatever the data grows to.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 512 * 2**20)),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 2**20),
        "spark.sql.files.maxRecordsPerFile": "5000000",
    }
