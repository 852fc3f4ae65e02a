"""Money arithmetic on DECIMAL columns: cents rounding and exact rounded means."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LEDGER_AMOUNT = "decimal(10,2)"
MEAN_AMOUNT = "decimal(14,2)"


def to_cents(exact: Column) -> Column:
    """Round an exact decimal half away from zero to cents; null unless it fits DECIMAL(10,2)."""
    return F.round(exact, 2).try_cast(LEDGER_AMOUNT)


def rounded_mean(total: Column, count: Column) -> Column:
    """Mean of decimal amounts from their exact sum and count, rounded once to cents.

    ``round(avg(x), 2)`` rounds twice (avg keeps only a few extra digits). Dividing the
    DECIMAL(20,2) sum by the count yields 20 fractional digits, so the single rounding to
    cents is exact for any count below 10**18. Null when the count is 0.
    """
    quotient = F.try_divide(total.cast("decimal(20,2)"), count.cast("decimal(20,0)"))
    return F.round(quotient, 2).cast(MEAN_AMOUNT)


def exact_sum(amount: Column) -> Column:
    """Sum of DECIMAL(10,2) amounts as DECIMAL(20,2) (Spark widens the precision by 10)."""
    return F.sum(amount)
