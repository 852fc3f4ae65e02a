"""Checks on payments beyond one alert threshold: unusual amounts, cards in two towns, displaced payments.

Accounts may be very busy. Checks that compare a payment with earlier ones of its account therefore cut
time into buckets and bring together one bucket of an account, never its whole history.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstream.functions import money, timetext
from cardstream.schema import MESSAGE_FIELDS

DEFAULT_THRESHOLDS = (1000, 2000, 3000, 4000, 5000)


def threshold_trial_sql(thresholds: tuple = DEFAULT_THRESHOLDS) -> str:
    listed = ", ".join(f"(CAST({t} AS DECIMAL(10,2)))" for t in thresholds)
    return f"""
WITH thresholds AS (SELECT DISTINCT threshold FROM (VALUES {listed}) t(threshold)),
over AS (SELECT threshold, account_id, CAST(timestamp AS DATE) AS day FROM txn_ledger JOIN thresholds ON amount > threshold),
days AS (SELECT threshold, day, count(*) AS n, row_number() OVER (PARTITION BY threshold ORDER BY count(*) DESC, day) AS k
         FROM over GROUP BY 1, 2)
SELECT t.threshold, count(o.threshold) AS alerts, count(o.threshold) / (SELECT nullif(count(*), 0) FROM txn_ledger) AS alert_share,
       count(DISTINCT account_id) AS accounts, any_value(d.day) AS busiest_day, coalesce(any_value(d.n), 0) AS busiest_day_alerts
FROM thresholds t LEFT JOIN over o ON o.threshold = t.threshold LEFT JOIN days d ON d.threshold = t.threshold AND d.k = 1
GROUP BY 1
"""


def threshold_trial(ledger: DataFrame, thresholds: tuple = DEFAULT_THRESHOLDS) -> DataFrame:
    """What each alert threshold would have raised: alerts and their share, accounts, and the worst day.

    One row for each distinct threshold. The ledger is reduced to one row a day and one an account
    before thresholds are compared, so many thresholds cost little more than one.
    """
    tried = sorted({Decimal(str(t)) for t in thresholds})

    def by_threshold(values: list[Column]) -> Column:
        """One row for each threshold, from a column for each."""
        return F.inline(
            F.array(*(F.struct(F.lit(t).cast("decimal(10,2)").alias("threshold"), v.alias("_v")) for t, v in zip(tried, values, strict=True)))
        )

    def over(amount: str, t: Decimal) -> Column:
        return F.count_if(F.col(amount) > F.lit(t))

    days = ledger.groupBy(F.col("timestamp").cast("date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_rows"), *(over("amount", t).alias(f"_n{k}") for k, t in enumerate(tried))
    )

    def of_days(k: int) -> Column:
        n = F.col(f"_n{k}")
        # The greatest count, and of equal ones the earliest day.
        day = F.when(F.col("_day").isNotNull() & (n > 0), F.struct(n.alias("n"), (-F.unix_date("_day")).alias("age"), F.col("_day").alias("day")))
        return F.struct(F.coalesce(F.sum(n), F.lit(0)).alias("alerts"), F.sum("_rows").alias("rows"), F.max(day).alias("busiest"))

    counts = days.agg(*(of_days(k).alias(f"_c{k}") for k in range(len(tried))))
    counts = counts.select(by_threshold([F.col(f"_c{k}") for k in range(len(tried))]))
    greatest = ledger.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.max("amount").alias("_most"))
    accounts = greatest.agg(*(over("_most", t).alias(f"_a{k}") for k, t in enumerate(tried)))
    accounts = accounts.select(by_threshold([F.col(f"_a{k}") for k in range(len(tried))])).withColumnRenamed("_v", "accounts")
    return counts.join(accounts, "threshold").select(
        "threshold",
        "_v.alerts",
        F.try_divide(F.col("_v.alerts").cast("double"), F.col("_v.rows").cast("double")).alias("alert_share"),
        "accounts",
        F.col("_v.busiest.day").alias("busiest_day"),
        F.coalesce("_v.busiest.n", F.lit(0)).alias("busiest_day_alerts"),
    )


def card_in_two_towns(transactions: DataFrame, minutes: int = 60) -> DataFrame:
    """Payments in person in another town than the account's one before, at most ``minutes`` later.

    In person means ``offline`` or ``atm`` with a location; case and spaces at either end do not count.
    Payments follow each other by event time, then id.

    The payment before lies in the same bucket of ``minutes`` or ends the bucket before that, so each
    bucket also gets the last payment of its predecessor.
    """
    town = F.lower(F.trim("location"))
    in_person = F.lower(F.trim("transaction_type")).isin("offline", "atm") & (town != "")
    time = timetext.wall_micros(F.col("timestamp"))
    rows = transactions.where(in_person).select(
        "transaction_id", "account_id", "timestamp", "location", town.alias("_town"), time.alias("_time"),
        F.floor(time / F.lit(minutes * 60_000_000)).alias("_bucket"),
    )
    order = Window.partitionBy("account_id", "_bucket").orderBy("_time", "transaction_id")
    last = F.lead("transaction_id").over(order).isNull()
    buckets = F.when(last, F.array("_bucket", F.col("_bucket") + 1)).otherwise(F.array("_bucket"))
    rows = rows.withColumn("_buckets", buckets).withColumn("_own", F.col("_bucket"))
    rows = rows.withColumn("_bucket", F.explode("_buckets")).drop("_buckets")
    before = F.lag(F.struct("transaction_id", "location", "_town", "_time")).over(order)
    apart = F.col("_time") - F.col("_before._time")
    found = rows.withColumn("_before", before).where(F.col("_own") == F.col("_bucket"))
    return found.where((F.col("_before._town") != F.col("_town")) & (apart <= F.lit(minutes * 60_000_000))).select(
        "transaction_id",
        "account_id",
        "timestamp",
        "location",
        F.col("_before.transaction_id").alias("previous_transaction_id"),
        F.col("_before.location").alias("previous_location"),
        (apart / 1e6).alias("seconds_apart"),
    )


_BUCKETS = 7


def unusual_amounts(new: DataFrame, ledger: DataFrame, days: int = 7) -> DataFrame:
    """Each new payment with the number and mean of its account's payments in the ``days`` before it.

    Payments of ``ledger`` and of ``new`` count by event time; those at the very same time do not.
    ``times_usual`` is the amount as a multiple of the mean, null unless the mean is above 0.

    The span is cut into seven buckets. Those wholly inside it are added up as totals. The one that the
    span begins in is shifted by the whole span into the payment's own bucket, where one running sum
    tells for both how much lies before the payment.
    """
    span = days * 86_400_000_000
    columns = [F.col("transaction_id").cast("bigint").alias("transaction_id"), "account_id", "timestamp", "amount"]
    rows = new.select(*columns, F.lit(True).alias("_new")).union(ledger.select(*columns, F.lit(False)))
    rows = rows.withColumn("_time", timetext.wall_micros(F.col("timestamp")))

    def bucket(time: Column) -> Column:
        return F.floor(time / F.lit(span // _BUCKETS))

    totals = rows.groupBy("account_id", bucket(F.col("_time")).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum")
    )
    inside = Window.partitionBy("account_id").orderBy("_bucket").rangeBetween(1 - _BUCKETS, -1)
    totals = totals.select(
        "account_id", "_bucket",
        F.sum("_n").over(inside).alias("_inside_n"), F.sum("_sum").over(inside).alias("_inside_sum"),
    )

    copies = F.array(*(F.struct(F.lit(s).alias("shifted"), (F.col("_time") + s * span).alias("at")) for s in (0, 1)))
    rows = rows.withColumn("_copy", F.explode(copies)).withColumn("_bucket", bucket(F.col("_copy.at")))
    of_bucket = Window.partitionBy("account_id", "_bucket")
    before = of_bucket.orderBy("_copy.at").rangeBetween(Window.unboundedPreceding, -1)
    shifted, zero = F.col("_copy.shifted") == 1, F.lit(0).cast("decimal(20,2)")

    def earlier(value: Column) -> Column:
        """What lies in the own bucket before the payment, and in the span's first bucket since its begin."""
        own = F.coalesce(F.sum(F.when(~shifted, value)).over(before), zero)
        passed = F.coalesce(F.sum(F.when(shifted, value)).over(before), zero)
        return own + F.coalesce(F.sum(F.when(shifted, value)).over(of_bucket), zero) - passed

    found = rows.withColumn("_near_n", earlier(F.lit(1))).withColumn("_near_sum", earlier(F.col("amount")))
    found = found.where(F.col("_new") & ~shifted).join(totals, ["account_id", "_bucket"])
    n = (F.col("_near_n") + F.coalesce("_inside_n", F.lit(0))).cast("bigint")
    total = (F.col("_near_sum") + F.coalesce("_inside_sum", zero)).cast("decimal(20,2)")
    return found.select("transaction_id", "account_id", "timestamp", "amount", n.alias("earlier_payments"), total.alias("_total")).select(
        "transaction_id",
        "account_id",
        "timestamp",
        "amount",
        "earlier_payments",
        money.rounded_mean(F.col("_total"), F.col("earlier_payments")).alias("usual_amount"),
        F.when(
            (F.col("earlier_payments") > 0) & (F.col("_total") > 0),
            F.col("amount").cast("double") * F.col("earlier_payments") / F.col("_total").cast("double"),
        ).alias("times_usual"),
    )


def displaced_payments(valid: DataFrame, ledger: DataFrame) -> DataFrame:
    """Payments that the ledger does not hold because another one has their transaction id.

    A payment is a distinct set of message fields; its position is that of its first message. The
    holder of an id is its ledger row or, without one, the first payment of the batch. ``differs``
    names the fields in which a payment differs from the holder.
    """
    others = [name for name in MESSAGE_FIELDS if name != "transaction_id"]
    key = F.col("transaction_id").cast("bigint").alias("transaction_id")
    position = F.struct("partition", "offset")
    payments = valid.groupBy(*MESSAGE_FIELDS).agg(F.min(position).alias("_at"))
    first = payments.groupBy(key).agg(F.min_by(F.struct(*others), "_at").alias("_first"))
    stored = ledger.select(key, F.struct(*others).alias("_stored"))
    holders = first.join(stored, "transaction_id", "left").select("transaction_id", F.coalesce("_stored", "_first").alias("_holder"))
    differs = F.array_compact(F.array(*(F.when(~F.col(name).eqNullSafe(F.col("_holder")[name]), F.lit(name)) for name in others)))
    compared = payments.join(holders, "transaction_id").withColumn("differs", differs).where(F.size("differs") > 0)
    return compared.select(*MESSAGE_FIELDS, "differs", "_at.partition", "_at.offset")


MERCHANT_NAMES_SQL = r"""
WITH spellings AS (
    SELECT merchant, count(*) AS txn_count, lower(trim(regexp_replace(merchant, '[ \t\r\n]+', ' ', 'g'))) AS name
    FROM txn_ledger GROUP BY merchant
)
SELECT merchant, first_value(merchant) OVER (PARTITION BY name ORDER BY txn_count DESC, merchant) AS main_merchant, txn_count,
       CAST(sum(txn_count) OVER (PARTITION BY name) AS BIGINT) AS merchant_txn_count
FROM spellings
"""


def merchant_names(ledger: DataFrame) -> DataFrame:
    """Each spelling of a merchant with the most frequent one of the same name.

    Case, blanks at both ends and the length of inner blanks do not tell names apart. Spellings are
    counted before names are compared, so a busy merchant is a few rows by then.
    """
    spellings = ledger.groupBy("merchant").agg(F.count(F.lit(1)).alias("txn_count"))
    spellings = spellings.withColumn("_name", F.lower(F.trim(F.regexp_replace("merchant", r"[ \t\r\n]+", " "))))
    names = Window.partitionBy("_name")
    main = F.min(F.struct((-F.col("txn_count")).alias("order"), "merchant")).over(names)
    return spellings.select(
        "merchant", main["merchant"].alias("main_merchant"), "txn_count", F.sum("txn_count").over(names).alias("merchant_txn_count")
    )
