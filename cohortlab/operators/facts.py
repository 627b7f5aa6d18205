"""Per-seller views of the three money feeds and their data-quality profiles.

Sums are taken in integer cents and converted to exact dollars once, after
the sum.  Every grouping here has a map-side partial aggregate, so the large
multi-location seller that holds a big share of payment rows is reduced
inside each map task before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import calendar_date, cents_to_dollars


def daily_chargebacks(chargebacks: DataFrame) -> DataFrame:
    """Chargeback and loss dollars per seller and original payment day.

    Rows without a payment time are left out; a day whose losses are all NULL
    has a NULL loss.
    """
    return (
        chargebacks.where(F.col("payment_created_at").isNotNull())
        .groupBy("user_token", calendar_date("payment_created_at").alias("pmt_date"))
        .agg(F.sum("chargeback_cents").alias("cb"), F.sum("loss_cents").alias("loss"))
        .select("user_token", "pmt_date", cents_to_dollars("cb").alias("cb_dllr"), cents_to_dollars("loss").alias("loss_dllr"))
    )



def chargeback_lag_profile(chargebacks: DataFrame) -> DataFrame:
    """Per month of the disputed payment and days from payment to dispute: chargebacks, dollars and cumulative share.

    Each chargeback id counts once (re-delivered copies are one chargeback;
    the copy kept is the smallest by payment time, dispute time and amount).
    Lags are calendar days and may be negative where the dispute is stamped
    before the payment.  ``cumulative_share`` is the share of the month's
    chargebacks that had arrived by that lag, which tells how complete the
    loss sums of recent payment days are.

    The id de-duplication is a hash aggregate with partial aggregation; the
    running share is a window per month over at most one row per distinct lag.
    """
    from pyspark.sql import Window

    from cohortlab.functions import calendar_day_diff, month_start

    first = F.min(F.struct("payment_created_at", "disputed_at", "chargeback_cents")).alias("c")
    one = chargebacks.where(F.col("chargeback_id").isNotNull()).groupBy("chargeback_id").agg(first).select("c.*")
    rows = one.where(F.col("payment_created_at").isNotNull() & F.col("disputed_at").isNotNull())
    per_lag = rows.groupBy(
        month_start("payment_created_at").alias("pmt_month"),
        calendar_day_diff("payment_created_at", "disputed_at").alias("lag_days"),
    ).agg(F.count(F.lit(1)).alias("chargebacks"), F.sum("chargeback_cents").alias("cents"))
    upto = Window.partitionBy("pmt_month").orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month = Window.partitionBy("pmt_month")
    return per_lag.select(
        "pmt_month",
        F.col("lag_days").cast("int").alias("lag_days"),
        F.col("chargebacks").cast("bigint").alias("chargebacks"),
        cents_to_dollars(F.coalesce(F.col("cents"), F.lit(0))).alias("chargeback_dllr"),
        (F.sum("chargebacks").over(upto) / F.sum("chargebacks").over(month)).alias("cumulative_share"),
    )

def seller_daily_volume(payments: DataFrame) -> DataFrame:
    """One volume figure per seller and day, with the number of distinct units that day."""
    return payments.groupBy("user_token", "payment_date").agg(
        F.count_distinct("unit_token").alias("units"), F.sum("gpv_cents").alias("cents")
    ).select("user_token", "payment_date", "units", cents_to_dollars("cents").alias("gpv_dllr"))


def seller_daily_profit(profit: DataFrame) -> DataFrame:
    """Processing and gross profit dollars per seller and report day."""
    return profit.groupBy("user_token", "report_date").agg(
        F.sum("gross_profit_processing").alias("gpp"), F.sum("gross_profit").alias("gp")
    ).select(
        "user_token",
        "report_date",
        cents_to_dollars("gpp").alias("gross_profit_processing_dllr"),
        cents_to_dollars("gp").alias("gross_profit_dllr"),
    )


def seller_monthly_volume(payments: DataFrame) -> DataFrame:
    """Monthly volume and active days per seller."""
    return payments.groupBy("user_token", F.trunc("payment_date", "month").alias("month_start")).agg(
        F.count_distinct("payment_date").alias("active_days"), F.sum("gpv_cents").alias("cents")
    ).select("user_token", "month_start", "active_days", cents_to_dollars("cents").alias("gpv_dllr"))


def _exact_total(c: str) -> F.Column:
    # Lifetime totals can exceed what a 64-bit sum holds for the largest sellers.
    return F.coalesce(F.sum(F.col(c).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))


def seller_lifetime_dollars(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Whole-history totals per seller present in either feed.

    Both sides are aggregated to one row per seller first, so the full outer
    join is between two tables already hash-partitioned on the seller.
    """
    pay = payments.groupBy("user_token").agg(
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
        F.count_distinct("payment_date").alias("active_days"),
        _exact_total("gpv_cents").alias("gpv"),
    )
    cb = chargebacks.groupBy("user_token").agg(
        _exact_total("chargeback_cents").alias("cb"), _exact_total("loss_cents").alias("loss")
    )
    zero = F.lit(0).cast("decimal(38,0)")
    both = pay.join(cb, "user_token", "full_outer")
    return both.select(
        "user_token",
        "first_payment_date",
        "last_payment_date",
        F.coalesce("active_days", F.lit(0).cast("bigint")).alias("active_days"),
        cents_to_dollars(F.coalesce("gpv", zero)).alias("gpv_dllr"),
        cents_to_dollars(F.coalesce("cb", zero)).alias("chargeback_dllr"),
        cents_to_dollars(F.coalesce("loss", zero)).alias("loss_dllr"),
    )


def approx_sellers_by_month(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying sellers per month, with exact row counts."""
    return payments.groupBy(F.trunc("payment_date", "month").alias("month_start")).agg(
        F.approx_count_distinct("user_token", rsd).cast("double").alias("approx_sellers"),
        F.count(F.lit(1)).alias("rows"),
    )


# -- repeats and skew ------------------------------------------------------------------
def row_copies(df: DataFrame) -> DataFrame:
    """Each distinct row (NULLs equal to NULLs) with the number of times it occurs, as ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_profile(counted: DataFrame, table_name: str) -> DataFrame:
    """Distinct rows, extra copies and the largest copy count of one table, from its ``row_copies``."""
    return counted.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("extra_copies"),
        F.max("_copies").alias("max_copies"),
    ).select(F.lit(table_name).alias("table_name"), "distinct_rows", "extra_copies", "max_copies")


def removed_copies(counted: DataFrame) -> DataFrame:
    """The rows that ``row_copies`` left out: each extra copy once."""
    extra = counted.where(F.col("_copies") > 1).withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_copies"))))
    return extra.drop("_copies", "_copy")


def top_sellers_by_rows(df: DataFrame, table_name: str, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the most rows (ties by token) and their share of all rows, NULL tokens counted in the total."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col("user_token").isNotNull()).groupBy("user_token").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("user_token").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(_rank_window()).cast("int")
    )
    return ranked.select(
        F.lit(table_name).alias("table_name"),
        "rank",
        "user_token",
        "rows",
        (F.col("rows") / total.cast("double")).alias("share"),
    )


def _rank_window():
    from pyspark.sql import Window

    # The input is the k-row top list, so this window spans at most k rows.
    return Window.orderBy(F.col("rows").desc(), F.col("user_token").asc())


def fact_key_skew(payments: DataFrame, chargebacks: DataFrame, profit: DataFrame, k: int = 20) -> DataFrame:
    parts = [
        top_sellers_by_rows(payments, "daily_payments", k),
        top_sellers_by_rows(chargebacks, "chargebacks", k),
        top_sellers_by_rows(profit, "daily_profit", k),
    ]
    return reduce(DataFrame.unionByName, parts)


# -- heavy hitters -----------------------------------------------------------------------
def heavy_hitter_sellers(payments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of payment rows, with their exact row counts; rows without a seller count in the total."""
    from cohortlab.sources.store import settle

    # The counts are stored once, so the payments are read in a single pass for both the total and the sellers.
    counts = settle(payments.groupBy("user_token").agg(F.count(F.lit(1)).alias("rows")))
    total = counts.select(F.sum("rows")).scalar()
    return counts.where(F.col("user_token").isNotNull() & (F.col("rows") / total >= min_share)).select(
        "user_token", F.col("rows").cast("double").alias("approx_rows")
    )
