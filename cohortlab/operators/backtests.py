"""Rules and forecasts replayed on past dates and compared with what came after."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import DOLLARS, calendar_date, cents_to_dollars

MONTH_ENDS = tuple(dt.date(2023 + (m > 12), (m - 1) % 12 + 1, 1) - dt.timedelta(days=1) for m in range(7, 17))


def casing_rule_backtest(
    payments: DataFrame,
    profit: DataFrame,
    chargebacks: DataFrame,
    credit_cases: DataFrame,
    dates: tuple[dt.date, ...] = MONTH_ENDS,
    volume_cents: tuple[int, int] = (2_500_000, 40_000_000),
    year: int = 365,
    ahead: int = 91,
) -> DataFrame:
    """Whether sellers of mid-size yearly volume and negative yearly profit go on to lose more money.

    On every date, the sellers paid within the last ``year`` days are split by
    the rule, and their next ``ahead`` days are summed.  Each fact row goes
    into the sums of all dates at once: one pass over each table and one
    shuffle, of one partial row per seller and task.
    """
    first, last = min(dates) - dt.timedelta(days=year - 1), max(dates) + dt.timedelta(days=ahead)

    def feed(rows: DataFrame, day: Column, **values: Column) -> DataFrame:
        near = rows.where(F.col("user_token").isNotNull() & day.between(F.lit(first), F.lit(last)))
        return near.select("user_token", day.alias("day"), *[v.cast("long").alias(name) for name, v in values.items()])

    facts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [
            feed(payments, F.col("payment_date"), gpv=F.col("gpv_cents"), paid=F.lit(1)),
            feed(profit, F.col("report_date"), profit=F.col("gross_profit_processing")),
            feed(chargebacks, calendar_date("payment_created_at"), loss=F.col("loss_cents")),
            feed(credit_cases, calendar_date("created_at"), cased=F.lit(1)),
        ],
    )
    sums = []
    for i, date in enumerate(dates):
        age = F.datediff(F.lit(date), "day")
        past, next_days = age.between(0, year - 1), age.between(-ahead, -1)
        parts = {"paid": (past, "paid"), "gpv": (past, "gpv"), "profit": (past, "profit"), "next_gpv": (next_days, "gpv"), "next_loss": (next_days, "loss"), "cased": (next_days, "cased")}
        sums += [F.sum(F.when(when, F.col(c))).alias(f"{name}_{i}") for name, (when, c) in parts.items()]
    names = ("paid", "gpv", "profit", "next_gpv", "next_loss", "cased")
    dated = [F.struct(F.lit(d).alias("as_of"), *[F.coalesce(f"{n}_{i}", F.lit(0)).alias(n) for n in names]) for i, d in enumerate(dates)]
    sellers = facts.groupBy("user_token").agg(*sums).select(F.explode(F.array(*dated)).alias("s")).select("s.*").where("paid > 0")
    flagged = (F.col("gpv").between(*volume_cents) & (F.col("profit") < 0)).cast("int").alias("flagged")
    groups = sellers.groupBy("as_of", flagged).agg(
        F.count("*").alias("sellers"),
        cents_to_dollars(F.sum("next_gpv")).alias("next_gpv_dllr"),
        cents_to_dollars(F.sum("next_loss")).alias("next_loss_dllr"),
        F.count_if(F.col("cased") > 0).alias("cased_sellers"),
    )
    return groups.withColumn("loss_rate", F.try_divide(F.col("next_loss_dllr").cast("double"), F.col("next_gpv_dllr").cast("double")))


def chargeback_forecast_backtest(chargebacks: DataFrame, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Each payment month's final chargebacks, forecast from those known on ``as_of``, and what they came to.

    Chain ladder: months that are old enough show by which factor the known
    total grows from one month of age to the next; younger months are carried
    forward by these factors.  After the first sum there is one row per month
    and age, so the windows grow with the calendar only.
    """

    def month(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    paid, disputed, now = month(F.col("payment_created_at")), month(F.col("disputed_at")), as_of.year * 12 + as_of.month
    once = chargebacks.where(F.col("payment_created_at").isNotNull() & (paid <= now)).dropDuplicates(["chargeback_id"])
    known = F.when(calendar_date("disputed_at") <= F.lit(as_of), F.col("chargeback_cents"))
    cells = once.groupBy(paid.alias("m"), F.greatest(disputed - paid, F.lit(0)).alias("age")).agg(F.sum(known).alias("known"), F.sum("chargeback_cents").alias("cents"))

    months = cells.groupBy("m").agg(F.sum("cents").alias("actual")).withColumn("oldest", F.lit(now) - F.col("m"))
    by_age = Window.partitionBy("m").orderBy("age")
    grid = months.select("m", F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias("age")).join(cells, ["m", "age"], "left")
    totals = grid.select("m", "age", F.coalesce(F.sum("known").over(by_age), F.lit(0)).alias("total"))
    grown = totals.withColumn("next", F.lead("total").over(by_age))

    steps = grown.where("next is not null").groupBy("age").agg(F.coalesce(F.try_divide(F.sum("next").cast("double"), F.sum("total")), F.lit(1.0)).alias("factor"))
    ahead = steps.select(F.col("age").alias("oldest"), F.product("factor").over(Window.orderBy(F.desc("age"))).alias("growth"))
    latest = grown.where("next is null").select("m", "total")
    result = months.join(latest, "m").join(ahead, "oldest", "left")
    known_dollars = cents_to_dollars("total")
    return result.select(
        F.make_date(F.floor((F.col("m") - 1) / 12).cast("int"), (F.pmod(F.col("m") - 1, F.lit(12)) + 1).cast("int"), F.lit(1)).alias("payment_month"),
        known_dollars.alias("known_dllr"),
        (known_dollars.cast("double") * F.coalesce("growth", F.lit(1.0))).alias("forecast_dllr"),
        cents_to_dollars("actual").cast(DOLLARS).alias("actual_dllr"),
    )
