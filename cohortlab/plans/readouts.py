"""The study as it would have read at earlier dates, from the rows known by then.

A row once known stays known, so a case is in an arm from one date until
another: from the day on which its last condition is met until a row turns up
that excludes it.  These spans come from one pass over the audit log and the
case table, however many dates are asked for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.functions import calendar_date
from cohortlab.operators import windows
from cohortlab.operators.cohorts import control_candidates, exclude_match, first_control_per_seller, tag_match
from cohortlab.sources.tables import StudyInputs

HORIZON = 90
MONTH_ENDS = tuple(dt.date(2023 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(4, 19))


def arm_spans(inputs: StudyInputs, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cases of both arms with the days ``known_from`` and ``gone_from`` (NULL: never) between which they belong to their arm."""
    log = inputs.audit_log

    def first_day(when: Column) -> Column:
        return F.min(F.when(when, calendar_date("created_at")))

    cases = log.where("case_id is not null").groupBy("case_id").agg(
        first_day(tag_match(cfg)).alias("tagged"), first_day(F.col("target_token").isNotNull()).alias("named"), first_day(exclude_match(cfg)).alias("excluded")
    ).where("tagged is not null and named is not null")
    # An excluded row without a case id empties the arm from its day on.
    emptied = log.where(F.col("case_id").isNull() & exclude_match(cfg)).select(F.min(calendar_date("created_at"))).scalar()
    test = cases.select("case_id", F.lit("test").alias("case_type"), F.greatest("tagged", "named").alias("known_from"), F.least("excluded", emptied).alias("gone_from"))

    prior = inputs.prior_test_cases.where("case_id is not null").select("case_id")
    named = log.where("target_token is not null and case_id is not null").join(prior, "case_id", "left_semi")
    exposed = named.groupBy(F.col("target_token").alias("user_token")).agg(F.min(calendar_date("created_at")).alias("gone_from"))
    firsts = first_control_per_seller(control_candidates(inputs.credit_cases, cfg)).join(exposed, "user_token", "left")
    control = firsts.select("case_id", F.lit("control").alias("case_type"), calendar_date("created_at").alias("known_from"), "gone_from")
    return test.unionByName(control)


def study_rows(inputs: StudyInputs, dates: tuple[dt.date, ...], cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per date, the sellers of each arm whose windows had closed, with the case creation known by then."""
    loads = inputs.case_actions.where("user_token is not null and case_created_at is not null").select("case_id", "user_token", "case_created_at", calendar_date("loaded_at").alias("loaded"))
    rows = arm_spans(inputs, cfg).join(loads, "case_id")
    as_of = F.explode(F.array(*map(F.lit, dates)))
    known = rows.withColumn("as_of", as_of).where("as_of >= known_from and as_of >= loaded and (gone_from is null or as_of < gone_from)")
    sellers = known.groupBy("as_of", "user_token", "case_type").agg(F.min("case_created_at").alias("case_created_at"))
    return sellers.where(F.datediff("as_of", "case_created_at") > HORIZON)


def readout_history(inputs: StudyInputs, dates: tuple[dt.date, ...] = MONTH_ENDS, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The study's effect on volume, chargebacks and gross profit, with its standard error, as known on each date.

    Payments and profit in a closed window are all known; chargebacks count
    from the day of their dispute.  Their sums for all dates come from one
    scan, like the other sums.
    """
    disputed = {f"cb_{i}": F.when(calendar_date("disputed_at") <= F.lit(d), F.col("chargeback_cents")) for i, d in enumerate(dates)}
    by_date = replace(windows.CHARGEBACKS, measures=tuple(windows.Measure(c, c, c) for c in disputed))
    feeds = {windows.PAYMENTS: inputs.daily_payments, by_date: inputs.chargebacks.withColumns(disputed), windows.PROFIT: inputs.daily_profit}
    rows = windows.pre_post_windows(study_rows(inputs, dates, cfg), "case_created_at", feeds, replace(cfg, horizons=(HORIZON,)))

    def change(column: str) -> Column:
        return (F.col(f"post_{HORIZON}d_{column}") - F.col(f"pre_{HORIZON}d_{column}")).cast("double")

    known_cb = reduce(lambda rest, i: F.when(F.col("as_of") == F.lit(dates[i]), change(f"cb_{i}")).otherwise(rest), range(len(dates)), F.lit(None).cast("double"))
    changes = {"gpv": change("gpv_dllr"), "cb": known_cb, "gross_profit": change("gross_profit_dllr")}
    arms = {arm: F.col("case_type") == arm for arm in ("test", "control")}
    sums = [F.count_if(member).alias(arm) for arm, member in arms.items()]
    sums += [f(F.when(member, F.col(m))).alias(f"{name}_{arm}_{m}") for m in changes for arm, member in arms.items() for name, f in (("mean", F.avg), ("var", F.var_samp))]
    totals = rows.select("as_of", "case_type", *(c.alias(m) for m, c in changes.items())).groupBy("as_of").agg(*sums)
    calendar = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, dates))).alias("as_of"))

    def readout(m: str) -> Column:
        error = F.sqrt(sum(F.col(f"var_{arm}_{m}") / F.nullif(F.col(arm), F.lit(0)) for arm in arms))
        return F.struct(
            F.lit(m).alias("measure"), F.coalesce("test", F.lit(0)).alias("test_sellers"), F.coalesce("control", F.lit(0)).alias("control_sellers"),
            (F.col(f"mean_test_{m}") - F.col(f"mean_control_{m}")).alias("effect"), error.alias("standard_error"),
        )

    return calendar.join(totals, "as_of", "left").select("as_of", F.inline(F.array(*map(readout, changes))))
