"""Reports on how cases were opened, worked and decided.

The inputs are cohort cases (one row per case and arm), the current action
row of each case, and the decisions and due dates that belong to them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.functions import DOLLARS, any_presence_flag, calendar_date, calendar_day_diff
from cohortlab.operators.cohorts import control_match, membership_flag, rule_match
from cohortlab.operators.windows import CHARGEBACKS, PAYMENTS, pre_post_windows

# A case's milestones and the step each one stands for; steps at the same instant keep this order.
STEPS = {
    "ssp_sent_at": "sent",
    "ssp_first_response_at": "responded",
    "min_freeze_at": "frozen",
    "max_unfreeze_at": "unfrozen",
    "reserve_enabled_at": "reserved",
    "case_closed_at": "closed",
}


def latest(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``value`` in the row of the latest ``time`` per non-NULL ``key``."""
    newest = F.max(F.struct(time, value)).getField(value).alias(value)
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(newest)


def final_reason(case_outcomes: DataFrame) -> DataFrame:
    """The close reason that stands for each case, in lower case without outer spaces."""
    return latest(case_outcomes, "case_id", "decided_at", "close_reason").withColumn("close_reason", F.lower(F.trim("close_reason")))


def _middle(values: Column) -> Column:
    """Median of an array of numbers, NULL for an empty one."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def casing_spike_days(credit_cases: DataFrame, reach: int = 28, least: int = 4, factor: int = 4, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cases opened per arm type and day, and whether they are far more than on the days around.

    A case counts once, on the day of its earliest row of the type.  The
    baseline is the median over the other days up to ``reach`` days away,
    between the type's first and last day; days without cases count as 0.  The
    windows run over one row per type and day, so they grow with the calendar only.
    """
    kinds = F.array_compact(F.array(F.when(rule_match(cfg), "test"), F.when(control_match(cfg), "control")))
    opened = credit_cases.select(F.explode(kinds).alias("case_type"), "case_id", "created_at").groupBy("case_type", "case_id").agg(F.min("created_at").alias("created_at"))
    daily = opened.groupBy("case_type", calendar_date("created_at").alias("day")).agg(F.count("*").alias("cases")).withColumn("number", F.unix_date("day"))

    of_type, by_day = Window.partitionBy("case_type"), Window.partitionBy("case_type").orderBy("number")
    around = F.concat(F.collect_list("cases").over(by_day.rangeBetween(-reach, -1)), F.collect_list("cases").over(by_day.rangeBetween(1, reach)))
    days = F.least(F.col("number") + reach, F.max("number").over(of_type)) - F.greatest(F.col("number") - reach, F.min("number").over(of_type))
    idle = F.array_repeat(F.lit(0).cast("long"), (F.col("days") - F.size("around")).cast("int"))
    measured = daily.withColumns({"around": around, "days": days}).withColumn("baseline", _middle(F.concat("around", idle)))
    spike = (F.col("cases") >= least) & (F.col("cases") > factor * F.col("baseline"))
    return measured.select(
        "case_type", "day", "cases", "baseline",
        F.coalesce(spike, F.lit(False)).cast("int").alias("spike"),
        F.col("day").isin(*[F.lit(d).cast("date") for d in cfg.blackout_dates]).cast("int").alias("in_blackout"),
    )


def case_action_paths(cohort: DataFrame, current_actions: DataFrame) -> DataFrame:
    """In which order the steps of a case follow each other, per arm: how often, and how many days from first to last."""
    steps = F.array(*[F.struct(F.col(c).alias("at"), F.lit(i).alias("turn"), F.lit(name).alias("name")) for i, (c, name) in enumerate(STEPS.items())])
    taken = F.array_sort(F.filter(steps, lambda s: s["at"].isNotNull()))
    cases = cohort.select("case_id", "case_type").join(current_actions, "case_id").select("case_type", taken.alias("taken"))
    cases = cases.select(
        "case_type",
        F.array_join(F.transform("taken", lambda s: s["name"]), ">").alias("path"),
        calendar_day_diff(F.get("taken", 0)["at"], F.get("taken", F.size("taken") - 1)["at"]).alias("days"),
    )
    paths = cases.groupBy("case_type", "path").agg(F.count("*").alias("cases"), F.percentile("days", 0.5).alias("median_days"))
    share = F.col("cases") / F.sum("cases").over(Window.partitionBy("case_type"))
    return paths.select("case_type", "path", "cases", share.alias("share"), "median_days")


def request_deadline_report(cohort: DataFrame, current_actions: DataFrame, request_deadlines: DataFrame) -> DataFrame:
    """Per arm and request type: how many requests were answered by the due date that held in the end."""
    requests = cohort.select("case_id", "case_type").join(current_actions.where(F.col("ssp_sent_at").isNotNull()), "case_id")
    requests = requests.join(latest(request_deadlines, "ssp_token", "set_at", "due_at"), "ssp_token", "left")
    answered, due = F.col("ssp_first_response_at"), F.col("due_at")
    status = (
        F.when(due.isNull(), "no_deadline")
        .when(answered <= due, "on_time")
        .when(answered > due, "late")
        .when(F.col("loaded_at") > due, "missed")
        .otherwise("open")
    )
    counts = {s: F.count_if(F.col("status") == s) for s in ("no_deadline", "on_time", "late", "missed", "open")}
    closed = F.col("on_time") + F.col("late") + F.col("missed")
    return requests.withColumn("status", status).groupBy("case_type", "ssp_request_type").agg(
        F.count("*").alias("requests"),
        *[n.alias(s) for s, n in counts.items()],
        F.count_if(F.col("min_freeze_at") < due).alias("frozen_before_due"),
        F.avg(F.when(F.col("status").isin("on_time", "late"), calendar_day_diff(answered, due))).alias("mean_days_left"),
    ).select(
        "case_type", "ssp_request_type", "requests", *counts, "frozen_before_due",
        F.try_divide(F.col("on_time").cast("double"), closed).alias("on_time_rate"), "mean_days_left",
    )


def review_outcome_study(
    cohort: DataFrame, current_actions: DataFrame, case_outcomes: DataFrame, payments: DataFrame, chargebacks: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cases and the money around them per arm, decision and whether the seller was frozen or reserved.

    A seller's facts count for each of the seller's cases.
    """
    cases = cohort.join(current_actions, "case_id", "left").join(final_reason(case_outcomes), "case_id", "left").select(
        "case_type", "rule_flagged", "user_token", "case_created_at",
        F.coalesce("close_reason", F.lit("none")).alias("outcome"),
        any_presence_flag("min_freeze_at", "reserve_enabled_at").alias("acted"),
    )
    around = pre_post_windows(cases, "case_created_at", {PAYMENTS: payments, CHARGEBACKS: chargebacks}, replace(cfg, horizons=(90,)))
    sums = {"pre_90d_gpv_dllr": "pre_90d_gpv_dllr", "post_90d_gpv_dllr": "post_90d_gpv_dllr", "post_90d_loss_dllr_pmt_dt": "post_90d_loss_dllr"}
    return around.groupBy("case_type", "rule_flagged", "outcome", "acted").agg(
        F.count("*").alias("cases"), *[F.sum(c).cast(DOLLARS).alias(name) for c, name in sums.items()]
    )


def review_backlog(case_actions: DataFrame, rule_cases: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Open cases per day, apart for those that the test rule made (``rule_cases``) and the others, and how old they are.

    ``case_actions`` holds one row per case.  A case is open from the date it
    was created to the day before it was closed; a case closed before it was
    created is left out.  Cases are never spread over their days: each adds to
    the day it opens, the day it turns 31 days old and the day it closes, and
    the days' totals are summed up, a row per day at most.
    """
    made, shut = calendar_date("case_created_at"), calendar_date("case_closed_at")
    flagged = membership_flag(case_actions, rule_cases, "case_id", "rule_made")
    cases = flagged.select("rule_made", made.alias("made"), shut.alias("shut")).where("made is not null and (shut is null or shut >= made)")
    born, old = F.datediff("made", F.lit("1970-01-01").cast("date")).cast("long"), F.date_add("made", 31)

    def event(day: Column, opened: int, closed: int, aged: int | Column) -> Column:
        change = opened - closed
        counts = {"opened": opened, "closed": closed, "open_cases": change, "open_over_30d": aged}
        return F.struct(day.alias("day"), *(F.lit(n).cast("long").alias(c) for c, n in counts.items()), (born * change).alias("born"))

    turned_old = F.col("shut").isNull() | (F.col("shut") > old)
    events = F.array(event(F.col("made"), 1, 0, 0), event(F.when(turned_old, old), 0, 0, 1), event(F.col("shut"), 0, 1, F.when(turned_old, -1).otherwise(0)))
    sums = ["opened", "closed", "open_cases", "open_over_30d", "born"]
    daily = cases.select("rule_made", F.inline(events)).where("day is not null").groupBy("rule_made", "day").agg(*(F.sum(c).alias(c) for c in sums))
    span = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    grid = case_actions.sparkSession.range(2).select(F.col("id").cast("int").alias("rule_made"), F.explode(span).alias("day"))
    known = grid.join(daily, ["rule_made", "day"], "full").fillna(0, sums)
    so_far = Window.partitionBy("rule_made").orderBy("day")
    running = known.withColumns({c: F.sum(c).over(so_far) for c in sums[2:]}).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    today = F.datediff("day", F.lit("1970-01-01").cast("date"))
    age = today - F.col("born") / F.nullif(F.col("open_cases"), F.lit(0))
    return running.select("day", "rule_made", *sums[:4], age.alias("mean_age_days"))
