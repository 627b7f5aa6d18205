"""Headline comparisons built on the two study tables.

Arm-level statistics are computed by aggregating the wide study tables
directly (one grouped pass, one output row per arm) and only then reshaped
into long form, so no per-seller explode is needed except where the long
per-seller table is itself the result (``seller_metric_changes``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.functions import DOLLARS
from cohortlab.operators.windows import ALL_FEEDS, window_layout

CASE_ANCHOR = "case_created"
REQUEST_ANCHOR = "ssp_sent"


def metric_pairs(cfg: StudyConfig = DEFAULT_CONFIG) -> list[tuple[str, int, str, str]]:
    """``(measure, horizon, pre_column, post_column)`` for every measure and horizon."""
    cols = {(m.name, n, side): c for c, m, side, n in window_layout(ALL_FEEDS, cfg.horizons)}
    return [
        (m.name, n, cols[(m.name, n, "pre")], cols[(m.name, n, "post")])
        for f in ALL_FEEDS
        for m in f.measures
        for n in cfg.horizons
    ]


def pre_columns(cfg: StudyConfig = DEFAULT_CONFIG) -> list[str]:
    return [c for c, _, side, _ in window_layout(ALL_FEEDS, cfg.horizons) if side == "pre"]


def _sellers(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_token").isNotNull())


def _mean(c: str | Column) -> Column:
    # Averaged as double: the average of a decimal column is rounded to 6 places.
    return F.avg((F.col(c) if isinstance(c, str) else c).cast("double"))


def arm_outcome_summary(case_flags: DataFrame) -> DataFrame:
    """Sellers and outcome rates per arm and rule flag."""
    return _sellers(case_flags).groupBy("case_type", "rule_flagged").agg(
        F.count(F.lit(1)).alias("sellers"),
        _mean("ssp_ind").alias("ssp_rate"),
        _mean("ssp_completion_ind").alias("completion_rate"),
        _mean("freeze_ind").alias("freeze_rate"),
        _mean("reserve_ind").alias("reserve_rate"),
        _mean("action_ind").alias("action_rate"),
        _mean("ssp_completion_after_action").alias("completion_after_action_rate"),
    )


def request_type_summary(request_flags: DataFrame) -> DataFrame:
    """Response rates and the exact median days to respond per request type."""
    return _sellers(request_flags).groupBy("ssp_request_type").agg(
        F.count(F.lit(1)).alias("sellers"),
        _mean("ssp_completion_ind").alias("completion_rate"),
        _mean("ssp_completion_7d").alias("completion_7d_rate"),
        _mean("ssp_completion_30d").alias("completion_30d_rate"),
        F.median("ssp_completion_day").cast("double").alias("median_completion_day"),
        _mean("action_ind").alias("action_rate"),
    )


def monthly_case_counts(case_flags: DataFrame) -> DataFrame:
    """Sellers, requests sent and sellers with an action per creation month and arm."""
    return case_flags.groupBy("case_month", "case_type").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum(F.col("ssp_ind").cast("bigint")).alias("ssp_sent"),
        F.sum(F.col("action_ind").cast("bigint")).alias("actions"),
    )


def monthly_arm_rates(case_study: DataFrame) -> DataFrame:
    """Monthly action rate, response rate and mean 31-day after volume per arm."""
    return _sellers(case_study).groupBy("case_month", "case_type").agg(
        F.count(F.lit(1)).alias("sellers"),
        _mean("action_ind").alias("action_rate"),
        _mean("ssp_completion_ind").alias("completion_rate"),
        _mean("post_30d_gpv_dllr").alias("mean_post_30d_gpv_dllr"),
    )


def _long_from_arm_row(wide: DataFrame, fields: list[tuple[str, str, int, list[Column]]], names: list[str]) -> DataFrame:
    """Reshapes a few aggregated wide rows into long rows with ``stack``-like arrays of structs."""
    items = [
        F.struct(F.lit(m).alias("measure"), F.lit(n).cast("int").alias("horizon"), *[v.alias(k) for k, v in zip(names, vals)])
        for _, m, n, vals in fields
    ]
    return wide.select("*", F.explode(F.array(*items)).alias("_item")).select("*", "_item.*").drop("_item")


def arm_metric_means(case_study: DataFrame, request_study: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean pre and post dollars per anchor, arm, measure and horizon."""
    pairs = metric_pairs(cfg)

    def one(df: DataFrame, anchor: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("sellers")]
        for m, n, pre, post in pairs:
            aggs += [_mean(pre).alias(f"a_{pre}"), _mean(post).alias(f"a_{post}")]
        wide = _sellers(df).groupBy("case_type").agg(*aggs)
        fields = [(None, m, n, [F.col(f"a_{pre}"), F.col(f"a_{post}")]) for m, n, pre, post in pairs]
        long = _long_from_arm_row(wide, fields, ["pre_mean", "post_mean"])
        return long.select(
            F.lit(anchor).alias("anchor"), "case_type", "measure", "horizon", "sellers", "pre_mean", "post_mean"
        )

    return one(case_study, CASE_ANCHOR).unionByName(one(request_study, REQUEST_ANCHOR))


def seller_metric_changes(case_study: DataFrame, request_study: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per study row, measure and horizon: pre, post and post minus pre dollars."""
    pairs = metric_pairs(cfg)

    def one(df: DataFrame, anchor: str) -> DataFrame:
        items = [
            F.struct(
                F.lit(m).alias("measure"),
                F.lit(n).cast("int").alias("horizon"),
                F.col(pre).alias("pre_dllr"),
                F.col(post).alias("post_dllr"),
            )
            for m, n, pre, post in pairs
        ]
        long = df.select("user_token", "case_type", F.explode(F.array(*items)).alias("_m"))
        return long.select(
            F.lit(anchor).alias("anchor"),
            "user_token",
            "case_type",
            "_m.measure",
            "_m.horizon",
            "_m.pre_dllr",
            "_m.post_dllr",
            (F.col("_m.post_dllr") - F.col("_m.pre_dllr")).cast(DOLLARS).alias("change_dllr"),
        )

    return one(case_study, CASE_ANCHOR).unionByName(one(request_study, REQUEST_ANCHOR))


def arm_effects(study: DataFrame, *groups: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Test mean change minus control mean change per measure and horizon, for each of the ``groups`` of rows."""
    is_test, is_control = F.col("case_type") == "test", F.col("case_type") == "control"
    pairs = metric_pairs(cfg)
    aggs = [F.count(F.when(is_test, 1)).alias("test_sellers"), F.count(F.when(is_control, 1)).alias("control_sellers")]
    for m, n, pre, post in pairs:
        change = (F.col(post) - F.col(pre)).cast("double")
        aggs += [F.avg(F.when(is_test, change)).alias(f"t_{m}_{n}"), F.avg(F.when(is_control, change)).alias(f"c_{m}_{n}")]
    fields = [(None, m, n, [F.col(f"t_{m}_{n}"), F.col(f"c_{m}_{n}")]) for m, n, _, _ in pairs]
    long = _long_from_arm_row(_sellers(study).groupBy(*groups).agg(*aggs), fields, ["test_mean_change", "control_mean_change"])
    effect = (F.col("test_mean_change") - F.col("control_mean_change")).alias("effect")
    return long.select(*groups, "measure", "horizon", "test_sellers", "control_sellers", "test_mean_change", "control_mean_change", effect)


def diff_in_diff_effects(case_study: DataFrame, request_study: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Test mean change minus control mean change per anchor, measure and horizon."""
    cases, requests = (
        arm_effects(df, cfg=cfg).select(F.lit(anchor).alias("anchor"), "*")
        for df, anchor in ((case_study, CASE_ANCHOR), (request_study, REQUEST_ANCHOR))
    )
    return cases.unionByName(requests)


def _effects_between(study: DataFrame, groups: dict[str, Column], comparisons: list[tuple[str, str]], cfg: StudyConfig) -> DataFrame:
    """First mean change minus second mean change of each pair of groups, with its standard error, from one aggregate row."""
    pairs = metric_pairs(cfg)
    aggs = [F.count(F.when(member, 1)).alias(f"n_{g}") for g, member in groups.items()]
    for m, n, pre, post in pairs:
        for g, member in groups.items():
            change = F.when(member, (F.col(post) - F.col(pre)).cast("double"))
            aggs += [F.avg(change).alias(f"mean_{g}_{m}_{n}"), F.var_samp(change).alias(f"var_{g}_{m}_{n}")]

    def squared_error(group: str, m: str, n: int) -> Column:
        return F.col(f"var_{group}_{m}_{n}") / F.nullif(F.col(f"n_{group}"), F.lit(0))

    items = [
        F.struct(
            F.lit(f"{a}_vs_{b}").alias("comparison"), F.lit(m).alias("measure"), F.lit(n).cast("int").alias("horizon"),
            F.col(f"n_{a}").alias("first_sellers"), F.col(f"n_{b}").alias("second_sellers"),
            (F.col(f"mean_{a}_{m}_{n}") - F.col(f"mean_{b}_{m}_{n}")).alias("effect"),
            F.sqrt(squared_error(a, m, n) + squared_error(b, m, n)).alias("standard_error"),
        )
        for a, b in comparisons
        for m, n, _, _ in pairs
    ]
    return _sellers(study).agg(*aggs).select(F.inline(F.array(*items)))


def study_group_effects(case_study: DataFrame, request_study: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Money effects between cases picked by the rule, by hand and not at all, and between the two kinds of requests.

    A group without sellers has no effect, one with a single seller no error.
    """
    is_test, by_rule = F.col("case_type") == "test", F.col("rule_flagged") == 1
    cases = {"rule": is_test & by_rule, "manual": is_test & (F.col("rule_flagged") == 0), "control": F.col("case_type") == "control"}
    requests = {"delayed": F.col("ssp_request_type") == "delayed_freeze", "optional": F.col("ssp_request_type") == "optional"}
    picked = _effects_between(case_study, cases, [("rule", "control"), ("manual", "control"), ("rule", "manual")], cfg)
    return picked.unionByName(_effects_between(request_study, requests, [("delayed", "optional")], cfg))


def without_largest(study: DataFrame, value: str, share: float = 0.01) -> DataFrame:
    """The study's sellers without the ``share`` of each arm (rounded down) that has the greatest ``value``.

    Of equal values the smaller seller goes first.  Values are counted in
    narrow ranges, which tells the range where the share ends, and only the
    sellers of that range are put in order.
    """
    amount = F.col(value).cast("double")
    ranged = _sellers(study).withColumn("_range", F.floor(F.signum(amount) * F.log1p(F.abs(amount)) * 1000))
    counts = ranged.groupBy("case_type", "_range").agg(F.count("*").alias("_n"))
    arm = Window.partitionBy("case_type")
    above = F.sum("_n").over(arm.orderBy(F.desc("_range"))) - F.col("_n")
    ends = counts.select("case_type", "_range", (F.floor(F.sum("_n").over(arm) * share) - above).alias("_going"), "_n")
    ranged = ranged.join(ends, ["case_type", "_range"])
    rest = ranged.where("_going <= 0")
    turn = F.row_number().over(Window.partitionBy("case_type", "_range").orderBy(F.desc(value), "user_token"))
    split = ranged.where("_going > 0 and _going < _n").withColumn("_turn", turn).where("_turn > _going").drop("_turn")
    return rest.unionByName(split).select(*study.columns)


def cohort_arm_balance(case_study: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per pre-period metric: mean and sample standard deviation per arm and the standardized difference."""
    is_test = F.col("case_type") == "test"
    is_control = F.col("case_type") == "control"
    cols = pre_columns(cfg)
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.avg(F.when(is_test, v)).alias(f"tm_{c}"),
            F.avg(F.when(is_control, v)).alias(f"cm_{c}"),
            F.stddev_samp(F.when(is_test, v)).alias(f"ts_{c}"),
            F.stddev_samp(F.when(is_control, v)).alias(f"cs_{c}"),
        ]
    wide = _sellers(case_study).agg(*aggs)
    items = [
        F.struct(
            F.lit(c).alias("metric"),
            F.col(f"tm_{c}").alias("test_mean"),
            F.col(f"cm_{c}").alias("control_mean"),
            F.col(f"ts_{c}").alias("test_sd"),
            F.col(f"cs_{c}").alias("control_sd"),
        )
        for c in cols
    ]
    long = wide.select(F.explode(F.array(*items)).alias("_m")).select("_m.*")
    pooled = F.sqrt((F.col("test_sd") ** 2 + F.col("control_sd") ** 2) / 2)
    return long.select(
        "*", F.when(pooled > 0, (F.col("test_mean") - F.col("control_mean")) / pooled).alias("std_mean_diff")
    )


def top_loss_sellers(case_study: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` sellers per arm with the largest 91-day after losses, ties by token.

    ``row_number`` filtered to ``<= k`` is planned with a per-partition group
    limit before the shuffle, so each arm's task receives at most ``k`` rows
    from every map task.
    """
    w = Window.partitionBy("case_type").orderBy(F.col("post_90d_loss_dllr_pmt_dt").desc(), F.col("user_token").asc())
    ranked = _sellers(case_study).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "case_type", "rank", "user_token", "post_90d_loss_dllr_pmt_dt", "post_90d_gpv_dllr"
    )


def response_time_histogram(request_flags: DataFrame) -> DataFrame:
    """Sellers per request type and exact days to respond, with the cumulative share."""
    counts = (
        _sellers(request_flags)
        .where(F.col("ssp_completion_day").isNotNull())
        .groupBy("ssp_request_type", "ssp_completion_day")
        .agg(F.count(F.lit(1)).alias("sellers"))
    )
    # One window partition per request type, holding one row per distinct day.
    per_type = Window.partitionBy("ssp_request_type")
    upto = per_type.orderBy("ssp_completion_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        "ssp_request_type",
        "ssp_completion_day",
        "sellers",
        (F.sum("sellers").over(upto) / F.sum("sellers").over(per_type)).cast("double").alias("cumulative_share"),
    )


def response_survival_curve(request_flags: DataFrame, censor_date: str) -> DataFrame:
    """Kaplan-Meier share still waiting for a response per request type and day since the request.

    Responders' time is their days to respond (negative counts as 0);
    others are censored at the days from the request date to ``censor_date``.
    Rows are counted per (type, time) first, so the day grid and the
    cumulative windows run over one row per distinct day, not per seller.
    """
    rows = _sellers(request_flags).select(
        "ssp_request_type",
        F.col("ssp_completion_day").isNotNull().alias("responded"),
        F.greatest(
            F.lit(0),
            F.coalesce(
                F.col("ssp_completion_day"), F.datediff(F.lit(censor_date).cast("date"), F.to_date("ssp_sent_at"))
            ),
        ).alias("t"),
    )
    by_time = rows.groupBy("ssp_request_type", "t").agg(
        F.count(F.lit(1)).alias("leaving"), F.count(F.when(F.col("responded"), 1)).alias("events")
    )
    spans = by_time.groupBy("ssp_request_type").agg(F.max("t").alias("max_t"), F.sum("leaving").alias("total"))
    grid = spans.select("ssp_request_type", "total", F.explode(F.sequence(F.lit(0), F.col("max_t"))).alias("day"))
    # Request type may be NULL (its own group), so the join is null-safe on it.
    ev = by_time.select(F.col("ssp_request_type").alias("_type"), F.col("t").alias("_day"), "leaving", "events")
    cells = (
        grid.join(ev, grid["ssp_request_type"].eqNullSafe(ev["_type"]) & (grid["day"] == ev["_day"]), "left")
        .drop("_type", "_day")
        .fillna(0, subset=["leaving", "events"])
    )
    before = Window.partitionBy("ssp_request_type").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("ssp_request_type").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = (F.col("total") - F.coalesce(F.sum("leaving").over(before), F.lit(0))).cast("bigint")
    with_risk = cells.select("ssp_request_type", "day", at_risk.alias("at_risk"), F.col("events").cast("bigint").alias("responded"))
    factor = F.lit(1.0) - F.col("responded") / F.col("at_risk")
    return with_risk.select(
        "ssp_request_type", F.col("day").cast("int").alias("day"), "at_risk", "responded",
        F.product(factor).over(upto).cast("double").alias("still_waiting"),
    )


def window_coverage(case_flags: DataFrame, payments: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days of the longest after-window that the payment data reaches, per case flag row."""
    reach = max(cfg.horizons) + 1
    last = payments.select(F.max("payment_date")).scalar()
    anchor = F.to_date("case_created_at")
    observed = F.least(F.lit(reach), F.greatest(F.lit(0), F.datediff(last, anchor)))
    return case_flags.select(
        "user_token",
        "case_type",
        anchor.alias("anchor_date"),
        last.alias("last_fact_date"),
        observed.cast("int").alias(f"post_days_observed_{max(cfg.horizons)}"),
        (observed == reach).cast("int").alias(f"post_{max(cfg.horizons)}_complete"),
    )


def approx_response_day_quantiles(request_flags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days to respond per request type."""
    q = F.percentile_approx("ssp_completion_day", [0.5, 0.9], accuracy)
    return (
        _sellers(request_flags)
        .where(F.col("ssp_completion_day").isNotNull())
        .groupBy("ssp_request_type")
        .agg(F.count(F.lit(1)).alias("responders"), q.alias("q"))
        .select("ssp_request_type", "responders", F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days"))
    )


def approx_change_quantiles(case_study: DataFrame, horizon: int = 90, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the after-minus-before volume change per arm."""
    change = (F.col(f"post_{horizon}d_gpv_dllr") - F.col(f"pre_{horizon}d_gpv_dllr")).cast(DOLLARS)
    q = F.percentile_approx(change, [0.1, 0.5, 0.9], accuracy)
    return (
        _sellers(case_study)
        .groupBy("case_type")
        .agg(F.count(F.lit(1)).alias("sellers"), q.alias("q"))
        .select(
            "case_type",
            "sellers",
            *[F.col("q")[i].cast(DOLLARS).alias(f"p{p}_change") for i, p in enumerate((10, 50, 90))],
        )
    )


def stratified_sample(case_study: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Independent Bernoulli(``fraction``) draw of each distinct (seller, arm), reproducible per seed.

    The draw is a hash of the seed and the row's key, so the same seed picks
    the same rows however the data is partitioned.
    """
    keys = case_study.select("user_token", "case_type").distinct()
    u = (F.pmod(F.xxhash64(F.lit(seed), "user_token", "case_type"), F.lit(1 << 30)) / float(1 << 30))
    return keys.where(u < fraction).select(F.col("case_type").alias("sample_arm"), "user_token", "case_type")


def repeat_case_rates(case_flags: DataFrame, credit_cases: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per arm: sellers, and how many of them got another credit case within each horizon after their study case.

    A later case is a credit case of the same seller (copies of one case id
    taken at their earliest creation time) created strictly after the
    seller's ``case_created_at``; its distance is counted in calendar days.
    Rates divide by every seller of the arm.

    Plan: the study sellers are joined to their own cases inside a band of
    the widest horizon, broadcast when their count is within the broadcast
    limit; each seller's nearest later case is a ``min`` with partial
    aggregation, so a seller with very many cases never sits whole in one task.
    """
    from cohortlab.functions import calendar_day_diff

    horizons = cfg.horizons
    members = case_flags.where(F.col("user_token").isNotNull() & F.col("case_created_at").isNotNull()).select(
        "user_token", "case_type", "case_created_at"
    )
    cases = (
        credit_cases.where(F.col("case_id").isNotNull() & F.col("user_token").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("case_id", "user_token")
        .agg(F.min("created_at").alias("created_at"))
    )
    small = members.count() <= cfg.broadcast_anchor_rows
    side = F.broadcast(members) if small else members
    days = calendar_day_diff(side["case_created_at"], cases["created_at"])
    later = cases.join(
        side,
        (cases["user_token"] == side["user_token"])
        & (cases["created_at"] > side["case_created_at"])
        & (days <= max(horizons)),
        "inner",
    )
    nearest = later.groupBy(side["user_token"].alias("user_token"), side["case_type"].alias("case_type")).agg(
        F.min(days).alias("days")
    )
    per_seller = members.join(nearest, ["user_token", "case_type"], "left")
    counts = [F.count(F.when(F.col("days") <= n, 1)).alias(f"repeat_{n}d_sellers") for n in horizons]
    out = per_seller.groupBy("case_type").agg(F.count(F.lit(1)).alias("sellers"), *counts)
    return out.select(
        "case_type",
        "sellers",
        *[f"repeat_{n}d_sellers" for n in horizons],
        *[(F.col(f"repeat_{n}d_sellers") / F.col("sellers")).alias(f"repeat_{n}d_rate") for n in horizons],
    )


def freeze_duration_summary(case_rows: DataFrame, thresholds: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Per arm and request type: frozen cohort cases and how soon they were unfrozen.

    A case counts as frozen when it has a first freeze time.  It counts as
    unfrozen when its first unfreeze is at or after that freeze; otherwise
    it is still frozen (censored), including an unfreeze stamped before the
    freeze.  Days are calendar days from freeze to unfreeze.  Only counts
    and sums are taken, so a large group is never gathered in one task.
    """
    from cohortlab.functions import calendar_day_diff

    unfrozen = F.col("min_unfreeze_at") >= F.col("min_freeze_at")
    days = F.when(unfrozen, calendar_day_diff("min_freeze_at", "min_unfreeze_at"))
    rows = case_rows.where(F.col("min_freeze_at").isNotNull()).select("case_type", "ssp_request_type", days.alias("days"))
    return rows.groupBy("case_type", "ssp_request_type").agg(
        F.count(F.lit(1)).alias("frozen_cases"),
        F.count("days").alias("unfrozen_cases"),
        (F.count(F.lit(1)) - F.count("days")).alias("still_frozen_cases"),
        *[F.count(F.when(F.col("days") <= n, 1)).alias(f"unfrozen_within_{n}d") for n in thresholds],
        F.avg(F.col("days").cast("double")).alias("mean_days_to_unfreeze"),
    )


def reviewed_status_outcomes(case_rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per arm and reviewed status of the request: requests and their response and action rates.

    Works on cohort case rows that were sent a request, since the reviewed
    status belongs to a case.  Response within N days uses the same signed
    calendar-day count and flags as the request study; freeze, reserve and
    any-action rates are shares of the requests.
    """
    from cohortlab.functions import any_presence_flag, presence_flag
    from cohortlab.operators.outcomes import response_day_columns

    flags = case_rows.where(F.col("ssp_sent_at").isNotNull()).select(
        "case_type",
        "ssp_reviewed_status",
        presence_flag("ssp_first_response_at").alias("responded"),
        *response_day_columns(cfg.response_thresholds)[1:],
        presence_flag("min_freeze_at").alias("frozen"),
        presence_flag("reserve_enabled_at").alias("reserved"),
        any_presence_flag("reserve_enabled_at", "min_freeze_at").alias("acted"),
    )
    return flags.groupBy("case_type", "ssp_reviewed_status").agg(
        F.count(F.lit(1)).alias("requests"),
        _mean("responded").alias("response_rate"),
        *[_mean(f"ssp_completion_{n}d").alias(f"response_{n}d_rate") for n in cfg.response_thresholds],
        _mean("frozen").alias("freeze_rate"),
        _mean("reserved").alias("reserve_rate"),
        _mean("acted").alias("action_rate"),
    )
