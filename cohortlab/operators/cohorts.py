"""Cohort building: the test arm, the control arm, their union, the action join
and the roll-up to one row per seller and arm.

Every function is lazy and made of built-in DataFrame operations.  Plan notes:

* Per-case facts about the audit trail (tag seen, excluded origin seen,
  first dated seller-naming row) come from ONE grouped pass over the audit
  log.  The grouping has a map-side partial aggregate, so a case or seller
  that holds a large share of rows never lands whole in one task.
* ``NOT IN`` with SQL null semantics is an ordinary anti join on the non-NULL
  keys plus a scalar subquery that counts NULL keys, instead of a null-aware
  anti join, which Spark can only run as a broadcast and otherwise falls back
  to a nested-loop join.
* "First row per seller" is ``min`` of a struct ordered by the tie-break
  columns: a hash aggregate with partial aggregation rather than a window
  that would have to sort every row of a hot seller in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.functions import ascii_ilike, calendar_date, convert_zone

COHORT_COLUMNS = ("case_id", "case_type", "rule_flagged", "case_date")

# case_actions columns carried onto each cohort case, in output order.
ACTION_COLUMNS = (
    "user_token", "case_subroute", "case_created_at", "case_closed_at", "min_freeze_at",
    "max_freeze_at", "min_unfreeze_at", "max_unfreeze_at", "reserve_enabled_at", "ssp_token",
    "ssp_request_type", "ssp_sent_at", "ssp_first_response_at", "ssp_reviewed_status",
)

ROLLUP_COLUMNS = (
    "user_token", "case_type", "rule_flagged", "case_date", "case_created_at", "case_closed_at",
    "min_freeze_at", "reserve_enabled_at", "ssp_request_type", "ssp_sent_at", "ssp_first_response_at",
)


# -- audit-trail key sets --------------------------------------------------------
def tag_match(cfg: StudyConfig = DEFAULT_CONFIG) -> Column:
    return ascii_ilike("comment_text", cfg.tag_pattern)


def exclude_match(cfg: StudyConfig = DEFAULT_CONFIG) -> Column:
    return ascii_ilike("from_value", cfg.exclude_pattern)


def rule_match(cfg: StudyConfig = DEFAULT_CONFIG) -> Column:
    return F.col("original_case_type").like(cfg.rule_pattern)


def control_match(cfg: StudyConfig = DEFAULT_CONFIG) -> Column:
    return F.col("original_case_type").like(cfg.control_pattern)


def tagged_case_ids(audit_log: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct non-NULL case ids with a comment carrying the tag in any ASCII letter case."""
    return audit_log.where(F.col("case_id").isNotNull() & tag_match(cfg)).select("case_id").distinct()


def excluded_origin_case_ids(audit_log: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct case ids (NULL kept as one row) of audit rows from the excluded origin."""
    return audit_log.where(exclude_match(cfg)).select("case_id").distinct()


def rule_flagged_case_ids(credit_cases: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct non-NULL case ids with a case type matching the rule pattern, case-sensitively."""
    return credit_cases.where(F.col("case_id").isNotNull() & rule_match(cfg)).select("case_id").distinct()


def not_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN ``keys``, with SQL semantics.

    A NULL among ``keys`` empties the result, and a NULL ``key`` in ``df``
    never qualifies.  The NULL test is a scalar subquery evaluated once.
    """
    nulls = keys.where(F.col(key).isNull()).select(F.count(F.lit(1))).scalar()
    return (
        df.where(F.col(key).isNotNull())
        .join(keys.where(F.col(key).isNotNull()).select(key), key, "left_anti")
        .where(nulls == 0)
    )


def tagged_unexcluded_cases(audit_log: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tagged cases not among the excluded-origin cases, with NOT IN null semantics."""
    return not_in(tagged_case_ids(audit_log, cfg), audit_log.where(exclude_match(cfg)).select("case_id"), "case_id")


def membership_flag(df: DataFrame, members: DataFrame, key: str, name: str) -> DataFrame:
    """Adds ``name`` = 1 where ``key`` is among ``members``' keys, else 0."""
    marks = members.select(key).distinct().withColumn(name, F.lit(1))
    return df.join(marks, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def audit_case_rule_flags(audit_log: DataFrame, credit_cases: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct audited case id with a 0/1 flag for being opened by the test rule."""
    cases = audit_log.where(F.col("case_id").isNotNull()).select("case_id").distinct()
    return membership_flag(cases, rule_flagged_case_ids(credit_cases, cfg), "case_id", "rule_flagged").select(
        "case_id", "rule_flagged"
    )


def case_first_token_date(audit_log: DataFrame) -> DataFrame:
    """Per case with a seller-naming audit row: first such time and date, and row counts."""
    has_token = F.col("target_token").isNotNull()
    return (
        audit_log.where(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(
            F.min(F.when(has_token, F.col("created_at"))).alias("first_token_at"),
            F.count(F.lit(1)).alias("audit_rows"),
            F.count(F.when(has_token, F.lit(1))).alias("token_rows"),
        )
        .where(F.col("token_rows") > 0)
        .select(
            "case_id",
            calendar_date("first_token_at").alias("first_token_date"),
            "first_token_at",
            "audit_rows",
            "token_rows",
        )
    )


# -- the test arm -------------------------------------------------------------------
def tagged_cohort(audit_log: DataFrame, credit_cases: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Test arm: one row per tagged, unexcluded case that names a seller.

    A case qualifies when some audit row carries the tag, no audit row comes
    from the excluded origin (and no excluded-origin row has a NULL case id,
    which empties the arm, as SQL ``NOT IN`` does), and some row names a
    seller.  ``case_date`` is the earliest calendar date among the rows that
    name a seller; ``rule_flagged`` is 1 when a case record of the case has a
    rule-pattern type.
    """
    per_case = (
        audit_log.where(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(
            F.max(tag_match(cfg).cast("int")).alias("tagged"),
            F.max(exclude_match(cfg).cast("int")).alias("excluded"),
            F.min(F.when(F.col("target_token").isNotNull(), calendar_date("created_at"))).alias("case_date"),
        )
    )
    null_excluded = audit_log.where(F.col("case_id").isNull() & exclude_match(cfg)).select(F.count(F.lit(1))).scalar()
    kept = per_case.where(
        (F.col("tagged") == 1)
        & (F.coalesce(F.col("excluded"), F.lit(0)) == 0)
        & F.col("case_date").isNotNull()
        & (null_excluded == 0)
    )
    flagged = membership_flag(kept, rule_flagged_case_ids(credit_cases, cfg), "case_id", "rule_flagged")
    return flagged.select("case_id", F.lit("test").alias("case_type"), "rule_flagged", "case_date")


# -- the control arm ----------------------------------------------------------------
def exposed_sellers(audit_log: DataFrame, prior_test_cases: DataFrame) -> DataFrame:
    """Distinct non-NULL sellers named on audit rows of the earlier test round's cases."""
    return _exposed_tokens(audit_log, prior_test_cases).distinct()


def _exposed_tokens(audit_log: DataFrame, prior_test_cases: DataFrame) -> DataFrame:
    prior = prior_test_cases.where(F.col("case_id").isNotNull()).select("case_id")
    return (
        audit_log.where(F.col("target_token").isNotNull() & F.col("case_id").isNotNull())
        .join(prior, "case_id", "left_semi")
        .select(F.col("target_token").alias("user_token"))
    )


def control_candidates(credit_cases: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Control-type case rows outside the blackout dates (stored calendar date)."""
    blackout = [F.lit(d).cast("date") for d in cfg.blackout_dates]
    return credit_cases.where(control_match(cfg) & ~calendar_date("created_at").isin(*blackout))


def unexposed(cases: DataFrame, audit_log: DataFrame, prior_test_cases: DataFrame) -> DataFrame:
    """Case rows whose seller is not exposed; a NULL seller is never exposed.

    The exposed sellers are made distinct first, so a busy seller's audit rows never meet in one task.
    """
    return cases.join(_exposed_tokens(audit_log, prior_test_cases).distinct(), "user_token", "left_anti")


def first_control_per_seller(eligible: DataFrame) -> DataFrame:
    """Each seller's earliest eligible case, ties to the lowest case id; NULL sellers form one group."""
    first = F.min(F.struct("created_at", "case_id")).alias("first")
    return eligible.groupBy("user_token").agg(first).select(
        "user_token", F.col("first.case_id").alias("case_id"), F.col("first.created_at").alias("created_at")
    )


def control_cohort(
    credit_cases: DataFrame, audit_log: DataFrame, prior_test_cases: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Control arm: each unexposed seller's first eligible control-type case, dated in the target zone."""
    firsts = first_control_per_seller(unexposed(control_candidates(credit_cases, cfg), audit_log, prior_test_cases))
    return firsts.select(
        "case_id",
        F.lit("control").alias("case_type"),
        F.lit(0).alias("rule_flagged"),
        calendar_date(convert_zone("created_at", cfg.source_tz, cfg.target_tz)).alias("case_date"),
    )


def control_case_utc_dates(credit_cases: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Local and converted calendar dates of every distinct control-type (case, time)."""
    blackout = [F.lit(d).cast("date") for d in cfg.blackout_dates]
    local = calendar_date("created_at")
    return (
        credit_cases.where(control_match(cfg))
        .select("case_id", "created_at")
        .distinct()
        .select(
            "case_id",
            "created_at",
            local.alias("local_date"),
            calendar_date(convert_zone("created_at", cfg.source_tz, cfg.target_tz)).alias("utc_date"),
            local.isin(*blackout).cast("int").alias("in_blackout"),
        )
    )


def control_exclusion_report(
    credit_cases: DataFrame, audit_log: DataFrame, prior_test_cases: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cases and sellers left after each control rule, cumulatively, plus the NULL-seller count."""
    typed = credit_cases.where(control_match(cfg))
    outside = control_candidates(credit_cases, cfg)
    kept = unexposed(outside, audit_log, prior_test_cases)
    firsts = first_control_per_seller(kept)

    def counts(df: DataFrame, step: str) -> DataFrame:
        return df.agg(
            F.count_distinct("case_id").alias("cases"), F.count_distinct("user_token").alias("sellers")
        ).select(F.lit(step).alias("step"), "cases", "sellers")

    null_row = firsts.where(F.col("user_token").isNull()).agg(F.count_distinct("case_id").alias("cases")).select(
        F.lit("null_seller").alias("step"), "cases", F.lit(0).cast("bigint").alias("sellers")
    )
    parts = [
        counts(typed, "control_type"),
        counts(outside, "outside_blackout"),
        counts(kept, "unexposed"),
        counts(firsts, "first_per_seller"),
        null_row,
    ]
    return reduce(DataFrame.unionByName, parts)


# -- the study population ------------------------------------------------------------
def combine_arms(*arms: DataFrame) -> DataFrame:
    """Stacks the arms by column name; a case present in two arms stays twice."""
    return reduce(DataFrame.unionByName, [a.select(*COHORT_COLUMNS) for a in arms])


def combined_cohort(
    audit_log: DataFrame, credit_cases: DataFrame, prior_test_cases: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    return combine_arms(
        tagged_cohort(audit_log, credit_cases, cfg), control_cohort(credit_cases, audit_log, prior_test_cases, cfg)
    )


def attach_case_actions(population: DataFrame, case_actions: DataFrame) -> DataFrame:
    """Left join of cohort cases to their action rows; a case with none keeps one NULL-filled row."""
    actions = case_actions.select("case_id", *ACTION_COLUMNS)
    return population.join(actions, "case_id", "left").select(*COHORT_COLUMNS, *ACTION_COLUMNS)


def unmatched_cohort_cases(population: DataFrame, case_actions: DataFrame) -> DataFrame:
    """Cohort rows whose case has no action row at all."""
    return population.join(case_actions.select("case_id"), "case_id", "left_anti").select(*COHORT_COLUMNS)


def seller_rollup(case_rows: DataFrame) -> DataFrame:
    """One row per (seller, arm): each milestone's min or max taken separately, NULLs skipped.

    Cases with no action row have a NULL seller and form one group per arm.
    """
    return case_rows.groupBy("user_token", "case_type").agg(
        F.max("rule_flagged").alias("rule_flagged"),
        F.min("case_date").alias("case_date"),
        F.min("case_created_at").alias("case_created_at"),
        F.max("case_closed_at").alias("case_closed_at"),
        F.min("min_freeze_at").alias("min_freeze_at"),
        F.min("reserve_enabled_at").alias("reserve_enabled_at"),
        F.max("ssp_request_type").alias("ssp_request_type"),
        F.min("ssp_sent_at").alias("ssp_sent_at"),
        F.min("ssp_first_response_at").alias("ssp_first_response_at"),
    ).select(*ROLLUP_COLUMNS)


def cohort_overlap_sellers(rollup: DataFrame) -> DataFrame:
    """Sellers with a roll-up row in both arms, their two case dates and whether anchors share a day."""
    is_test = F.col("case_type") == "test"
    is_control = F.col("case_type") == "control"
    both = (
        rollup.where(F.col("user_token").isNotNull())
        .groupBy("user_token")
        .agg(
            F.max(is_test.cast("int")).alias("in_test"),
            F.max(is_control.cast("int")).alias("in_control"),
            F.min(F.when(is_test, F.col("case_date"))).alias("test_case_date"),
            F.min(F.when(is_control, F.col("case_date"))).alias("control_case_date"),
            F.min(F.when(is_test, calendar_date("case_created_at"))).alias("test_day"),
            F.min(F.when(is_control, calendar_date("case_created_at"))).alias("control_day"),
        )
        .where((F.col("in_test") == 1) & (F.col("in_control") == 1))
    )
    return both.select(
        "user_token",
        "test_case_date",
        "control_case_date",
        F.when(F.col("test_day") == F.col("control_day"), 1).otherwise(0).alias("same_anchor_day"),
    )


# -- case-record views -------------------------------------------------------------------
def first_case_per_seller(credit_cases: DataFrame) -> DataFrame:
    """Each non-NULL seller's earliest case row; ties to lowest case id, then smallest type, NULL last."""
    key = F.struct(
        "created_at", "case_id", F.col("original_case_type").isNull().alias("type_missing"), "original_case_type"
    )
    return (
        credit_cases.where(F.col("user_token").isNotNull())
        .groupBy("user_token")
        .agg(F.min(key).alias("first"))
        .select(
            "user_token",
            F.col("first.case_id").alias("case_id"),
            F.col("first.original_case_type").alias("original_case_type"),
            F.col("first.created_at").alias("created_at"),
        )
    )


def case_type_pattern_audit(credit_cases: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct case-type spelling, its row and case counts, and which arm pattern it matches."""
    return credit_cases.groupBy("original_case_type").agg(
        F.count(F.lit(1)).alias("case_rows"),
        F.count_distinct("case_id").alias("distinct_cases"),
    ).select(
        "original_case_type",
        "case_rows",
        "distinct_cases",
        F.coalesce(rule_match(cfg).cast("int"), F.lit(0)).alias("matches_rule"),
        F.coalesce(control_match(cfg).cast("int"), F.lit(0)).alias("matches_control"),
    )
