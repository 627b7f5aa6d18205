"""Outcome and response flags, per seller and arm or per case action row.

All flags are 0/1 integers and never NULL.  Each function is a filter and a
single projection, so it adds no shuffle to the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.functions import (
    after_any_flag,
    any_presence_flag,
    calendar_day_diff,
    month_start,
    presence_flag,
    threshold_flag,
)

CASE_FLAG_COLUMNS = (
    "user_token", "case_type", "rule_flagged", "case_created_at", "case_closed_at", "ssp_sent_at",
    "min_freeze_at", "reserve_enabled_at", "case_month", "ssp_ind", "ssp_completion_ind", "freeze_ind",
    "reserve_ind", "action_ind", "ssp_completion_after_action",
)


def action_flags() -> list[Column]:
    """Freeze, reserve, any-action and response-after-action flags."""
    return [
        presence_flag("min_freeze_at").alias("freeze_ind"),
        presence_flag("reserve_enabled_at").alias("reserve_ind"),
        any_presence_flag("reserve_enabled_at", "min_freeze_at").alias("action_ind"),
        after_any_flag("ssp_first_response_at", "min_freeze_at", "reserve_enabled_at").alias(
            "ssp_completion_after_action"
        ),
    ]


def response_day_columns(thresholds: tuple[int, ...]) -> list[Column]:
    """Signed calendar days from request to first response and the within-N-days flags."""
    days = calendar_day_diff("ssp_sent_at", "ssp_first_response_at")
    return [days.alias("ssp_completion_day")] + [
        threshold_flag(days, n).alias(f"ssp_completion_{n}d") for n in thresholds
    ]


def case_outcome_flags(sellers: DataFrame) -> DataFrame:
    """Seller-arm rows with a case creation time: creation month and six outcome flags."""
    return sellers.where(F.col("case_created_at").isNotNull()).select(
        "user_token", "case_type", "rule_flagged", "case_created_at", "case_closed_at", "ssp_sent_at",
        "min_freeze_at", "reserve_enabled_at",
        month_start("case_created_at").alias("case_month"),
        presence_flag("ssp_sent_at").alias("ssp_ind"),
        presence_flag("ssp_first_response_at").alias("ssp_completion_ind"),
        *action_flags(),
    )


def request_outcome_flags(sellers: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seller-arm rows that were sent a request: request month, response time and flags."""
    return sellers.where(F.col("ssp_sent_at").isNotNull()).select(
        "user_token", "case_type", "rule_flagged", "ssp_request_type", "ssp_sent_at", "ssp_first_response_at",
        "min_freeze_at", "reserve_enabled_at",
        month_start("ssp_sent_at").alias("ssp_month"),
        presence_flag("ssp_first_response_at").alias("ssp_completion_ind"),
        *response_day_columns(cfg.response_thresholds),
        *action_flags(),
    )


def case_action_flags(case_actions: DataFrame) -> DataFrame:
    """The six outcome flags per case action row."""
    return case_actions.select(
        "case_id",
        "loaded_at",
        presence_flag("ssp_sent_at").alias("ssp_ind"),
        presence_flag("ssp_first_response_at").alias("ssp_completion_ind"),
        *action_flags(),
    )


def ssp_response_days(case_actions: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days to first response per case action row that sent a request."""
    return case_actions.where(F.col("ssp_sent_at").isNotNull()).select(
        "case_id", "loaded_at", "ssp_request_type", *response_day_columns(cfg.response_thresholds)
    )


def case_action_seller_span(case_actions: DataFrame) -> DataFrame:
    """Per non-NULL seller: action row count and earliest or latest milestones."""
    return (
        case_actions.where(F.col("user_token").isNotNull())
        .groupBy("user_token")
        .agg(
            F.count(F.lit(1)).alias("case_rows"),
            F.min("case_created_at").alias("first_case_created_at"),
            F.max("case_closed_at").alias("last_case_closed_at"),
            F.min("min_freeze_at").alias("first_freeze_at"),
            F.min("reserve_enabled_at").alias("first_reserve_at"),
            F.max("ssp_request_type").alias("max_request_type"),
        )
    )


def latest_per_case(case_actions: DataFrame) -> DataFrame:
    """The action row with the greatest ``loaded_at`` per case (the current table).

    ``max`` of a struct led by ``loaded_at`` is a partial-aggregating hash
    aggregate, so restated cases never need a sort of all their rows.
    """
    cols = [c for c in case_actions.columns if c not in ("case_id", "loaded_at")]
    latest = F.max(F.struct("loaded_at", *cols)).alias("latest")
    return case_actions.groupBy("case_id").agg(latest).select(
        "case_id", *[F.col(f"latest.{c}").alias(c) for c in cols], F.col("latest.loaded_at").alias("loaded_at")
    )
