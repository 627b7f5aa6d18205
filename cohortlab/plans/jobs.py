"""Runnable jobs: each takes a Spark session and the folder holding the seven
input tables, and returns the job's result as a DataFrame.

Jobs that only compute return lazy DataFrames.  Jobs that store tables write
them through ``TableStore`` under the session's shared folder and return
what was written, read back.
"""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.operators import backtests, checks, cohorts, facts, models, near_tags, outcomes, peers, reviews, stats, summaries, windows
from cohortlab.plans import readouts, sharing, studies
from cohortlab.sources import exports
from cohortlab.sources.store import TableStore, input_tag, settle, shared_root
from cohortlab.sources.tables import StudyInputs, load_inputs, read_input

COHORT_TABLES = ("audit_log", "credit_cases", "prior_test_cases", "case_actions")


def _inputs(spark: SparkSession, data_dir: str, *tables: str) -> StudyInputs:
    return load_inputs(spark, data_dir, tables or None)


def _population(spark: SparkSession, data_dir: str, cfg: StudyConfig) -> studies.Population:
    return studies.build_population(_inputs(spark, data_dir, *COHORT_TABLES), cfg)


# -- audit-trail and case-record views ---------------------------------------------
def tagged_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.tagged_case_ids(_inputs(spark, data_dir, "audit_log").audit_log)


def excluded_origin_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.excluded_origin_case_ids(_inputs(spark, data_dir, "audit_log").audit_log)


def rule_flagged_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.rule_flagged_case_ids(_inputs(spark, data_dir, "credit_cases").credit_cases)


def tagged_unexcluded_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.tagged_unexcluded_cases(_inputs(spark, data_dir, "audit_log").audit_log)


def audit_case_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, "audit_log", "credit_cases")
    return cohorts.audit_case_rule_flags(i.audit_log, i.credit_cases)


def case_first_token_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.case_first_token_date(_inputs(spark, data_dir, "audit_log").audit_log)


def exposed_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, "audit_log", "prior_test_cases")
    return cohorts.exposed_sellers(i.audit_log, i.prior_test_cases)


def first_case_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.first_case_per_seller(_inputs(spark, data_dir, "credit_cases").credit_cases)


def control_case_utc_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.control_case_utc_dates(_inputs(spark, data_dir, "credit_cases").credit_cases)


def case_type_pattern_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.case_type_pattern_audit(_inputs(spark, data_dir, "credit_cases").credit_cases)


def control_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, "audit_log", "credit_cases", "prior_test_cases")
    return cohorts.control_exclusion_report(i.credit_cases, i.audit_log, i.prior_test_cases)


def mistyped_tag_cases(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cases that the study misses because the tag in their comments has a typing error."""
    return near_tags.mistyped_tag_cases(_inputs(spark, data_dir, "audit_log").audit_log, cfg)


def distinct_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = _inputs(spark, data_dir, "audit_log").audit_log
    return TableStore(spark).write(audit.dropDuplicates(["audit_id"]), "distinct_audit_rows")


# -- cohort chain ---------------------------------------------------------------------
def tagged_cohort(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _population(spark, data_dir, cfg).tagged


def control_cohort(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _population(spark, data_dir, cfg).control


def combined_cohort(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _population(spark, data_dir, cfg).combined


def cohort_case_actions(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _population(spark, data_dir, cfg).case_rows


def seller_rollup(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _population(spark, data_dir, cfg).rollup


def unmatched_cohort_cases(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    i = _inputs(spark, data_dir, *COHORT_TABLES)
    return cohorts.unmatched_cohort_cases(studies.build_population(i, cfg).combined, i.case_actions)


def cohort_overlap_sellers(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cohorts.cohort_overlap_sellers(_population(spark, data_dir, cfg).rollup)


def case_outcome_flags(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return outcomes.case_outcome_flags(_population(spark, data_dir, cfg).rollup)


def request_outcome_flags(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return outcomes.request_outcome_flags(_population(spark, data_dir, cfg).rollup, cfg)


# -- case action views --------------------------------------------------------------------
def case_action_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.case_action_flags(_inputs(spark, data_dir, "case_actions").case_actions)


def ssp_response_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.ssp_response_days(_inputs(spark, data_dir, "case_actions").case_actions)


def case_action_seller_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.case_action_seller_span(_inputs(spark, data_dir, "case_actions").case_actions)


def case_actions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the folder's case actions into its stored current table; of each case the newest load stays."""
    store, name = TableStore(spark), f"case_actions_current-{input_tag(data_dir)}"
    rows = _inputs(spark, data_dir, "case_actions").case_actions
    if store.exists(name):
        rows = rows.unionByName(store.read(name))
    return store.write(outcomes.latest_per_case(rows), name)


# -- fact views -----------------------------------------------------------------------------
def daily_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.daily_chargebacks(_inputs(spark, data_dir, "chargebacks").chargebacks)


def chargeback_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.chargeback_lag_profile(_inputs(spark, data_dir, "chargebacks").chargebacks)


def seller_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.seller_daily_volume(_inputs(spark, data_dir, "daily_payments").daily_payments)


def seller_daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.seller_daily_profit(_inputs(spark, data_dir, "daily_profit").daily_profit)


def seller_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.seller_monthly_volume(_inputs(spark, data_dir, "daily_payments").daily_payments)


def seller_lifetime_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, "daily_payments", "chargebacks")
    return facts.seller_lifetime_dollars(i.daily_payments, i.chargebacks)


def approx_sellers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.approx_sellers_by_month(_inputs(spark, data_dir, "daily_payments").daily_payments)


def heavy_hitter_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.heavy_hitter_sellers(_inputs(spark, data_dir, "daily_payments").daily_payments)


def fact_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, "daily_payments", "chargebacks", "daily_profit")
    return facts.fact_key_skew(i.daily_payments, i.chargebacks, i.daily_profit)


def duplicate_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles repeats in each fact table and stores each table deduplicated, with its removed copies.

    Each stored row has the number of times it occurred as ``_copies``.  The
    profile and the removed copies are taken from there, so a fact table is
    grouped and written only once.
    """
    from functools import reduce

    store = TableStore(spark)
    i = _inputs(spark, data_dir, "daily_payments", "chargebacks", "daily_profit")
    profiles = []
    for name in ("daily_payments", "chargebacks", "daily_profit"):
        counted = store.write(facts.row_copies(i.table(name)), f"deduplicated/{name}")
        store.write(facts.removed_copies(counted), f"quarantine/{name}_copies")
        profiles.append(facts.duplicate_profile(counted, name))
    return reduce(DataFrame.unionByName, profiles)


# -- windows and studies -----------------------------------------------------------------------
def pre_post_metrics(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    i = _inputs(spark, data_dir, "case_actions", "daily_payments")
    return windows.pre_post_metrics(i.case_actions, i.daily_payments, cfg)


def _case_feed_job(spark, data_dir, cfg, *feeds) -> DataFrame:
    """The case study with the window sums of some fact tables only; the others are not read."""
    i = _inputs(spark, data_dir, *COHORT_TABLES, *(feed.name for feed in feeds))
    flags = outcomes.case_outcome_flags(studies.build_population(i, cfg).rollup)
    return studies.case_windows(flags, i, feeds, cfg)


def _request_feed_job(spark, data_dir, feed, cfg) -> DataFrame:
    i = _inputs(spark, data_dir, *COHORT_TABLES, feed.name)
    flags = outcomes.request_outcome_flags(studies.build_population(i, cfg).rollup, cfg)
    return studies.request_windows(flags, i, (feed,), cfg)


def case_volume_windows(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _case_feed_job(spark, data_dir, cfg, windows.PAYMENTS)


def case_loss_windows(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _case_feed_job(spark, data_dir, cfg, windows.CHARGEBACKS)


def case_profit_windows(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _case_feed_job(spark, data_dir, cfg, windows.PROFIT)


def request_volume_windows(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _request_feed_job(spark, data_dir, windows.PAYMENTS, cfg)


def request_loss_windows(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _request_feed_job(spark, data_dir, windows.CHARGEBACKS, cfg)


def request_profit_windows(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _request_feed_job(spark, data_dir, windows.PROFIT, cfg)


def anchor_band_payments(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    i = _inputs(spark, data_dir, *COHORT_TABLES, "daily_payments")
    flags = outcomes.case_outcome_flags(studies.build_population(i, cfg).rollup)
    reach = max(cfg.horizons)
    return windows.anchor_band_rows(flags, i.daily_payments, "case_created_at", -reach, reach + 1, cfg)


def event_study_panel(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily volume per arm at each offset within the widest window around case creation, for event-study plots."""
    i = _inputs(spark, data_dir, *COHORT_TABLES, "daily_payments")
    flags = outcomes.case_outcome_flags(studies.build_population(i, cfg).rollup)
    reach = max(cfg.horizons)
    return windows.event_panel(flags, i.daily_payments, "case_created_at", -reach, reach + 1, cfg)


def _stored_study(spark: SparkSession, data_dir: str, cfg: StudyConfig, name: str) -> DataFrame:
    """Replaces the folder's stored study, and beside it the reconciliation counts of the stages it came from."""
    i, store = _inputs(spark, data_dir), TableStore(spark)
    pop = studies.build_population(i, cfg, settled=True)
    stored = store.write(getattr(studies, name)(i, cfg, pop.rollup), f"{name}-{input_tag(data_dir)}")
    stages = {"combined_cohort": pop.combined, "cohort_case_actions": pop.case_rows, "seller_rollup": pop.rollup, name: stored}
    store.write(checks.stage_reconciliation(stages), f"{name}-stages-{input_tag(data_dir)}")
    return stored


def case_study(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outcome flags and money windows around each seller's case creation, stored and read back."""
    return _stored_study(spark, data_dir, cfg, "case_study")


def request_study(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Response flags and money windows around each seller's first request, stored and read back."""
    return _stored_study(spark, data_dir, cfg, "request_study")


def _flags(rollup: DataFrame, cfg: StudyConfig) -> tuple[DataFrame, DataFrame]:
    """The flag tables that the case study and the request study start from."""
    return outcomes.case_outcome_flags(rollup), outcomes.request_outcome_flags(rollup, cfg)


def stage_reconciliation(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    i = _inputs(spark, data_dir)
    pop = studies.build_population(i, cfg, settled=True)
    case, request = studies.both_studies(i, *_flags(pop.rollup, cfg), cfg)
    return checks.stage_reconciliation(
        {
            "combined_cohort": pop.combined,
            "cohort_case_actions": pop.case_rows,
            "seller_rollup": pop.rollup,
            "case_study": case,
            "request_study": request,
        }
    )


# -- analysis of the studies ---------------------------------------------------------------------
def _both_studies(spark: SparkSession, data_dir: str, cfg: StudyConfig) -> tuple[DataFrame, DataFrame]:
    i = _inputs(spark, data_dir)
    return studies.both_studies(i, *_flags(settle(studies.build_population(i, cfg).rollup), cfg), cfg)


def _settled_studies(spark: SparkSession, data_dir: str, cfg: StudyConfig) -> tuple[DataFrame, DataFrame]:
    """Both studies stored once, for jobs that read them several times (actions before the result, model fits)."""
    cs, rs = _both_studies(spark, data_dir, cfg)
    return settle(cs), settle(rs)


def _case_study_only(spark: SparkSession, data_dir: str, cfg: StudyConfig) -> DataFrame:
    return studies.case_study(_inputs(spark, data_dir), cfg)


def _request_study_only(spark: SparkSession, data_dir: str, cfg: StudyConfig) -> DataFrame:
    return studies.request_study(_inputs(spark, data_dir), cfg)


def monthly_case_counts(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.monthly_case_counts(case_outcome_flags(spark, data_dir, cfg))


def arm_outcome_summary(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.arm_outcome_summary(case_outcome_flags(spark, data_dir, cfg))


def request_type_summary(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.request_type_summary(request_outcome_flags(spark, data_dir, cfg))


def _current_case_rows(spark: SparkSession, data_dir: str, cfg: StudyConfig) -> DataFrame:
    """The cohort's cases with the newest load of each case's actions, so a restated case counts once."""
    i = _inputs(spark, data_dir, *COHORT_TABLES)
    return cohorts.attach_case_actions(studies.build_population(i, cfg).combined, outcomes.latest_per_case(i.case_actions))


def freeze_duration_summary(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.freeze_duration_summary(_current_case_rows(spark, data_dir, cfg))


def reviewed_status_outcomes(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.reviewed_status_outcomes(_current_case_rows(spark, data_dir, cfg), cfg)


def repeat_case_rates(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    i = _inputs(spark, data_dir, *COHORT_TABLES)
    flags = outcomes.case_outcome_flags(studies.build_population(i, cfg).rollup)
    return summaries.repeat_case_rates(flags, i.credit_cases, cfg)


def response_time_histogram(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.response_time_histogram(request_outcome_flags(spark, data_dir, cfg))


def response_survival_curve(
    spark: SparkSession, data_dir: str, censor_date: str = "2024-06-30", cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    return summaries.response_survival_curve(request_outcome_flags(spark, data_dir, cfg), censor_date)


def approx_response_day_quantiles(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.approx_response_day_quantiles(request_outcome_flags(spark, data_dir, cfg))


def window_coverage(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    i = _inputs(spark, data_dir, *COHORT_TABLES, "daily_payments")
    flags = outcomes.case_outcome_flags(studies.build_population(i, cfg).rollup)
    return summaries.window_coverage(flags, i.daily_payments, cfg)


def arm_metric_means(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.arm_metric_means(*_both_studies(spark, data_dir, cfg), cfg)


def seller_metric_changes(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.seller_metric_changes(*_both_studies(spark, data_dir, cfg), cfg)


def diff_in_diff_effects(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.diff_in_diff_effects(*_both_studies(spark, data_dir, cfg), cfg)


def study_group_effects(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Effects between rule, manual and control cases, and between delayed-freeze and optional requests."""
    return summaries.study_group_effects(*_both_studies(spark, data_dir, cfg), cfg)


def monthly_arm_rates(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.monthly_arm_rates(_case_feed_job(spark, data_dir, cfg, windows.PAYMENTS))


def top_loss_sellers(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.top_loss_sellers(_case_feed_job(spark, data_dir, cfg, windows.PAYMENTS, windows.CHARGEBACKS))


def cohort_arm_balance(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.cohort_arm_balance(_case_study_only(spark, data_dir, cfg), cfg)


def approx_change_quantiles(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return summaries.approx_change_quantiles(_case_feed_job(spark, data_dir, cfg, windows.PAYMENTS))


def stratified_cohort_sample(
    spark: SparkSession, data_dir: str, seed: int = 42, cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    return summaries.stratified_sample(case_outcome_flags(spark, data_dir, cfg), 0.1, seed)


def matched_control_pairs(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return stats.matched_control_pairs(settle(_case_feed_job(spark, data_dir, cfg, windows.PAYMENTS)))


def bootstrap_effect_intervals(
    spark: SparkSession, data_dir: str, seed: int = 20240630, cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    cs, rs = _settled_studies(spark, data_dir, cfg)
    effects = summaries.diff_in_diff_effects(cs, rs, cfg)
    return stats.bootstrap_effect_intervals(effects, cs, rs, 1000, seed, cfg)


def permutation_effect_test(
    spark: SparkSession, data_dir: str, seed: int = 8675309, cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    cs, rs = _settled_studies(spark, data_dir, cfg)
    effects = summaries.diff_in_diff_effects(cs, rs, cfg)
    return stats.permutation_effect_test(effects, cs, rs, 1000, seed, 256, cfg)


def response_model(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return models.response_model(settle(_request_study_only(spark, data_dir, cfg)), cfg=cfg)


def propensity_matched_controls(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return models.propensity_matched_controls(settle(_case_study_only(spark, data_dir, cfg)), cfg)


def loss_uplift_model(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return models.loss_uplift_model(settle(_case_study_only(spark, data_dir, cfg)), cfg=cfg)


def study_sensitivity(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The test-versus-control effects under other defensible choices of cohort, actions and facts."""
    return studies.study_sensitivity(_inputs(spark, data_dir), cfg)


def study_readout_history(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The study's effects as they were known at each month end, to see how early they were settled."""
    return readouts.readout_history(_inputs(spark, data_dir), cfg=cfg)


def never_cased_comparison(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each test seller beside all sellers of like volume that never had a case, over the same days."""
    i = _inputs(spark, data_dir, *COHORT_TABLES, "daily_payments", "chargebacks")
    flags = outcomes.case_outcome_flags(studies.build_population(i, cfg).rollup)
    study = studies.case_windows(flags, i, (windows.PAYMENTS, windows.CHARGEBACKS), replace(cfg, horizons=(peers.BEFORE,)))
    return peers.never_cased_comparison(settle(study), i)


# -- the review of cases ---------------------------------------------------------------------------
def _cohort_and_actions(spark: SparkSession, data_dir: str, cfg: StudyConfig) -> tuple[DataFrame, DataFrame]:
    """The cases of both arms, and the newest action row of every case."""
    i = _inputs(spark, data_dir, *COHORT_TABLES)
    return studies.build_population(i, cfg).combined, outcomes.latest_per_case(i.case_actions)


def casing_spike_days(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days on which a rule opened far more cases than usual, candidates for the study's blackout dates."""
    return reviews.casing_spike_days(_inputs(spark, data_dir, "credit_cases").credit_cases, cfg=cfg)


def case_action_paths(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The order of requests, responses, freezes, reserves and closings in each arm, and how long it takes."""
    return reviews.case_action_paths(*_cohort_and_actions(spark, data_dir, cfg))


def request_deadline_report(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Responses measured against the due date that each seller was given."""
    return reviews.request_deadline_report(*_cohort_and_actions(spark, data_dir, cfg), read_input(spark, data_dir, "request_deadlines"))


def review_outcome_study(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """True risk against false positives per arm: cases acted on, and volume and losses around them."""
    facts_of = _inputs(spark, data_dir, "daily_payments", "chargebacks")
    cases = _cohort_and_actions(spark, data_dir, cfg)
    return reviews.review_outcome_study(*cases, read_input(spark, data_dir, "case_outcomes"), facts_of.daily_payments, facts_of.chargebacks, cfg)


def review_backlog(
    spark: SparkSession, data_dir: str, first_day: str = "2023-01-01", last_day: str = "2024-06-30", cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """How many cases were open each day and how old they were, to see whether the rule's cases swamp the reviewers."""
    i = _inputs(spark, data_dir, "case_actions", "credit_cases")
    return reviews.review_backlog(outcomes.latest_per_case(i.case_actions), cohorts.rule_flagged_case_ids(i.credit_cases, cfg), first_day, last_day)


def casing_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a rule on yearly volume and profit would have found the sellers that lost money afterwards."""
    i = _inputs(spark, data_dir, "daily_payments", "daily_profit", "chargebacks", "credit_cases")
    return backtests.casing_rule_backtest(i.daily_payments, i.daily_profit, i.chargebacks, i.credit_cases)


def chargeback_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and final chargebacks of each payment month."""
    return backtests.chargeback_forecast_backtest(_inputs(spark, data_dir, "chargebacks").chargebacks)


def case_triage_model(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scores every case with a stored model of true risk, so that reviewers can leave likely false positives for last."""
    i = _inputs(spark, data_dir, "credit_cases", "daily_payments", "chargebacks")
    cases = settle(models.triage_cases(i.credit_cases, read_input(spark, data_dir, "case_outcomes"), i.daily_payments, i.chargebacks, cfg=cfg))
    model = models.fit_triage(cases)
    if model is not None:
        path = f"{shared_root(spark)}/cohortlab-models/case_triage-{input_tag(data_dir)}/{time.time_ns()}"
        model.save(path)
        model = PipelineModel.load(path)
    return models.score_triage(cases, model)


# -- files for analysts ----------------------------------------------------------------------------
def ordered_case_list(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Writes the cohort's cases and their actions in order of case date and seller, so that two exports compare line by line."""
    rows = _population(spark, data_dir, cfg).case_rows
    order = ["case_date", "user_token", *(c for c in rows.columns if c not in ("case_date", "user_token"))]
    return exports.ordered_export(rows, order, exports.new_folder(spark, f"ordered_case_list-{input_tag(data_dir)}"))


def shareable_study_copy(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Writes the inputs without real tokens and free text, and returns the study's effects computed from that copy."""
    folder = exports.new_folder(spark, f"shareable_study_copy-{input_tag(data_dir)}")
    sharing.write_shareable_copy(_inputs(spark, data_dir), folder, cfg)
    return diff_in_diff_effects(spark, folder, cfg).select("anchor", "measure", "horizon", "test_sellers", "control_sellers", "effect")


# -- jobs that store tables ----------------------------------------------------------------------
def cohort_build(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stores the four case-level stage tables and the seller-by-arm roll-up; returns the stored roll-up."""
    return studies.store_population(TableStore(spark), _inputs(spark, data_dir, *COHORT_TABLES), cfg).rollup


def study_refresh(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Full scheduled run: every stage table and both results stored, then reconciliation counts.

    All seven inputs are read and checked against their declared schemas
    first, so a missing or mistyped input fails the run before anything is
    written.  Each table replaces its previous version atomically.
    """
    store = TableStore(spark)
    i = _inputs(spark, data_dir)
    pop = studies.store_population(store, i, cfg)
    results = studies.store_studies(store, i, pop.rollup, cfg)
    return checks.stage_reconciliation(
        {
            "combined_cohort": pop.combined,
            "cohort_case_actions": pop.case_rows,
            "seller_rollup": pop.rollup,
            "case_study": results["case_study"],
            "request_study": results["request_study"],
        }
    )


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, quarantine and repeat counts per input; quarantined rows are stored per table."""
    from cohortlab.sources.tables import INPUT_SCHEMAS

    store = TableStore(spark)
    frames = {name: read_input(spark, data_dir, name) for name in INPUT_SCHEMAS}
    report, quarantined = checks.validate_inputs(frames)
    for name, rows in quarantined.items():
        store.write(rows, f"quarantine/{name}")
    return report


def result_export(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Writes both study results whole to export folders and counts what was written, read back."""
    from functools import reduce

    from pyspark.sql import functions as F

    store = TableStore(spark)
    cs, rs = _both_studies(spark, data_dir, cfg)
    parts = []
    for name, df in (("case_study", cs), ("request_study", rs)):
        written = store.write(df, f"exports/{name}")
        parts.append(
            written.agg(
                F.count(F.lit(1)).alias("rows_written"),
                F.count_distinct("user_token").alias("distinct_sellers"),
                F.sum(F.col("rule_flagged").cast("bigint")).alias("rule_flagged_sum"),
            ).select(F.lit(name).alias("result_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)
