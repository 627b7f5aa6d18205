"""The two end-to-end studies and the stage tables they are built from.

``build_population`` runs the cohort chain once (test arm, control arm,
union, action join, seller roll-up).  Both studies start from its roll-up
and do not depend on each other, so a caller that needs both (the scheduled
refresh) computes the population once and feeds it to both.

Each study is its flag table plus 40 window sums: one ``pre_post_windows``
call with all three fact feeds, i.e. one scan of each fact table and one
join, instead of a chain of three joins that would repeat the upstream plan.
A job that needs both studies takes them from ``both_studies``, which sums
the facts around both sets of anchors in the same scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.operators import cohorts, outcomes, summaries, windows
from cohortlab.sources.store import settle
from cohortlab.sources.tables import StudyInputs


@dataclass(frozen=True)
class Population:
    """The case-level stage tables and the seller-by-arm roll-up of one run."""

    tagged: DataFrame
    control: DataFrame
    combined: DataFrame
    case_rows: DataFrame
    rollup: DataFrame


def build_population(inputs: StudyInputs, cfg: StudyConfig = DEFAULT_CONFIG, settled: bool = False) -> Population:
    """The stage tables of one run, lazy; ``settled`` checkpoints each stage and builds the next from it.

    A job that uses several stages, or both studies, should settle the
    population: otherwise every use recomputes the chain from the audit log.
    """
    keep = settle if settled else (lambda df: df)
    tagged = cohorts.tagged_cohort(inputs.audit_log, inputs.credit_cases, cfg)
    control = cohorts.control_cohort(inputs.credit_cases, inputs.audit_log, inputs.prior_test_cases, cfg)
    combined = keep(cohorts.combine_arms(tagged, control))
    case_rows = keep(cohorts.attach_case_actions(combined, inputs.case_actions))
    rollup = keep(cohorts.seller_rollup(case_rows))
    return Population(tagged, control, combined, case_rows, rollup)


def fact_feeds(inputs: StudyInputs, which: tuple[windows.FactFeed, ...] = windows.ALL_FEEDS) -> dict:
    return {feed: inputs.table(feed.name) for feed in which}


def case_windows(
    flags: DataFrame, inputs: StudyInputs, which: tuple[windows.FactFeed, ...], cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Window sums around ``case_created_at`` appended to case outcome flag rows."""
    return windows.pre_post_windows(flags, "case_created_at", fact_feeds(inputs, which), cfg)


def request_windows(
    flags: DataFrame, inputs: StudyInputs, which: tuple[windows.FactFeed, ...], cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Window sums around ``ssp_sent_at`` appended to request outcome flag rows."""
    return windows.pre_post_windows(flags, "ssp_sent_at", fact_feeds(inputs, which), cfg)


def case_study(
    inputs: StudyInputs, cfg: StudyConfig = DEFAULT_CONFIG, rollup: DataFrame | None = None
) -> DataFrame:
    """Test-versus-control table: 15 outcome columns and 40 window sums around case creation."""
    rollup = rollup if rollup is not None else build_population(inputs, cfg).rollup
    return case_windows(outcomes.case_outcome_flags(rollup), inputs, windows.ALL_FEEDS, cfg)


def request_study(
    inputs: StudyInputs, cfg: StudyConfig = DEFAULT_CONFIG, rollup: DataFrame | None = None
) -> DataFrame:
    """Request-type table: 17 response columns and 40 window sums around the request being sent."""
    rollup = rollup if rollup is not None else build_population(inputs, cfg).rollup
    return request_windows(outcomes.request_outcome_flags(rollup, cfg), inputs, windows.ALL_FEEDS, cfg)


def both_studies(inputs: StudyInputs, case_flags: DataFrame, request_flags: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """The case study and the request study of their flag tables; each fact table is scanned once for both."""
    cohorts_of = [(case_flags, "case_created_at"), (request_flags, "ssp_sent_at")]
    case, request = windows.pre_post_windows_together(cohorts_of, fact_feeds(inputs), cfg)
    return case, request


def study_sensitivity(inputs: StudyInputs, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The case study's effects under six variants that each change one choice, to see which effects survive.

    The four variants that only change the cohort share one pass over the fact tables.
    """
    tagged = cohorts.tagged_cohort(inputs.audit_log, inputs.credit_cases, cfg).select("case_id")
    variants = {
        "base": (inputs, cfg),
        "no_blackout": (inputs, replace(cfg, blackout_dates=())),
        "current_exposure": (replace(inputs, prior_test_cases=inputs.prior_test_cases.unionByName(tagged)), cfg),
        "latest_actions": (replace(inputs, case_actions=outcomes.latest_per_case(inputs.case_actions)), cfg),
    }
    flags = settle(reduce(DataFrame.unionByName, [
        outcomes.case_outcome_flags(build_population(i, c).rollup).withColumn("variant", F.lit(name)) for name, (i, c) in variants.items()
    ]))
    studies = settle(case_windows(flags, inputs, windows.ALL_FEEDS, cfg))
    base = F.col("variant") == "base"
    once = replace(inputs, **{feed.name: inputs.table(feed.name).distinct() for feed in windows.ALL_FEEDS})
    distinct = case_windows(flags.where(base), once, windows.ALL_FEEDS, cfg).withColumn("variant", F.lit("distinct_facts"))
    trimmed = summaries.without_largest(studies.where(base), "pre_180d_gpv_dllr").withColumn("variant", F.lit("without_largest"))
    effects = summaries.arm_effects(studies.unionByName(distinct).unionByName(trimmed), "variant", cfg=cfg)
    return effects.drop("test_mean_change", "control_mean_change")


def store_population(store, inputs: StudyInputs, cfg: StudyConfig = DEFAULT_CONFIG) -> Population:
    """Builds the population stage by stage, storing each stage and reading the next one from it.

    Each stored table replaces its previous version atomically, and every
    stage after the first starts from the stored copy of the one before, so
    lineage is cut at each stage and no stage is computed twice.
    """
    tagged = store.write(cohorts.tagged_cohort(inputs.audit_log, inputs.credit_cases, cfg), "tagged_cohort")
    control = store.write(
        cohorts.control_cohort(inputs.credit_cases, inputs.audit_log, inputs.prior_test_cases, cfg), "control_cohort"
    )
    combined = store.write(cohorts.combine_arms(tagged, control), "combined_cohort")
    case_rows = store.write(cohorts.attach_case_actions(combined, inputs.case_actions), "cohort_case_actions")
    rollup = store.write(cohorts.seller_rollup(case_rows), "seller_rollup")
    return Population(tagged, control, combined, case_rows, rollup)


def store_studies(store, inputs: StudyInputs, rollup: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> dict:
    """Stores both flag tables and both study results; returns every stored table by name."""
    case_flags = store.write(outcomes.case_outcome_flags(rollup), "case_outcome_flags")
    request_flags = store.write(outcomes.request_outcome_flags(rollup, cfg), "request_outcome_flags")
    case, request = both_studies(inputs, case_flags, request_flags, cfg)
    case, request = store.write(case, "case_study"), store.write(request, "request_study")
    return {
        "case_outcome_flags": case_flags,
        "request_outcome_flags": request_flags,
        "case_study": case,
        "request_study": request,
    }
