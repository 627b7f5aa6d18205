"""Every job with a reference statement returns exactly what the statement returns (DuckDB)."""

import pytest

from cohortlab.plans import jobs, reference_sql
from cohortlab.streaming import streams
from compare import diff

CASES = {
    "tagged_case_ids": jobs.tagged_case_ids,
    "excluded_origin_case_ids": jobs.excluded_origin_case_ids,
    "rule_flagged_case_ids": jobs.rule_flagged_case_ids,
    "tagged_unexcluded_cases": jobs.tagged_unexcluded_cases,
    "audit_case_rule_flags": jobs.audit_case_rule_flags,
    "case_first_token_date": jobs.case_first_token_date,
    "exposed_sellers": jobs.exposed_sellers,
    "first_case_per_seller": jobs.first_case_per_seller,
    "control_case_utc_dates": jobs.control_case_utc_dates,
    "case_type_pattern_audit": jobs.case_type_pattern_audit,
    "distinct_audit_rows": jobs.distinct_audit_rows,
    "case_action_seller_span": jobs.case_action_seller_span,
    "case_actions_current": jobs.case_actions_current,
    "daily_chargebacks": jobs.daily_chargebacks,
    "chargeback_lag_profile": jobs.chargeback_lag_profile,
    "seller_daily_volume": jobs.seller_daily_volume,
    "seller_daily_profit": jobs.seller_daily_profit,
    "seller_monthly_volume": jobs.seller_monthly_volume,
    "seller_lifetime_dollars": jobs.seller_lifetime_dollars,
    "fact_key_skew": jobs.fact_key_skew,
    "duplicate_fact_rows": jobs.duplicate_fact_rows,
    "input_validation": jobs.input_validation,
}

REFERENCE = {name: getattr(reference_sql, f"{name.upper()}_SQL") for name in CASES}

# Jobs whose result is kept in a stored table, with the job that computes the same rows anew.
STORED = {
    "cohort_build": (jobs.cohort_build, jobs.seller_rollup),
    "study_refresh": (jobs.study_refresh, jobs.stage_reconciliation),
    "stream_audit_dedup": (streams.stream_audit_dedup, jobs.distinct_audit_rows),
    "stream_daily_chargebacks": (streams.stream_daily_chargebacks, jobs.daily_chargebacks),
    "stream_daily_volume": (streams.stream_daily_volume, jobs.seller_daily_volume),
    "stream_case_actions_upsert": (streams.stream_case_actions_upsert, jobs.case_actions_current),
    "stream_tagged_cohort": (streams.stream_tagged_cohort, jobs.tagged_cohort),
    "stream_case_volume_windows": (streams.stream_case_volume_windows, jobs.case_volume_windows),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_rows(spark, odd, name):
    assert diff(CASES[name](spark, odd), odd, REFERENCE[name]) == []


@pytest.mark.parametrize("name", ["seller_lifetime_dollars", "chargeback_lag_profile", "exposed_sellers"])
def test_matches_reference_at_sf0_01(spark, sf01, name):
    assert diff(CASES[name](spark, sf01), sf01, REFERENCE[name]) == []


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_jobs_equal_a_fresh_computation(spark, odd, name):
    stored, fresh = (job(spark, odd) for job in STORED[name])
    fresh = fresh.select(stored.columns)
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0
