"""Summaries of the studies against the same figures worked out in pandas from the studies' own rows."""

import datetime as dt

import pandas as pd
import pytest

from cohortlab.operators import outcomes, summaries
from cohortlab.plans import jobs, studies
from cohortlab.sources.store import settle
from cohortlab.sources.tables import load_inputs

MEASURES = {"gpv": "gpv_dllr", "cb": "cb_dllr_pmt_dt", "loss": "loss_dllr_pmt_dt", "gross_profit_processing": "gross_profit_processing_dllr", "gross_profit": "gross_profit_dllr"}


@pytest.fixture(scope="module")
def stages(spark, odd):
    """Spark tables of one run, and the same as pandas."""
    inputs = load_inputs(spark, odd)
    population = studies.build_population(inputs, settled=True)
    flags = [settle(outcomes.case_outcome_flags(population.rollup)), settle(outcomes.request_outcome_flags(population.rollup))]
    both = [settle(df) for df in studies.both_studies(inputs, *flags)]
    tables = {"combined": population.combined, "rollup": population.rollup, "case_flags": flags[0], "request_flags": flags[1], "case": both[0], "request": both[1]}
    return tables, {name: df.toPandas() for name, df in tables.items()}


def sellers(frame: pd.DataFrame) -> pd.DataFrame:
    return frame[frame.user_token.notna()]


def rows(df, *keys: str) -> dict:
    """The result by its key, with None for every missing value."""
    found = [r.asDict() for r in df.collect()]
    assert len({tuple(r[k] for k in keys) for r in found}) == len(found) > 0
    return {tuple(r[k] for k in keys): {c: v for c, v in r.items() if c not in keys} for r in found}


def groups(frame: pd.DataFrame, keys: list[str]) -> dict:
    return {tuple(None if pd.isna(x) else x for x in key): own for key, own in frame.groupby(keys, dropna=False)}


def test_case_counts_and_rates_per_arm(stages):
    spark_tables, tables = stages
    got = rows(summaries.monthly_case_counts(spark_tables["case_flags"]), "case_month", "case_type")
    assert got == {k: {"sellers": len(g), "ssp_sent": g.ssp_ind.sum(), "actions": g.action_ind.sum()} for k, g in groups(tables["case_flags"], ["case_month", "case_type"]).items()}
    got = rows(summaries.arm_outcome_summary(spark_tables["case_flags"]), "case_type", "rule_flagged")
    want = groups(sellers(tables["case_flags"]), ["case_type", "rule_flagged"])
    flags = {"ssp_rate": "ssp_ind", "completion_rate": "ssp_completion_ind", "freeze_rate": "freeze_ind", "reserve_rate": "reserve_ind", "action_rate": "action_ind", "completion_after_action_rate": "ssp_completion_after_action"}
    assert got.keys() == want.keys()
    for key, own in want.items():
        assert got[key] == pytest.approx({"sellers": len(own)} | {name: own[c].mean() for name, c in flags.items()})


def test_response_times_per_request_type(stages):
    spark_tables, tables = stages
    want = groups(sellers(tables["request_flags"]), ["ssp_request_type"])
    got = rows(summaries.request_type_summary(spark_tables["request_flags"]), "ssp_request_type")
    histogram = rows(summaries.response_time_histogram(spark_tables["request_flags"]), "ssp_request_type", "ssp_completion_day")
    curve = rows(summaries.response_survival_curve(spark_tables["request_flags"], "2024-06-30"), "ssp_request_type", "day")
    assert got.keys() == want.keys()
    expected_days, expected_curve = {}, {}
    for (kind,), own in want.items():
        days = own.ssp_completion_day.dropna()
        rates = {"completion_rate": "ssp_completion_ind", "completion_7d_rate": "ssp_completion_7d", "completion_30d_rate": "ssp_completion_30d", "action_rate": "action_ind"}
        assert got[kind,] == pytest.approx({"sellers": len(own), "median_completion_day": days.median() if len(days) else None} | {name: own[c].mean() for name, c in rates.items()})
        expected_days |= {(kind, int(d)): {"sellers": (days == d).sum(), "cumulative_share": (days <= d).mean()} for d in set(days)}
        censored = (pd.Timestamp("2024-06-30") - own.ssp_sent_at.dt.normalize()).dt.days
        times, waiting = own.ssp_completion_day.clip(lower=0).fillna(censored), 1.0
        for day in range(int(times.max()) + 1):
            at_risk, responded = (times >= day).sum(), (own.ssp_completion_day.clip(lower=0) == day).sum()
            waiting *= 1 - responded / at_risk
            expected_curve[kind, day] = {"at_risk": at_risk, "responded": responded, "still_waiting": waiting}
    for found, expected in ((histogram, expected_days), (curve, expected_curve)):
        assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_means_and_balance_of_the_money_windows(stages):
    spark_tables, tables = stages
    got = rows(summaries.arm_metric_means(spark_tables["case"], spark_tables["request"]), "anchor", "case_type", "measure", "horizon")
    expected = {
        (anchor, arm, m, n): {"sellers": len(own), "pre_mean": own[f"pre_{n}d_{c}"].astype(float).mean(), "post_mean": own[f"post_{n}d_{c}"].astype(float).mean()}
        for anchor, study in (("case_created", "case"), ("ssp_sent", "request"))
        for (arm,), own in groups(sellers(tables[study]), ["case_type"]).items()
        for m, c in MEASURES.items()
        for n in (30, 60, 90, 180)
    }
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in expected)
    case = sellers(tables["case"])
    for (metric,), found in rows(summaries.cohort_arm_balance(spark_tables["case"]), "metric").items():
        test, control = (case[case.case_type == arm][metric].astype(float) for arm in ("test", "control"))
        spread = ((test.var() + control.var()) / 2) ** 0.5
        difference = (test.mean() - control.mean()) / spread if spread else None
        assert found == pytest.approx({"test_mean": test.mean(), "control_mean": control.mean(), "test_sd": test.std(), "control_sd": control.std(), "std_mean_diff": difference})


def test_changes_per_seller_and_overlap_of_the_arms(spark, odd, stages):
    spark_tables, tables = stages
    changes = summaries.seller_metric_changes(spark_tables["case"], spark_tables["request"]).toPandas()
    assert len(changes) == 20 * (len(tables["case"]) + len(tables["request"])) and (changes.change_dllr == changes.post_dllr - changes.pre_dllr).all()
    for anchor, study in (("case_created", "case"), ("ssp_sent", "request")):
        for m, c in MEASURES.items():
            own = changes[(changes.anchor == anchor) & (changes.measure == m) & (changes.horizon == 60)]
            assert sorted(own.pre_dllr) == sorted(tables[study][f"pre_60d_{c}"]) and sorted(own.post_dllr) == sorted(tables[study][f"post_60d_{c}"])
    arms = {arm: own.set_index("user_token") for (arm,), own in groups(sellers(tables["rollup"]), ["case_type"]).items()}
    both = arms["test"].join(arms["control"], how="inner", lsuffix="_t", rsuffix="_c")
    same = (both.case_created_at_t.dt.normalize() == both.case_created_at_c.dt.normalize()).astype(int)
    expected = {(u,): {"test_case_date": t, "control_case_date": c, "same_anchor_day": s} for u, t, c, s in zip(both.index, both.case_date_t, both.case_date_c, same)}
    got = {(r.user_token,): {c: v for c, v in r.asDict().items() if c != "user_token"} for r in jobs.cohort_overlap_sellers(spark, odd).collect()}
    assert got == expected


def test_cases_without_actions_and_coverage_of_the_windows(spark, odd, stages):
    tables = stages[1]
    inputs = load_inputs(spark, odd, ("case_actions", "daily_payments"))
    known = {r.case_id for r in inputs.case_actions.select("case_id").distinct().collect()}
    combined = tables["combined"]
    got = jobs.unmatched_cohort_cases(spark, odd).toPandas()
    assert sorted(zip(got.case_id, got.case_type)) == sorted((c, t) for c, t in zip(combined.case_id, combined.case_type) if c not in known)
    last = inputs.daily_payments.agg({"payment_date": "max"}).first()[0]
    covered = jobs.window_coverage(spark, odd).collect()
    assert len(covered) == len(tables["case_flags"])
    for r in covered:
        if r.anchor_date:
            days = min(181, max(0, (last - r.anchor_date) // dt.timedelta(days=1)))
            assert (r.last_fact_date, r.post_days_observed_180, r.post_180_complete) == (last, days, int(days == 181))
