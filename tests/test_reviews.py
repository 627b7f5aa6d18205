"""Reports on the review of cases, and the backtests, on small tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import action, day, table, ts
from cohortlab.operators import backtests, models, reviews, summaries
from cohortlab.operators.outcomes import latest_per_case
from cohortlab.plans import jobs
from cohortlab.sources.tables import load_inputs


def _opened(case_id, on, kind="rule_test"):
    return {"case_id": case_id, "user_token": f"S{case_id}", "original_case_type": kind, "created_at": ts(f"{on} 10:00:00")}


@pytest.fixture(scope="module")
def cohort(spark):
    return spark.createDataFrame([(1, "test", 1), (2, "test", 0), (3, "control", 0), (4, "test", 0)], "case_id long, case_type string, rule_flagged int")


def test_a_burst_of_cases_is_a_spike(spark):
    cases = [_opened(i, "2023-02-09") for i in range(5)] + [_opened(10, "2023-02-07"), _opened(11, "2023-02-11"), _opened(11, "2023-02-12")]
    cases += [_opened(20, "2023-05-01", "Rule_test"), _opened(21, "2023-05-01", None)]
    rows = {r.day.isoformat(): r for r in reviews.casing_spike_days(table(spark, "credit_cases", cases)).collect()}
    # The case of two rows counts on its first day, so the type's days run from the 7th to the 11th.
    assert {d: (r.cases, r.baseline, r.spike, r.in_blackout) for d, r in rows.items()} == {
        "2023-02-07": (1, 0.5, 0, 0), "2023-02-09": (5, 0.5, 1, 1), "2023-02-11": (1, 0.5, 0, 0),
    }


def test_a_single_day_has_no_baseline(spark):
    (row,) = reviews.casing_spike_days(table(spark, "credit_cases", [_opened(i, "2023-03-01") for i in range(9)])).collect()
    assert (row.cases, row.baseline, row.spike) == (9, None, 0)


def test_paths_follow_the_newest_load_and_break_ties_in_step_order(spark, cohort):
    actions = table(spark, "case_actions", [
        action(1, "A", None, case_closed_at="2023-01-09 00:00:00", loaded_at="2023-02-01 00:00:00"),
        action(1, "A", None, ssp_sent_at="2023-01-02 00:00:00", min_freeze_at="2023-01-02 00:00:00", case_closed_at="2023-01-05 01:00:00", loaded_at="2023-03-01 00:00:00"),
        action(2, "B", None),
        action(3, "C", None, min_freeze_at="2023-01-02 00:00:00"),
    ])
    rows = {(r.case_type, r.path): (r.cases, r.share, r.median_days) for r in reviews.case_action_paths(cohort, latest_per_case(actions)).collect()}
    assert rows == {("test", "sent>frozen>closed"): (1, 0.5, 3.0), ("test", ""): (1, 0.5, None), ("control", "frozen"): (1, 1.0, 0.0)}


def test_requests_are_measured_against_the_last_due_date(spark, cohort):
    sent = {"ssp_sent_at": "2023-01-01 00:00:00", "ssp_request_type": "optional"}
    actions = table(spark, "case_actions", [
        action(1, "A", None, ssp_token="r1", ssp_first_response_at="2023-01-10 12:00:00", **sent),
        action(2, "B", None, ssp_token="r2", min_freeze_at="2023-01-02 00:00:00", **sent),
        action(3, "C", None, ssp_token=None, **sent),
        action(4, "D", None, ssp_token="r4", ssp_first_response_at="2023-01-06 00:00:01", **sent),
    ])
    due = [("r1", "2023-01-05", "2023-01-01"), ("r1", "2023-01-12", "2023-01-04"), ("r2", "2023-01-05", "2023-01-01"), ("r2", "2023-01-05", "2023-01-01"), ("r4", "2023-01-06", "2023-01-01")]
    deadlines = spark.createDataFrame(due, "ssp_token string, due string, set string").select("ssp_token", F.to_timestamp_ntz("due").alias("due_at"), F.to_timestamp_ntz("set").alias("set_at"))
    rows = {r.case_type: r.asDict() for r in reviews.request_deadline_report(cohort, latest_per_case(actions), deadlines).collect()}
    test = rows["test"]
    assert [test[c] for c in ("requests", "no_deadline", "on_time", "late", "missed", "open", "frozen_before_due")] == [3, 0, 1, 1, 1, 0, 1]
    assert test["on_time_rate"] == pytest.approx(1 / 3) and test["mean_days_left"] == 1.0
    assert (rows["control"]["no_deadline"], rows["control"]["on_time_rate"], rows["control"]["mean_days_left"]) == (1, None, None)


def test_money_counts_for_each_case_of_a_seller(spark, cohort):
    actions = table(spark, "case_actions", [action(1, "A", "2023-06-01 09:00:00"), action(2, "A", "2023-06-02 09:00:00", min_freeze_at="2023-06-03 00:00:00")])
    reasons = spark.createDataFrame([(1, "false_positive", "2023-07-01"), (1, " Confirmed_RISK ", "2023-07-02"), (2, None, "2023-07-01")], "case_id long, close_reason string, d string").withColumn("decided_at", F.to_timestamp_ntz("d"))
    pay = table(spark, "daily_payments", [{"user_token": "A", "payment_date": day(d), "unit_token": "U", "gpv_cents": c} for d, c in (("2023-06-02", 100), ("2023-08-31", 10), ("2023-09-01", 1))])
    back = table(spark, "chargebacks", [{"chargeback_id": 1, "user_token": "A", "payment_created_at": ts("2023-06-02 23:00:00"), "disputed_at": ts("2023-07-01 00:00:00"), "chargeback_cents": 9, "loss_cents": 7}])
    rows = {(r.case_type, r.outcome, r.acted, r.cases): tuple(r)[-3:] for r in reviews.review_outcome_study(cohort, latest_per_case(actions), reasons, pay, back).collect()}
    zero = Decimal("0.00")
    assert rows == {
        ("test", "confirmed_risk", 0, 1): (zero, Decimal("1.10"), Decimal("0.07")),
        ("test", "none", 1, 1): (Decimal("1.00"), Decimal("0.11"), zero),
        ("test", "none", 0, 1): (zero, zero, zero),
        ("control", "none", 0, 1): (zero, zero, zero),
    }


def test_rule_backtest_on_the_edges_of_the_year(spark):
    date = dt.date(2023, 6, 30)
    pay = [("A", "2022-07-01", 2_500_000), ("A", "2023-07-01", 400), ("A", "2023-09-30", 50), ("B", "2022-06-30", 9_000_000), ("C", "2023-06-30", None), ("A", "2022-06-30", 99_000_000)]
    got = backtests.casing_rule_backtest(
        table(spark, "daily_payments", [{"user_token": u, "payment_date": day(d), "unit_token": "U", "gpv_cents": c} for u, d, c in pay]),
        table(spark, "daily_profit", [{"user_token": "A", "report_date": day("2023-01-01"), "gross_profit_processing": -1, "gross_profit": 5}]),
        table(spark, "chargebacks", [{"chargeback_id": 1, "user_token": "A", "payment_created_at": ts("2023-09-29 23:59:00"), "disputed_at": ts("2024-01-01 00:00:00"), "chargeback_cents": 9, "loss_cents": 100}]),
        table(spark, "credit_cases", [{"case_id": 1, "user_token": "C", "original_case_type": None, "created_at": ts("2023-06-30 23:00:00")}, {"case_id": 2, "user_token": "A", "original_case_type": None, "created_at": ts("2023-07-01 00:00:00")}]),
        dates=(date,),
    )
    rows = {r.flagged: tuple(r)[2:] for r in got.collect()}
    assert rows == {1: (1, Decimal("4.00"), Decimal("1.00"), 1, 0.25), 0: (1, Decimal("0.00"), Decimal("0.00"), 0, None)}


def test_forecast_carries_young_months_forward(spark):
    def back(i, paid, disputed, cents):
        return {"chargeback_id": i, "user_token": "A", "payment_created_at": ts(f"{paid} 00:00:00"), "disputed_at": ts(f"{disputed} 00:00:00"), "chargeback_cents": cents, "loss_cents": None}

    rows = [back(1, "2024-04-02", "2024-04-20", 100), back(2, "2024-04-02", "2024-05-20", 100), back(2, "2024-04-02", "2024-05-20", 100), back(3, "2024-04-02", "2024-06-20", 50)]
    rows += [back(4, "2024-05-02", "2024-05-03", 100), back(5, "2024-05-02", "2024-06-30", 200), back(6, "2024-06-02", "2024-06-03", 10), back(7, "2024-06-02", "2024-07-01", 5), back(8, "2024-07-01", "2024-07-01", 5)]
    got = {r.payment_month.month: (float(r.known_dllr), r.forecast_dllr, float(r.actual_dllr)) for r in backtests.chargeback_forecast_backtest(table(spark, "chargebacks", rows)).collect()}
    # From age 0 to 1 known totals grow from 200 to 500 cents, from age 1 to 2 from 200 to 250.
    assert got == {4: (2.5, 2.5, 2.5), 5: (3.0, pytest.approx(3.75), 3.0), 6: (0.1, pytest.approx(0.3125), 0.15)}


def test_the_largest_sellers_of_each_arm_go(spark):
    rows = [(f"S{i:03d}", "test", float(min(i, 197))) for i in range(250)] + [(f"C{i}", "control", 1.0) for i in range(99)] + [(None, "test", 1e9)]
    left = summaries.without_largest(spark.createDataFrame(rows, "user_token string, case_type string, v double"), "v").toPandas()
    assert set(left.user_token) == {u for u, _, _ in rows if u} - {"S197", "S198"} and len(left) == 347


def test_variants_start_from_the_study_itself(spark, sf01):
    got = jobs.study_sensitivity(spark, sf01).toPandas()
    assert len(got) == 6 * 20 and set(got.groupby("variant").size()) == {20}
    study = jobs.diff_in_diff_effects(spark, sf01).where("anchor = 'case_created'").toPandas()
    both = got[got.variant == "base"].merge(study, on=["measure", "horizon"])
    assert len(both) == 20 and (abs(both.effect_x - both.effect_y) < 1e-6).all() and (both.test_sellers_x == both.test_sellers_y).all()


def test_triage_learns_from_earlier_disputes_only(spark):
    n = 400
    cases = [{"case_id": i, "user_token": f"S{i}", "original_case_type": "rule_test", "created_at": ts("2023-06-01 00:00:00")} for i in range(n)]
    reasons = spark.range(n).select(F.col("id").alias("case_id"), F.when(F.col("id") % 2 == 0, "confirmed_risk").otherwise("false_positive").alias("close_reason"), F.to_timestamp_ntz(F.lit("2023-07-01")).alias("decided_at"))

    def disputes(on):
        return table(spark, "chargebacks", [{"chargeback_id": i, "user_token": f"S{i}", "payment_created_at": ts("2023-05-01 00:00:00"), "disputed_at": ts(on), "chargeback_cents": 99_000, "loss_cents": 1} for i in range(0, n, 2)])

    pay, case_rows = table(spark, "daily_payments", []), table(spark, "credit_cases", cases)
    known = models.triage_cases(case_rows, reasons, pay, disputes("2023-05-31 23:00:00"))
    held = models.score_triage(known, models.fit_triage(known)).where("holdout = 1").toPandas()
    assert 0 < len(held) < n / 3 and held[held.label == 1].score.min() > held[held.label == 0].score.max()
    late = models.triage_cases(case_rows, reasons, pay, disputes("2023-06-01 00:00:00"))
    assert late.select("dispute_rate_180d").distinct().count() == 1
    assert {r.score for r in models.score_triage(late.limit(3), None).collect()} == {0.5}


def test_backlog_equals_a_count_of_every_day(spark, odd):
    got = {(r.day, r.rule_made): tuple(r)[2:] for r in jobs.review_backlog(spark, odd).collect()}
    i = load_inputs(spark, odd, ("case_actions", "credit_cases"))
    by_rule = {r.case_id for r in i.credit_cases.where("original_case_type like '%rule_test%'").collect()}
    cases = [(int(r.case_id in by_rule), r.case_created_at.date(), r.case_closed_at and r.case_closed_at.date()) for r in latest_per_case(i.case_actions).collect() if r.case_created_at]
    cases = [c for c in cases if c[2] is None or c[2] >= c[1]]
    assert len(got) == 2 * 547
    for (day, rule), (opened, closed, still, old, age) in got.items():
        ages = [(day - made).days for r, made, shut in cases if r == rule and made <= day and (shut is None or shut > day)]
        assert (opened, closed) == (sum(c[:2] == (rule, day) for c in cases), sum((c[0], c[2]) == (rule, day) for c in cases))
        assert (still, old) == (len(ages), sum(a > 30 for a in ages)) and (age is None if not ages else abs(age - sum(ages) / len(ages)) < 1e-6)


def test_group_effects_equal_means_and_errors_of_the_studies(spark, sf01):
    got = {(r.comparison, r.measure, r.horizon): tuple(r)[3:] for r in jobs.study_group_effects(spark, sf01).collect()}
    cases, requests = jobs.case_study(spark, sf01).toPandas(), jobs.request_study(spark, sf01).toPandas()
    cases, requests = cases[cases.user_token.notna()], requests[requests.user_token.notna()]
    test = cases[cases.case_type == "test"]
    groups = {"rule": test[test.rule_flagged == 1], "manual": test[test.rule_flagged == 0], "control": cases[cases.case_type == "control"],
              "delayed": requests[requests.ssp_request_type == "delayed_freeze"], "optional": requests[requests.ssp_request_type == "optional"]}
    assert len(got) == 80
    for (comparison, measure, n), (first_n, second_n, effect, error) in got.items():
        column = {"cb": "cb_dllr_pmt_dt", "loss": "loss_dllr_pmt_dt"}.get(measure, f"{measure}_dllr")
        a, b = ((g[f"post_{n}d_{column}"] - g[f"pre_{n}d_{column}"]).astype(float) for g in map(groups.get, comparison.split("_vs_")))
        assert (first_n, second_n) == (len(a), len(b)) and effect == pytest.approx(a.mean() - b.mean(), abs=1e-6)
        assert error == pytest.approx((a.var() / len(a) + b.var() / len(b)) ** 0.5)
