"""Hand-computed cases for the behaviours that are easy to get wrong."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import action, day, inputs, table, ts
from cohortlab.config import StudyConfig
from cohortlab.operators import cohorts, outcomes, windows
from cohortlab.plans import studies

BOUNDARY_OFFSETS = [-181, -180, -91, -90, -61, -60, -31, -30, 0, 1, 31, 32, 61, 62, 91, 92, 181, 182]


def test_window_boundaries_use_calendar_days_and_n_plus_one_day_windows(spark):
    # One seller anchored mid-afternoon; payment i is worth 2**i dollars, so a misplaced row is identifiable.
    anchor = ts("2023-03-10 15:00:00")
    pays = [
        {"user_token": "S1", "payment_date": day("2023-03-10") + dt.timedelta(days=o), "unit_token": "U1",
         "gpv_cents": (2**i) * 100}
        for i, o in enumerate(BOUNDARY_OFFSETS)
    ]
    cohort = spark.createDataFrame([("S1", anchor)], "user_token string, anchor_at timestamp_ntz")
    out = windows.pre_post_windows(cohort, "anchor_at", {windows.PAYMENTS: table(spark, "daily_payments", pays)}).first()
    expected = {30: (384, 1536), 60: (480, 7680), 90: (504, 32256), 180: (510, 130560)}
    for n, (pre, post) in expected.items():
        assert out[f"pre_{n}d_gpv_dllr"] == Decimal(pre)
        assert out[f"post_{n}d_gpv_dllr"] == Decimal(post)


def test_shuffle_path_equals_broadcast_path(spark):
    anchor = ts("2023-03-10 15:00:00")
    pays = [
        {"user_token": u, "payment_date": day("2023-03-10") + dt.timedelta(days=o), "unit_token": "U", "gpv_cents": 7 * (i + 1)}
        for i, o in enumerate(BOUNDARY_OFFSETS)
        for u in ("S1", "S2")
    ] * 2
    cohort = spark.createDataFrame([("S1", anchor), ("S2", anchor), (None, anchor), ("S3", anchor)],
                                   "user_token string, anchor_at timestamp_ntz")
    feeds = {windows.PAYMENTS: table(spark, "daily_payments", pays)}
    small = windows.pre_post_windows(cohort, "anchor_at", feeds, StudyConfig(broadcast_anchor_rows=10**9))
    large = windows.pre_post_windows(cohort, "anchor_at", feeds, StudyConfig(broadcast_anchor_rows=0))
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, large.collect()), key=str)
    plan = large._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan



def test_event_panel_paths_agree_and_count_every_offset(spark):
    anchor = ts("2023-03-10 15:00:00")
    pays = [
        {"user_token": u, "payment_date": day("2023-03-10") + dt.timedelta(days=o), "unit_token": "U", "gpv_cents": 5}
        for o in BOUNDARY_OFFSETS
        for u in ("S1", "S2")
    ] + [{"user_token": "S1", "payment_date": day("2023-03-10"), "unit_token": "U2", "gpv_cents": None}]
    cohort = spark.createDataFrame(
        [("S1", "test", anchor), ("S2", "control", anchor), ("S3", "test", anchor), (None, "test", anchor)],
        "user_token string, case_type string, anchor_at timestamp_ntz",
    )
    pay = table(spark, "daily_payments", pays)
    small = windows.event_panel(cohort, pay, "anchor_at", -180, 181, StudyConfig(broadcast_anchor_rows=10**9))
    large = windows.event_panel(cohort, pay, "anchor_at", -180, 181, StudyConfig(broadcast_anchor_rows=0))
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, large.collect()), key=str)
    rows = {(r["case_type"], r["offset_days"]): r for r in small.collect()}
    assert len(rows) == 2 * 362
    # S1 and S3 make the test arm; the NULL seller is not a member.
    assert rows[("test", 0)]["sellers"] == 2
    assert rows[("test", 0)]["payment_rows"] == 2
    assert rows[("test", 0)]["gpv_dllr"] == Decimal("0.05")
    assert rows[("test", 0)]["mean_gpv_dllr"] == 0.025
    assert rows[("control", 181)]["gpv_dllr"] == Decimal("0.05")
    assert rows[("control", 2)]["payment_rows"] == 0 and rows[("control", 2)]["gpv_dllr"] == Decimal("0.00")

def test_sellers_without_facts_and_null_only_windows_get_zero(spark):
    cohort = spark.createDataFrame([("S1", ts("2023-03-10 09:00:00")), ("S2", ts("2023-03-10 09:00:00"))],
                                   "user_token string, anchor_at timestamp_ntz")
    pays = table(spark, "daily_payments", [{"user_token": "S1", "payment_date": day("2023-03-09"), "unit_token": "U", "gpv_cents": None}])
    rows = {r["user_token"]: r for r in windows.pre_post_windows(cohort, "anchor_at", {windows.PAYMENTS: pays}).collect()}
    assert rows["S1"]["pre_30d_gpv_dllr"] == Decimal("0.00")
    assert rows["S2"]["post_180d_gpv_dllr"] == Decimal("0.00")


def test_three_single_cents_sum_to_exactly_three_cents(spark):
    cohort = spark.createDataFrame([("S1", ts("2023-03-10 09:00:00"))], "user_token string, anchor_at timestamp_ntz")
    pays = table(spark, "daily_payments", [
        {"user_token": "S1", "payment_date": day("2023-03-0%d" % d), "unit_token": "U", "gpv_cents": 1} for d in (7, 8, 9)
    ])
    out = windows.pre_post_windows(cohort, "anchor_at", {windows.PAYMENTS: pays}).first()
    assert out["pre_30d_gpv_dllr"] == Decimal("0.03")


def test_seller_in_both_arms_on_one_day_is_not_double_counted(spark):
    anchor = ts("2023-05-01 10:00:00")
    cohort = spark.createDataFrame([("S1", "test", anchor), ("S1", "control", anchor)],
                                   "user_token string, case_type string, anchor_at timestamp_ntz")
    pays = table(spark, "daily_payments", [{"user_token": "S1", "payment_date": day("2023-04-30"), "unit_token": "U", "gpv_cents": 500}])
    rows = windows.pre_post_windows(cohort, "anchor_at", {windows.PAYMENTS: pays}).collect()
    assert len(rows) == 2 and all(r["pre_30d_gpv_dllr"] == Decimal("5.00") for r in rows)


def _audit(aid, case, token, at, comment=None, origin=None):
    return {"audit_id": aid, "case_id": case, "target_token": token, "created_at": ts(at), "comment_text": comment, "from_value": origin}


def test_tag_on_tokenless_row_dates_case_by_first_token_row(spark):
    i = inputs(spark, audit_log=[
        _audit(1, 10, None, "2023-03-01 10:00:00", "#ScoreCard"),
        _audit(2, 10, "S1", "2023-03-03 10:00:00", "opened"),
        _audit(3, 11, None, "2023-03-01 10:00:00", "#scorecard"),
    ])
    rows = cohorts.tagged_cohort(i.audit_log, i.credit_cases).collect()
    assert [(r["case_id"], r["case_date"]) for r in rows] == [(10, day("2023-03-03"))]


def test_excluded_origin_with_null_case_id_empties_the_test_arm(spark):
    i = inputs(spark, audit_log=[
        _audit(1, 10, "S1", "2023-03-01 10:00:00", "#scorecard"),
        _audit(2, None, "S2", "2023-03-01 10:00:00", "note", "LATE-RULE queue"),
    ])
    assert cohorts.tagged_cohort(i.audit_log, i.credit_cases).count() == 0
    assert cohorts.tagged_unexcluded_cases(i.audit_log).count() == 0


def test_tag_pattern_folds_ascii_case_only_and_keeps_wildcards(spark):
    i = inputs(spark, audit_log=[
        _audit(1, 1, "S", "2023-01-01 00:00:00", "x #SCORECARD y"),
        _audit(2, 2, "S", "2023-01-01 00:00:00", "# scorecard"),
        _audit(3, 3, "S", "2023-01-01 00:00:00", "#score card"),
        _audit(4, 4, "S", "2023-01-01 00:00:00", None),
        _audit(5, 5, "S", "2023-01-01 00:00:00", "n", "Late Rule"),
        _audit(6, 6, "S", "2023-01-01 00:00:00", "n", "LATE-RULE"),
    ])
    assert sorted(r[0] for r in cohorts.tagged_case_ids(i.audit_log).collect()) == [1]
    assert sorted(r[0] for r in cohorts.excluded_origin_case_ids(i.audit_log).collect()) == [5, 6]


def _case(cid, user, kind, at):
    return {"case_id": cid, "user_token": user, "original_case_type": kind, "created_at": ts(at)}


def test_rule_pattern_is_case_sensitive_with_underscore_wildcard(spark):
    i = inputs(spark, credit_cases=[
        _case(1, "S", "v1 rule-test", "2023-01-01 00:00:00"),
        _case(2, "S", "RULE_TEST_v2", "2023-01-01 00:00:00"),
        _case(3, "S", None, "2023-01-01 00:00:00"),
    ])
    assert [r[0] for r in cohorts.rule_flagged_case_ids(i.credit_cases).collect()] == [1]


def test_control_dates_convert_to_utc_and_skip_blackout_and_ties(spark):
    i = inputs(spark, credit_cases=[
        _case(1, "A", "x_rule_control", "2023-01-15 15:59:59"),
        _case(2, "B", "x_rule_control", "2023-01-15 16:00:00"),
        _case(3, "C", "x_rule_control", "2023-02-09 20:00:00"),
        _case(4, "C", "x_rule_control", "2023-02-11 08:00:00"),
        _case(6, "D", "x_rule_control", "2023-03-01 08:00:00"),
        _case(5, "D", "x_rule_control", "2023-03-01 08:00:00"),
        _case(7, None, "x_rule_control", "2023-04-02 08:00:00"),
        _case(8, None, "x_rule_control", "2023-04-01 08:00:00"),
    ])
    got = {r["case_id"]: r["case_date"] for r in cohorts.control_cohort(i.credit_cases, i.audit_log, i.prior_test_cases).collect()}
    assert got == {1: day("2023-01-15"), 2: day("2023-01-16"), 4: day("2023-02-11"), 5: day("2023-03-01"), 8: day("2023-04-01")}


def test_exposed_sellers_stay_out_of_the_control_arm(spark):
    i = inputs(
        spark,
        credit_cases=[_case(1, "A", "rule_control", "2023-01-02 00:00:00"), _case(2, "B", "rule_control", "2023-01-02 00:00:00")],
        audit_log=[_audit(1, 99, "A", "2022-12-01 00:00:00")],
        prior_test_cases=[{"case_id": 99}, {"case_id": None}],
    )
    got = [r["case_id"] for r in cohorts.control_cohort(i.credit_cases, i.audit_log, i.prior_test_cases).collect()]
    assert got == [2]


def test_rollup_takes_each_milestone_separately(spark):
    rows = spark.createDataFrame(
        [
            (1, "test", 0, day("2023-03-01"), "S", ts("2023-03-01 09:00:00"), "delayed_freeze", ts("2023-03-01 10:00:00"), None),
            (2, "test", 1, day("2023-03-20"), "S", ts("2023-03-20 09:00:00"), "optional", ts("2023-03-20 10:00:00"), ts("2023-03-21 10:00:00")),
        ],
        "case_id bigint, case_type string, rule_flagged int, case_date date, user_token string, case_created_at timestamp_ntz,"
        " ssp_request_type string, ssp_sent_at timestamp_ntz, ssp_first_response_at timestamp_ntz",
    )
    for c in ("case_closed_at", "min_freeze_at", "reserve_enabled_at"):
        rows = rows.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    r = cohorts.seller_rollup(rows).first()
    assert (r["ssp_request_type"], r["ssp_sent_at"], r["rule_flagged"]) == ("optional", ts("2023-03-01 10:00:00"), 1)
    flags = outcomes.request_outcome_flags(cohorts.seller_rollup(rows)).first()
    assert flags["ssp_completion_day"] == 20


def test_cases_without_action_rows_collapse_to_one_null_seller_row(spark):
    i = inputs(spark, audit_log=[
        _audit(1, 10, "S1", "2023-03-01 10:00:00", "#scorecard"),
        _audit(2, 11, "S2", "2023-03-01 10:00:00", "#scorecard"),
    ])
    pop = studies.build_population(i)
    rollup = pop.rollup.collect()
    assert len(rollup) == 1 and rollup[0]["user_token"] is None
    assert outcomes.case_outcome_flags(pop.rollup).count() == 0
    assert outcomes.request_outcome_flags(pop.rollup).count() == 0


def test_response_day_thresholds_and_midnight(spark):
    sent = "2023-03-10 23:59:00"
    rows = [action(k, "S", "2023-03-01 00:00:00", ssp_sent_at=sent, ssp_first_response_at=r)
            for k, r in enumerate(["2023-03-09 12:00:00", "2023-03-17 00:01:00", "2023-03-18 00:01:00",
                                    "2023-04-09 00:01:00", "2023-04-10 00:01:00", None, "2023-03-11 00:01:00"])]
    got = [(r["ssp_completion_day"], r["ssp_completion_7d"], r["ssp_completion_30d"])
           for r in outcomes.ssp_response_days(table(spark, "case_actions", rows)).orderBy("case_id").collect()]
    assert got == [(-1, 1, 1), (7, 1, 1), (8, 0, 1), (30, 0, 1), (31, 0, 0), (None, 0, 0), (1, 1, 1)]


def test_response_after_action_needs_a_strictly_later_response(spark):
    rows = [
        action(1, "S", "2023-03-01 00:00:00", min_freeze_at="2023-03-02 00:00:00", ssp_first_response_at="2023-03-03 00:00:00"),
        action(2, "S", "2023-03-01 00:00:00", min_freeze_at="2023-03-02 00:00:00", reserve_enabled_at="2023-03-09 00:00:00",
               ssp_first_response_at="2023-03-03 00:00:00"),
        action(3, "S", "2023-03-01 00:00:00", reserve_enabled_at="2023-03-02 00:00:00", ssp_first_response_at="2023-03-02 00:00:00"),
        action(4, "S", "2023-03-01 00:00:00", ssp_first_response_at="2023-03-02 00:00:00"),
    ]
    got = [r["ssp_completion_after_action"] for r in outcomes.case_action_flags(table(spark, "case_actions", rows)).orderBy("case_id").collect()]
    assert got == [1, 1, 0, 0]


def test_anchor_band_rows_paths_agree(spark):
    anchor = ts("2023-03-10 15:00:00")
    pays = [
        {"user_token": u, "payment_date": day("2023-03-10") + dt.timedelta(days=o), "unit_token": "U", "gpv_cents": 3}
        for o in BOUNDARY_OFFSETS
        for u in ("S1", "S2")
    ] * 2
    # S1 is in both arms, so its payment rows appear once per arm.
    cohort = spark.createDataFrame(
        [("S1", "test", anchor), ("S1", "control", anchor), ("S2", "control", anchor), (None, "test", anchor)],
        "user_token string, case_type string, anchor_at timestamp_ntz",
    )
    pay = table(spark, "daily_payments", pays)
    small = windows.anchor_band_rows(cohort, pay, "anchor_at", -180, 181, StudyConfig(broadcast_anchor_rows=10**9))
    large = windows.anchor_band_rows(cohort, pay, "anchor_at", -180, 181, StudyConfig(broadcast_anchor_rows=0))
    rows = sorted(map(tuple, small.collect()), key=str)
    assert rows == sorted(map(tuple, large.collect()), key=str)
    in_band = [o for o in BOUNDARY_OFFSETS if -180 <= o <= 181]
    assert len(rows) == 2 * len(in_band) * 3
