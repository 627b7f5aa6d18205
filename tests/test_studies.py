"""The studies from input files to stored tables, with results worked out by hand."""

from datetime import datetime, time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from builders import action, day, inputs, ts
from compare import same_rows
from cohortlab.operators import checks, summaries, windows
from cohortlab.plans import jobs, refresh
from cohortlab.sources.store import TableStore, input_tag
from cohortlab.sources.tables import INPUT_SCHEMAS


def _pay(user, on, cents):
    return {"user_token": user, "payment_date": day(on), "unit_token": "U", "gpv_cents": cents}


def _write(tables, folder, *names):
    for name in names or INPUT_SCHEMAS:
        getattr(tables, name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def study_dir(spark, scratch):
    """One seller in each arm. S1's case was loaded twice, so its frozen case has two action rows."""
    frozen = {"min_freeze_at": "2023-03-11 00:00:00", "max_freeze_at": "2023-03-11 00:00:00", "ssp_sent_at": "2023-03-12 00:00:00"}
    tables = inputs(
        spark,
        audit_log=[{"audit_id": 1, "case_id": 10, "target_token": "S1", "created_at": ts("2023-03-10 09:00:00"), "comment_text": "#scorecard"}],
        credit_cases=[{"case_id": 20, "user_token": "S2", "original_case_type": "rule_control", "created_at": ts("2023-03-05 09:00:00")}],
        case_actions=[
            action(10, "S1", "2023-03-10 09:00:00", **frozen),
            action(10, "S1", "2023-03-10 09:00:00", **frozen | {"loaded_at": "2024-02-01 00:00:00"}),
            action(20, "S2", "2023-03-05 09:00:00"),
        ],
        daily_payments=[
            _pay("S1", "2023-03-10", 100), _pay("S1", "2023-02-08", 7), _pay("S1", "2023-02-07", 11),
            _pay("S1", "2023-03-11", 250), _pay("S1", "2023-04-10", 13), _pay("S2", "2023-03-06", 1000),
        ],
    )
    _write(tables, scratch)
    return scratch


def test_case_study_is_stored_with_its_windows_and_stage_counts(spark, study_dir):
    rows = {r["user_token"]: r for r in jobs.case_study(spark, study_dir).collect()}
    assert {u: r["case_type"] for u, r in rows.items()} == {"S1": "test", "S2": "control"}
    assert [rows["S1"][f"{c}_gpv_dllr"] for c in ("pre_30d", "pre_60d", "post_30d")] == [Decimal("1.07"), Decimal("1.18"), Decimal("2.63")]
    assert (rows["S2"]["pre_180d_gpv_dllr"], rows["S2"]["post_30d_gpv_dllr"]) == (Decimal("0.00"), Decimal("10.00"))
    assert (rows["S1"]["freeze_ind"], rows["S1"]["ssp_ind"], rows["S2"]["action_ind"]) == (1, 1, 0)
    store, tag = TableStore(spark), input_tag(study_dir)
    assert store.read(f"case_study-{tag}").count() == 2
    assert store.read(f"case_study-stages-{tag}").count() > 0


def test_a_rerun_replaces_the_stored_study(spark, study_dir):
    jobs.case_study(spark, study_dir)
    _write(inputs(spark, daily_payments=[_pay("S1", "2023-03-10", 5)]), study_dir, "daily_payments")
    rows = {r["user_token"]: r["pre_30d_gpv_dllr"] for r in jobs.case_study(spark, study_dir).collect()}
    assert rows == {"S1": Decimal("0.05"), "S2": Decimal("0.00")}


def test_request_study_holds_the_seller_that_was_sent_a_request(spark, study_dir):
    rows = jobs.request_study(spark, study_dir).collect()
    assert [(r["user_token"], r["pre_30d_gpv_dllr"], r["post_30d_gpv_dllr"]) for r in rows] == [("S1", Decimal("3.50"), Decimal("0.13"))]


def test_a_restated_case_counts_once(spark, study_dir):
    assert [r["frozen_cases"] for r in jobs.freeze_duration_summary(spark, study_dir).collect() if r["case_type"] == "test"] == [1]
    assert [r["requests"] for r in jobs.reviewed_status_outcomes(spark, study_dir).collect()] == [1]


def test_an_older_load_never_replaces_a_newer_one(spark, study_dir):
    assert jobs.case_actions_current(spark, study_dir).count() == 2
    old = action(10, "S9", "2023-03-10 09:00:00", loaded_at="2023-01-01 00:00:00")
    _write(inputs(spark, case_actions=[old, action(30, "S3", "2023-05-01 00:00:00")]), study_dir, "case_actions")
    assert {r["case_id"]: r["user_token"] for r in jobs.case_actions_current(spark, study_dir).collect()} == {10: "S1", 20: "S2", 30: "S3"}


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        ("monthly_arm_rates", {"daily_payments"}),
        ("approx_change_quantiles", {"daily_payments"}),
        ("top_loss_sellers", {"daily_payments", "chargebacks"}),
        ("stratified_cohort_sample", set()),
    ],
)
def test_jobs_on_part_of_the_study_read_only_the_facts_they_use(spark, sf01, job, feeds):
    got = getattr(jobs, job)(spark, sf01)
    files = " ".join(got.inputFiles())
    assert {name for name in ("daily_payments", "chargebacks", "daily_profit") if f"{name}.parquet" in files} == feeds
    step = {"stratified_cohort_sample": summaries.stratified_sample}.get(job) or getattr(summaries, job)
    whole = step(jobs.case_study(spark, sf01))
    assert same_rows(got.collect(), whole.collect())


@pytest.mark.parametrize("job", ["diff_in_diff_effects", "arm_metric_means", "seller_metric_changes", "stage_reconciliation", "result_export", "study_refresh"])
def test_jobs_on_both_studies_scan_each_fact_table_once(spark, study_dir, monkeypatch, job):
    plans = []
    for name in ("parquet", "save"):
        write = getattr(DataFrameWriter, name)
        monkeypatch.setattr(DataFrameWriter, name, lambda self, *a, _write=write, **k: plans.append(self._df) or _write(self, *a, **k))
    plans.append(getattr(jobs, job)(spark, study_dir))
    text = "\n".join(df._jdf.queryExecution().optimizedPlan().toString() for df in plans)
    for column in ("gpv_cents", "loss_cents", "gross_profit_processing"):
        assert sum(line.count(column) > 0 and "Relation" in line for line in text.splitlines()) == 1


def _around(date_column, cents, **fixed):
    """Rows of S1 at the edges of its windows around 2023-03-10; the k-th is worth 2**k dollars per unit of ``cents``."""
    edges = [-181, -180, -91, -90, -61, -60, -31, -30, 0, 1, 31, 32, 61, 62, 91, 92, 181, 182]
    return [{"user_token": "S1", date_column: day("2023-03-10") + timedelta(days=o), **{c: 100 * f * 2**k for c, f in cents.items()}, **fixed} for k, o in enumerate(edges)]


def test_losses_and_profits_on_the_edges_of_the_windows(spark, study_dir):
    # of the 18 edge rows, these are the sums of the powers of two inside each window
    windows = {30: (384, 1536), 60: (480, 7680), 90: (504, 32256), 180: (510, 130560)}
    charged = [r | {"chargeback_id": k, "payment_created_at": datetime.combine(r["payment_created_at"], time(23, 59))} for k, r in enumerate(_around("payment_created_at", {"chargeback_cents": 3, "loss_cents": 1}))]
    unresolved = {**charged[8], "chargeback_id": 99, "loss_cents": None}
    earned = _around("report_date", {"gross_profit_processing": -1, "gross_profit": 5})
    _write(inputs(spark, chargebacks=[*charged, unresolved, charged[9]], daily_profit=earned), study_dir, "chargebacks", "daily_profit")
    loss = {r["user_token"]: r for r in jobs.case_loss_windows(spark, study_dir).collect()}
    profit = {r["user_token"]: r for r in jobs.case_profit_windows(spark, study_dir).collect()}
    for n, (pre, post) in windows.items():
        # the unresolved chargeback repeats the anchor day's 256 units, the re-delivered one the next day's 512
        assert (loss["S1"][f"pre_{n}d_cb_dllr_pmt_dt"], loss["S1"][f"post_{n}d_cb_dllr_pmt_dt"]) == (3 * (pre + 256), 3 * (post + 512))
        assert (loss["S1"][f"pre_{n}d_loss_dllr_pmt_dt"], loss["S1"][f"post_{n}d_loss_dllr_pmt_dt"]) == (pre, post + 512)
        assert (profit["S1"][f"pre_{n}d_gross_profit_processing_dllr"], profit["S1"][f"post_{n}d_gross_profit_processing_dllr"]) == (-pre, -post)
        assert (profit["S1"][f"pre_{n}d_gross_profit_dllr"], profit["S1"][f"post_{n}d_gross_profit_dllr"]) == (5 * pre, 5 * post)
        assert loss["S2"][f"pre_{n}d_cb_dllr_pmt_dt"] == profit["S2"][f"post_{n}d_gross_profit_dllr"] == 0
    # the request went out two days after the case: offsets -32, -31 and 2 lie just outside or inside its windows
    request = jobs.request_loss_windows(spark, study_dir).first()
    earnings = jobs.request_profit_windows(spark, study_dir).first()
    assert (request["pre_30d_loss_dllr_pmt_dt"], request["post_30d_loss_dllr_pmt_dt"]) == (256 + 512 + 512, 1024 + 2048)
    assert (earnings["pre_30d_gross_profit_dllr"], earnings["post_30d_gross_profit_dllr"]) == (5 * (256 + 512), 5 * (1024 + 2048))


def test_stage_counts_of_every_stage(spark, study_dir):
    got = {(r.stage, r.case_type): tuple(r)[2:] for r in jobs.stage_reconciliation(spark, study_dir).collect()}
    # S1's case has two action rows, S2's one; only S1 was sent a request
    expected = {
        "combined_cohort": {"all": (2, 2, None, 0), "test": (1, 1, None, 0), "control": (1, 1, None, 0)},
        "cohort_case_actions": {"all": (3, 2, 2, 0), "test": (2, 1, 1, 0), "control": (1, 1, 1, 0)},
        "seller_rollup": {"all": (2, None, 2, 0), "test": (1, None, 1, 0), "control": (1, None, 1, 0)},
        "case_study": {"all": (2, None, 2, 0), "test": (1, None, 1, 0), "control": (1, None, 1, 0)},
        "request_study": {"all": (1, None, 1, 0), "test": (1, None, 1, 0)},
    }
    assert got == {(stage, arm): counts for stage, arms in expected.items() for arm, counts in arms.items()}


def test_an_empty_stage_has_a_row_for_all_arms(spark):
    rows = spark.createDataFrame([], "case_type string, user_token string, rule_flagged int")
    assert [tuple(r) for r in checks.stage_counts(rows, "s").collect()] == [("s", "all", 0, None, 0, None)]
    rows = spark.createDataFrame([(None, "S1", 1), (None, "S1", None), ("test", None, 1)], rows.schema)
    assert {tuple(r) for r in checks.stage_counts(rows, "s").collect()} == {("s", "all", 3, None, 1, 2), ("s", None, 2, None, 1, 1), ("s", "test", 1, None, 0, 1)}


def test_a_load_writes_only_the_sellers_that_it_names(spark, study_dir, scratch):
    folder = f"{scratch}/stored"
    refresh.initialize(folder, jobs.case_study(spark, study_dir), "first")
    late = inputs(spark, daily_payments=[_pay("S1", "2023-03-09", 900), _pay("S1", "2020-01-01", 1), _pay("S7", "2023-03-09", 5)])
    for _ in range(2):  # applied again, the load changes nothing
        rows = {r["user_token"]: r for r in refresh.apply_fact_load(spark, folder, "late", {windows.PAYMENTS: late.daily_payments}).collect()}
        assert (rows["S1"]["pre_30d_gpv_dllr"], rows["S2"]["post_30d_gpv_dllr"]) == (Decimal("10.07"), Decimal("10.00"))
    stored = spark.read.parquet(f"{folder}/rows")
    assert [(r.user_token, r.load_id) for r in stored.where("load_id = 'late'").collect()] == [("S1", "late")]
    # rows of a load that was stopped before it was listed are not read
    stopped = stored.where("load_id = 'late'").withColumns({"load_id": F.lit("stopped"), "_load": F.lit(3).cast("long"), "case_type": F.lit("lost")})
    stopped.write.mode("append").parquet(f"{folder}/rows")
    assert refresh.current_study(spark, folder).where("case_type = 'lost'").count() == 0
