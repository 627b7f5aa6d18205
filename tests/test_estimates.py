"""Jobs whose result is an estimate, a sample or a model, checked against exact or brute-force versions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG
from cohortlab.operators import facts, models, stats, summaries
from cohortlab.plans import jobs


@pytest.fixture(scope="module")
def case_study(spark, sf01):
    return jobs.case_study(spark, sf01).cache()


@pytest.fixture(scope="module")
def request_study(spark, sf01):
    return jobs.request_study(spark, sf01).cache()


def _rank_ok(values: list[float], v: float, p: float, slack: float) -> bool:
    """``v`` is a p-quantile of ``values`` up to ``slack`` ranks."""
    n = len(values)
    below = sum(x < v for x in values)
    at_most = sum(x <= v for x in values)
    return below <= p * n + slack and at_most >= p * n - slack


# -- approximate counts and quantiles ---------------------------------------------------------
def test_approx_sellers_by_month_is_close_to_exact(spark, sf01):
    pay = spark.read.parquet(f"{sf01}/daily_payments.parquet")
    got = jobs.approx_sellers_by_month(spark, sf01).toPandas().set_index("month_start")
    exact = (
        pay.groupBy(F.trunc("payment_date", "month").alias("month_start"))
        .agg(F.count_distinct("user_token").alias("sellers"), F.count(F.lit(1)).alias("rows"))
        .toPandas()
        .set_index("month_start")
    )
    assert sorted(got.index) == sorted(exact.index)
    for month, row in exact.iterrows():
        assert got.loc[month, "rows"] == row["rows"]
        assert abs(got.loc[month, "approx_sellers"] - row["sellers"]) <= max(2, 0.05 * row["sellers"])


def test_approx_response_day_quantiles_are_within_rank_error(spark, sf01):
    flags = jobs.request_outcome_flags(spark, sf01)
    got = summaries.approx_response_day_quantiles(flags).toPandas()
    days = (
        flags.where(F.col("user_token").isNotNull() & F.col("ssp_completion_day").isNotNull())
        .select("ssp_request_type", "ssp_completion_day")
        .toPandas()
    )
    assert len(got) == days["ssp_request_type"].nunique(dropna=False)
    for _, row in got.iterrows():
        key = row["ssp_request_type"]
        vals = days[days["ssp_request_type"].isna()] if key is None else days[days["ssp_request_type"] == key]
        vals = list(vals["ssp_completion_day"])
        assert row["responders"] == len(vals)
        slack = 1 + len(vals) / 10_000
        assert _rank_ok(vals, row["p50_days"], 0.5, slack)
        assert _rank_ok(vals, row["p90_days"], 0.9, slack)


def test_approx_change_quantiles_are_within_rank_error(case_study):
    got = summaries.approx_change_quantiles(case_study).toPandas()
    rows = case_study.where(F.col("user_token").isNotNull()).select(
        "case_type", (F.col("post_90d_gpv_dllr") - F.col("pre_90d_gpv_dllr")).cast("double").alias("d")
    ).toPandas()
    for _, row in got.iterrows():
        vals = list(rows[rows["case_type"] == row["case_type"]]["d"])
        assert row["sellers"] == len(vals)
        slack = 1 + len(vals) / 10_000
        for p in (10, 50, 90):
            assert _rank_ok(vals, float(row[f"p{p}_change"]), p / 100, slack)


# -- heavy hitters ---------------------------------------------------------------------------------
def _check_heavy_hitters(pay, got: pd.DataFrame, min_share: float) -> None:
    exact = pay.groupBy("user_token").agg(F.count(F.lit(1)).alias("rows")).toPandas()
    total = pay.count()
    exact = exact[exact["user_token"].notna()].set_index("user_token")["rows"]
    found = got.set_index("user_token")["approx_rows"]
    must = set(exact[exact >= min_share * total].index)
    assert must == set(found.index)
    assert all(est == exact[token] for token, est in found.items())


def test_heavy_hitters_find_every_seller_over_the_share(spark, sf01):
    pay = spark.read.parquet(f"{sf01}/daily_payments.parquet")
    got = jobs.heavy_hitter_sellers(spark, sf01).toPandas()
    assert len(got) >= 1
    _check_heavy_hitters(pay, got, 0.01)


def test_heavy_hitters_with_one_seller_holding_a_third(spark):
    # Made-up feed: one seller with a third of the rows, a few mid-size ones, and a long tail.
    tokens = ["big"] * 3000 + [f"mid{i}" for i in range(5) for _ in range(400)] + [f"tail{i}" for i in range(4000)]
    tokens += [None] * 50 + ["near"] * 175  # just under the share
    pay = spark.createDataFrame([(t,) for t in tokens], "user_token string").repartition(6)
    got = facts.heavy_hitter_sellers(pay, min_share=0.02).toPandas()
    assert "big" in set(got["user_token"])
    assert {f"mid{i}" for i in range(5)} <= set(got["user_token"])
    _check_heavy_hitters(pay, got, 0.02)


# -- sampling ---------------------------------------------------------------------------------------
def test_stratified_sample_is_stable_and_near_its_fraction(case_study):
    a = summaries.stratified_sample(case_study, 0.1, 42).toPandas()
    b = summaries.stratified_sample(case_study.repartition(3), 0.1, 42).toPandas()
    c = summaries.stratified_sample(case_study, 0.1, 43).toPandas()
    keys = case_study.select("user_token", "case_type").distinct().toPandas()
    key = lambda df: set(zip(df["user_token"], df["case_type"]))
    assert key(a) == key(b)
    assert key(a) != key(c)
    assert key(a) <= key(keys)
    assert (a["sample_arm"] == a["case_type"]).all()
    for arm, n in keys.groupby("case_type").size().items():
        if n >= 100:
            k = (a["case_type"] == arm).sum()
            assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


# -- bootstrap and permutation -------------------------------------------------------------------
def _constant_changes(case_study, test_change: float, control_change: float):
    """The study with every post sum replaced by pre plus a fixed change per arm."""
    cols = {}
    for _, _, pre, post in summaries.metric_pairs(DEFAULT_CONFIG):
        shift = F.when(F.col("case_type") == "test", F.lit(test_change)).otherwise(F.lit(control_change))
        cols[post] = (F.col(pre).cast("double") + shift).cast(case_study.schema[post].dataType)
    return case_study.withColumns(cols)


def test_bootstrap_interval_collapses_to_the_effect_when_changes_do_not_vary(case_study):
    df = _constant_changes(case_study, 7.0, 2.0)
    got = stats.bootstrap_effects(df, "case_created", 50, 1, DEFAULT_CONFIG).toPandas()
    assert len(got) == len(summaries.metric_pairs(DEFAULT_CONFIG))
    assert (abs(got["lower_95"] - 5.0) < 1e-9).all()
    assert (abs(got["upper_95"] - 5.0) < 1e-9).all()


def test_bootstrap_intervals_contain_most_effects(spark, sf01):
    got = jobs.bootstrap_effect_intervals(spark, sf01).toPandas()
    assert len(got) > 0
    assert (got["lower_95"] <= got["upper_95"] + 1e-9).all()
    inside = ((got["lower_95"] - 1e-6 <= got["effect"]) & (got["effect"] <= got["upper_95"] + 1e-6)).mean()
    assert inside >= 0.9


def test_permutation_effects_equal_brute_force(spark, sf01):
    cs = jobs.case_study(spark, sf01)
    perms, seed = 12, 3
    got = stats.permutation_effects(cs, "case_created", perms, seed, 4, DEFAULT_CONFIG).toPandas()
    rows, cols = stats._changes(cs, DEFAULT_CONFIG)
    names = [c for _, _, c in cols]
    keyed = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(perms - 1))).alias("p")).withColumn(
        "u", stats.hash_uniform(seed, "p", "user_token", "case_type")
    ).toPandas()
    n_test = int((keyed[keyed["p"] == 0]["case_type"] == "test").sum())
    expected = {}
    for p, g in keyed.groupby("p"):
        g = g.sort_values(["u", "user_token", "case_type"])
        t, c = g.iloc[:n_test], g.iloc[n_test:]
        for (m, n, col) in cols:
            expected[(p, m, n)] = t[col].mean() - c[col].mean()
    assert len(got) == perms * len(names)
    for _, r in got.iterrows():
        want = expected[(r["p"], r["measure"], r["horizon"])]
        assert abs(r["perm_effect"] - want) <= 1e-6 * max(1.0, abs(want))


def test_permutation_keeps_arm_sizes_exact(case_study):
    df = _constant_changes(case_study, 1.0, 1.0)
    got = stats.permutation_effects(df, "case_created", 30, 11, 2, DEFAULT_CONFIG).toPandas()
    assert (got["perm_effect"].abs() < 1e-9).all()


def test_permutation_p_values_are_valid(spark, sf01):
    got = jobs.permutation_effect_test(spark, sf01).toPandas()
    assert len(got) > 0
    assert ((got["p_value"] >= 1 / 1001) & (got["p_value"] <= 1.0)).all()


def _small_study(spark, changes):
    """A study of (arm, change in dollars) rows with the same change in every measure."""
    pairs = summaries.metric_pairs(DEFAULT_CONFIG)
    rows = spark.createDataFrame([(f"s{i}", arm, change) for i, (arm, change) in enumerate(changes)], "user_token string, case_type string, change double")
    sums = [c for _, _, pre, post in pairs for c in (F.lit(0).cast("decimal(38,2)").alias(pre), F.col("change").cast("decimal(38,2)").alias(post))]
    return rows.select("user_token", "case_type", *sums)


def test_bootstrap_of_a_one_seller_arm_keeps_every_resample(spark):
    study = _small_study(spark, [("test", 10.0), ("control", 0.0), ("control", 4.0)])
    got = stats.bootstrap_effects(study, "case_created", 1000, 1, DEFAULT_CONFIG).toPandas()
    assert (got["lower_95"] == 6.0).all() and (got["upper_95"] == 10.0).all()  # the control mean is 0, 2 or 4


def test_bootstrap_spread_is_the_same_in_one_chunk_and_in_many(spark):
    study = _small_study(spark, [(("test", "control")[i % 2], float(i % 20)) for i in range(400)])
    for rows in (20_000, 30):
        got = stats.bootstrap_effects(study, "case_created", 1000, 1, DEFAULT_CONFIG, rows).toPandas()
        width = got["upper_95"] - got["lower_95"]
        assert (abs(width / (2 * 1.96 * (2 * 33 / 200) ** 0.5) - 1) < 0.15).all()  # both arms have variance 33


def test_draws_of_all_chunks_add_up_to_the_arm():
    sizes = np.array([5, 0, 7, 1, 30])
    drawn = sum(stats.draws_in_chunk(sizes, k, 200, [3, 0]) for k in (0, 2, 3, 4))
    assert (drawn == 43).all()


def test_permutation_counts_ties_at_large_amounts(spark):
    changes = [1e8 + 0.1, 1e8 + 0.2, 1e8 + 0.3, 1e8 + 0.4, 1e8 + 0.5]
    study = _small_study(spark, list(zip(["test", "control", "control", "test", "control"], changes)))
    got = stats.permutation_effects(study, "case_created", 2000, 5, 2, DEFAULT_CONFIG).groupBy("measure", "horizon").agg(F.avg(F.col("as_large").cast("int")).alias("share")).toPandas()
    cents = [10, 20, 30, 40, 50]
    far = [abs(5 * (a + b) - 2 * sum(cents)) for i, a in enumerate(cents) for b in cents[i + 1 :]]
    exact = sum(x >= abs(5 * (10 + 40) - 2 * sum(cents)) for x in far) / len(far)
    assert (abs(got["share"] - exact) < 0.04).all()


# -- nearest-neighbour matching ----------------------------------------------------------------------
def test_nearest_match_equals_all_pairs_search(spark):
    import random

    rnd = random.Random(5)
    tests = [(f"t{i}", float(rnd.randint(-50, 50))) for i in range(300)] + [("t_null", None)]
    controls = [(f"c{i:03d}", float(rnd.randint(-40, 40))) for i in range(120)]
    controls += [("c_dup_a", 3.0), ("c_dup_b", 3.0)]
    t = spark.createDataFrame(tests, "t_key string, t_val double")
    c = spark.createDataFrame(controls, "c_key string, c_val double")
    got = stats.nearest_match(t, c, per_bucket=2).toPandas().set_index("t_key")
    assert "t_null" not in got.index
    assert len(got) == 300
    for key, val in tests:
        if val is None:
            continue
        best = min(controls, key=lambda kc: (abs(val - kc[1]), kc[0]))
        assert got.loc[key, "c_key"] == best[0]
        assert got.loc[key, "distance"] == abs(val - best[1])


def test_nearest_match_without_controls_is_empty(spark):
    t = spark.createDataFrame([("t1", 1.0)], "t_key string, t_val double")
    c = spark.createDataFrame([], "c_key string, c_val double")
    assert stats.nearest_match(t, c).count() == 0


def test_propensity_matching_equals_brute_force(case_study):
    cfg = DEFAULT_CONFIG
    got = models.propensity_matched_controls(case_study, cfg).toPandas()
    scored = models._propensity(case_study, cfg)
    pairs = summaries.metric_pairs(cfg)
    base = scored.select(
        "user_token", "case_type", "propensity",
        *[(F.col(post) - F.col(pre)).cast("double").alias(f"d_{m}_{n}") for m, n, pre, post in pairs],
    ).toPandas()
    tests, controls = base[base["case_type"] == "test"], base[base["case_type"] == "control"]
    ctrl = controls.sort_values(["propensity", "user_token"]).drop_duplicates("propensity")
    matched = []
    for _, t in tests.iterrows():
        gap = (ctrl["propensity"] - t["propensity"]).abs()
        best = ctrl.assign(gap=gap).sort_values(["gap", "user_token"]).iloc[0]
        matched.append((t, best))
    assert (got["matched_tests"] == len(tests)).all()
    assert (got["distinct_controls"] == len({b["user_token"] for _, b in matched})).all()
    for _, r in got.iterrows():
        col = f"d_{r['measure']}_{r['horizon']}"
        want = sum(t[col] - controls.set_index("user_token").loc[b["user_token"], col] for t, b in matched) / len(matched)
        assert abs(r["matched_effect"] - want) <= 1e-6 * max(1.0, abs(want))


# -- models ---------------------------------------------------------------------------------------------
def test_response_model_learns_a_planted_rule_on_held_out_sellers(request_study):
    label = f"ssp_completion_{max(DEFAULT_CONFIG.response_thresholds)}d"
    planted = request_study.withColumn(
        label, F.when(F.col("ssp_request_type") == "optional", 1).otherwise(0).cast(request_study.schema[label].dataType)
    )
    scored = models.response_model(planted).join(
        planted.select("user_token", "case_type", label), ["user_token", "case_type"]
    ).toPandas()
    held = scored[scored["holdout"] == 1]
    assert len(held) >= 10
    accuracy = ((held["score"] > 0.5).astype(int) == held[label].astype(int)).mean()
    assert accuracy >= 0.95


def test_loss_uplift_recovers_a_planted_effect(case_study):
    pre, post = "pre_90d_loss_dllr_pmt_dt", "post_90d_loss_dllr_pmt_dt"
    shift = F.when(F.col("case_type") == "test", F.lit(100.0)).otherwise(F.lit(0.0))
    planted = case_study.withColumn(post, (F.col(pre).cast("double") + shift).cast(case_study.schema[post].dataType))
    got = models.loss_uplift_model(planted).toPandas()
    assert len(got) == case_study.where(F.col("user_token").isNotNull()).count()
    assert abs(got["uplift_dllr"].mean() - 100.0) < 1.0
    assert (abs(got["uplift_dllr"] - 100.0) < 5.0).all()
