"""Models on the study tables, fitted with Spark ML (distributed, no driver-side data).

Money features enter as signed ``log1p`` of dollars, which keeps the heavy
right tail of volume and profit from dominating the fit.  The holdout is a
fixed hash of the seller, so it does not depend on partitioning or order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.operators import windows
from cohortlab.operators.stats import nearest_match
from cohortlab.operators.reviews import final_reason
from cohortlab.operators.summaries import CASE_ANCHOR, _long_from_arm_row, metric_pairs, pre_columns


def signed_log(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def holdout_flag(seed: int, folds: int = 5) -> Column:
    """1 for a fixed pseudo-random ``1/folds`` of sellers, from a hash of the seed and the seller."""
    return (F.pmod(F.xxhash64(F.lit(seed), "user_token"), F.lit(folds)) == 0).cast("int")


def _money_features(df: DataFrame, cfg: StudyConfig) -> tuple[DataFrame, list[str]]:
    names = [f"f_{c}" for c in pre_columns(cfg)]
    return df.select("*", *[signed_log(c).alias(n) for c, n in zip(pre_columns(cfg), names)]), names


def response_model(request_study: DataFrame, seed: int = 17, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Probability of a response within 30 days, from request type, arm, rule flag and pre-request money.

    Logistic regression trained on the four fifths of sellers that are not
    held out; every row is scored.
    """
    label = f"ssp_completion_{max(cfg.response_thresholds)}d"
    rows = request_study.where(F.col("user_token").isNotNull())
    rows, money = _money_features(rows, cfg)
    rows = rows.select(
        "user_token", "case_type",
        F.coalesce("ssp_request_type", F.lit("(none)")).alias("req_type"),
        F.col("rule_flagged").cast("double").alias("rule"),
        F.col(label).cast("double").alias("label"),
        holdout_flag(seed).alias("holdout"),
        *money,
    )
    stages = [
        StringIndexer(inputCols=["req_type", "case_type"], outputCols=["req_i", "arm_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["req_i", "arm_i"], outputCols=["req_v", "arm_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["req_v", "arm_v", "rule", *money], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(rows.where(F.col("holdout") == 0))
    scored = model.transform(rows)
    return scored.select(
        "user_token", "case_type", vector_to_array("probability")[1].alias("score"), F.col("holdout").cast("int")
    )


def _propensity(case_study: DataFrame, cfg: StudyConfig) -> DataFrame:
    rows = case_study.where(F.col("user_token").isNotNull())
    rows, money = _money_features(rows, cfg)
    rows = rows.withColumn("label", (F.col("case_type") == "test").cast("double"))
    stages = [
        VectorAssembler(inputCols=money, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(rows)
    return model.transform(rows).withColumn("propensity", vector_to_array("probability")[1])


def propensity_matched_controls(case_study: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Difference-in-differences re-estimated on propensity-matched pairs.

    A logistic model of being in the test arm on the 20 pre-period metrics
    gives each seller a propensity; each test seller is matched with
    replacement to the control seller of nearest propensity; the effect per
    measure and horizon is the mean over matched tests of (test change minus
    matched control change).
    """
    scored = _propensity(case_study, cfg)
    pairs = metric_pairs(cfg)
    changes = [(F.col(post) - F.col(pre)).cast("double").alias(f"d_{m}_{n}") for m, n, pre, post in pairs]
    base = scored.select("user_token", "case_type", "propensity", *changes)
    tests = base.where(F.col("case_type") == "test").select(F.col("user_token").alias("t_key"), F.col("propensity").alias("t_val"))
    controls = base.where(F.col("case_type") == "control").select(
        F.col("user_token").alias("c_key"), F.col("propensity").alias("c_val")
    )
    matched = nearest_match(tests, controls)
    t = base.where(F.col("case_type") == "test").alias("t")
    c = base.where(F.col("case_type") == "control").alias("c")
    joined = matched.join(t, matched["t_key"] == F.col("t.user_token")).join(c, matched["c_key"] == F.col("c.user_token"))
    aggs = [F.count(F.lit(1)).alias("matched_tests"), F.count_distinct("c_key").alias("distinct_controls"),
            F.avg("distance").alias("mean_propensity_gap")]
    for m, n, _, _ in pairs:
        aggs.append(F.avg(F.col(f"t.d_{m}_{n}") - F.col(f"c.d_{m}_{n}")).alias(f"e_{m}_{n}"))
    wide = joined.agg(*aggs)
    fields = [(None, m, n, [F.col(f"e_{m}_{n}")]) for m, n, _, _ in pairs]
    long = _long_from_arm_row(wide, fields, ["matched_effect"])
    return long.select(
        F.lit(CASE_ANCHOR).alias("anchor"), "measure", "horizon", "matched_tests", "distinct_controls",
        "mean_propensity_gap", "matched_effect",
    )


def loss_uplift_model(case_study: DataFrame, horizon: int = 90, seed: int = 5, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per seller: predicted change in after-minus-before losses under test treatment and under control.

    A two-model (T-learner) estimate: gradient-boosted trees fitted on each
    arm predict the loss change from pre-period metrics; the uplift is the
    difference of the two predictions for the same seller.
    """
    target = (F.col(f"post_{horizon}d_loss_dllr_pmt_dt") - F.col(f"pre_{horizon}d_loss_dllr_pmt_dt")).cast("double")
    rows = case_study.where(F.col("user_token").isNotNull())
    rows, money = _money_features(rows, cfg)
    rows = rows.select("user_token", "case_type", target.alias("label"), *money)
    assemble = VectorAssembler(inputCols=money, outputCol="features")
    feats = assemble.transform(rows)
    preds = feats
    for arm, name in (("test", "if_test"), ("control", "if_control")):
        train = feats.where(F.col("case_type") == arm)
        gbt = GBTRegressor(featuresCol="features", labelCol="label", maxDepth=3, maxIter=30, seed=seed, predictionCol=name)
        preds = gbt.fit(train).transform(preds)
    return preds.select(
        "user_token",
        "case_type",
        F.col("if_test").alias("predicted_loss_change_if_test"),
        F.col("if_control").alias("predicted_loss_change_if_control"),
        (F.col("if_test") - F.col("if_control")).alias("uplift_dllr"),
    )


# -- case triage --------------------------------------------------------------------------------
# Chargebacks by the day on which they became known.
DISPUTES = windows.FactFeed("chargebacks", "disputed_at", (windows.Measure("disputed", "chargeback_cents", "disputed_dllr"),), date_is_timestamp=True)


def triage_cases(
    credit_cases: DataFrame, case_outcomes: DataFrame, payments: DataFrame, chargebacks: DataFrame, seed: int = 29, cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per case with what was known before the day it was opened, its ``label`` and ``holdout``.

    The numbers are the seller's disputed share of volume per horizon and the
    volume itself, in logs.  The label is 1 for a case that ended as true risk,
    0 for a false positive and NULL otherwise.  All cases of a seller are held
    out, or none.
    """
    first = F.min(F.struct("created_at", "user_token")).alias("first")
    cases = credit_cases.groupBy("case_id").agg(first).select("case_id", "first.*")
    cases = cases.withColumn("eve", F.date_sub(F.to_date("created_at"), 1))
    known = windows.pre_post_windows(cases, "eve", {windows.PAYMENTS: payments, DISPUTES: chargebacks}, cfg)

    def dollars(days: int, suffix: str) -> Column:
        return F.greatest(F.col(f"pre_{days}d_{suffix}").cast("double"), F.lit(0.0))

    rates = [F.log((dollars(n, "disputed_dllr") + 1) / (dollars(n, "gpv_dllr") + 1000)).alias(f"dispute_rate_{n}d") for n in cfg.horizons]
    label = F.when(F.col("close_reason") == "confirmed_risk", 1).when(F.col("close_reason") == "false_positive", 0)
    return known.join(final_reason(case_outcomes), "case_id", "left").select(
        "case_id", label.alias("label"), holdout_flag(seed).alias("holdout"), *rates, F.log1p(dollars(max(cfg.horizons), "gpv_dllr")).alias("volume")
    )


def fit_triage(cases: DataFrame) -> PipelineModel | None:
    """A logistic model of true risk, fitted on the labelled cases that are not held out; None without any."""
    known = cases.where("holdout = 0 and label is not null")
    if known.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=[c for c in cases.columns if c not in ("case_id", "label", "holdout")], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="binomial", regParam=0.01, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(known)


def score_triage(cases: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Every case with its score, higher for likelier true risk; 0.5 without a model."""
    scored = cases.withColumn("score", F.lit(0.5)) if model is None else model.transform(cases).withColumn("score", vector_to_array("probability")[1])
    return scored.select("case_id", "label", "score", "holdout")
