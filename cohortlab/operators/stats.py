"""Resampling tests and matching on the study tables, as distributed Spark jobs.

* Every bootstrap resample draws as many sellers as the arm has, with
  replacement.  The sellers lie in chunks of bounded size; a resample's draws
  are first split among the chunks, then drawn within each, so the shuffle
  after it carries one row per chunk and resample.
* The permutation test keeps arm sizes exact without sorting a whole
  permutation in one task: each seller gets a hash-uniform key per
  permutation, the keys are histogrammed into buckets of about
  ``bucket_size`` sellers, cumulative bucket counts find the bucket where the
  test arm ends, and only the rows of that one bucket are ranked.
* Nearest-neighbour matching on one value is exact with bounded fan-out:
  distinct control values are cut into quantile buckets; each test row is
  compared with the controls of its own bucket plus the nearest control
  below and above the bucket, which must contain its nearest neighbour.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.functions import DOLLARS
from cohortlab.operators.summaries import CASE_ANCHOR, REQUEST_ANCHOR, _long_from_arm_row, metric_pairs

_UNIT = float(1 << 30)
ARMS = ("test", "control")


def hash_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform number in [0, 1) from a hash of the seed and the columns; the same inputs give the same value."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)) / F.lit(_UNIT)


def draws_in_chunk(sizes: np.ndarray, chunk: int, resamples: int, seed: list[int]) -> np.ndarray:
    """How many of an arm's draws, as many as it has sellers, fall into one chunk in each resample.

    The chunks are halved again and again and the draws split between the
    halves.  Every split has its own seed, so all chunks see the same ones and
    their draws add up to the arm's size.
    """
    low, high = 0, len(sizes)
    drawn = np.full(resamples, sizes.sum())
    while high - low > 1:
        middle = (low + high) // 2
        left = np.random.default_rng([*seed, low, high]).binomial(drawn, sizes[low:middle].sum() / sizes[low:high].sum())
        low, high, drawn = (low, middle, left) if chunk < middle else (middle, high, drawn - left)
    return drawn


def _changes(df: DataFrame, cfg: StudyConfig) -> tuple[DataFrame, list[tuple[str, int, str]]]:
    pairs = metric_pairs(cfg)
    cols = [(m, n, f"d_{m}_{n}") for m, n, _, _ in pairs]
    out = df.where(F.col("user_token").isNotNull()).select(
        "user_token",
        "case_type",
        *[(F.col(post) - F.col(pre)).cast("double").alias(c) for (m, n, pre, post), (_, _, c) in zip(pairs, cols)],
    )
    return out, cols


def bootstrap_effects(
    df: DataFrame, anchor: str, resamples: int, seed: int, cfg: StudyConfig, chunk_rows: int = 20_000
) -> DataFrame:
    """2.5th and 97.5th percentiles of the resampled effect per measure and horizon of one study.

    Only the number of sellers per arm and chunk reaches the driver.
    """
    rows, cols = _changes(df.where(F.col("case_type").isin(*ARMS)), cfg)
    names = [c for _, _, c in cols]
    chunks = rows.count() // chunk_rows + 1
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("user_token"), F.lit(chunks)))
    sizes = {arm: np.zeros(chunks, np.int64) for arm in ARMS}
    for row in rows.groupBy("case_type", "chunk").agg(F.count("*").alias("sellers")).collect():
        sizes[row.case_type][row.chunk] = row.sellers

    def resample(key: tuple, sellers: pd.DataFrame) -> pd.DataFrame:
        arm, chunk = key
        changes = sellers.sort_values("user_token")[names].fillna(0.0).to_numpy()
        own = [seed, ARMS.index(arm)]
        drawn, rng = draws_in_chunk(sizes[arm], chunk, resamples, own), np.random.default_rng([*own, chunk])
        share = np.full(len(changes), 1 / len(changes))
        sums = [rng.multinomial(drawn[at : at + 50], share) @ changes for at in range(0, resamples, 50)]
        return pd.DataFrame(np.concatenate(sums), columns=names).assign(r=np.arange(resamples), case_type=arm)

    schema = ", ".join(f"{c} double" for c in names) + ", r long, case_type string"
    drawn = rows.groupBy("case_type", "chunk").applyInPandas(resample, schema)
    means = [
        F.try_divide(F.sum(F.when(F.col("case_type") == arm, F.col(c))), F.lit(int(sizes[arm].sum()))).alias(f"{arm}_{c}")
        for arm in ARMS
        for c in names
    ]
    fields = [(None, m, n, [F.col(f"test_{c}") - F.col(f"control_{c}")]) for m, n, c in cols]
    long = _long_from_arm_row(drawn.groupBy("r").agg(*means), fields, ["eff"])
    return long.groupBy("measure", "horizon").agg(
        F.percentile("eff", F.array(F.lit(0.025), F.lit(0.975))).alias("q"),
    ).select(F.lit(anchor).alias("anchor"), "measure", "horizon", F.col("q")[0].alias("lower_95"), F.col("q")[1].alias("upper_95"))


def bootstrap_effect_intervals(
    effects: DataFrame,
    case_study: DataFrame,
    request_study: DataFrame,
    resamples: int = 1000,
    seed: int = 20240630,
    cfg: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Bootstrap 95% intervals for every difference-in-differences effect with both arms present."""
    intervals = bootstrap_effects(case_study, CASE_ANCHOR, resamples, seed, cfg).unionByName(
        bootstrap_effects(request_study, REQUEST_ANCHOR, resamples, seed, cfg)
    )
    kept = effects.where((F.col("test_sellers") > 0) & (F.col("control_sellers") > 0))
    return kept.join(intervals, ["anchor", "measure", "horizon"], "inner").select(
        "anchor", "measure", "horizon", "effect", "lower_95", "upper_95", F.lit(resamples).alias("resamples")
    )


def permutation_effects(
    df: DataFrame, anchor: str, permutations: int, seed: int, bucket_size: int, cfg: StudyConfig
) -> DataFrame:
    """Per permutation, measure and horizon: the effect with arm labels reassigned at random, sizes kept.

    ``as_large`` tells whether it is at least as far from zero as the real
    effect.  Sums are kept in whole cents, so ties count at any amount.
    """
    rows, cols = _changes(df, cfg)
    names = [c for _, _, c in cols]
    rows = rows.select("user_token", "case_type", *[F.round(F.col(c) * 100).cast("long").alias(c) for c in names])
    # One small action: arm sizes and the per-measure totals over all sellers and the test arm.
    sizes = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("case_type") == "test", 1)).alias("_nt"),
        *[F.sum(c).alias(c) for c in names],
        *[F.sum(F.when(F.col("case_type") == "test", F.col(c))).alias(f"test_{c}") for c in names],
    ).first()
    n_all, n_test = sizes["_n"], sizes["_nt"]
    if n_test == 0 or n_test == n_all:
        return None
    buckets = max(1, n_all // bucket_size)
    p = F.explode(F.sequence(F.lit(0), F.lit(permutations - 1))).alias("p")
    keyed = rows.select("user_token", "case_type", *names, p).withColumn(
        "u", hash_uniform(seed, "p", "user_token", "case_type")
    ).withColumn("b", F.floor(F.col("u") * buckets).cast("int"))

    hist = keyed.groupBy("p", "b").agg(F.count(F.lit(1)).alias("k"), *[F.sum(c).alias(c) for c in names])
    # One window partition per permutation, holding one row per non-empty bucket.
    before = Window.partitionBy("p").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.select(
        "p", "b", "k",
        F.coalesce(F.sum("k").over(before), F.lit(0)).alias("k_before"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in names],
    )
    edge = cum.where((F.col("k_before") < n_test) & (F.col("k_before") + F.col("k") >= n_test)).select(
        "p", "b", (F.lit(n_test) - F.col("k_before")).alias("need"), *[F.col(c).alias(f"full_{c}") for c in names]
    )
    # The edge table has one row per permutation, so its size is fixed by ``permutations``.
    in_edge = keyed.join(F.broadcast(edge.select("p", "b", "need")), ["p", "b"], "inner")
    rank = F.row_number().over(Window.partitionBy("p").orderBy("u", "user_token", "case_type"))
    partial = (
        in_edge.withColumn("rk", rank)
        .where(F.col("rk") <= F.col("need"))
        .groupBy("p")
        .agg(*[F.sum(c).alias(f"part_{c}") for c in names])
    )
    sums = edge.join(partial, "p", "left")
    n_ctrl = n_all - n_test
    fields = []
    for m, n, c in cols:
        s_t = F.col(f"full_{c}") + F.coalesce(F.col(f"part_{c}"), F.lit(0))
        total, real = sizes[c] or 0, sizes[f"test_{c}"] or 0
        # The effect grows with the test arm's sum and is zero where that sum is the arm's share of the total.
        gap = abs(real * n_all - total * n_test)
        as_large = (s_t >= -((-total * n_test - gap) // n_all)) | (s_t <= (total * n_test - gap) // n_all)
        fields.append((None, m, n, [(s_t / n_test - (F.lit(total) - s_t) / n_ctrl) / 100, as_large]))
    long = _long_from_arm_row(sums, fields, ["perm_effect", "as_large"])
    return long.select(F.lit(anchor).alias("anchor"), "p", "measure", "horizon", "perm_effect", "as_large")


def permutation_effect_test(
    effects: DataFrame,
    case_study: DataFrame,
    request_study: DataFrame,
    permutations: int = 1000,
    seed: int = 8675309,
    bucket_size: int = 256,
    cfg: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Randomization p-value of each difference-in-differences effect, arm sizes kept."""
    parts = [
        permutation_effects(df, anchor, permutations, seed, bucket_size, cfg)
        for df, anchor in ((case_study, CASE_ANCHOR), (request_study, REQUEST_ANCHOR))
    ]
    parts = [x for x in parts if x is not None]
    kept = effects.where((F.col("test_sellers") > 0) & (F.col("control_sellers") > 0))
    if not parts:
        return kept.select(
            "anchor", "measure", "horizon", "effect", F.lit(None).cast("double").alias("p_value"),
            F.lit(permutations).alias("permutations"),
        ).limit(0)
    perms = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    hits = (
        kept.join(perms, ["anchor", "measure", "horizon"], "inner")
        .groupBy("anchor", "measure", "horizon", "effect")
        .agg(F.count_if("as_large").alias("hits"))
    )
    return hits.select(
        "anchor", "measure", "horizon", "effect",
        ((F.col("hits") + 1) / F.lit(permutations + 1)).cast("double").alias("p_value"),
        F.lit(permutations).alias("permutations"),
    )


# -- nearest-neighbour matching -------------------------------------------------------------
def nearest_match(
    tests: DataFrame, controls: DataFrame, per_bucket: int = 64, broadcast_rows: int = 2_000_000
) -> DataFrame:
    """For each ``(t_key, t_val)`` test row, the control ``(c_key, c_val)`` with the smallest distance.

    Ties go to the smallest ``c_key``.  Matching is with replacement.  Returns
    ``t_key, t_val, c_key, c_val, distance``; no controls give no rows.
    """
    distinct = controls.groupBy("c_val").agg(F.min("c_key").alias("c_key"))
    n = distinct.count()
    if n == 0:
        return tests.select("t_key", "t_val").limit(0).select(
            "t_key", "t_val", F.lit(None).cast("string").alias("c_key"), F.col("t_val").alias("c_val"),
            F.col("t_val").alias("distance"),
        )
    buckets = max(1, min(100_000, n // per_bucket))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(distinct.select(F.col("c_val").cast("double").alias("v")).approxQuantile("v", probs, 1.0 / (4 * buckets)))) if probs else []
    # Bucketizer needs at least two buckets; any interior cut keeps the search exact.
    splits = [-float("inf")] + (cuts or [0.0]) + [float("inf")]
    n_buckets = len(splits) - 1

    def bucketed(df: DataFrame, col: str) -> DataFrame:
        tmp = df.withColumn("_v", F.col(col).cast("double"))
        return Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(tmp).withColumn(
            "b", F.col("_b").cast("int")
        ).drop("_v", "_b")

    cb = bucketed(distinct, "c_val")
    ends = cb.groupBy("b").agg(
        F.min(F.struct("c_val", "c_key")).alias("lo"), F.max(F.struct("c_val", "c_key")).alias("hi")
    )
    grid = cb.sparkSession.range(n_buckets).select(F.col("id").cast("int").alias("b")).join(ends, "b", "left")
    # The grid has one row per bucket (at most 100k), so a single ordered window over it is bounded.
    below = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy("b").rowsBetween(1, Window.unboundedFollowing)
    near = grid.select(
        "b", F.last("hi", ignorenulls=True).over(below).alias("pred"), F.first("lo", ignorenulls=True).over(above).alias("succ")
    )
    cands = (
        cb.select("b", "c_val", "c_key")
        .unionByName(near.where(F.col("pred").isNotNull()).select("b", "pred.c_val", "pred.c_key"))
        .unionByName(near.where(F.col("succ").isNotNull()).select("b", "succ.c_val", "succ.c_key"))
    )
    side = F.broadcast(cands) if n + 2 * n_buckets <= broadcast_rows else cands
    tb = bucketed(tests.where(F.col("t_val").isNotNull()), "t_val")
    pairs = tb.join(side, "b", "inner").select("t_key", "t_val", "c_key", "c_val", F.abs(F.col("t_val") - F.col("c_val")).alias("distance"))
    best = pairs.groupBy("t_key", "t_val").agg(F.min(F.struct("distance", "c_key", "c_val")).alias("m"))
    return best.select("t_key", "t_val", "m.c_key", "m.c_val", "m.distance")


def matched_control_pairs(case_study: DataFrame, value: str = "pre_90d_gpv_dllr") -> DataFrame:
    """Each test seller paired with the control seller closest in pre-case volume (with replacement)."""
    rows = case_study.where(F.col("user_token").isNotNull())
    tests = rows.where(F.col("case_type") == "test").select(F.col("user_token").alias("t_key"), F.col(value).alias("t_val"))
    controls = rows.where(F.col("case_type") == "control").select(
        F.col("user_token").alias("c_key"), F.col(value).alias("c_val")
    )
    m = nearest_match(tests, controls)
    return m.select(
        F.col("t_key").alias("test_user_token"),
        F.col("c_key").alias("control_user_token"),
        F.col("t_val").cast(DOLLARS).alias(f"test_{value}"),
        F.col("c_val").cast(DOLLARS).alias(f"control_{value}"),
        F.col("distance").cast(DOLLARS).alias("distance"),
    )
