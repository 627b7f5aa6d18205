"""Incremental refresh of the stored test-versus-control table when fact rows land.

Window sums are additive over fact rows, so a load of new (or late) fact
rows changes only the sellers it names, by exactly the sums of its own rows.
``apply_fact_load`` computes window sums over the load alone, adds them to
the stored rows of the affected (seller, anchor day) keys, and appends just
those rows with the load's number.  A read takes each key's newest row.

A load counts once it stands in the list of loads, which is written last.
Rows of a load that was stopped before are never read, and running it again
adds the same rows anew.  Applying a listed load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.functions import DOLLARS
from cohortlab.operators import windows
from cohortlab.sources.store import add_updates, newest_rows, start_updates

LOAD = "_load"
KEYS = ["user_token", "case_type"]


def _loads(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/loads")


def _is_listed(spark: SparkSession, folder: str, load_id: str) -> bool:
    return not _loads(spark, folder).where(F.col("load_id") == load_id).isEmpty()


def _add(rows: DataFrame, folder: str, load_id: str) -> None:
    """Stores a load's rows under the next number, then lists the load."""
    spark = rows.sparkSession
    number = (_loads(spark, folder).agg(F.max(LOAD)).first()[0] or 0) + 1
    add_updates(rows.withColumn("load_id", F.lit(load_id)), f"{folder}/rows", LOAD, number)
    add_updates(spark.range(1).select(F.lit(load_id).alias("load_id")), f"{folder}/loads", LOAD, number)


def current_study(spark: SparkSession, folder: str) -> DataFrame:
    """The study with all listed loads."""
    listed = spark.read.parquet(f"{folder}/rows").join(_loads(spark, folder), ["load_id", LOAD], "left_semi")
    return newest_rows(listed.drop("load_id"), KEYS, LOAD)


def initialize(folder: str, case_study: DataFrame, load_id: str) -> DataFrame:
    """Stores a full case study computed on the first load, unless that load is already listed."""
    spark = case_study.sparkSession
    named = case_study.withColumn("load_id", F.lit(load_id))
    start_updates(spark, f"{folder}/rows", named.schema, LOAD)
    start_updates(spark, f"{folder}/loads", named.select("load_id").schema, LOAD)
    if not _is_listed(spark, folder, load_id):
        _add(case_study, folder, load_id)
    return current_study(spark, folder)


def apply_fact_load(
    spark: SparkSession,
    folder: str,
    load_id: str,
    feeds: dict[windows.FactFeed, DataFrame],
    cfg: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Adds the window sums of one load of fact rows to the stored case study.

    Only rows whose (seller, anchor day) has a fact of the load within reach
    are written; the load is joined to the stored anchors, never to the
    sellers' whole history.
    """
    if _is_listed(spark, folder, load_id):
        return current_study(spark, folder)
    names = windows.window_column_names(tuple(feeds), cfg.horizons)
    current, pairs, small, bounds = windows.plan_anchors(current_study(spark, folder), "case_created_at", cfg)
    delta = windows.window_sums(pairs, feeds, cfg.horizons, broadcast=small, day_bounds=bounds).withColumnsRenamed({c: f"_d_{c}" for c in names})
    changed = current.withColumn(windows.ANCHOR_DAY, F.to_date("case_created_at")).join(delta, [windows.KEY, windows.ANCHOR_DAY])
    added = {c: (F.col(c) + F.coalesce(F.col(f"_d_{c}"), F.lit(0)).cast("decimal(38,0)") / F.lit(100)).cast(DOLLARS) for c in names}
    _add(changed.select(*[added.get(c, F.col(c)).alias(c) for c in current.columns]), folder, load_id)
    return current_study(spark, folder)
