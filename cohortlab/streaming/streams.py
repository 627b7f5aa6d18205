"""Structured Streaming versions of the study's incremental tables.

Each stream reads an input table as a file stream, in file order, and keeps
a stored table current.  Progress lives in a checkpoint folder, so a stopped
job restarts where it left off: the file source replays no committed file,
and every sink write is idempotent for a replayed micro-batch.

* Deduplication keeps every seen key in streaming state
  (``dropDuplicates``) and appends to a file sink, which commits each batch
  exactly once through its own metadata log.
* Daily totals and window sums keep no streaming state, since sums can be
  added up later: each batch is summed on its own and its sums are appended,
  with the batch's number, to one Parquet table.  A read adds up each key's
  rows, so a late row for an old day updates that day, memory doesn't grow
  with the days stored, and a batch written twice counts once.
* Per-case audit facts run as a streaming aggregation in update mode with no
  watermark.  Each batch's updated cases carry full current values and are
  appended in the same way; a read takes each case's newest row.
* Case action loads are appended the same way; the current row of a case is
  the one with the greatest ``loaded_at``, so an older or repeated load never
  replaces a newer one.

State grows with the number of audit ids and cases; on a cluster the RocksDB
state store provider is the intended backend.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.functions import calendar_date, cents_to_dollars
from cohortlab.operators import cohorts, outcomes, windows
from cohortlab.plans import studies
from cohortlab.sources.store import add_updates, input_tag, last_tries, newest_rows, shared_root, start_updates
from cohortlab.sources.tables import INPUT_SCHEMAS, conform, load_inputs, read_input


def stream_input(spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000) -> DataFrame:
    """The table's files under ``data_dir`` as a stream with the declared schema, oldest files first.

    The table may be one file (``<table>.parquet``) or a folder of files of
    that name; the brace pattern matches exactly that name.
    """
    path = f"{data_dir.rstrip('/')}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_home(spark: SparkSession, job: str, data_dir: str) -> str:
    """Checkpoint and sink folder of one job over one input folder, under the shared root."""
    return f"{shared_root(spark)}/cohortlab-streams/{job}-{input_tag(data_dir)}"


BATCH, TRIED = "_batch", "_tried_at"


def stored_updates(rows: DataFrame, home: str, mode: str = "update") -> DataFrame:
    """Appends what every micro-batch of ``rows`` changed to the job's table until all input is read; returns the table."""
    spark, path = rows.sparkSession, f"{home}/updates"
    start_updates(spark, path, rows.schema, BATCH)
    _run(rows, home, mode, lambda batch, number: add_updates(batch, path, BATCH, number))
    return spark.read.parquet(path)


def stored_sums(rows: DataFrame, home: str, summed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Appends the sums of every micro-batch of ``rows`` to the job's table until all input is read; returns those of all batches."""
    def timed(batch: DataFrame) -> DataFrame:
        return summed(batch).withColumn(TRIED, F.lit(time.time_ns()))

    spark, path = rows.sparkSession, f"{home}/sums"
    start_updates(spark, path, timed(rows).schema, BATCH)
    _run(rows, home, "append", lambda batch, number: add_updates(timed(batch), path, BATCH, number))
    return last_tries(spark.read.parquet(path), BATCH, TRIED)


def _run(rows: DataFrame, home: str, mode: str, store: Callable[[DataFrame, int], None]) -> None:
    """Hands every micro-batch with its number to ``store`` until all input is read."""
    query = rows.writeStream.outputMode(mode).option("checkpointLocation", f"{home}/checkpoint").foreachBatch(store).trigger(availableNow=True).start()
    query.awaitTermination()


# -- deduplication --------------------------------------------------------------------
def stream_audit_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends each audit event once, at its first arrival, to a deduplicated audit table."""
    home = stream_home(spark, "audit_dedup", data_dir)
    events = stream_input(spark, data_dir, "audit_log").dropDuplicates(["audit_id"])
    q = (
        events.writeStream.format("parquet")
        .option("path", f"{home}/audit_events")
        .option("checkpointLocation", f"{home}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return conform(spark.read.parquet(f"{home}/audit_events"), "audit_log")


# -- daily totals ------------------------------------------------------------------------
def stream_daily_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps chargeback and loss dollars per seller and payment day current, late payment days included."""
    day = ["user_token", "pmt_date"]

    def day_sums(batch: DataFrame) -> DataFrame:
        return batch.groupBy("user_token", calendar_date("payment_created_at").alias("pmt_date")).agg(F.sum("chargeback_cents").alias("cb"), F.sum("loss_cents").alias("loss"))

    rows = stream_input(spark, data_dir, "chargebacks").where(F.col("payment_created_at").isNotNull())
    stored = stored_sums(rows, stream_home(spark, "daily_chargeback_sums", data_dir), day_sums)
    return stored.groupBy(*day).agg(cents_to_dollars(F.sum("cb")).alias("cb_dllr"), cents_to_dollars(F.sum("loss")).alias("loss_dllr"))


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps per-seller daily volume and distinct unit counts current from the unit-level feed.

    The stored table has a row per seller, day and unit of each batch, so no
    row grows with a seller's units; units are counted when it is read.  That
    takes one shuffle, because a day's rows are brought together first.
    """
    day = ["user_token", "payment_date"]

    def unit_sums(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*day, "unit_token").agg(F.sum("gpv_cents").alias("cents"))

    stored = stored_sums(stream_input(spark, data_dir, "daily_payments"), stream_home(spark, "daily_volume_sums", data_dir), unit_sums)
    return stored.repartition(*day).groupBy(*day).agg(F.count_distinct("unit_token").alias("units"), cents_to_dollars(F.sum("cents")).alias("gpv_dllr"))


# -- current case actions -------------------------------------------------------------------
def stream_case_actions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds streamed case action loads to the stored ones; a case's current row is that of its newest ``loaded_at``."""
    loads = stream_input(spark, data_dir, "case_actions")
    return outcomes.latest_per_case(stored_updates(loads, stream_home(spark, "case_actions_upsert", data_dir), mode="append").drop(BATCH))


# -- the test arm ------------------------------------------------------------------------
def stored_test_arm(updates: DataFrame, credit_cases: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The test arm after the newest stored batch: the cases whose last update says that they are in it.

    An excluded row without a case id empties the arm, as ``NOT IN`` does
    (a scalar subquery inside the plan).
    """
    state = newest_rows(updates, ["case_id"], BATCH)
    emptied = state.where(F.col("case_id").isNull() & (F.col("excluded") == 1)).select(F.count(F.lit(1))).scalar()
    arm = state.where((F.col("in_arm") == 1) & (emptied == 0))
    flagged = cohorts.membership_flag(arm, cohorts.rule_flagged_case_ids(credit_cases, cfg), "case_id", "rule_flagged")
    return flagged.select("case_id", F.lit("test").alias("case_type"), "rule_flagged", "case_date")


def stream_tagged_cohort(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keeps the stored test arm right after every batch of audit events.

    Per case the stream keeps whether its tag and its exclusion were seen and
    its first seller-naming date.  Every batch stores ``in_arm`` for the cases
    it touched: 1 when a case enters the arm, 0 when an exclusion makes it leave.
    """
    first_named = F.min(F.when(F.col("target_token").isNotNull(), calendar_date("created_at")))
    per_case = stream_input(spark, data_dir, "audit_log").groupBy("case_id").agg(
        F.max(cohorts.tag_match(cfg).cast("int")).alias("tagged"), F.max(cohorts.exclude_match(cfg).cast("int")).alias("excluded"), first_named.alias("case_date")
    )
    excluded = F.coalesce("excluded", F.lit(0))
    in_arm = F.col("case_id").isNotNull() & (F.coalesce("tagged", F.lit(0)) == 1) & (excluded == 0) & F.col("case_date").isNotNull()
    changes = per_case.select("case_id", "case_date", excluded.alias("excluded"), in_arm.cast("int").alias("in_arm"))
    updates = stored_updates(changes, stream_home(spark, "tagged_cohort", data_dir))
    return stored_test_arm(updates, read_input(spark, data_dir, "credit_cases"), cfg)


# -- window sums -----------------------------------------------------------------------------
def stream_case_volume_windows(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keeps each cohort row's before/after volume sums current as payment rows stream in.

    The case outcome flags are a static table; each batch is joined to their
    distinct (seller, anchor day) pairs (broadcast when their count is
    within the broadcast limit) and summed per pair.  The result is the flags
    left-joined to the stored sums, so sellers without payments keep zero rows.
    """
    i = load_inputs(spark, data_dir, ("audit_log", "credit_cases", "prior_test_cases", "case_actions"))
    flags = outcomes.case_outcome_flags(studies.build_population(i, cfg).rollup)
    flags, pairs, small, _ = windows.plan_anchors(flags, "case_created_at", cfg)

    def pair_sums(batch: DataFrame) -> DataFrame:
        return windows.window_sums(pairs, {windows.PAYMENTS: batch}, cfg.horizons, broadcast=small)

    payments = stream_input(spark, data_dir, "daily_payments")
    stored = stored_sums(payments, stream_home(spark, "case_volume_window_sums", data_dir), pair_sums)
    keys = [windows.KEY, windows.ANCHOR_DAY]
    sums = stored.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in stored.columns if c not in keys])
    return windows.with_sums(flags, "case_created_at", sums, {windows.PAYMENTS: payments}, cfg)
