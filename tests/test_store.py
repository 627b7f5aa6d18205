"""Stored tables: atomic versions, tables that grow by updates, and the streams that keep them current."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from cohortlab.plans import jobs
from cohortlab.sources.store import TableStore, add_updates, last_tries, newest_rows, start_updates
from cohortlab.sources.tables import INPUT_SCHEMAS
from cohortlab.streaming import streams


def test_the_newest_row_of_each_key_is_read(spark, scratch):
    batches = [[("a", 1), ("b", 1), (None, 1)], [("b", None)], [("c", 3), (None, 3)], [("a", 5)]]
    path, expected = f"{scratch}/t", {}
    start_updates(spark, path, spark.createDataFrame([], "k string, v int").schema, "at")
    assert newest_rows(spark.read.parquet(path), ["k"], "at").count() == 0
    for number, rows in enumerate(batches):
        for _ in range(1 + number % 2):  # every other batch is written again, as after a restart
            add_updates(spark.createDataFrame(rows, "k string, v int"), path, "at", number)
        expected.update(dict(rows))
        got = newest_rows(spark.read.parquet(path), ["k"], "at")
        assert got.columns == ["k", "v"] and got.count() == len(expected) and {r.k: r.v for r in got.collect()} == expected


def test_only_the_last_try_of_each_update_counts(spark, scratch):
    path = f"{scratch}/t"
    for number, tried, rows in ((0, 10, [("a", 1)]), (0, 11, [("a", 1), (None, 2)]), (1, 12, [("a", 5)])):
        add_updates(spark.createDataFrame(rows, "k string, v int").withColumn("tried", F.lit(tried)), path, "at", number)
    got = last_tries(spark.read.parquet(path), "at", "tried")
    assert got.columns == ["k", "v"] and sorted(map(tuple, got.collect()), key=str) == [("a", 1), ("a", 5), (None, 2)]


@pytest.mark.parametrize("job", ["daily_volume", "daily_chargebacks", "case_volume_windows"])
def test_streamed_sums_keep_no_state_in_memory(spark, odd, monkeypatch, scratch, job):
    monkeypatch.setattr(streams, "stream_home", lambda *_: f"{scratch}/home")
    assert getattr(streams, f"stream_{job}")(spark, odd).count() > 0
    assert os.path.isdir(f"{scratch}/home/checkpoint/commits") and not os.path.exists(f"{scratch}/home/checkpoint/state")


def test_repeats_are_counted_from_the_stored_tables(spark, scratch):
    for name in ("daily_payments", "chargebacks", "daily_profit"):
        empty = spark.createDataFrame([], INPUT_SCHEMAS[name])
        day = dt.date(2023, 1, 1)
        rows = [("A", day, "u", 5)] * 3 + [("A", day, None, 5)] * 2 + [("B", day, "u", None)] if name == "daily_payments" else []
        empty.union(spark.createDataFrame(rows, INPUT_SCHEMAS[name])).write.parquet(f"{scratch}/{name}.parquet")
    got = jobs.duplicate_fact_rows(spark, scratch)
    assert {tuple(r) for r in got.collect()} == {("daily_payments", 3, 3, 3), ("chargebacks", 0, None, None), ("daily_profit", 0, None, None)}
    assert not [f for f in got.inputFiles() if scratch in f]  # the inputs are not grouped again
    store = TableStore(spark)
    assert store.read("deduplicated/daily_payments").count() == 3
    assert sorted(r.unit_token or "" for r in store.read("quarantine/daily_payments_copies").collect()) == ["", "u", "u"]


def test_an_uncommitted_version_is_never_read(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.write(spark.range(3).withColumn("v", F.lit(1)), "t")
    half = store._new_version("t")
    spark.range(5).write.parquet(half)
    fs = store._fs(half)
    fs.delete(store._Path(f"{half}/_SUCCESS"), False)
    assert store.read("t").count() == 3


@pytest.mark.parametrize(
    ("stream", "job", "streamed", "static"),
    [
        ("stream_daily_volume", "seller_daily_volume", "daily_payments", ()),
        ("stream_daily_chargebacks", "daily_chargebacks", "chargebacks", ()),
        ("stream_case_actions_upsert", "case_actions_current", "case_actions", ()),
        ("stream_tagged_cohort", "tagged_cohort", "audit_log", ("credit_cases", "prior_test_cases", "case_actions")),
        ("stream_case_volume_windows", "case_volume_windows", "daily_payments", ("audit_log", "credit_cases", "prior_test_cases", "case_actions")),
    ],
)
def test_a_stopped_stream_goes_on_with_the_files_added_since(spark, odd, scratch, stream, job, streamed, static):
    for table in static:
        spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    rows = spark.read.parquet(f"{odd}/{streamed}.parquet")
    late = F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == 0
    for part in (rows.where(~late).repartition(2), rows.where(late)):
        part.write.mode("append").parquet(f"{scratch}/{streamed}.parquet")
        got, want = getattr(streams, stream)(spark, scratch), getattr(jobs, job)(spark, scratch)
        assert got.columns == want.columns and same_rows(got.collect(), want.collect())


def test_the_stored_test_arm_is_right_after_every_batch(spark, scratch):
    # comments made up for the test: case 1 enters the arm and leaves it, case 2 enters late, then an excluded row without a case empties the arm
    batches = [
        ([(1, 1, "S1", "#scorecard", "queue"), (2, 2, "S2", "fine", None)], {1}),
        ([(3, 1, None, "moved", "late_rule"), (4, 2, None, "#ScoreCard", None)], {2}),
        ([(5, None, None, None, "late_rule")], set()),
    ]
    spark.createDataFrame([], "case_id long, user_token string, original_case_type string, created_at timestamp_ntz").write.parquet(f"{scratch}/credit_cases.parquet")
    for rows, members in batches:
        events = spark.createDataFrame(rows, "audit_id long, case_id long, target_token string, comment_text string, from_value string")
        events = events.withColumn("created_at", F.lit("2023-03-01 10:00:00").cast("timestamp_ntz"))
        events.coalesce(1).write.mode("append").parquet(f"{scratch}/audit_log.parquet")
        assert {r.case_id for r in streams.stream_tagged_cohort(spark, scratch).collect()} == members
    updates = spark.read.parquet(f"{streams.stream_home(spark, 'tagged_cohort', scratch)}/updates")
    cases = spark.read.parquet(f"{scratch}/credit_cases.parquet")
    for number, (_, members) in enumerate(batches):
        arm = streams.stored_test_arm(updates.where(F.col(streams.BATCH) <= number), cases)
        assert {r.case_id for r in arm.collect()} == members


def test_work_folder_is_the_sessions_checkpoint_folder(spark):
    from cohortlab.sources.store import shared_root

    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = shared_root(spark)
    assert root == (conf_dir or spark.sparkContext.getCheckpointDir()).rstrip("/")
    assert shared_root(spark) == root
