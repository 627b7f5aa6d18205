"""Mistyped tags, peers without cases, readouts at earlier dates and the shareable copy, against plain recomputations."""

import datetime as dt
import glob
import tracemalloc
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import inputs, table, ts
from cohortlab.functions import calendar_date
from cohortlab.operators import near_tags, peers
from cohortlab.plans import jobs, readouts, sharing, studies
from cohortlab.sources.tables import INPUT_SCHEMAS, load_inputs

TAG = "#scorecard"


def _fewest_edits(text: str) -> int:
    """Of turning any stretch of the text into the tag."""
    row = [0] * (len(text) + 1)
    for i, wanted in enumerate(TAG, 1):
        new = [i]
        for j, c in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != wanted), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_distances_equal_a_full_alignment(spark):
    # Comments made up for the test: edited tags among other text.
    edited = {TAG[:i] + a + TAG[j:] for i in range(11) for j in range(i, min(i + 4, 11)) for a in ("", "x", "é😀", TAG[i:j][::-1])}
    edited |= {TAG[:i] + "x" + TAG[i + k : j] + TAG[j + 1 :] for i in range(9) for j in range(i + 2, 10) for k in (0, 1)}
    texts = ["", "#", "scorecard", "#score\ncard", "ore card", "##sscorecar", "#sc ore card", *edited, *(f"ab#sc {t} ore😀" for t in edited), "x" * 50_000 + "#scorcard" + "card" * 2000]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", near_tags.nearest_stretch(F.col("t"), TAG).alias("d")).collect()
    assert len(got) == len(texts)
    for t, d in got:
        fewest = _fewest_edits(t)
        assert d == (fewest if fewest <= 2 else None), t


def test_only_untagged_cases_are_reported(spark):
    def row(i, case, text, seller="S", origin=None, at="2023-03-01 00:00:00"):
        return {"audit_id": i, "case_id": case, "target_token": seller, "created_at": ts(at), "comment_text": text, "from_value": origin}

    rows = [row(1, 1, "see # ScoreCard", at="2023-03-02 00:00:00"), row(1, 1, "see # ScoreCard", at="2023-03-02 00:00:00"), row(2, 1, "#scoreard"), row(3, 1, None, None)]
    rows += [row(4, 2, "#score card"), row(5, 2, "#SCORECARD"), row(6, 3, "scorecrd", None), row(7, 4, "#scorecrd", origin="Late_Rule"), row(8, 5, "card"), row(9, None, "#scorecar")]
    got = {r.case_id: tuple(r)[1:] for r in near_tags.mistyped_tag_cases(table(spark, "audit_log", rows)).collect()}
    first = ts("2023-03-01 00:00:00")
    assert got == {1: (1, 2, first, 1), 3: (2, 1, first, 0), 4: (1, 1, first, 0)}
    emptied = table(spark, "audit_log", [*rows, row(10, None, None, origin="late_rule")])
    assert {r.would_join for r in near_tags.mistyped_tag_cases(emptied).collect()} == {0}


def _band(cents: int) -> int:
    return max(cents // 100, 0).bit_length()


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_peers_equal_a_count_of_every_seller(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r.user_token: tuple(r)[1:] for r in jobs.never_cased_comparison(spark, path).collect()}
    i = load_inputs(spark, path)
    gpv, loss = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: defaultdict(int))
    for r in i.daily_payments.collect():
        gpv[r.user_token][r.payment_date] += r.gpv_cents or 0
    for r in i.chargebacks.where("payment_created_at is not null").collect():
        loss[r.user_token][r.payment_created_at.date()] += r.loss_cents or 0
    cased = {r[0] for df, c in ((i.credit_cases, "user_token"), (i.case_actions, "user_token"), (i.audit_log, "target_token")) for r in df.select(c).collect()}
    free = set(gpv) - cased - {None}

    def sums(seller, anchor):
        def total(of, lo, hi):
            return sum(c for d, c in of[seller].items() if d and lo <= (d - anchor).days <= hi)

        pre = total(gpv, -90, 0)
        return pre, total(gpv, 1, 91) - pre, total(loss, 1, 91)

    study = {r.user_token: r.case_created_at.date() for r in jobs.case_outcome_flags(spark, path).where("case_type = 'test' and user_token is not null").collect()}
    assert set(got) == set(study) and free
    for seller, anchor in study.items():
        pre, change, lost = sums(seller, anchor)
        alike = [s for s in (sums(p, anchor) for p in free) if _band(s[0]) == _band(pre)]
        day, peers, own, peer_change, own_loss, peer_loss = got[seller]
        assert (day, peers, round(own * 100), round(own_loss * 100)) == (anchor, len(alike), change, lost)
        if alike:
            assert peer_change == pytest.approx(sum(s[1] for s in alike) / len(alike) / 100) and peer_loss == pytest.approx(sum(s[2] for s in alike) / len(alike) / 100)
        else:
            assert peer_change is None and peer_loss is None


def test_peers_days_are_not_held_as_python_objects():
    sellers, days = 2000, np.arange(19000, 19300)
    entries = pa.StructArray.from_arrays([pa.array(np.tile(days, sellers).astype(np.int32)), *[pa.array(np.full(sellers * len(days), cents)) for cents in (200, 7)]], ["day", "gpv", "loss"])
    batch = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(np.arange(sellers + 1, dtype=np.int32) * len(days)), entries)], ["days"])
    tracemalloc.start()
    got = pa.Table.from_batches(peers._band_sums(np.array([19100]))(iter([batch]))).to_pydict()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got == {"day": [19100] * 2, "band": [8] * 2, "peers": [1000] * 2, "change": [0] * 2, "loss": [91 * 7 * 1000] * 2}
    assert peak < 60e6  # 600,000 days as dictionaries take over 100 MB


KNOWN_BY = {"audit_log": "created_at", "credit_cases": "created_at", "case_actions": "loaded_at", "daily_payments": "payment_date", "daily_profit": "report_date", "chargebacks": "disputed_at"}


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_readouts_equal_studies_of_the_known_rows(spark, request, folder):
    i = load_inputs(spark, request.getfixturevalue(folder))
    got = readouts.readout_history(i).toPandas()
    assert len(got) == 45 and got.as_of.min() == dt.date(2023, 4, 30) and got.as_of.max() == dt.date(2024, 6, 30)
    for as_of in (dt.date(2023, 6, 30), dt.date(2023, 11, 30), dt.date(2024, 6, 30)):
        known = replace(i, **{name: i.table(name).where(calendar_date(day) <= F.lit(as_of)) for name, day in KNOWN_BY.items()})
        study = studies.case_study(known).where(F.col("user_token").isNotNull() & (F.datediff(F.lit(as_of), "case_created_at") >= 91)).toPandas()
        arms = [study[study.case_type == arm] for arm in ("test", "control")]
        for measure, column in (("gpv", "gpv_dllr"), ("cb", "cb_dllr_pmt_dt"), ("gross_profit", "gross_profit_dllr")):
            row = got[(got.as_of == as_of) & (got.measure == measure)].iloc[0]
            changes = [(a[f"post_90d_{column}"] - a[f"pre_90d_{column}"]).astype(float) for a in arms]
            assert (row.test_sellers, row.control_sellers) == tuple(map(len, changes))
            effect, error = changes[0].mean() - changes[1].mean(), sum(c.var() / max(len(c), 1) for c in changes) ** 0.5
            assert row.effect == pytest.approx(effect, abs=1e-6, nan_ok=True) and row.standard_error == pytest.approx(error, nan_ok=True)


def test_cases_leave_an_arm_when_an_excluding_row_arrives(spark):
    def log(i, case, at, **rest):
        return {"audit_id": i, "case_id": case, "created_at": ts(at), **rest}

    i = inputs(
        spark,
        audit_log=[log(1, 1, "2023-01-05 00:00:00", target_token="A"), log(2, 1, "2023-02-05 00:00:00", comment_text=TAG), log(3, 1, "2023-03-05 00:00:00", from_value="late_rule"),
                   log(4, 2, "2023-01-05 00:00:00", target_token="B", comment_text=TAG), log(5, 9, "2023-05-01 09:00:00", target_token="C"), log(6, None, "2023-06-01 00:00:00", from_value="late_rule")],
        credit_cases=[{"case_id": 3, "user_token": "C", "original_case_type": "rule_control", "created_at": ts("2023-04-01 23:00:00")}],
        prior_test_cases=[{"case_id": 9}],
    )
    spans = {r.case_id: (r.case_type, str(r.known_from), str(r.gone_from)) for r in readouts.arm_spans(i).collect()}
    assert spans == {1: ("test", "2023-02-05", "2023-03-05"), 2: ("test", "2023-01-05", "2023-06-01"), 3: ("control", "2023-04-01", "2023-05-01")}
    empty = readouts.readout_history(inputs(spark)).toPandas()
    assert len(empty) == 45 and empty.effect.isna().all() and (empty.test_sellers == 0).all()


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_the_copy_hides_tokens_and_keeps_rows(spark, request, scratch, folder):
    path = request.getfixturevalue(folder)
    original = load_inputs(spark, path)
    sharing.write_shareable_copy(original, f"{scratch}/copy")
    copy = load_inputs(spark, f"{scratch}/copy")
    real, invented, pairs = set(), set(), 0
    for name, schema in INPUT_SCHEMAS.items():
        rest = [f.name for f in schema if f.name not in (*sharing.TOKENS, "comment_text", "from_value")]
        before, after = original.table(name), copy.table(name)
        assert before.select(rest).exceptAll(after.select(rest)).count() == 0 and before.count() == after.count()
        for token in set(sharing.TOKENS) & {f.name for f in schema}:
            sizes = [sorted(r["count"] for r in df.groupBy(token).count().collect()) for df in (before, after)]
            assert sizes[0] == sizes[1] and before.where(f"{token} is null").count() == after.where(f"{token} is null").count()
            real |= {r[0] for r in before.select(token).distinct().collect()} - {None}
            invented |= {r[0] for r in after.select(token).distinct().collect()} - {None}
    assert len(real) == len(invented) and not real & invented
    assert {r[0] for r in copy.audit_log.select("comment_text").distinct().collect()} <= {None, "#scorecard"}
    assert {r[0] for r in copy.audit_log.select("from_value").distinct().collect()} <= {None, "late_rule"}


def test_invented_tokens_are_stored_densely(spark, scratch):
    sellers = spark.range(60_000).select(F.col("id").cast("string").alias("user_token"), F.lit("2023-01-01").cast("date").alias("payment_date"), F.col("id").cast("string").alias("unit_token"), F.lit(1).cast("long").alias("gpv_cents"))
    sharing.write_shareable_copy(replace(inputs(spark), daily_payments=sellers.coalesce(1)), f"{scratch}/copy")
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/copy/daily_payments.parquet/*.parquet")]
    size = sum(m.row_group(g).column(0).total_compressed_size for m in files for g in range(m.num_row_groups))
    assert size < 22 * 60_000  # 128 bits take 16 bytes, written as text 32


def test_effects_of_the_copy_equal_those_of_the_originals(spark, sf01):
    keys = ["anchor", "measure", "horizon"]
    both = jobs.shareable_study_copy(spark, sf01).toPandas().merge(jobs.diff_in_diff_effects(spark, sf01).toPandas(), on=keys)
    assert len(both) == 40 and (abs(both.effect_x - both.effect_y) < 1e-6).all()
    assert (both.test_sellers_x == both.test_sellers_y).all() and (both.control_sellers_x == both.control_sellers_y).all()
