"""Test sellers measured against all sellers of like volume that never had a case."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import calendar_date
from cohortlab.sources.tables import StudyInputs

BEFORE, AFTER = 90, 91  # days summed up to the anchor day, and after it
_EPOCH = dt.date(1970, 1, 1)


def volume_band(dollars: Column) -> Column:
    """0 below one dollar, then 1 from one dollar on, 2 from two, 3 from four and so on."""
    return F.when(dollars < 1, 0).otherwise(F.length(F.bin(F.floor(dollars)))).cast("int")


def never_cased_days(inputs: StudyInputs) -> DataFrame:
    """One row per paying seller that no case names: its days with money on them, as ``days`` (day, gpv, loss).

    Facts are summed by seller and day before sellers are put together, so a
    row has at most one entry per calendar day.
    """
    def feed(rows: DataFrame, day: Column, gpv: Column, loss: Column, paid: int) -> DataFrame:
        return rows.where("user_token is not null").select("user_token", F.unix_date(day).alias("day"), gpv.cast("long").alias("gpv"), loss.cast("long").alias("loss"), F.lit(paid).alias("paid"))

    facts = feed(inputs.daily_payments, F.col("payment_date"), F.col("gpv_cents"), F.lit(0), 1).union(
        feed(inputs.chargebacks, calendar_date("payment_created_at"), F.lit(0), F.col("loss_cents"), 0))
    daily = facts.groupBy("user_token", "day").agg(F.coalesce(F.sum("gpv"), F.lit(0)).alias("gpv"), F.coalesce(F.sum("loss"), F.lit(0)).alias("loss"), F.max("paid").alias("paid"))
    entry = F.when(F.col("day").isNotNull(), F.struct("day", "gpv", "loss"))
    sellers = daily.groupBy("user_token").agg(F.collect_list(entry).alias("days"), F.max("paid").alias("paid")).where("paid = 1")
    cased = inputs.credit_cases.select("user_token").union(inputs.case_actions.select("user_token")).union(inputs.audit_log.select("target_token"))
    return sellers.join(cased.where("user_token is not null").distinct(), "user_token", "left_anti").select("days")


def _band_sums(anchors: np.ndarray, rows: int = 1000) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums sellers by anchor day and volume band; every seller counts once for each anchor day.

    The days are read as columns: as Python objects, those of one batch would take gigabytes.
    """
    first = anchors.min() - BEFORE
    width = anchors.max() + AFTER - first + 1
    start, middle, end = anchors - BEFORE - first, anchors + 1 - first, anchors + AFTER + 1 - first

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                days = batch.column("days").slice(at, rows)
                seller, entries = np.repeat(np.arange(len(days)), days.value_lengths()), days.flatten()
                day, gpv, loss = (entries.field(c).to_numpy(zero_copy_only=False) for c in ("day", "gpv", "loss"))
                near = (day >= first) & (day < first + width)
                seller, day, gpv, loss = seller[near], day[near] - first, gpv[near], loss[near]
                totals = np.zeros((2, len(days), width + 1), np.int64)
                totals[0, seller, day + 1], totals[1, seller, day + 1] = gpv, loss
                totals = totals.cumsum(axis=2)
                pre = totals[0][:, middle] - totals[0][:, start]
                post, lost = (t[:, end] - t[:, middle] for t in totals)
                band = np.frexp(np.maximum(pre // 100, 0).astype(float))[1]  # the number of binary digits
                group = (np.arange(len(anchors)) * 64 + band).ravel()
                peers = np.bincount(group)
                full = np.flatnonzero(peers)
                sums = [np.bincount(group, x.ravel())[full].astype(np.int64) for x in (post - pre, lost)]
                columns = anchors[full // 64].astype(np.int32), (full % 64).astype(np.int32), peers[full], *sums
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["day", "band", "peers", "change", "loss"])

    return add_up


def never_cased_comparison(study: DataFrame, inputs: StudyInputs) -> DataFrame:
    """Each test seller's change in volume and its losses, beside the means of its peers over the same days.

    ``study`` has the 90-day windows of volume and losses.  Peers are the
    sellers without any case whose volume before the anchor day lies in the
    same band.  They are summed by day and band within each task, so no
    seller meets another one and only these sums are shuffled.
    """
    own = study.where("case_type = 'test' and user_token is not null").select(
        "user_token", calendar_date("case_created_at").alias("anchor_date"), volume_band(F.col(f"pre_{BEFORE}d_gpv_dllr")).alias("band"),
        (F.col(f"post_{BEFORE}d_gpv_dllr") - F.col(f"pre_{BEFORE}d_gpv_dllr")).cast("decimal(38,2)").alias("gpv_change_dllr"),
        F.col(f"post_{BEFORE}d_loss_dllr_pmt_dt").alias("loss_dllr"),
    )
    anchors = np.array(sorted((r.anchor_date - _EPOCH).days for r in own.select("anchor_date").distinct().collect()), np.int64)  # as many as the calendar has days
    sums = never_cased_days(inputs).mapInArrow(_band_sums(anchors if len(anchors) else np.zeros(1, np.int64)), "day int, band int, peers long, change long, loss long")
    totals = sums.groupBy(F.date_from_unix_date("day").alias("anchor_date"), "band").agg(F.sum("peers").alias("peers"), F.sum("change").alias("change"), F.sum("loss").alias("loss"))
    mean = {c: F.col(c).cast("double") / F.col("peers") / 100 for c in ("change", "loss")}
    return own.join(totals, ["anchor_date", "band"], "left").select(
        "user_token", "anchor_date", F.coalesce("peers", F.lit(0)).alias("peers"),
        "gpv_change_dllr", mean["change"].alias("peer_gpv_change_dllr"), "loss_dllr", mean["loss"].alias("peer_loss_dllr"),
    )
