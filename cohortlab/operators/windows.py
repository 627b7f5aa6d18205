"""Before/after window sums of daily facts around each cohort row's anchor.

Window definition: the anchor day ``D`` is the calendar date of the anchor
time; a fact of the same seller dated ``F`` has offset ``F - D`` days.  For
each horizon ``N``, ``pre_N`` sums offsets ``-N..0`` (the anchor day belongs
to pre) and ``post_N`` sums ``1..N+1``.  Every fact row counts, repeats
included; NULL amounts, NULL dates and empty windows give 0; a NULL seller
matches nothing.  Dollars are exact ``cents / 100``.  Windows that run past
the end of the fact data are neither marked nor scaled, so recent anchors
understate post sums (``window_coverage`` reports which rows are affected).

Plan (one pass over each fact table, never a join of a seller's whole history):

1. Distinct ``(seller, anchor_day)`` pairs are taken from the cohort, so a
   seller present in two arms on the same day is summed once.
2. Facts are inner-joined to the pairs on the seller with the offset band
   ``[-max(N), max(N)+1]`` as part of the join condition, and every sum is
   computed in ONE conditional aggregate grouped by the pair.
3. The sums are joined back to the cohort and NULLs become 0.

When the pair set is at most ``broadcast_anchor_rows`` rows (counted on a
checkpointed copy, so the cohort is computed once), the pairs are broadcast:
the fact scan is joined map-side and partially aggregated before any
shuffle, so a seller holding a large share of the facts never lands whole in
one task.  Above that size the facts are first reduced to one row per seller
and day (map-side partial aggregation again), which bounds every seller to
one row per calendar day before the shuffle join on the seller.  The fact
scan is also bounded to the dates any window can reach, which Parquet uses
for row-group (and partition) pruning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT_CONFIG, StudyConfig
from cohortlab.functions import calendar_date, cents_to_dollars
from cohortlab.sources.store import settle

KEY = "user_token"
ANCHOR_DAY = "_anchor_day"
FACT_DAY = "_fact_day"
OFFSET = "_offset"


@dataclass(frozen=True)
class Measure:
    """One summed fact column: ``source`` cents become ``{side}_{N}d_{suffix}`` dollars."""

    name: str
    source: str
    suffix: str


@dataclass(frozen=True)
class FactFeed:
    """A fact table, how its rows are dated, and the measures summed from it.

    ``horizon_first`` orders output columns by horizon, then measure, then
    side; otherwise by measure, then horizon, then side.
    """

    name: str
    date: str
    measures: tuple[Measure, ...]
    date_is_timestamp: bool = False
    horizon_first: bool = True

    def day(self) -> Column:
        return calendar_date(self.date) if self.date_is_timestamp else F.col(self.date)


PAYMENTS = FactFeed("daily_payments", "payment_date", (Measure("gpv", "gpv_cents", "gpv_dllr"),))
CHARGEBACKS = FactFeed(
    "chargebacks",
    "payment_created_at",
    (
        Measure("cb", "chargeback_cents", "cb_dllr_pmt_dt"),
        Measure("loss", "loss_cents", "loss_dllr_pmt_dt"),
    ),
    date_is_timestamp=True,
)
PROFIT = FactFeed(
    "daily_profit",
    "report_date",
    (
        Measure("gross_profit_processing", "gross_profit_processing", "gross_profit_processing_dllr"),
        Measure("gross_profit", "gross_profit", "gross_profit_dllr"),
    ),
    horizon_first=False,
)
ALL_FEEDS = (PAYMENTS, CHARGEBACKS, PROFIT)


def window_layout(feeds: tuple[FactFeed, ...], horizons: tuple[int, ...]) -> list[tuple[str, Measure, str, int]]:
    """Output columns in order, as ``(column, measure, side, horizon)``."""
    out = []
    for feed in feeds:
        if feed.horizon_first:
            order = [(m, n) for n in horizons for m in feed.measures]
        else:
            order = [(m, n) for m in feed.measures for n in horizons]
        for m, n in order:
            for side in ("pre", "post"):
                out.append((f"{side}_{n}d_{m.suffix}", m, side, n))
    return out


def window_column_names(feeds: tuple[FactFeed, ...], horizons: tuple[int, ...]) -> list[str]:
    return [c for c, *_ in window_layout(feeds, horizons)]


def _feed_rows(facts: DataFrame, feed: FactFeed, lo_day: Column | None, hi_day: Column | None) -> DataFrame:
    """Seller, day and the feed's measures (other feeds' measures NULL), NULL sellers and days dropped."""
    day = feed.day()
    rows = facts.where(F.col(KEY).isNotNull() & day.isNotNull())
    if lo_day is not None:
        rows = rows.where(day.between(lo_day, hi_day))
    return rows.select(KEY, day.alias(FACT_DAY), *[F.col(m.source).alias(m.name) for m in feed.measures])


def _daily(rows: DataFrame, measures: list[str]) -> DataFrame:
    """One row per seller and day with summed measures (partial aggregation before the shuffle)."""
    return rows.groupBy(KEY, FACT_DAY).agg(*[F.sum(m).alias(m) for m in measures])


def window_sums(
    anchors: DataFrame,
    feeds: dict[FactFeed, DataFrame],
    horizons: tuple[int, ...],
    broadcast: bool,
    day_bounds: tuple[object, object] | None = None,
) -> DataFrame:
    """Sums in cents per distinct ``(user_token, _anchor_day)``, one column per window.

    ``anchors`` must hold distinct ``(user_token, _anchor_day)`` pairs with a
    non-NULL seller.  Pairs without any fact in reach are absent.  Facts are
    reduced to one row per seller and day before the join unless the anchors
    are broadcast.
    """
    max_h = max(horizons)
    lo = hi = None
    if day_bounds is not None and day_bounds[0] is not None:
        lo = F.date_sub(F.lit(day_bounds[0]).cast("date"), max_h)
        hi = F.date_add(F.lit(day_bounds[1]).cast("date"), max_h + 1)
    measures = [m.name for f in feeds for m in f.measures]
    parts = [_feed_rows(df, feed, lo, hi) for feed, df in feeds.items()]
    if not broadcast:
        parts = [_daily(p, [m.name for m in f.measures]) for p, f in zip(parts, feeds)]
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if not broadcast and len(parts) > 1:
        facts = _daily(facts, measures)

    side = F.broadcast(anchors) if broadcast else anchors
    offset = F.datediff(facts[FACT_DAY], side[ANCHOR_DAY])
    joined = facts.join(
        side, (facts[KEY] == side[KEY]) & offset.between(-max_h, max_h + 1), "inner"
    ).select(side[KEY].alias(KEY), side[ANCHOR_DAY].alias(ANCHOR_DAY), offset.alias(OFFSET), *measures)

    sums = []
    for col, m, sd, n in window_layout(tuple(feeds), horizons):
        in_window = F.col(OFFSET).between(-n, 0) if sd == "pre" else F.col(OFFSET).between(1, n + 1)
        sums.append(F.sum(F.when(in_window, F.col(m.name))).alias(col))
    return joined.groupBy(KEY, ANCHOR_DAY).agg(*sums)


def _pairs(cohort: DataFrame, anchor: str) -> DataFrame:
    return cohort.where(F.col(KEY).isNotNull() & F.col(anchor).isNotNull()).select(KEY, calendar_date(anchor).alias(ANCHOR_DAY))


def _measured(pairs: DataFrame, cfg: StudyConfig) -> tuple[bool, tuple[object, object]]:
    """Whether distinct anchor pairs fit the broadcast limit, and their first and last day."""
    stats = pairs.agg(F.count(F.lit(1)), F.min(ANCHOR_DAY), F.max(ANCHOR_DAY)).first()
    return stats[0] <= cfg.broadcast_anchor_rows, (stats[1], stats[2])


def plan_anchors(
    cohort: DataFrame, anchor: str, cfg: StudyConfig
) -> tuple[DataFrame, DataFrame, bool, tuple[object, object]]:
    """Checkpoints the cohort and measures its distinct anchor pairs.

    Returns the checkpointed cohort, the pairs, whether the pairs fit the
    broadcast limit, and the first and last anchor day.
    """
    cohort = settle(cohort)
    pairs = _pairs(cohort, anchor).distinct()
    return cohort, pairs, *_measured(pairs, cfg)


def with_sums(
    cohort: DataFrame, anchor: str, sums: DataFrame, feeds: dict[FactFeed, DataFrame], cfg: StudyConfig
) -> DataFrame:
    """Appends stored window sums, in cents per seller and anchor day, to the cohort as dollars; 0 where there are none."""
    names = window_column_names(tuple(feeds), cfg.horizons)
    out = cohort.withColumn(ANCHOR_DAY, calendar_date(anchor)).join(sums, [KEY, ANCHOR_DAY], "left")
    return out.select(*cohort.columns, *[cents_to_dollars(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in names])


def pre_post_windows(
    cohort: DataFrame,
    anchor: str,
    feeds: dict[FactFeed, DataFrame],
    cfg: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Appends the window-sum dollar columns of ``feeds`` to every cohort row, anchored on ``anchor``.

    The cohort keeps its rows and columns; NULL-seller or NULL-anchor rows get
    zeros.  ``feeds`` maps each fact feed to its DataFrame; the columns come
    out in feed order, laid out as ``window_layout`` describes.
    """
    cohort, pairs, small, bounds = plan_anchors(cohort, anchor, cfg)
    sums = window_sums(pairs, feeds, cfg.horizons, broadcast=small, day_bounds=bounds)
    return with_sums(cohort, anchor, sums, feeds, cfg)


def pre_post_windows_together(
    cohorts: list[tuple[DataFrame, str]],
    feeds: dict[FactFeed, DataFrame],
    cfg: StudyConfig = DEFAULT_CONFIG,
) -> list[DataFrame]:
    """``pre_post_windows`` of several cohorts, each with its own anchor column, in one pass over the facts.

    The anchor pairs of all cohorts are summed as one set and the sums stored,
    so each fact table is scanned once however often the results are read.
    """
    cohorts = [(settle(cohort), anchor) for cohort, anchor in cohorts]
    pairs = reduce(DataFrame.union, [_pairs(cohort, anchor) for cohort, anchor in cohorts]).distinct()
    small, bounds = _measured(pairs, cfg)
    sums = settle(window_sums(pairs, feeds, cfg.horizons, broadcast=small, day_bounds=bounds))
    return [with_sums(cohort, anchor, sums, feeds, cfg) for cohort, anchor in cohorts]


def anchor_band_rows(
    cohort: DataFrame, payments: DataFrame, anchor: str, lo: int, hi: int, cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every payment row of a cohort seller with offset in ``[lo, hi]`` days of the anchor day.

    Rows are not aggregated, so the join fans out by the number of arms a
    seller is in; the cohort side is broadcast only when its row count is
    within the broadcast limit.
    """
    cohort, _, _, bounds = plan_anchors(cohort, anchor, cfg)
    left = cohort.where(F.col(KEY).isNotNull()).select(KEY, "case_type", anchor, calendar_date(anchor).alias(ANCHOR_DAY))
    # The broadcast side is the cohort rows themselves, so their own count is checked.
    small = left.count() <= cfg.broadcast_anchor_rows
    side = F.broadcast(left) if small else left
    pay = payments.where(F.col(KEY).isNotNull())
    if bounds[0] is not None:
        first, last = F.lit(bounds[0]).cast("date"), F.lit(bounds[1]).cast("date")
        pay = pay.where(F.col("payment_date").between(F.date_add(first, lo), F.date_add(last, hi)))
    offset = F.datediff(pay["payment_date"], side[ANCHOR_DAY])
    return pay.join(side, (pay[KEY] == side[KEY]) & offset.between(lo, hi), "inner").select(
        side[KEY].alias(KEY),
        side["case_type"],
        side[anchor],
        pay["payment_date"],
        pay["unit_token"],
        offset.alias("offset_days"),
        pay["gpv_cents"],
    )


def first_anchor_per_seller(case_actions: DataFrame) -> DataFrame:
    """Each non-NULL seller's earliest ``case_created_at`` over its action rows, as ``anchor_at``."""
    return (
        case_actions.where(F.col(KEY).isNotNull() & F.col("case_created_at").isNotNull())
        .groupBy(KEY)
        .agg(F.min("case_created_at").alias("anchor_at"))
    )


def pre_post_metrics(case_actions: DataFrame, payments: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payment volume before and after each seller's first case creation."""
    return pre_post_windows(first_anchor_per_seller(case_actions), "anchor_at", {PAYMENTS: payments}, cfg)


def event_panel(
    cohort: DataFrame, payments: DataFrame, anchor: str, lo: int, hi: int, cfg: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per arm and day offset ``lo..hi`` from the anchor day: arm size, payment rows, volume and volume per seller.

    Arm members are the cohort rows with a seller and an anchor; every offset
    is reported for every arm, with zeros where no payment falls.  The mean
    divides by the whole arm, sellers without payments included, so the
    panel traces the average seller's volume through time around the event.

    Plan: the members are checkpointed and counted; within the broadcast
    limit they are broadcast into the payment scan and the aggregate by
    (arm, offset) is partial map-side, so the output of every task is at most
    arms x offsets rows however skewed the sellers are.  Above the limit the
    payments are first reduced to one row per seller and day.
    """
    cohort, _, _, bounds = plan_anchors(cohort, anchor, cfg)
    members = cohort.where(F.col(KEY).isNotNull() & F.col(anchor).isNotNull()).select(
        KEY, "case_type", calendar_date(anchor).alias(ANCHOR_DAY)
    )
    small = members.count() <= cfg.broadcast_anchor_rows
    rows = payments.where(F.col(KEY).isNotNull() & F.col("payment_date").isNotNull())
    if bounds[0] is not None:
        first, last = F.lit(bounds[0]).cast("date"), F.lit(bounds[1]).cast("date")
        rows = rows.where(F.col("payment_date").between(F.date_add(first, lo), F.date_add(last, hi)))
    facts = rows.select(KEY, F.col("payment_date").alias(FACT_DAY), F.col("gpv_cents").alias("cents"), F.lit(1).alias("n"))
    if not small:
        facts = facts.groupBy(KEY, FACT_DAY).agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("n"))
    side = F.broadcast(members) if small else members
    offset = F.datediff(facts[FACT_DAY], side[ANCHOR_DAY])
    joined = facts.join(side, (facts[KEY] == side[KEY]) & offset.between(lo, hi), "inner")
    sums = joined.groupBy(side["case_type"].alias("case_type"), offset.alias("offset_days")).agg(
        F.sum("cents").alias("cents"), F.sum("n").alias("payment_rows")
    )
    grid = members.groupBy("case_type").agg(F.count(F.lit(1)).alias("sellers")).select(
        "case_type", "sellers", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("offset_days")
    )
    out = grid.join(sums, ["case_type", "offset_days"], "left")
    gpv = cents_to_dollars(F.coalesce(F.col("cents"), F.lit(0)))
    return out.select(
        "case_type",
        F.col("offset_days").cast("int").alias("offset_days"),
        "sellers",
        F.coalesce(F.col("payment_rows"), F.lit(0)).cast("bigint").alias("payment_rows"),
        gpv.alias("gpv_dllr"),
        (gpv.cast("double") / F.col("sellers")).alias("mean_gpv_dllr"),
    )
