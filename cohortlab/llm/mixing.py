"""Mixing document sources to target weights by weighted fair queueing.

Each source's documents queue in shuffled order.  A document's virtual finish
time is the source's words up to and with it, divided by the source's target.
All sources' documents are served in one order, that of their finish times,
until the whole budget is spent.  Every source is then within about a document
of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.sources.store import settle

WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, repeats: int, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``target`` words for each row of ``sizes`` (``source``, ``source_size``, one row per source), and the ``budget`` of them all.

    The sources, by code point with null last, take the weights in turn and
    share ``share`` times all words.  No target passes ``repeats`` times its
    source; what a capped source leaves goes to the others by weight.  So a
    target is the smaller of its cap and ``level`` times its weight, and the
    level is the largest that any split into capped and open sources gives.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1
    by_fill, everything = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()), Window.partitionBy()
    capped_before = F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    budget = min(share, repeats) * F.sum("source_size").over(everything)
    table = sizes.withColumns({"weight": F.element_at(F.array(*map(F.lit, weights)), turn), "cap": (F.lit(float(repeats)) * F.col("source_size"))}).withColumn("budget", budget)
    levels = table.withColumn("level", (F.col("budget") - F.coalesce(capped_before, F.lit(0.0))) / open_weight).withColumn("level", F.max("level").over(everything))
    return levels.withColumn("target", F.least("cap", F.col("level") * F.col("weight"))).drop("weight", "cap", "level")


def _bucketed(rows: DataFrame, targets: DataFrame) -> DataFrame:
    return rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("bucket", F.pmod("place", "buckets"))


def _last_served(queue: DataFrame) -> DataFrame:
    """One row: finish time and source (``last``) of the last document within the budget, in the order of all finish times.

    Every source is served evenly from time 0 to 1 at least, so equal slices of
    time hold about equal numbers of documents.  Each slice is sorted by itself
    and its running sum starts from the total of the slices before.  Documents
    without words add nothing and are left out; if there are no others, so is
    the last document (null).
    """
    times = queue.where("size > 0").select("source", "size", "budget", "slices", F.explode("finish").alias("at")).withColumn("slice", F.floor(F.col("at") * F.col("slices")))
    before = times.groupBy("slice").agg(F.sum("size").alias("words"))
    before = before.select(F.col("slice").alias("slice_"), (F.sum("words").over(Window.orderBy("slice")) - F.col("words")).alias("before"))
    order = Window.partitionBy("slice").orderBy("at", "source", F.col("size").desc()).rowsBetween(Window.unboundedPreceding, 0)
    served = times.join(before, F.col("slice") == F.col("slice_")).withColumn("served", F.col("before") + F.sum("size").over(order))
    return served.where(F.col("served") - F.col("size") / 2 <= F.col("budget")).agg(F.max(F.struct("at", "source")).alias("last"))


def mix_sources(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", share: float = 1.5, repeats: int = 2, bucket_rows: int = 10_000, seed: int = 17) -> DataFrame:
    """All rows of ``docs`` as struct ``row``, with ``size``, ``source_size``, ``target`` and ``finish``.

    ``finish`` holds the virtual finish time of each time that the mix takes
    the row, none to ``repeats`` of them.  The mix ends where the words served
    reach the budget; a document across that end is taken if at least half of
    it lies before.  A source's order is a hash of key, source and size, so
    reruns agree; equal rows may swap places.  Running sums are taken in
    buckets of about ``bucket_rows`` documents and joined by the buckets'
    totals, so neither a large source nor the whole mix is ever in one task.
    """
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(source), size)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"), place.alias("place"))
    sizes = settle(rows.select("source", "size", "place"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / bucket_rows).alias("buckets"))
    targets = source_targets(totals, share, repeats).withColumn("slices", repeats * F.sum("buckets").over(Window.partitionBy())).withColumnRenamed("source", "of")
    before = _bucketed(sizes, targets).groupBy("of", "bucket").agg(F.sum("size").alias("words"))
    before = before.select(F.col("of").alias("of_"), F.col("bucket").alias("bucket_"), (F.sum("words").over(Window.partitionBy("of").orderBy("bucket")) - F.col("words")).alias("before"))

    def queue(rows: DataFrame) -> DataFrame:
        """The rows with the finish times of all their repeats."""
        placed = _bucketed(rows, targets).join(before, F.col("of").eqNullSafe(F.col("of_")) & (F.col("bucket") == F.col("bucket_")))
        served = F.col("before") + F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
        finish = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: (k * F.col("source_size") + F.col("served")) / F.greatest("target", F.lit(1e-9)))
        return placed.withColumn("served", served).withColumn("finish", finish)

    last = _last_served(queue(sizes))
    taken = F.filter("finish", lambda at: F.coalesce(F.struct(at.alias("at"), F.col("source").alias("source")) <= F.col("last"), F.lit(True)))
    return queue(rows).crossJoin(F.broadcast(last)).select("row", "size", "source_size", "target", taken.alias("finish"), "place", "buckets", "bucket", "served")


def mixed_documents(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", slice_rows: int = 1000, seed: int = 17, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` with their repeats, range-sorted by virtual finish time.

    The mix is worked out on keys and sizes alone.  A source is served in the
    order of its rows' places, so all that the rows themselves need is where
    each slice of time begins in it.  They then go to their slices, the only
    time that they are shuffled, and are sorted there.  Rows that are equal in
    key, source and size are taken together where a slice or the mix ends.
    """
    mix = settle(mix_sources(docs.select(key, source, size.alias("size")), F.col("size"), source, key, seed=seed, **options).select(F.col(f"row.{source}").alias("of"), "size", "source_size", "target", "finish", "place", "buckets", "bucket", "served"))
    slices = max(1, mix.count() // slice_rows)
    # the documents of a source without words all finish at time 0; they get slices of their own before the others
    when = F.when(F.col("source_size") == 0, -1 - F.col("bucket")).otherwise(F.floor(F.col("at") * slices))
    served = mix.select("*", F.posexplode("finish").alias("turn", "at")).withColumn("slice", when)
    cuts = served.groupBy("of", "bucket", "turn", "slice").agg(F.min(F.struct("place", (F.col("served") - F.col("size")).alias("before"))).alias("first"), F.max("place").alias("end"))
    turns = cuts.groupBy("of", "bucket", "turn").agg(F.collect_list(F.struct("slice", "first.place", "first.before")).alias("starts"), F.max("end").alias("end"))
    table = turns.groupBy(F.col("of").alias("of_"), F.col("bucket").alias("bucket_")).agg(F.collect_list(F.struct("turn", "starts", "end")).alias("turns"))
    sources = mix.groupBy("of").agg(*(F.first(c).alias(c) for c in ("source_size", "target", "buckets")))

    place = F.xxhash64(F.lit(seed), F.col(key), F.col(source), size)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"), place.alias("place"))
    found = _bucketed(rows, sources).join(table, F.col("of").eqNullSafe(F.col("of_")) & (F.col("bucket") == F.col("bucket_")))
    reached = F.filter("turns", lambda t: F.col("place") <= t.end)
    start = F.transform(reached, lambda t: F.struct(t.turn.alias("turn"), F.array_max(F.filter(t.starts, lambda s: s.place <= F.col("place"))).alias("start")))
    each = found.select("row", "source", "size", "place", "bucket", "source_size", "target", F.explode(start).alias("x")).where("x.start is not null")
    dealt = each.select("*", "x.turn", "x.start.slice", "x.start.before").drop("x").repartitionByRange("slice")
    so_far = F.sum("size").over(Window.partitionBy("slice", "source", "bucket", "turn").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    at = (F.col("turn") * F.col("source_size") + F.col("before") + so_far) / F.greatest("target", F.lit(1e-9))
    return dealt.withColumn("at", at).sortWithinPartitions("slice", "at").select("row.*")
