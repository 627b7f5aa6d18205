"""A Merkle manifest of a table: one digest for all rows, and for each row the proof that it belongs to it.

Rows are leaves.  Within each part of the table, every ``FANOUT`` consecutive
digests are hashed into their parent until one is left, the part's subroot;
the subroots, in order of the parts, lead to the root in the same way.

Blocks of ``FANOUT`` squared consecutive nodes keep each level as one string of
fixed-width digests: parents are hashes of substrings, and a node's siblings
are the substrings to its left and right.  The blocks' own digests are the
nodes of the next, much smaller table, up to the root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.order import place_rows
from cohortlab.sources.store import settle

FANOUT = 16
WIDTH = 64  # characters of a digest
RUN = FANOUT * WIDTH


def row_digest(*values: Column) -> Column:
    """Digest of a row's values, each written as its length in UTF-8 bytes, a colon and itself; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda k: F.sha2(F.substring(level, k * RUN + 1, F.lit(RUN)), 256)), "")


def _siblings(level: Column, place: Column) -> Column:
    """What stands to the left and right of a node within its run."""
    run = F.substring(level, F.floor(place / FANOUT).cast("int") * RUN + 1, F.lit(RUN))
    at = (place % FANOUT).cast("int") * WIDTH
    return F.struct(F.substring(run, F.lit(1), at).alias("left"), F.substring(run, at + WIDTH + 1, F.lit(RUN)).alias("right"))


def _prove(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``part``, ``row``, ``path`` and what ``crown`` adds, for each node (``part``, ``place``, ``digest``, ``row``).

    ``crown`` gets the last node of every part (``part``, ``block``, ``top``)
    and returns ``part``, ``block``, the ``path`` from there on, and more columns.
    """
    size = FANOUT * FANOUT
    members = F.sort_array(F.collect_list(F.struct("place", "digest", "row")))
    blocks = nodes.groupBy("part", F.floor(F.col("place") / size).alias("block")).agg(members.alias("m"))
    blocks = blocks.select("part", "block", F.col("m.row").alias("rows"), F.array_join("m.digest", "").alias("low"))
    # only a part's first block can be its only one, and then its size is the part's
    many, more = (F.col("block") > 0) | (F.size("rows") > 1), (F.col("block") > 0) | (F.size("rows") > FANOUT)
    blocks = blocks.withColumn("high", F.when(many, _parents(F.col("low"))).otherwise(F.col("low")))
    blocks = settle(blocks.withColumn("top", F.when(more, _parents(F.col("high"))).otherwise(F.col("high"))))
    tops = blocks.select("part", "block", "top")
    if blocks.agg(F.max("block")).first()[0]:
        above = _prove(tops.select("part", F.col("block").alias("place"), F.col("top").alias("digest"), F.struct("block").alias("row")), crown)
        above = above.select("*", "row.block").drop("row")
    else:
        above = crown(tops)
    above = above.withColumnsRenamed({"part": "part_", "block": "block_", "path": "above"})
    found = blocks.join(above, F.col("part").eqNullSafe(F.col("part_")) & (F.col("block") == F.col("block_")))
    kept = [c for c in above.columns if c not in ("part_", "block_", "above")]
    each = found.select("part", "block", "low", "high", "above", many.alias("many"), more.alias("more"), *kept, F.posexplode("rows").alias("at", "row"))
    none = F.array().cast("array<struct<left:string,right:string>>")
    path = F.concat(
        F.when(F.col("many"), F.array(_siblings(F.col("low"), F.col("at")))).otherwise(none),
        F.when(F.col("more"), F.array(_siblings(F.col("high"), F.floor(F.col("at") / FANOUT)))).otherwise(none),
        F.col("above"),
    )
    return each.select("part", "row", path.alias("path"), *kept)


def prove_rows(leaves: DataFrame, digest: str, part: str, order: list[str]) -> DataFrame:
    """Every row of ``leaves`` as struct ``row``, with ``subroot``, ``root`` and ``path``.

    Leaves stand by ``order``, parts by value, nulls first in both.  ``path``
    lists the siblings to the ``left`` and ``right`` of the row's node, level by
    level up to the root.  Rows with a null digest are no leaves.  A part may
    hold any share of the rows: only blocks of them ever meet in a group.
    An empty table has no rows and no root.
    """
    rows = leaves.select(F.struct("*").alias("row"), F.col(part).alias("part"), F.col(digest).alias("digest"), *(F.col(c).alias(f"by_{k}") for k, c in enumerate(order)))
    placed = place_rows(rows.where(F.col("digest").isNotNull()), ["part"], [*(f"by_{k}" for k in range(len(order))), "digest"])

    def roots(tops: DataFrame) -> DataFrame:
        none = F.array().cast("array<struct<left:string,right:string>>")
        return tops.select("part", "block", none.alias("path"), F.col("top").alias("root"))

    def subroots(tops: DataFrame) -> DataFrame:
        parts = place_rows(tops.select(F.lit(0).alias("one"), F.struct("part", "top").alias("row"), "part", "top"), ["one"], ["part"])
        over = _prove(parts.select(F.col("one").alias("part"), "place", F.col("top").alias("digest"), "row"), roots)
        return over.select("row.part", F.lit(0).cast("long").alias("block"), "path", F.col("row.top").alias("subroot"), "root")

    return _prove(placed.select("part", "place", "digest", "row"), subroots).select("row", "subroot", "root", "path")


def proof_text(path: Column) -> Column:
    """All siblings of a path, level by level, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level.left, level.right)), "")


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to; it differs from the manifest's if the row was changed."""
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.concat(level.left, node, level.right), 256))
