"""Places and digests that depend on the order of a group's rows, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.sources.store import settle


def place_rows(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds ``place``: how many rows of the same group stand before the row, by ``order`` (ascending, nulls first).

    The rows are cut into slices along group and order, so a group may hold any
    share of them.  Rows are counted within their slice; what earlier slices
    hold of a group is added.  Only the group that a slice begins with can have
    begun before it, so that table has at most a row per slice.  Rows that are
    equal in ``group`` and ``order`` may swap places.  Nulls in ``group`` are
    one group.
    """
    sliced = settle(rows.repartitionByRange(*group, *order).withColumn("_slice", F.spark_partition_id()))
    counts = sliced.groupBy("_slice", *group).agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    begun = counts.select(F.col("_slice").alias("_of"), *(F.col(c).alias(f"_of_{c}") for c in group), earlier.alias("_before")).where("_before > 0")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group), F.col("_slice") == F.col("_of"))
    inside = F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*order)) - 1
    placed = sliced.withColumn("place", inside).join(F.broadcast(begun), same, "left")
    return placed.select(*rows.columns, (F.col("place") + F.coalesce("_before", F.lit(0))).cast("long").alias("place"))


def digest_in_order(rows: DataFrame, group: list[str], value: str, block: int = 1024) -> DataFrame:
    """SHA-256 of every group's values as text, ascending and comma-joined: the group's columns and ``digest``.

    Values are joined in blocks of ``block``, and the blocks of a group are
    fed to the hash one after the other, so no task holds a whole group.  The
    group's columns must be whole numbers and not null; null values are left out.
    """
    blocks = place_rows(rows.select(*group, value).where(F.col(value).isNotNull()), group, [value]).groupBy(*group, F.floor(F.col("place") / block).alias("block"))
    texts = blocks.agg(F.array_join(F.sort_array(F.collect_list(value)).cast("array<string>"), ",").alias("text"))

    def feed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, text in batch.itertuples(index=False, name=None):
                if key == now:
                    state.update(b",")
                else:
                    if now is not None:
                        done.append((*now, state.hexdigest()))
                    now, state = key, hashlib.sha256()
                state.update(text.encode())
            yield pd.DataFrame(done, columns=[*group, "digest"])
        if now is not None:
            yield pd.DataFrame([(*now, state.hexdigest())], columns=[*group, "digest"])

    schema = ", ".join(f"{c} long" for c in group) + ", digest string"
    return texts.repartition(*group).sortWithinPartitions(*group, "block").select(*group, "text").mapInPandas(feed, schema)
