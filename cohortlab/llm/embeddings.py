"""Near-duplicate vectors: spherical k-means cells, cosine products within them.

Every vector is compared in the few cells whose centres are nearest to it, so
close vectors on either side of a border still meet.  Large cells are cut into
blocks of bounded size that meet pair by pair in separate groups.  Equal
vectors are compared as one, so a vector that many rows repeat costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.graph import connected_components
from cohortlab.sources.store import settle


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)  # squares of extreme values would overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors of another length are cut or filled up: this places them in a cell, it doesn't compare them."""
    return np.array([v if len(v) == width else np.r_[v, np.zeros(max(0, width - len(v)))][:width] for v in vectors], float).reshape(-1, width)


def fit_cells(vectors: np.ndarray, count: int, passes: int = 10) -> np.ndarray:
    """Unit-length centres of spherical k-means."""
    rng, unit = np.random.default_rng(11), _unit(vectors)
    centres = unit[rng.choice(len(unit), count, replace=False)]
    for _ in range(passes):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        full = np.linalg.norm(sums, axis=1) > 1e-9
        centres[full] = _unit(sums[full])
    return centres


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the two blocks of a group (or within its one block): partners per row, and the lowest row they chain to.

    A row counts as many partners as there are ``copies`` of its partner.  A
    pair that meets in several cells counts in the lowest of them.
    """
    rows, copies, cells, cell = group.row.to_numpy(), group.copies.to_numpy(), np.array(group.cells.tolist()), group.cell.iloc[0]
    unit, block = _unit(np.array(group.vector.tolist(), float)), group.block.to_numpy()
    left = np.flatnonzero(block == block.min())
    right = np.flatnonzero(block == block.max()) if group.p.iloc[0] != group.q.iloc[0] else left
    counts, low = np.zeros(len(rows), np.int64), np.arange(len(rows))
    if group.p.iloc[0] != group.q.iloc[0] and block.min() == block.max():
        return pd.DataFrame({"row": [], "n": [], "low": []}, dtype=np.int64)
    pairs = []
    for at in range(0, len(left), 512):
        i, j = np.nonzero(unit[left[at : at + 512]] @ unit[right].T >= threshold)
        a, b = left[at + i], right[j]
        a, b = (a[a < b], b[a < b]) if right is left else (a, b)
        for k in range(cells.shape[1]):  # a lower cell that both are in
            lower = (cells[a, k] < cell) & (cells[b] == cells[a, k][:, None]).any(axis=1)
            a, b = a[~lower], b[~lower]
        np.add.at(counts, a, copies[b])
        np.add.at(counts, b, copies[a])
        pairs.append((a.astype(np.int32), b.astype(np.int32)))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    order = np.argsort(rows)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(rows))
    low = rank.copy()
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = np.minimum(new, new[order[new]])
        if (new == low).all():
            break
        low = new
    linked = counts > 0
    return pd.DataFrame({"row": rows[linked], "n": counts[linked], "low": rows[order[low[linked]]]})


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.98, probes: int = 3, sample: int = 20_000, block: int = 2048) -> DataFrame:
    """One row per vector: key, ``n_links``, ``component_id`` (smallest key that links reach) and ``kept``, true for one key of each group.

    Vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``threshold``.  Null labels, null or zero vectors
    and vectors with null or non-finite numbers link with nothing, nor do
    vectors of different lengths.  Repeated rows count as vectors of their own.
    The cells, about an eighth of the square root of the number of distinct
    vectors, are fitted on the ``sample`` of lowest hash; every vector is then
    assigned.  Vectors are equal if their labels and two 64-bit hashes are.
    """
    same = ["label", "hash", "hash_2"]
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    rows = settle(rows.withColumns({"hash": F.xxhash64("vector"), "hash_2": F.xxhash64(F.lit(1), "vector")}))
    sound = "label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    firsts = settle(rows.where(sound).groupBy(same).agg(F.min("row").alias("row"), F.count("*").alias("copies"), F.min("key").alias("low_key")))
    distinct = settle(rows.select("row", "vector", "label", "hash").join(firsts.select("row", "copies"), "row"))
    drawn = distinct.select("vector").orderBy("hash").limit(sample).toPandas().vector
    width = int(drawn.map(len).mode().iloc[0]) if len(drawn) else 1
    fitted = _matrix(drawn[drawn.map(len) == width], width)
    count = max(1, min(len(fitted) // 8, round(distinct.count() ** 0.5 / 8)))
    shared = rows.sparkSession.sparkContext.broadcast(fit_cells(fitted, count) if len(fitted) else np.zeros((1, 1)))

    @F.pandas_udf("array<int>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        centres = shared.value
        for batch in batches:
            near = np.argsort(-(_matrix(batch, centres.shape[1]) @ centres.T), axis=1, kind="stable")[:, :probes]
            yield pd.Series(list(near.astype(np.int32)))

    group = ["label", "width", "cell"]
    placed = distinct.withColumn("cells", nearest("vector")).withColumn("width", F.size("vector")).withColumn("cell", F.explode("cells"))
    blocks = placed.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = placed.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"p": F.least("block", "other"), "q": F.greatest("block", "other")}).select("row", "vector", "copies", "cells", "block", "p", "q", *group)
    found = settle(dealt.groupBy(*group, "p", "q").applyInPandas(lambda g: _compare(g, threshold), "row long, n long, low long"))

    links = found.groupBy("row").agg(F.sum("n").alias("n"))
    components = connected_components(found, "row", "low").withColumnRenamed("node", "row")
    linked = firsts.join(links, "row", "left").join(components, "row", "left").withColumn("component", F.coalesce("component", "row"))
    lowest = linked.groupBy("component").agg(F.min("low_key").alias("component_id"))
    groups = linked.join(lowest, "component").select(*same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    joined = rows.select("key", *same).join(groups, same, "left")
    component = F.coalesce("component_id", "key")
    return joined.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("key") == component).alias("kept"))
