"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Documents whose fingerprints differ in a few bits are linked.  The 64 bits
are cut into blocks; fingerprints within the distance agree in all but that
many blocks, so those that share the other blocks' bits form a shard.  Each
shard's fingerprints grow into a BK-tree (children keyed by their distance to
the parent), and a search follows only the edges that can lead to fingerprints
within the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.graph import connected_components
from cohortlab.sources.store import settle

BLOCKS = 8


def _shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Hashes (XXH64, seed 42) of a text's shingles: A-Z lower-cased words, cut at ASCII white space."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)] if found else []
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)


def simhash(text: Column, words: int) -> Column:
    """64-bit fingerprint of a text: each bit as most of its shingles' hashes have it; 0 for a text without words."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = np.zeros(len(texts), np.uint64)
            for i, one in enumerate(texts):
                hashes = _shingle_hashes(one, words)
                ones = np.zeros(64, np.int64)
                for at in range(0, len(hashes), 1 << 16):
                    part = hashes[at : at + (1 << 16)]
                    ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64 if len(part) > 65535 else np.uint16)
                out[i] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
            yield pd.Series(out.view(np.int64))

    return fingerprint(text)


class BKTree:
    """Numbers by Hamming distance; each node holds its children by their distance to it."""

    def __init__(self, root: int):
        self.root: tuple[int, dict] = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while (d := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][d]
        node[1][d] = (value, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        stack = [self.root]
        while stack:
            own, children = stack.pop()
            d = (own ^ value).bit_count()
            if d <= radius:
                yield own
            stack += [child for k, child in children.items() if d - radius <= k <= d + radius]


def shard_links(values: list[int], radius: int) -> dict[int, int]:
    """For the distinct numbers of a shard that links join to a smaller one: the smallest they reach."""
    values = sorted(values)
    up = {v: v for v in values}

    def top(v: int) -> int:
        while up[v] != v:
            up[v] = v = up[up[v]]
        return v

    tree = BKTree(values[0])
    for value in values[1:]:
        for other in tree.within(value, radius):
            a, b = sorted((top(value), top(other)))
            up[b] = a
        tree.add(value)
    return {v: low for v in values if (low := top(v)) != v}


def link_fingerprints(fingerprints: DataFrame, radius: int, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct fingerprints in column ``fp`` that chains of steps within ``radius`` bits connect.

    With 8 blocks and a radius of 2, a shard's fingerprints agree in 48 bits,
    so it holds 65,536 at most, whatever the corpus.
    """
    size = 64 // blocks
    masks = [sum(((1 << size) - 1) << size * k for k in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed))))

    @F.pandas_udf("array<struct<a long, b long>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for shard in batches:
            # Python's bit_count() is of the magnitude, so the numbers are taken as unsigned
            found = [shard_links([int(v) & (1 << 64) - 1 for v in values], radius) for values in shard]
            yield pd.Series([np.array([pair for pair in x.items()], np.uint64).view(np.int64).reshape(-1, 2).tolist() for x in found]).map(lambda pairs: [{"a": a, "b": b} for a, b in pairs])

    members = fingerprints.select("fp", shards.alias("shard")).groupBy("shard").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
    return members.select(F.explode(search("members")).alias("link")).select("link.*")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: key, ``fp`` (long) and ``component_id``, the smallest key that links reach.

    Equal texts have equal fingerprints and are linked; so are texts without
    words, whose fingerprint is 0.  Null keys stay, but name no component
    unless it holds no other key.  Other columns are not read.
    """
    prints = settle(docs.select(F.col(key).alias(key), simhash(F.col(text), words).alias("fp")))
    distinct = settle(prints.groupBy("fp").agg(F.min(key).alias("low")))
    components = connected_components(link_fingerprints(distinct, radius)).withColumnRenamed("node", "fp")
    grouped = distinct.join(components, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    lowest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    return prints.join(grouped.join(lowest, "component").select("fp", "component_id"), "fp").select(key, "fp", "component_id")
