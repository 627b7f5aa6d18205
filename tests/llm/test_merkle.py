"""The manifest against a plain recomputation, on small made-up tables."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import merkle
from cohortlab.llm.order import digest_in_order, place_rows


def h(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node above ``nodes``, and each node's siblings, level by level."""
    own, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, at in enumerate(own):
            run = range(at // 16 * 16, min(at // 16 * 16 + 16, len(nodes)))
            siblings[k].append("".join(nodes[i] for i in run if i != at))
            own[k] = at // 16
        nodes = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def expected(leaves: dict[str | None, list[str]]) -> dict[str, tuple[str, str, str]]:
    parts = sorted(leaves, key=lambda p: (p is not None, (p or "").encode()))
    tops = {p: climb(leaves[p]) for p in parts}
    root, above = climb([tops[p][0] for p in parts])
    return {leaf: (tops[p][0], root, "".join([*own, *upper])) for p, upper in zip(parts, above) for leaf, own in zip(leaves[p], tops[p][1])}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {None: 1, "a": 16, "é": 256, "z": 257}, {"a": 4500, "b": 3, None: 40}, {str(k): 1 + k % 3 for k in range(300)}])
def test_proofs_equal_a_plain_recomputation(spark, sizes):
    rows = [(k, part) for k, part in enumerate(p for p, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(k, p, "x") for k, p in rows], "id long, of string, part string").repartition(5)  # a column named like one of the operator's own
    proven = merkle.prove_rows(table.withColumn("leaf", merkle.row_digest(F.col("id"), F.col("of"))), "leaf", "of", ["id"])
    got = {r.leaf: (r.subroot, r.root, r.siblings, r.folded) for r in proven.select("row.leaf", "subroot", "root", merkle.proof_text(F.col("path")).alias("siblings"), merkle.fold(F.col("row.leaf"), F.col("path")).alias("folded")).collect()}
    leaves: dict = {}
    for k, p in sorted(rows):
        written = "-" if p is None else f"{len(p.encode())}:{p}"
        leaves.setdefault(p, []).append(h(f"{len(str(k))}:{k}", written))
    assert got == {leaf: (*rest, rest[1]) for leaf, rest in expected(leaves).items()}


def test_a_changed_row_does_not_lead_to_the_root(spark):
    table = spark.range(1000).select("id", (F.col("id") % 7).alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proven = merkle.prove_rows(table, "leaf", "part", ["id"])
    assert proven.where(merkle.fold(F.sha2(F.lit("x"), 256), F.col("path")) == F.col("root")).count() == 0


def test_odd_manifests(spark):
    table = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, "y"), (2, "a", None)], "id long, of string, text string")
    leaves = table.withColumn("leaf", F.when(F.col("text").isNotNull(), merkle.row_digest(*map(F.col, table.columns))))
    proven = merkle.prove_rows(leaves, "leaf", "of", ["id"]).collect()
    assert len(proven) == 3 and len({r.root for r in proven}) == 1  # repeated rows are leaves of their own, rows without a digest none
    assert merkle.prove_rows(leaves.limit(0), "leaf", "of", ["id"]).count() == 0


def test_places_in_groups_of_any_size(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aaaaaaab") if k % 5 else None, rng.randrange(500), k) for k in range(6000)]
    table = spark.createDataFrame(rows, "g string, v long, k long").repartition(7)
    got = sorted((r.g or "", r.place, r.v, r.k) for r in place_rows(table, ["g"], ["v", "k"]).collect())
    want = []
    for g in (None, "a", "b"):
        want += [(g or "", place, v, k) for place, (v, k) in enumerate(sorted((v, k) for x, v, k in rows if x == g))]
    assert got == want


def test_digests_of_groups_larger_than_a_block(spark):
    rng = random.Random(3)
    rows = [(g, v) for g, n in ((0, 1), (1, 700), (-5, 3)) for v in rng.sample(range(10_000), n)]
    got = {r.g: r.digest for r in digest_in_order(spark.createDataFrame(rows, "g long, v long").repartition(6), ["g"], "v", block=16).collect()}
    assert got == {g: h(",".join(str(v) for v in sorted(v for x, v in rows if x == g))) for g in (0, 1, -5)}
