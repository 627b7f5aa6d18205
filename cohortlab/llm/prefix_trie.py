"""A trie of conversations: every distinct opening is a node, with what its subtree holds.

A conversation's first turns are named by a 128-bit sum of hashes of position
and content, so conversations with the same opening meet in one node without a
walk from the root.  Sums over subtrees go up in bands of ``BAND`` levels: a
node counts for its ancestors within the band only; the finished sums of the
bands' top nodes, a trie of their own with ``BAND`` times fewer levels, are
then handed to the bands above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.order import digest_in_order, place_rows
from cohortlab.sources.store import settle

BAND = 16
SEGMENT = 4096
NODE = ["a", "b"]


def digest_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id``, ``turn``, a digest ``said`` of role and text, and ``words`` of the text, cut at ASCII white space.

    A null role or text counts as empty.
    """
    role_text, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role_text).cast("string"), F.lit(":"), role_text, said))
    words = F.regexp_count(said, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return turns.select(F.col(key).alias("conv_id"), F.col(turn).alias("turn"), digest.alias("said"), words.alias("words"))


def _steps(turns: DataFrame) -> DataFrame:
    """Every turn with its node ``a``, ``b``, the node before it (``pa``, ``pb``), and its ``level`` from 0."""
    placed = place_rows(turns, ["conv_id"], ["turn", "said"]).withColumnRenamed("place", "level")
    halves = {"x": F.xxhash64("level", F.substring("said", 1, 16)), "y": F.xxhash64("level", F.substring("said", 17, 16))}
    cut = settle(placed.withColumns(halves | {"segment": F.floor(F.col("level") / SEGMENT)}))
    # long conversations are summed in segments, each on top of those before it
    totals = cut.groupBy("conv_id", "segment").agg(F.bit_xor("x").alias("x_"), F.bit_xor("y").alias("y_"))
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(F.col("conv_id").alias("of"), F.col("segment").alias("at"), F.bit_xor("x_").over(earlier).alias("x_"), F.bit_xor("y_").over(earlier).alias("y_")).where("at > 0")
    so_far = Window.partitionBy("conv_id", "segment").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    summed = cut.select("*", F.bit_xor("x").over(so_far).alias("sx"), F.bit_xor("y").over(so_far).alias("sy"))
    joined = summed.join(before, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("segment") == F.col("at")), "left")
    a, b = F.col("sx").bitwiseXOR(F.coalesce("x_", F.lit(0))), F.col("sy").bitwiseXOR(F.coalesce("y_", F.lit(0)))
    return joined.select("conv_id", "level", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("x")).alias("pa"), b.bitwiseXOR(F.col("y")).alias("pb"), "words")


def subtree_sums(steps: DataFrame, values: DataFrame, sums: list[str]) -> DataFrame:
    """Sums of the columns ``sums`` of ``values`` (one row per node) over each node's subtree, itself included.

    ``steps`` holds, for every conversation, the nodes that it passes from ``level`` 0 on.
    """
    in_band = Window.partitionBy("conv_id", F.floor(F.col("level") / BAND)).orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    chains = steps.select("conv_id", *NODE, "level", F.collect_list(F.struct(*NODE)).over(in_band).alias("up"))
    lines = settle(chains.groupBy(*NODE).agg(F.min(F.struct("conv_id", "level", "up")).alias("line")).select(*NODE, "line.*"))

    def hand_up(amounts: DataFrame) -> DataFrame:
        """Each node's amounts for itself and its ancestors in its band."""
        return amounts.join(lines, NODE).select(F.explode("up").alias("node"), *sums).select("node.*", *sums)

    def total(amounts: DataFrame, *by: str) -> DataFrame:
        return amounts.groupBy(*by).agg(*(F.sum(c).alias(c) for c in sums))

    banded = settle(total(hand_up(values), *NODE))
    tops = lines.where((F.col("level") > 0) & (F.col("level") % BAND == 0))
    if tops.isEmpty():
        return banded
    higher = steps.where(F.col("level") % BAND == 0).withColumn("level", (F.col("level") / BAND).cast("long"))
    whole = subtree_sums(higher, banded, sums)
    above = steps.where(F.col("level") % BAND == BAND - 1).select("conv_id", F.col("level") + 1, F.struct(*NODE)).toDF("conv_id", "level", "above")
    handed = total(tops.select("conv_id", "level", *NODE).join(above, ["conv_id", "level"]).join(whole, NODE), "above")
    return total(banded.unionByName(hand_up(handed.select("above.*", *sums))), *NODE)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (as ``digest_turns`` gives them).

    ``conv_id`` is the node's smallest member, so with ``depth`` it names the
    node; ``parent_conv_id`` is its parent's.  ``n_convs`` counts the members,
    ``n_children`` the children, ``n_leaves`` the childless nodes of the
    subtree.  ``saved_tokens`` are the words that the subtree's nodes would
    repeat if each member kept its own copy.  ``ends_sha256`` is the digest of
    the ids of the conversations that end in the node.

    Turns stand by ``turn``, null first, then by digest; repeated rows are
    turns of their own.  ``conversations`` (``conv_id``) names all members,
    among them those without turns, which end in the root; without it they are
    those of ``turns``.  Rows without an id are left out.  No members, no nodes.
    """
    turns = turns.where(F.col("conv_id").isNotNull())
    members = (turns if conversations is None else conversations).select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    steps = settle(_steps(turns))
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()
    shared = steps.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.first(c).alias(c) for c in ("level", "pa", "pb", "words")))
    shared = settle(shared)
    children = shared.groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = shared.join(children, NODE, "left").fillna(0, ["n_children"])
    values = nodes.select(*NODE, (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = subtree_sums(steps.select("conv_id", "level", *NODE), values, ["n_leaves", "saved_tokens"])
    sums = settle(sums)

    last = steps.groupBy("conv_id").agg(F.max(F.struct("level", *NODE)).alias("last")).select("conv_id", "last.a", "last.b")
    ends = members.join(last, "conv_id", "left").fillna(0, NODE)
    digests = digest_in_order(ends, NODE, "conv_id").withColumnRenamed("digest", "ends_sha256")

    parents = shared.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.where("level > 0").join(parents, ["pa", "pb"]).unionByName(nodes.where("level = 0").withColumn("parent_conv_id", F.lit(root.conv_id)))
    below = placed.join(sums, NODE).select("conv_id", (F.col("level") + 1).alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", *NODE)
    first = sums.join(shared.where("level = 0"), NODE, "left_semi").agg(F.count("*").alias("n_children"), F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    top = first.where(F.lit(root.n_convs > 0)).select(F.lit(root.conv_id).alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).alias("parent_conv_id"), F.lit(root.n_convs).alias("n_convs"), "n_children", "n_leaves", "saved_tokens", F.lit(0).alias("a"), F.lit(0).alias("b"))
    found = below.unionByName(top).join(digests, NODE, "left").drop(*NODE)
    return found.fillna({"ends_sha256": digest_of_nothing()})


def digest_of_nothing() -> str:
    import hashlib

    return hashlib.sha256(b"").hexdigest()
