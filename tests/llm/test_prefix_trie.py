"""The trie of conversations against a plain walk over all openings."""

import hashlib
import random

import pytest

from cohortlab.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, level int"  # the last clashes with a name that the operator uses


def walk(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + ((len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children.get(node, [])), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items()
    }


def found(spark, conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(c, k, role or None, text or None, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return [tuple(r) for r in prefix_trie.build_trie(prefix_trie.digest_turns(table), ids).collect()]


@pytest.mark.parametrize("deepest", [6, 700])
def test_nodes_equal_a_plain_walk(spark, monkeypatch, deepest):
    monkeypatch.setattr(prefix_trie, "SEGMENT", 64)
    rng = random.Random(deepest)
    texts = ["hello there", "a b c", "", "yes"]  # made-up turns; an empty text is stored as null
    conversations = {c: [(rng.choice(["user", "user", ""]), rng.choice(texts[:2] if k < 3 else texts)) for k in range(rng.randrange(6))] for c in range(300)}
    long = [("user", rng.choice(texts)) for _ in range(deepest)]
    conversations |= {1000: long, 1001: long[: deepest - 1] + [("user", "other")], 7: long[: deepest // 2], 1002: []}
    conversations |= {c: long[:5] for c in range(2000, 2100)}  # copies
    got, want = found(spark, conversations), walk(conversations)
    assert len(got) == len(want) and set(got) == want


def test_odd_conversations(spark):
    assert found(spark, {}) == []
    nothing = hashlib.sha256(b"5,6").hexdigest()
    assert found(spark, {5: [], 6: []}) == [(5, 0, None, 2, 0, 1, 0, nothing)]
    # no turn number, a repeated row, and a row without a conversation
    rows = [(1, None, "user", "first", 1), (1, 0, "user", "second", 1), (1, 0, "user", "second", 1), (None, 0, "user", "lost", 1)]
    nodes = prefix_trie.build_trie(prefix_trie.digest_turns(spark.createDataFrame(rows, TURNS))).collect()
    assert sorted((r.depth, r.n_convs) for r in nodes) == [(0, 1), (1, 1), (2, 1), (3, 1)]
