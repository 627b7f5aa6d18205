"""Removal of passages that an earlier document already has, by suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller key.  Such strings are found in three steps:

1. Every window of that length chooses an anchor, the 16 bytes in it with the
   lowest hash, so equal windows choose equal anchors.  Neighbouring windows
   with the same anchor form a fragment.  Fragments meet by anchor in Spark.
2. Of fragments that are equal as a whole, all but those of the smallest key go.
3. Where an anchor has different fragments, their texts are put in suffix
   order, in which equal windows stand side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.blocks import byte_blocks
from cohortlab.sources.store import settle

LENGTH, ANCHOR = 50, 16
_SPREAD = LENGTH - ANCHOR + 1  # anchors that a window chooses from
_PLACE_BITS = np.uint64(28)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def _hash16(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each position on, built from those of 2, 4 and 8."""
    h = data.astype(np.uint64)
    for factor, step in zip(_ODD, (1, 2, 4, 8)):
        h = h[:-step] * factor + h[step:]
        h ^= h >> np.uint64(29)
    return h * _ODD[4]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def fragments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, place, anchor hash and content hash of every fragment.

    The place holds the first byte, the anchor's distance from it and the number of windows.
    """
    long_enough = [i for i, t in enumerate(texts) if len(t) >= LENGTH]
    for first, last, data, starts in byte_blocks([texts[i] for i in long_enough]):
        grams = _hash16(data)
        windows = len(data) - LENGTH + 1
        chosen = _lowest(grams >> _PLACE_BITS << _PLACE_BITS | np.arange(len(grams), dtype=np.uint64), _SPREAD)
        new = np.r_[True, chosen[1:] != chosen[:-1]]
        new[starts[1:-1]] = True
        new[starts[1:-1] - LENGTH + 1] = True  # from here to the next start, windows reach into the next text
        at = np.flatnonzero(new)
        count = np.diff(np.r_[at, windows])
        whole = grams[:windows] * _ODD[0] + grams[16 : 16 + windows] * _ODD[1] + grams[32 : 32 + windows] * _ODD[2] + grams[34 : 34 + windows] * _ODD[3]
        order = (np.arange(windows) - np.repeat(at, count)).astype(np.uint64)
        content = np.add.reduceat((whole ^ (whole >> np.uint64(31))) * (order * _ODD[4] | np.uint64(1)), at) + count.astype(np.uint64)
        text = np.searchsorted(starts, at, side="right") - 1
        inside = at + LENGTH <= starts[text + 1]
        anchor = (chosen[at] & np.uint64((1 << 28) - 1)).astype(np.int64)
        place = (at - starts[text]) << 12 | (anchor - at) << 6 | count
        # zero bytes cost next to nothing in a compressed shuffle; anchors that meet by chance are told apart by their texts
        yield tuple(x[inside] for x in (np.array(long_enough[first:last])[text], place, (grams[anchor] >> np.uint64(16)).view(np.int64), (content >> np.uint64(6)).view(np.int64)))


def suffix_order(texts: list[bytes]) -> tuple[list[int], list[int]]:
    """All suffixes of the texts in order, as positions in the joined texts, each followed by an end mark; and where each text starts.

    The longest Lyndon word that a suffix begins with puts it in a group.  A
    suffix's word ends at the next smaller suffix, and the links back to the
    previous smaller one name those whose words end together.  Groups take
    their places from the largest word down.  Then suffixes are visited from
    the smallest up: each gives the next free places in their groups to the
    suffixes whose words end where it begins.
    """
    begins: list[int] = []
    words: list[bytes] = []
    ends: list[int] = []
    previous: list[int] = []
    for text in texts:
        base, n = len(words), len(text)
        begins.append(base)
        own, end, back = [b""] * (n + 1), [n] * n + [-1 - base], [-1 - base] * (n + 1)
        for i in range(n - 1, -1, -1):
            j = i + 1
            word = text[i:j]
            while j < n and word < own[j]:
                back[j] = i
                j = end[j]
                word = text[i:j]
            own[i], end[i] = word, j
        words += own
        ends += [e + base for e in end]
        previous += [b + base for b in back]

    free, place = {}, len(words)
    sizes = Counter(words)
    for word in sorted(sizes, reverse=True):
        place -= sizes[word]
        free[word] = place
    order = [0] * len(words)
    order[: len(texts)] = [b + len(t) for b, t in zip(begins, texts)]  # the end marks
    for k in order:
        i = k - 1
        while i >= 0 and ends[i] == k:
            at = free[words[i]]
            order[at] = i
            free[words[i]] = at + 1
            i = previous[i]
    return order, begins


def _resembling(texts: list[tuple[int, int, bytes]]) -> list[int]:
    """Which of the (anchor, its place, text) may share a window: it spans the anchor and 17 bytes on one side of it at least."""
    side = (LENGTH - ANCHOR + 1) // 2
    sides = [((a, 0, t[at - side : at]) if at >= side else None, (a, 1, t[at + ANCHOR : at + ANCHOR + side]) if len(t) >= at + ANCHOR + side else None) for a, at, t in texts]
    seen = Counter(s for pair in sides for s in pair)
    return [i for i, pair in enumerate(sides) if any(s and seen[s] > 1 for s in pair)]


def repeated_windows(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows (``row``, ``start``, ``count``) in the fragments that a fragment of a smaller key has too."""
    members: dict[tuple[int, int, bytes], list[int]] = {}
    for n, one in enumerate(zip(group.anchor, group.anchor_at, group.piece)):
        members.setdefault(one, []).append(n)
    distinct = list(members)
    distinct = [distinct[i] for i in _resembling(distinct)]
    keys = group.key.tolist()
    lowest = [min(keys[n] for n in members[d]) for d in distinct]
    texts = [d[2] for d in distinct]
    order, begins = suffix_order(texts)
    joined = b"\0".join([*texts, b""])
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts]).tolist()
    last_start = [b + len(t) - LENGTH for b, t in zip(begins, texts)]
    gone: list[tuple[int, int]] = []

    def close(run: list[int]) -> None:
        least = min(lowest[owner[p]] for p in run)
        gone.extend((owner[p], p - begins[owner[p]]) for p in run if lowest[owner[p]] > least)

    run, window = [], b""
    for p in order:
        if p <= last_start[owner[p]]:
            if (own := joined[p : p + LENGTH]) == window:
                run.append(p)
            else:
                if len(run) > 1:
                    close(run)
                run, window = [p], own
    if len(run) > 1:
        close(run)
    rows, starts = group.row.to_numpy(), group.start.to_numpy()
    found = [(rows[n], starts[n] + at) for i, at in gone for n in members[distinct[i]]]
    return pd.DataFrame(found, columns=["row", "start"], dtype=np.int64).assign(count=1)


def _in_groups(batches: Iterator[pd.DataFrame], enough: int = 300) -> Iterator[pd.DataFrame]:
    """Runs of whole anchor groups, of about ``enough`` fragments, from batches sorted by anchor."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        rows = pd.concat([*held, batch])
        anchors = rows.anchor.to_numpy()
        groups, first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]), 0
        for start in groups[1:]:
            if start - first >= enough:
                yield rows.iloc[first:start]
                first = start
        if first < groups[-1]:
            yield rows.iloc[first : groups[-1]]
        held = [rows.iloc[groups[-1] :]]  # the last group may go on
    if held:
        yield pd.concat(held)


def _cut_out(text: bytes, runs: list) -> tuple[int, int, list[dict[str, int]], bytes]:
    """Length, removed bytes, removed spans and what stays of a text."""
    spans: list[list[int]] = []
    for start, count in sorted((r["start"], r["count"]) for r in runs):
        end = start + count - 1 + LENGTH
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    edges = [0, *(x for s in spans for x in s), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in spans], kept


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, ``n_bytes``, ``n_removed``, ``spans`` (maximal removed runs of bytes) and ``kept``, the bytes that stay.

    Strings are judged on the texts as given and never cross documents.  Null
    texts are empty.  Documents with equal keys don't take from one another,
    and those without a key neither lose nor take anything.
    """
    row: Column = F.xxhash64(key, text)
    texts = docs.select(row.alias("row"), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("bytes"))
    kind = texts.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, keys = batch.row.to_numpy(), batch.key.to_numpy()
            for number, place, anchor, content in fragments(batch.bytes.tolist()):
                yield pd.DataFrame({"row": rows[number], "key": keys[number], "place": place, "anchor": anchor, "content": content})

    found = texts.where("key is not null").mapInPandas(cut, f"row long, key {kind}, place long, anchor long, content long")
    same, near = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    found = found.withColumn("first", F.min("key").over(same)).withColumns({
        "differ": (F.min("content").over(near) != F.max("content").over(near)) & (F.min("key").over(near) != F.max("key").over(near)),
    })
    start, anchor_at, count = F.shiftright("place", 12), F.shiftright("place", 6).bitwiseAND(F.lit(63)), F.col("place").bitwiseAND(F.lit(63))
    again = F.col("key") > F.col("first")
    marks = settle(found.where(again | F.col("differ")).select("row", start.cast("int").alias("start"), count.cast("int").alias("count"), F.when(~again, anchor_at).alias("anchor_at"), F.when(~again, F.col("anchor")).alias("anchor")))

    asked = marks.where("anchor is not null").groupBy("row").agg(F.collect_set(F.struct("start", "count", "anchor_at", "anchor")).alias("asked"))
    # Both joins take the same columns of the texts, so Spark shuffles these once.
    pieces = texts.join(asked, "row").select("row", "key", F.explode(F.transform("asked", lambda a: F.struct(a["anchor"].alias("anchor"), a["anchor_at"].alias("anchor_at"), a["start"].alias("start"), F.substring(F.col("bytes"), (a["start"] + 1).cast("int"), (a["count"] + LENGTH - 1).cast("int")).alias("piece")))).alias("a")).select("row", "key", "a.*")
    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor")
    shared = ordered.mapInPandas(lambda batches: map(repeated_windows, _in_groups(batches)), "row long, start long, count long")

    runs = marks.where("anchor is null").select("row", "start", "count").union(shared).groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("runs"))

    @F.pandas_udf("n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in batches:
            yield pd.DataFrame([_cut_out(t, r if r is not None else []) for t, r in zip(texts, runs)], columns=["n_bytes", "n_removed", "spans", "kept"])

    return texts.join(runs, "row", "left").select(F.col("key").alias(key), remove("bytes", "runs").alias("r")).select(key, "r.*")
