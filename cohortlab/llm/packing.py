"""Packing tokenized documents into training sequences by a grouping genetic algorithm.

Documents longer than a sequence are cut into whole sequences and one shorter
piece.  All pieces below full length are dealt into shards, and for each shard
several islands evolve packings: a crossover takes over well-filled sequences
of another packing whole, drops the sequences that held any of their pieces,
and puts the displaced pieces back by best fit.  Between rounds each island's
best packing migrates to the next island.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from random import Random
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.sources.store import settle

_UNEVEN_SPACE = re.compile(r"[ \n](?:\s|\Z)")
_ENCODERS: dict[str, ChunkEncoder] = {}


def _ranked(definition: str):
    """The same byte-level BPE as a rank table, which encodes short strings several times faster; None if its ids don't follow the merges."""
    import tiktoken

    model = json.loads(definition)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)).difference(plain)))}
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if [model["vocab"].get(m) for m in merges] != list(range(256, 256 + len(merges))):
        return None
    ranks = {bytes(map(letters.__getitem__, token)): rank for token, rank in model["vocab"].items() if rank < 256 + len(merges)}
    words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("byte-level", pat_str=words, mergeable_ranks=ranks, special_tokens={})


class ChunkEncoder:
    """Token ids of texts, as little-endian 32-bit bytes.

    A byte-level BPE never joins what stands before a single space or line
    break with what follows, so texts are cut there and each distinct chunk is
    encoded once.  Texts with further white space at such a place are encoded
    whole.  Beyond ``remember`` chunks it starts afresh.
    """

    def __init__(self, definition: str, remember: int = 700_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.ranked = _ranked(definition)
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def _fresh(self, texts: list[str]) -> list[bytes]:
        if self.ranked:
            return [pack(f"<{len(ids)}I", *ids) for ids in map(self.ranked.encode_ordinary, texts)]
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        # a chunk keeps the line break before it, and stands for itself with the space otherwise
        chunks = [None if _UNEVEN_SPACE.search(t) else t.replace("\n", " \n").split(" ") for t in texts]
        starts = self._fresh([t if own is None else own[0] for t, own in zip(texts, chunks)])
        if len(self.known) > self.remember:
            self.known = {}
        ids = [list(map(self.known.get, own[1:])) if own else [] for own in chunks]
        new = list(set().union(*(set(own[1:]).difference(self.known) for own, got in zip(chunks, ids) if None in got)))
        self.known.update(zip(new, self._fresh([c if c[:1] == "\n" else " " + c for c in new])))
        return [start + b"".join(map(self.known.__getitem__, own[1:]) if None in got else got) for start, own, got in zip(starts, chunks, ids)]


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", capacity: int = 2048, end: int = 0, rows: int = 200) -> DataFrame:
    """Pieces of every document: key, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    A document is its text's ids (null: none) and the ``end`` id.  If it is
    longer than ``capacity``, all pieces but the first are full.  Texts are
    encoded in runs of ``rows``, which changes no result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = hashlib.sha256(shared.value.encode()).hexdigest()
        encoder = _ENCODERS.setdefault(name, None) or ChunkEncoder(shared.value)
        _ENCODERS[name] = encoder
        for batch in batches:
            for at in range(0, len(batch), rows):
                out, part = [], batch.iloc[at : at + rows]
                for one, ids in zip(part.key, encoder.encode([t or "" for t in part.text])):
                    ids += int(end).to_bytes(4, "little")
                    first = (len(ids) // 4 - 1) % capacity + 1
                    for piece, stop in enumerate(range(first, len(ids) // 4 + 1, capacity)):
                        start = stop - capacity if piece else 0
                        out.append((one, piece, start, stop - start, ids[4 * start : 4 * stop]))
                yield pd.DataFrame(out, columns=["key", "piece", "start", "length", "ids"]).astype({"key": object})

    kind = docs.select(F.col(key)).schema[0].dataType.simpleString()
    pieces = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(cut, f"key {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("key", key)


def best_fit(items: list[int], sizes: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Adds the items, largest first, each to the fullest bin with room for it or else to a new one."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r: some bin has room r
    for b, own in enumerate(bins):
        by_room[room := capacity - sum(map(sizes.__getitem__, own))].append(b)
        open_rooms |= 1 << room
    for item in sorted(items, key=sizes.__getitem__, reverse=True):
        need = sizes[item]
        if fits := open_rooms >> need:
            room = need + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        by_room[room - need].append(b)
        open_rooms |= 1 << room - need
    return bins


def _fitness(bins: list[list[int]], sizes: list[int]) -> tuple[int, int]:
    """Fewer bins are better, then unevenly filled ones, which leave room in one place."""
    return -len(bins), sum(sum(map(sizes.__getitem__, b)) ** 2 for b in bins)


def crossover(into: list[list[int]], donor: list[list[int]], sizes: list[int], capacity: int, rng: Random) -> list[list[int]]:
    full = [b for b in donor if sum(map(sizes.__getitem__, b)) >= 0.99 * capacity]
    injected = rng.sample(full, len(full) // 2)
    moved = {i for b in injected for i in b}
    kept = [b for b in into if moved.isdisjoint(b)]
    weakest = set(map(id, sorted(kept, key=lambda b: sum(map(sizes.__getitem__, b)))[: len(kept) // 20 + 1]))
    placed = [list(b) for b in [*injected, *(b for b in kept if id(b) not in weakest)]]
    there = {i for b in placed for i in b}
    return best_fit([i for i in range(len(sizes)) if i not in there], sizes, placed, capacity)


def evolve(sizes: list[int], guests: list[list[list[int]]], capacity: int, seed: int, population: int = 3, generations: int = 4) -> list[list[int]]:
    """The best packing of an island that starts with its guests and random best-fit packings."""
    rng, everyone = Random(seed), list(guests)
    while len(everyone) < population:
        early = rng.sample(range(len(sizes)), len(sizes) // 10 * len(everyone))  # these find their places first
        rest = set(range(len(sizes))).difference(early)
        everyone.append(best_fit(list(rest), sizes, best_fit(early, sizes, [], capacity), capacity))
    for _ in range(generations):
        everyone.sort(key=lambda b: _fitness(b, sizes), reverse=True)
        if len(everyone[0]) * capacity < sum(sizes) + capacity:
            break  # no packing has fewer sequences
        a, b = rng.sample(everyone, 2)
        everyone = [*everyone[: population - 1], crossover(a, b, sizes, capacity, rng)]
    return max(everyone, key=lambda b: _fitness(b, sizes))


def place_pieces(pieces: DataFrame, capacity: int = 2048, shard_rows: int = 4096, islands: int = 2, rounds: int = 2) -> DataFrame:
    """``sequence_id`` and ``offset`` for each piece ``row`` (unique) of ``length`` at most ``capacity``."""
    shards = max(1, -(-pieces.where(F.col("length") < capacity).count() // shard_rows))
    short = pieces.where(F.col("length") < capacity).groupBy(F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"))
    start = short.agg(F.sort_array(F.collect_list(F.struct("row", F.col("length").cast("int").alias("length")))).alias("items"))
    state = start.select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.col("items.row").alias("rows"), F.col("items.length").alias("sizes"), F.array().cast("array<array<int>>").alias("guests"))

    def bins_of(places: np.ndarray) -> list[list[int]]:
        order = np.argsort(places, kind="stable")
        return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(places[order])) + 1)]

    def improve(salt: int):
        @F.pandas_udf("array<int>")
        def run(shard: pd.Series, island: pd.Series, sizes: pd.Series, guests: pd.Series) -> pd.Series:
            out = []
            for s, i, size, guest in zip(shard, island, sizes, guests):
                places = np.zeros(len(size), np.int32)
                for b, own in enumerate(evolve(size.tolist(), [bins_of(np.asarray(g)) for g in guest], capacity, hash((int(s), int(i), salt)))):
                    places[own] = b
                out.append(places)
            return pd.Series(out)

        return run

    for n in range(rounds):
        state = settle(state.withColumn("best", improve(n)("shard", "island", "sizes", "guests")).drop("guests"))
        travels = state.select("shard", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("best").alias("guest"))
        if n < rounds - 1:
            state = state.join(travels, ["shard", "island"]).withColumn("guests", F.array("best", "guest")).drop("best", "guest")
    best = state.groupBy("shard").agg(F.min_by(F.struct("rows", "sizes", "best"), F.struct(F.array_max("best"), "island")).alias("b"))
    items = best.select("shard", F.explode(F.arrays_zip("b.rows", "b.sizes", "b.best")).alias("x")).select("shard", F.col("x.rows").alias("row"), F.col("x.sizes").alias("size"), F.col("x.best").alias("bin"))
    bins = items.groupBy("shard", "bin").agg(F.sort_array(F.collect_list(F.struct("row", "size"))).alias("own"))  # at most one piece a token
    places = bins.select(F.col("own.row")[0].alias("sequence_id"), F.posexplode("own").alias("at", "item"), "own")
    offset = F.aggregate(F.slice("own", 1, F.col("at")), F.lit(0).cast("long"), lambda total, x: total + x.size)
    return places.select("item.row", "sequence_id", offset.alias("offset")).union(pieces.where(F.col("length") >= capacity).select("row", "row", F.lit(0).cast("long")))
