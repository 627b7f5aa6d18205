"""Language identification by Bloom filters that answer for all languages at once.

Every language has a Bloom filter of the n-grams typical for it.  The filters
lie bit-sliced: slot ``i`` holds one bit per language, so the slots of an
n-gram, joined by AND, name all languages that contain it.  A text's bits are
counted per language, the hits that the filter's load explains by chance are
taken off, and the language with most hits left is returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.blocks import byte_blocks, windows

UNDETERMINED = "und"
_HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))


@dataclass(frozen=True)
class LanguageFilters:
    languages: list[str]
    slots: np.ndarray  # [words of 64 languages, slots]
    chance: np.ndarray  # per language, of an n-gram that it doesn't contain

    def hits(self, texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of each text, and how many of them each language contains."""
        size, bits = np.zeros(len(texts)), int(self.slots.shape[1]).bit_length() - 1
        found = np.zeros((len(texts), len(self.languages)))
        for first, last, data, starts in byte_blocks(texts, gap=b"\0" * n):
            grams = windows(data, n)
            inside = np.ones(len(data), bool)
            for k in range(1, 2 * n):  # windows that reach into the gap, and the gap itself
                inside[np.maximum(starts[1:] - k, starts[:-1])] = False
            count = last - first
            rows = np.repeat(np.arange(count), np.diff(starts))[inside]
            grams = grams[np.flatnonzero(inside)]
            at = [(grams * h) >> np.uint32(32 - bits) for h in _HASHES]
            size[first:last] = np.bincount(rows, minlength=count)
            for word, slots in enumerate(self.slots):
                shared = slots[at[0]] & slots[at[1]]
                for k in range(min(64, len(self.languages) - 64 * word)):
                    found[first:last, 64 * word + k] = np.bincount(rows[(shared >> shared.dtype.type(k)) & shared.dtype.type(1) != 0], minlength=count)
        return size, found


def _bytes(texts: pd.Series) -> list[bytes]:
    return [(" " + t.lower() + " ").encode("utf-8", "replace") if t else b"" for t in texts]


def learn_filters(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 3000, n: int = 4, bits: int = 20) -> LanguageFilters:
    """Filters of the n-grams (of ``n`` bytes) typical for each language of the labelled ``docs``.

    Fitted on about ``per_language`` texts of each language, chosen by the
    hash of the text.  An n-gram is typical if its share in the language is at
    least half of its largest share in any language.  Rows with a null text or
    language teach nothing.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    # a row per language, so texts stay where they are
    share = rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    chosen = rows.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby("lang"):
                for _, _, data, _ in byte_blocks(_bytes(part.text), limit=1 << 22):
                    grams, counts = np.unique(windows(data, n), return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": grams.astype(np.int64), "n": counts})

    grams = chosen.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = grams.where("n > 1").toPandas()  # bounded by the sample
    languages = sorted(table.lang.unique(), key=lambda x: x.encode())
    table["share"] = table.n / table.groupby("lang").n.transform("sum")
    table = table[table.share >= 0.5 * table.groupby("gram").share.transform("max")]
    slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << bits), np.uint8 if len(languages) <= 8 else np.uint64)
    chance = np.zeros(len(languages))
    for k, name in enumerate(languages):
        own, bit = table.gram[table.lang == name].to_numpy().astype(np.uint32), slots.dtype.type(1 << k % 64)
        for h in _HASHES:
            slots[k // 64, (own * h) >> np.uint32(32 - bits)] |= bit
        chance[k] = min(0.999, np.mean(slots[k // 64] & bit != 0) ** len(_HASHES))
    return LanguageFilters(languages, slots, chance)


def identify_language(docs: DataFrame, filters: LanguageFilters, text: str = "text", n: int = 4) -> Column:
    """A column for ``docs``: struct of ``lang_pred`` and ``score``, the share of the text's n-grams that speak for it.

    Texts that are null or have no letter get ``und`` and 0, as does every
    text if no language was learned.  Of equal languages the first by code
    point wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            if not own.languages:
                yield pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
                continue
            size, hits = own.hits(_bytes(texts), n)
            real = (hits - size[:, None] * own.chance) / (1 - own.chance) / np.maximum(size, 1)[:, None]
            best = real.argmax(axis=1)
            known = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
            yield pd.DataFrame({"lang_pred": np.where(known, np.array(own.languages, object)[best], UNDETERMINED), "score": np.where(known, np.clip(real[np.arange(len(best)), best], 0, 1), 0.0)})

    return identify(F.col(text))
