"""A text classifier of naive Bayes support vectors.

A text is the set of its byte n-grams.  Each n-gram weighs the log of its rate
in one class over its rate in the other, counted over all labelled texts; a
linear model with hinge loss is then fitted to these weighted indicators by
dual coordinate descent, and its margin is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.blocks import windows

BITS, LENGTHS = 18, (2, 4)


@dataclass(frozen=True)
class TextClassifier:
    weights: np.ndarray  # by n-gram slot
    squares: np.ndarray  # of the class ratios, for the length of a text's vector
    bias: float
    slope: float  # from margin to log odds
    offset: float


def ngram_slots(text: str | None, stamps: np.ndarray) -> np.ndarray:
    """The distinct slots of a text's n-grams. ``stamps``: scratch space of 2 ** BITS numbers."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    slots = np.concatenate([(windows(data, n) * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(32 - BITS) for n in LENGTHS])
    order = np.arange(len(slots), dtype=np.int32)
    stamps[slots] = order  # the last of equal slots stays
    return slots[stamps[slots] == order]


def _fit_hinge(rows: list[np.ndarray], y: np.ndarray, ratios: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss over unit-length rows and a bias."""
    w, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    values = [ratios[r] / max(1e-9, np.sqrt(np.sum(ratios[r] ** 2))) for r in rows]
    rng = np.random.default_rng(7)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            gradient = y[i] * (w[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[rows[i]] += step * values[i]
                bias, alpha[i] = bias + step, new
    return w, bias


def _calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton's method."""
    x, t = np.column_stack([margin, np.ones_like(margin)]), np.where(label > 0, 1.0, 0.0)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), x.T @ (p - t) + 0.01 * (theta - [1, 0]))
    return float(theta[0]), float(theta[1])


def fit_classifier(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", sample: int = 6000, cost: float = 1.0, passes: int = 15) -> TextClassifier | None:
    """Learns ``label`` (0 or 1) of the texts that ``labels`` covers; None if it doesn't show both classes.

    The class ratios are counted over every labelled text.  The linear model
    is fitted on ``sample`` of them, those of the lowest hash, and calibrated
    on a fifth of these that the fit leaves out.  Null labels and keys labelled
    both ways teach nothing; repeated rows of ``labels`` count once.
    """
    known = labels.groupBy(F.col(key).alias("key")).agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other and key is not null").select("key", "label")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stamps, seen = np.zeros(1 << BITS, np.int32), np.zeros((2, 1 << BITS), np.int64)
        docs_seen = np.zeros(2, np.int64)
        for batch in batches:
            for one, mark in zip(batch.text, batch.label):
                seen[int(mark), ngram_slots(one, stamps)] += 1
                docs_seen[int(mark)] += 1
        slots = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"slot": [-1, *slots], "n0": [docs_seen[0], *seen[0, slots]], "n1": [docs_seen[1], *seen[1, slots]]})

    # The hash tables hold labels only, and texts are dealt but never sorted, whatever the number of labels.
    counts = texts.join(known.hint("shuffle_hash"), "key").select("text", "label").mapInPandas(count, "slot long, n0 long, n1 long").groupBy("slot").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toPandas()
    total = counts[counts.slot < 0]
    if total.empty or not (total.n0.item() and total.n1.item()):
        return None
    counts, by_class = counts[counts.slot >= 0], np.ones((2, 1 << BITS))
    by_class[:, counts.slot] += counts[["n0", "n1"]].to_numpy().T
    ratios = np.log(by_class[1] / (total.n1.item() + 2)) - np.log(by_class[0] / (total.n0.item() + 2))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stamps = np.zeros(1 << BITS, np.int32)
        for batch in batches:
            yield pd.DataFrame({"key": batch.key, "label": batch.label, "slots": [ngram_slots(t, stamps).tobytes() for t in batch.text]})

    chosen = known.orderBy(F.xxhash64("key"), "key").limit(sample)
    rows = texts.join(F.broadcast(chosen), "key").mapInPandas(encode, "key long, label int, slots binary").toPandas().sort_values(["key", "slots"])
    vectors, y = [np.frombuffer(x, np.uint32) for x in rows.slots], np.where(rows.label > 0, 1.0, -1.0)
    out = np.arange(len(y)) % 5 == 4
    w, bias = _fit_hinge([v for v, o in zip(vectors, out) if not o], y[~out], ratios, cost, passes)
    weights, squares = (w * ratios).astype(np.float32), (ratios**2).astype(np.float32)
    margin = np.array([_margin(v, weights, squares, bias) for v in vectors])
    slope, offset = _calibrate(margin[out], y[out])
    return TextClassifier(weights, squares, bias, slope, offset)


def _margin(slots: np.ndarray, weights: np.ndarray, squares: np.ndarray, bias: float) -> float:
    return float(weights[slots].sum() / max(1e-9, np.sqrt(squares[slots].sum())) + bias)


def class_probability(docs: DataFrame, model: TextClassifier | None, text: str = "text") -> Column:
    """A column for ``docs``: the probability of label 1.

    Null and empty texts have no n-grams and get what the bias alone says;
    without a model every row gets 0.5.
    """
    if model is None:
        return F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m, stamps = shared.value, np.zeros(1 << BITS, np.int32)
        for texts in batches:
            odds = np.array([m.slope * _margin(ngram_slots(t, stamps), m.weights, m.squares, m.bias) + m.offset for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return score(F.col(text))
