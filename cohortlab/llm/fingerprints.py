"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

Each paragraph (long ones are broken at sentence ends) becomes a 64-bit
digest.  A sketch adds every digest to three of its cells, each a count, a sum
of digests and a sum of their checks.  The difference of two sketches holds
only the paragraphs in which the texts differ; a cell with a single one of
them gives away its digest, which is taken out of its other cells, and so on.
If that gets stuck, both sketches are made again with twice the cells.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_BREAK = re.compile(r"\n|(?<=[.!?]) +")
WIDTH = 8  # cells in each of the three parts of the smallest sketch


class Sketches(NamedTuple):
    """A row of cells for each text."""

    count: np.ndarray
    digest: np.ndarray
    check: np.ndarray

    def minus(self, other: Sketches) -> Sketches:
        return Sketches(*(a - b for a, b in zip(self, other)))

    def pick(self, rows: np.ndarray) -> Sketches:
        return Sketches(*(a[rows] for a in self))


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt)) * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def paragraph_digests(text: str | None) -> np.ndarray:
    """Distinct digests of a text's non-empty paragraphs; a repeated paragraph gets another digest each time."""
    parts = [p.encode("utf-8", "replace") for p in _BREAK.split(text or "") if p]
    found = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    if len(set(parts)) < len(parts):
        order = np.argsort(found, kind="stable")
        ranked = found[order]
        first = np.r_[True, ranked[1:] != ranked[:-1]]
        again = np.arange(len(ranked)) - np.maximum.accumulate(np.where(first, np.arange(len(ranked)), 0))
        found = np.where(again > 0, _mix(ranked + again.astype(np.uint64), 0x5851F42D), ranked)
    return found


def _cells(digests: np.ndarray, width: int) -> list[np.ndarray]:
    return [(_mix(digests, 1 + width * 4 + k) % np.uint64(width)).astype(np.int64) + k * width for k in range(3)]


def _add(to: Sketches, digests: np.ndarray, rows: np.ndarray, sign: np.ndarray | int, width: int) -> None:
    check, signed = _mix(digests, 0), np.asarray(sign, np.int64)
    for cell in _cells(digests, width):
        at = rows * 3 * width + cell
        np.add.at(to.count.reshape(-1), at, signed)
        np.add.at(to.digest.reshape(-1), at, digests * signed.astype(np.uint64))
        np.add.at(to.check.reshape(-1), at, check * signed.astype(np.uint64))


def sketch(sets: list[np.ndarray], width: int) -> Sketches:
    shape = (len(sets), 3 * width)
    out = Sketches(np.zeros(shape, np.int64), np.zeros(shape, np.uint64), np.zeros(shape, np.uint64))
    if sets:
        _add(out, np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets]), 1, width)
    return out


def peel(cells: Sketches, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Differing digests with their rows and signs, and which rows were recovered in full. Empties ``cells``."""
    found: list[tuple[np.ndarray, ...]] = []
    while True:
        row, cell = np.nonzero(np.abs(cells.count) == 1)
        sign = cells.count[row, cell]
        digest = cells.digest[row, cell] * sign.astype(np.uint64)
        pure = cells.check[row, cell] * sign.astype(np.uint64) == _mix(digest, 0)
        if not pure.any():
            break
        once = np.unique(np.rec.fromarrays([row[pure], digest[pure], sign[pure]], names="row,digest,sign"))
        _add(cells, once.digest, once.row, -once.sign, width)
        found.append((once.digest, once.row, once.sign))
    whole = ~(cells.count.any(axis=1) | cells.digest.any(axis=1))
    digests, rows, signs = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, t) for k, t in enumerate((np.uint64, np.int64, np.int64)))
    return digests, rows, signs, whole


def differences(left: list[np.ndarray], right: list[np.ndarray], width: int = WIDTH) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of digest sets what only the left and only the right has, by subtracting and peeling."""
    out: list = [None] * len(left)
    open_rows = np.arange(len(left))
    while len(open_rows):
        cells = sketch([left[i] for i in open_rows], width).minus(sketch([right[i] for i in open_rows], width))
        digests, rows, signs, whole = peel(cells, width)
        order = np.argsort(rows, kind="stable")
        digests, signs, ends = digests[order], signs[order], np.searchsorted(rows[order], np.arange(len(open_rows) + 1))
        for k in np.flatnonzero(whole):
            d, s = digests[ends[k] : ends[k + 1]], signs[ends[k] : ends[k + 1]]
            out[open_rows[k]] = (d[s > 0], d[s < 0])
        open_rows, width = open_rows[~whole], width * 2
    return out


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared paragraphs of each pair over all its paragraphs, from the recovered difference; 1 for two empty texts."""
    sizes = np.array([len(a) + len(b) for a, b in zip(left, right)], float)
    apart = np.array([len(a) + len(b) for a, b in differences(left, right)], float)
    return np.where(sizes > 0, (sizes - apart) / np.maximum(sizes + apart, 1), 1.0)


def as_text(cells: Sketches) -> list[str]:
    flat = np.concatenate([cells.count.astype("<i4").view(np.uint8), cells.digest.astype("<u8").view(np.uint8), cells.check.astype("<u8").view(np.uint8)], axis=1)
    return [b64encode(row.tobytes()).decode() for row in flat]


def compare_versions(text: str, *others: str, rows: int = 500) -> Column:
    """Struct column: ``fingerprint`` of the first text column, then ``fingerprint_k`` and ``likeness_k`` (0 to 1) of each other one.

    Null texts count as empty.  Texts go through in runs of ``rows``, which
    bounds the memory and changes no result.
    """
    schema = "fingerprint string" + "".join(f", fingerprint_{k} string, likeness_{k} double" for k in range(1, len(others) + 1))

    @F.pandas_udf(schema)
    def compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for at in range(0, len(batch[0]), rows):
                base, *rest = ([paragraph_digests(t) for t in column.iloc[at : at + rows]] for column in batch)
                out = {"fingerprint": as_text(sketch(base, WIDTH))}
                for k, other in enumerate(rest, 1):
                    out |= {f"fingerprint_{k}": as_text(sketch(other, WIDTH)), f"likeness_{k}": likeness(base, other)}
                parts.append(pd.DataFrame(out))
            yield pd.concat(parts) if parts else pd.DataFrame(columns=[x.split()[0] for x in schema.split(", ")])

    return compare(F.col(text), *map(F.col, others))
