"""Texts laid end to end as byte arrays, for work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def byte_blocks(texts: list[bytes], limit: int = 1 << 20, gap: bytes = b"") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes together: first and last + 1, all bytes, and where each text starts.

    The starts have one more entry, the end of the last text with its gap.  A
    longer text is a run of its own; no text is ever cut.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= limit):
            size += len(texts[last]) + len(gap)
            last += 1
        run = texts[first:last]
        starts = np.zeros(len(run) + 1, np.int64)
        np.cumsum([len(t) + len(gap) for t in run], out=starts[1:])
        yield first, last, np.frombuffer(gap.join([*run, b""]), np.uint8), starts
        first = last


def windows(data: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` (at most 8) bytes from each position on as one number."""
    n = max(0, len(data) - length + 1)
    out = np.zeros(n, np.uint64 if length > 4 else np.uint32)
    for k in range(length):
        out <<= out.dtype.type(8)
        out |= data[k : k + n]
    return out
