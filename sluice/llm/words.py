"""Words of many texts at once: spans and 64-bit hashes from Arrow string columns.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Texts are taken whole, in slices of bounded size,
and hashed with numpy, so the cost is a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of text handled in one numpy call.
SLICE_BYTES = 1 << 21
BLOCK_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


@dataclass
class Slice:
    """Consecutive texts of a column; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a slice in order; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Whole texts in slices of about ``limit`` bytes; a longer text is a slice of its own, a null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, side="right")) - 1)
        yield Slice(i, raw[at[i]:at[j]], at[i:j + 1] - at[i])
        i = j


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the whole word."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < length:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(length - 1, _BASE)]), dtype=np.uint64)
        _inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(length - 1, inverse)]), dtype=np.uint64)
    return _powers, _inverses


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal bytes give equal hashes.  Spans are in order and do not overlap."""
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        length = int(ends[j - 1] - base)
        powers, inverses = _tables(max(length, BLOCK_BYTES) + 1)
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum((data[base:base + length].astype(np.uint64) + np.uint64(1)) * powers[:length], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * inverses[a]
        i = j
    return mixed(out)


def words(part: Slice, lower: bool = False) -> Words:
    """Words of every text of a slice; ``lower`` folds A-Z first."""
    data = LOWER[part.data] if lower else part.data
    inside = ~SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = part.bounds[:-1][np.diff(part.bounds) > 0]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = edges[edges > 0] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, part.bounds))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of words ``hashes[starts[i]:ends[i]]``; runs may overlap, and equal runs give equal hashes."""
    powers, inverses = _tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[:len(hashes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; fewer words give one hash of the whole sequence, none give none."""
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    count = len(hashes) - n + 1
    out = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        out = (out ^ hashes[k:k + count]) * _BASE
        out ^= out >> np.uint64(32)
    return mixed(out)
