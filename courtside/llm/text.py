"""Vectorised text scanning for tasks that receive Arrow batches.

Texts of a batch are read as one byte buffer.  Words are maximal runs of
bytes other than ASCII white space, which UTF-8 never uses inside a longer
character.  A span's hash comes from prefix sums of a polynomial over its
bytes, so every word, line or prefix of a batch is hashed without a loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column holds about ``max_bytes`` in each; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64))
        first = 0
        while first < batch.num_rows:
            limit = (ends[first - 1] if first else 0) + max_bytes
            last = max(first + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BATCH_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


class TextBatch:
    """Bytes, document bounds and words of one batch of texts; NULL counts as empty."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = texts.fill_null("").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        self.n_docs = len(texts)
        self.starts, self.ends = self.runs(~IS_SPACE[self.data])
        self.word_bounds = np.searchsorted(self.starts, self.bounds)
        self._fold = fold_case
        self._sums: np.ndarray | None = None

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of marked bytes; runs stop at the end of a document."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
        up, down = _Powers.upto(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_byte_values(self._fold)[self.data] * up[:-1], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def per_doc(self, values: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``values`` in each document; ``bounds`` delimits documents among the values."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(total[self.bounds if bounds is None else bounds])


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hash of every ``n`` neighbouring items within a document, and each window's first position."""
    size = max(0, len(hashes) - n + 1)
    rolled = np.zeros(size, np.uint64)
    for k in range(n):
        rolled = rolled * _STEP + hashes[k : k + size]
    room = np.repeat(bounds[1:], np.diff(bounds))[:size]
    first = np.flatnonzero(np.arange(size) + n <= room)
    return mix(rolled[first]), first


def repeats(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item: whether it occurs earlier in its document, and whether it occurs there twice or more."""
    keys = mix(hashes + docs.astype(np.uint64) * _BASE)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared
