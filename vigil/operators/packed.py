"""Literal matching of millions of terms in little memory.

The terms lie in a few arrays: their code points, and for every length the
sorted hashes of the terms of that length.  Rolling hashes give the hash of each
substring of a text at once.  A Bloom filter lets the few pass that may be terms,
and these are looked up and compared with the term's own code points.

Functions and classes of this module travel to the executors by value.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Stands between texts and in no term.
_GAP = 0x110000
#: Code points that are hashed at once.
_PIECE = 1 << 22


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hashes:
    """Hashes of substrings, equal for equal substrings wherever they stand."""

    def __init__(self, points: np.ndarray):
        self.sums = np.zeros(len(points) + 1, dtype=np.uint64)
        np.cumsum((points.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(points))[:-1], out=self.sums[1:])
        self.back = _powers(_INVERSE, len(points))

    def of(self, start: np.ndarray, size: int) -> np.ndarray:
        x = (self.sums[start + size] - self.sums[start]) * self.back[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


class PackedTerms:
    """Distinct terms in code-point order, found by :meth:`find` in texts and by :meth:`places` as wholes."""

    def __init__(self, terms: Sequence[str]):
        self.terms = len(terms)
        sizes = np.fromiter(map(len, terms), np.int64, len(terms))
        self.points, self.begins = _points("".join(terms)), np.cumsum(sizes) - sizes
        self.empty = int(np.flatnonzero(sizes == 0)[0]) if (sizes == 0).any() else None
        self.bits = max(10, min(30, int(len(terms) * 16).bit_length()))
        self.bloom = np.zeros(1 << (self.bits - 3), dtype=np.uint8)
        hashes, self.by_size = _Hashes(self.points), {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == size)
            found = hashes.of(self.begins[rows], size)
            order = np.argsort(found, kind="stable")
            self.by_size[size] = found[order], rows[order]
            for bit in self._bits(found):
                np.bitwise_or.at(self.bloom, bit >> 3, (1 << (bit & 7)).astype(np.uint8))

    def _bits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64((1 << self.bits) - 1)
        return (hashes & mask).astype(np.int64), (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def _matches(self, points: np.ndarray, hashes: _Hashes, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the substrings are terms, and which terms."""
        found = hashes.of(start, size)
        live = np.arange(len(start))
        for number in range(2):
            bit = self._bits(found[live])[number]
            live = live[(self.bloom[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
        known, rows = self.by_size[size]
        starts, terms = [], []
        at, end = np.searchsorted(known, found[live]), np.searchsorted(known, found[live], side="right")
        while len(live := live[at < end]):  # more than one step only where hashes of terms collide
            at, end = at[at < end], end[at < end]
            span, row = np.arange(size), rows[at]
            same = (points[start[live, None] + span] == self.points[self.begins[row, None] + span]).all(axis=1)
            starts.append(live[same])
            terms.append(row[same])
            at = at + 1
        return np.concatenate([np.zeros(0, np.int64), *starts]), np.concatenate([np.zeros(0, np.int64), *terms])

    def _joined(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts with gaps between them, and where each begins."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        parts = [part for text in texts for part in (_points(text), np.array([_GAP], "<u4"))]
        return np.concatenate([np.zeros(0, "<u4"), *parts]), np.cumsum(sizes) - sizes

    def find(self, texts: Sequence[str | None]) -> list[list[str]]:
        """The distinct terms inside each text in code-point order; none for null and empty texts."""
        out: list[list[str]] = []
        texts = [text or "" for text in texts]
        while len(out) < len(texts):
            last, size = len(out), 0
            while last < len(texts) and (size == 0 or size + len(texts[last]) < _PIECE):
                size, last = size + len(texts[last]) + 1, last + 1
            piece = texts[len(out):last]
            points, begins = self._joined(piece)
            hashes, owners, terms = _Hashes(points), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for length in self.by_size:
                start, term = self._matches(points, hashes, np.arange(max(0, len(points) - length + 1)), length)
                owners.append(np.searchsorted(begins, start, side="right") - 1)
                terms.append(term)
            pairs = np.unique(np.concatenate(owners) * self.terms + np.concatenate(terms)) if self.terms else np.zeros(0, np.int64)
            found: list[list[str]] = [[""] if self.empty is not None and text else [] for text in piece]
            for pair in pairs.tolist():
                found[pair // self.terms].append(self.term(pair % self.terms))
            out += found
        return out

    def term(self, place: int) -> str:
        end = self.begins[place + 1] if place + 1 < self.terms else len(self.points)
        return self.points[self.begins[place]:end].tobytes().decode("utf-32-le", "surrogatepass")

    def places(self, values: Sequence[str]) -> np.ndarray:
        """The number of each value among the terms, -1 if it is none."""
        points, begins = self._joined(values)
        hashes, sizes = _Hashes(points), np.fromiter(map(len, values), np.int64, len(values))
        out = np.where(sizes == 0, -1 if self.empty is None else self.empty, -1)
        for length in set(sizes.tolist()) & set(self.by_size):
            rows = np.flatnonzero(sizes == length)
            at, term = self._matches(points, hashes, begins[rows], length)
            out[rows[at]] = term
        return out
