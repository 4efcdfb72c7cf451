"""Vectorised views of many texts at once: their bytes, words, and 64-bit fingerprints.

A batch of texts is one NumPy array of UTF-8 bytes. Words, lines and word n-grams are then
positions in that array, and equal ones have equal fingerprints, so an operator can count and
compare them without a Python object for each. Fingerprints of up to eight bytes are exact;
longer ones collide with a chance of 2**-64 for a pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    out = values * _MIX
    out ^= out >> _HALF
    out *= _MIX2
    out ^= out >> _HALF
    return out


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """View of the eight bytes from each position on; the last seven positions have none."""
    return np.ndarray(shape=(max(len(data) - 7, 0),), dtype="<u8", buffer=data, strides=(1,))


def fingerprints(padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit fingerprint of each byte range; `padded` has eight spare bytes at its end."""
    words = eight_bytes(padded)
    out = mix(sizes.astype(np.uint64))
    rows, at, left = slice(None), starts, sizes
    while len(at):
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        mask = np.where(keep == 64, ~np.uint64(0), (np.uint64(1) << (keep % np.uint64(64))) - np.uint64(1))
        out[rows] = mix(out[rows] ^ (words[at] & mask))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


@dataclass
class TextBatch:
    """Texts as one padded byte array; text i covers bytes bounds[i] to bounds[i + 1] - 1.

    The last byte of each range is a line feed that is not part of the text.
    """

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str | None], lower: bool = False) -> TextBatch:
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\n".join([*raw, b"\0" * 8]), dtype=np.uint8)
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw)) + 1
        return cls(LOWER[data] if lower else data, np.concatenate([[0], np.cumsum(sizes)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def body(self) -> np.ndarray:
        return self.data[:self.bounds[-1]]

    def words(self) -> Words:
        space = SPACES[self.body]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(space) and not space[0]:
            edges = np.concatenate([[0], edges])
        starts, ends = edges[0::2], edges[1::2]
        first = np.searchsorted(starts, self.bounds)
        return Words(starts, ends, first, fingerprints(self.data, starts, ends - starts))

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes lie in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(marks), self.bounds))


@dataclass
class Words:
    """Words of a batch in order; text i has words first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    prints: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint of every run of n words inside one text, and the position of its first word."""
        total = len(self.prints)
        if total < n:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        prints = self.prints[:total - n + 1].copy()
        for i in range(1, n):
            prints = mix(prints + np.uint64(i)) ^ self.prints[i:total - n + 1 + i]
        last = np.repeat(self.first[1:], self.counts)[:total - n + 1]
        inside = np.flatnonzero(np.arange(total - n + 1) + n <= last)
        return mix(prints[inside]), inside
