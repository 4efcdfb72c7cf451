"""Suffix ordering in two stages, on NumPy arrays.

A suffix is small if it comes before its successor, the suffix one byte on. Only small suffixes
are sorted directly. All others follow from them: scanning the order bucket by bucket, by first
byte, a suffix that is already in place puts the one before it next in that one's own bucket.
Neighbours in the finished order are then compared for their common prefix.
"""

from __future__ import annotations

import numpy as np

from quarry.llm.textbytes import eight_bytes


def _prefix_word(padded: np.ndarray, at: np.ndarray, word: int, depth: int) -> np.ndarray:
    """Bytes 8 * word to 8 * word + 7 of each suffix as one number that sorts like them, cut at `depth`."""
    values = eight_bytes(padded)[at + 8 * word].byteswap()
    spare = 8 * (word + 1) - depth
    return values >> np.uint64(8 * spare) if spare > 0 else values


def _sorted_by_prefix(padded: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first `depth` bytes; each further word is read only for ties."""
    words = _prefix_word(padded, at, 0, depth)
    order = np.argsort(words)
    at, words = at[order], words[order]
    new = np.concatenate([[True], words[1:] != words[:-1]])[:len(at)]
    for word in range(1, -(-depth // 8)):
        tied = np.flatnonzero(~new | ~np.concatenate([new[1:], [True]])[:len(new)])
        if not len(tied):
            break
        group = np.cumsum(new)[tied]
        words = _prefix_word(padded, at[tied], word, depth)
        order = np.lexsort((words, group))
        at[tied], words = at[tied][order], words[order]
        new[tied[1:]] |= words[1:] != words[:-1]
    return at


def two_stage_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes starting at the ascending positions `wanted`, sorted by their first `depth` bytes."""
    if not len(wanted):
        return wanted
    # after the end comes a small suffix, so every chain of large ones ends in a sorted one
    padded = np.concatenate([text, np.array([0, 1], np.uint8), np.zeros(depth + 16, np.uint8)])
    body = padded[:len(text) + 2]
    changes = np.concatenate([np.flatnonzero(body[1:] != body[:-1]), [len(body) - 1]])
    rises = np.concatenate([body[changes[:-1]] < body[changes[:-1] + 1], [False]])
    small = np.repeat(rises, np.diff(changes, prepend=-1))

    # a large suffix needs its successors up to the next small one
    ends = np.flatnonzero(small)
    stop = ends[np.searchsorted(ends, wanted)]
    marks = np.bincount(wanted, minlength=len(body) + 1) - np.bincount(stop + 1, minlength=len(body) + 1)
    needed = np.cumsum(marks[:len(body)]) > 0

    direct = _sorted_by_prefix(padded, np.flatnonzero(needed & small), depth)
    direct_bounds = np.searchsorted(body[direct], np.arange(257))
    induced = needed & ~small
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    ordered = []
    for byte in range(256):
        bucket = list(waiting[byte])
        last = np.concatenate(bucket) if bucket else np.zeros(0, dtype=np.int64)
        while len(last):  # runs of the same byte
            before = last[last > 0] - 1
            last = before[induced[before] & (body[before] == byte)]
            bucket.append(last)
        bucket.append(direct[direct_bounds[byte]:direct_bounds[byte + 1]])
        done = np.concatenate(bucket)
        if not len(done):
            continue
        ordered.append(done)
        before = done[done > 0] - 1
        before = before[induced[before] & (body[before] > byte)]
        heads = body[before]
        by_head = np.argsort(heads, kind="stable")
        before, bounds = before[by_head], np.searchsorted(heads[by_head], np.arange(257))
        for head in np.flatnonzero(np.diff(bounds)).tolist():
            waiting[head].append(before[bounds[head]:bounds[head + 1]])
    order = np.concatenate(ordered)
    chosen = np.zeros(len(body), dtype=bool)
    chosen[wanted] = True
    return order[chosen[order]]


def shares_prefix(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix has at least `depth` bytes in common with the one before it in the order."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    same = np.ones(len(order), dtype=bool)
    same[:1] = False
    for word in range(-(-depth // 8)):
        words = _prefix_word(padded, order, word, depth)
        same[1:] &= words[1:] == words[:-1]
    return same
