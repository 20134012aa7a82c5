"""Suffix order and longest previous factors of byte strings, in whole-array steps."""

from __future__ import annotations

import numpy as np


FIRST = 8


def suffix_ranks(data: np.ndarray, depth: int) -> list[tuple[int, np.ndarray]]:
    """Ranks of all suffixes by their first 8, 16, 32 .. ``depth`` bytes, by prefix doubling.

    The first 8 bytes are compared as one number.  Bytes after the end count as zero.
    """
    pair = np.zeros(len(data), dtype=np.uint64)
    for i in range(min(FIRST, depth, len(data))):
        pair[:len(data) - i] |= data[i:].astype(np.uint64) << np.uint64(56 - 8 * i)
    length, levels = min(FIRST, depth), []
    while True:
        order = np.argsort(pair)
        new = np.ones(len(pair), dtype=np.int64)
        new[1:] = pair[order][1:] != pair[order][:-1]
        rank = np.empty(len(pair), dtype=np.int64)
        rank[order] = np.cumsum(new)
        levels.append((length, rank))
        if length >= depth:
            return levels
        # the second half overlaps the first where depth is no power of two; equal overlaps keep the order
        step = min(length, depth - length)
        pair = rank * (len(rank) + 1)
        pair[:max(len(rank) - step, 0)] += rank[step:]
        length += step


def common_prefixes(data: np.ndarray, levels: list[tuple[int, np.ndarray]], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``left`` and ``right`` share, up to the depth of ``levels``."""
    depth, full = levels[-1]
    whole = full[left] == full[right]
    shared = np.zeros(len(left), dtype=np.int64)
    n = len(full)

    def extend(length: int, values: np.ndarray) -> None:
        a, b = left + shared, right + shared
        inside = np.maximum(a, b) + length <= n
        shared[inside] += length * (values[a[inside]] == values[b[inside]])

    for length, rank in levels[-2::-1]:
        extend(length, rank)
    for length in (4, 2, 1):
        extend(length, data if length == 1 else _words(data, length))
    return np.minimum(np.where(whole, depth, np.minimum(shared, depth)), n - np.maximum(left, right))


def _words(data: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes from each place on as one number."""
    out = np.zeros(len(data), dtype=np.uint32)
    for i in range(min(length, len(data))):
        out[:len(data) - i] |= data[i:].astype(np.uint32) << np.uint32(8 * i)
    return out


def nearest_smaller(place: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """For suffixes in suffix order, the bytes shared with the last one before it that has a smaller place.

    ``lcp[i]`` is what suffix ``i`` shares with suffix ``i - 1``.  A pointer over larger places may
    follow that place's own pointer, so all suffixes jump at once until none stands on a larger place.
    """
    n = len(place)
    to = np.arange(-1, n - 1)
    shared = lcp.copy()
    active = np.flatnonzero((to >= 0) & (shared > 0))
    active = active[place[to[active]] >= place[active]]
    while len(active):
        over = to[active]
        shared[active] = np.minimum(shared[active], shared[over])
        to[active] = to[over]
        active = active[(to[active] >= 0) & (shared[active] > 0)]
        active = active[place[to[active]] >= place[active]]
    shared[to < 0] = 0
    return shared


def longest_previous_factors(data: np.ndarray, starts: np.ndarray, place: np.ndarray, depth: int) -> np.ndarray:
    """The longest match, up to ``depth`` bytes, of each start with a start of smaller place.

    In suffix order the longest earlier match of a suffix stands at the previous or at the next
    suffix with a smaller place, so both directions are searched and the longer match is kept.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    levels = suffix_ranks(data, depth)
    order = np.lexsort((place, levels[-1][1][starts]))
    at, where = starts[order], place[order]
    lcp = np.r_[0, common_prefixes(data, levels, at[:-1], at[1:])]
    before = nearest_smaller(where, lcp)
    after = nearest_smaller(where[::-1], np.r_[0, lcp[:0:-1]])[::-1]
    factors = np.empty(len(starts), dtype=np.int64)
    factors[order] = np.maximum(before, after)
    return factors
