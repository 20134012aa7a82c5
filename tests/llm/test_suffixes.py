"""Longest previous factors against a comparison of all pairs of suffixes."""

from __future__ import annotations

import numpy as np
import pytest

from furlong.llm.suffixes import longest_previous_factors


def slow(data: bytes, starts, place, depth: int) -> list[int]:
    def shared(a: int, b: int) -> int:
        n = 0
        while n < depth and max(a, b) + n < len(data) and data[a + n] == data[b + n]:
            n += 1
        return n

    return [max([shared(s, q) for q, p in zip(starts, place) if p < own], default=0) for s, own in zip(starts, place)]


@pytest.mark.parametrize("seed", range(40))
def test_factors_equal_those_of_all_pairs(seed):
    r = np.random.default_rng(seed)
    data = r.integers(97, 97 + r.integers(1, 4), r.integers(1, 120)).astype(np.uint8)
    starts = np.sort(r.choice(len(data), r.integers(1, len(data) + 1), replace=False))
    place = r.permutation(len(starts)) if seed % 2 else r.integers(0, 5, len(starts))  # with ties
    depth = int(r.choice([1, 3, 5, 8, 12, 20, 100]))
    found = longest_previous_factors(data, starts, place, depth)
    assert found.tolist() == slow(data.tobytes(), starts, place, depth)


def test_no_starts():
    assert not len(longest_previous_factors(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64), 10))
