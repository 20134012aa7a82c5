"""Words, windows and byte runs of whole Arrow text columns as 64-bit hashes.

Everything works on the flat byte buffer of a column at once, so a batch of
documents costs a fixed number of numpy passes, not a loop over its words.
A hash of the run ``[s, e)`` is a difference of prefix sums of
``value[i] * R**i``, scaled by ``R**-s`` and mixed; equal runs have equal
hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

R = 0x9E3779B97F4A7C15
R_INVERSE = pow(R, -1, 1 << 64)

_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums that ``run_hashes`` takes differences of."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(R, len(values)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run ``[start, end)`` of the values behind ``sums``."""
    raw = (sums[ends] - sums[starts]) * powers(R_INVERSE, len(sums))[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def slices(batches: Iterable[pa.RecordBatch], text_col: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that flat arrays stay small."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """The words of a text column: byte range, text number and number within the text of each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray  # number of the first word of each text, with the total at the end
    hashes: np.ndarray

    @property
    def place(self) -> np.ndarray:
        return np.arange(len(self.text)) - self.first[self.text]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words are runs without space, tab, line feed, vertical tab, form feed or carriage return."""
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    sums = prefix_sums((LOWER_VALUES if lower else BYTE_VALUES)[data])
    return Words(starts, ends, text, first, run_hashes(sums, starts, ends))


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of every window of ``size`` words that lies within one text."""
    n = len(words.text)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.flatnonzero(words.text[:n - size + 1] == words.text[size - 1:])
    return starts, run_hashes(prefix_sums(words.hashes), starts, starts + size)


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``[start, end)``, one range after the other."""
    lengths = ends - starts
    return np.repeat(starts - np.r_[0, np.cumsum(lengths)][:-1], lengths) + np.arange(lengths.sum())


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``size`` that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(np.minimum(starts + size, n), minlength=n + 1)
    return np.cumsum(change[:-1]) > 0
