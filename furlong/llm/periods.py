"""Finds stretches of text in which the same few words come again and again.

A maximal pair is two equal word strings with different words before them and
different words after them.  If the two overlap enough, they span a stretch whose
period is their distance, and as neither end can grow, they give the whole stretch at
once.  All such pairs come from one pass over the tree of common-prefix intervals of a
text's suffixes, from the longest prefixes to the shortest.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.hashing import R, Words, mix, prefix_sums, ranges, run_hashes, slices, text_buffer, word_windows, words_of
from furlong.llm.passages import kept_words

RESULT = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"


class Runs(NamedTuple):
    """Text number, first word within the text, word count and smallest period of each run, in this order."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def suffix_order(words: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places in an order in which suffixes that begin with the same words stand together.

    ``words`` are names of words, equal only within one text, ``ends`` is the end of each word's text,
    and ``first`` orders the names.  Suffixes are ranked by their first 1, 2, 4 .. words; those that
    are told apart already are left alone.
    """
    n = len(words)
    rank = np.empty(n, dtype=np.int64)
    names = words[first]
    new = np.r_[True, names[1:] != names[:-1]]
    rank[first] = np.flatnonzero(new)[np.cumsum(new) - 1]
    open_, reach = first[~new | np.r_[~new[1:], False]], 1
    while len(open_):
        follower = open_ + reach
        inside = follower < ends[open_]
        second = np.where(inside, rank[np.where(inside, follower, 0)] + 1, 0)
        key = rank[open_] * (n + 1) + second
        order = np.argsort(key)
        key, open_ = key[order], open_[order]
        group = key // (n + 1)
        new_group, new = (np.r_[True, x[1:] != x[:-1]] for x in (group, key))
        begin = lambda flags: np.flatnonzero(flags)[np.cumsum(flags) - 1]
        rank[open_] = group + begin(new) - begin(new_group)
        open_, reach = open_[~new | np.r_[~new[1:], False]], reach * 2
    out = np.empty(n, dtype=np.int64)
    out[rank] = np.arange(n)
    return out


def shared_words(sums: np.ndarray, a: np.ndarray, b: np.ndarray, known: int, limit: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share, at least ``known`` and at most ``limit``."""
    shared = np.full(len(a), known)
    step = 1 << int(limit.max(initial=1)).bit_length()
    while step := step >> 1:
        fits = np.flatnonzero(shared + step <= limit)
        at, to = a[fits] + shared[fits], b[fits] + shared[fits]
        shared[fits] += step * (run_hashes(sums, at, at + step) == run_hashes(sums, to, to + step))
    return shared


def maximal_pairs(places: list[int], shared: list[int], left: dict[int, int], power: int) -> Iterator[tuple[int, int, int]]:
    """Place, distance and length of the maximal pairs at most ``1 / (power - 1)`` of their length apart.

    ``places`` are suffixes in suffix order, ``shared[i]`` what suffix ``i`` has in common with the
    next one, and ``left`` the class of each by the word before it.  Every interval keeps its
    suffixes in text order.  Equal strings that overlap that much follow each other at their
    smallest period, so a suffix is paired only with its neighbours from the other branch.
    """
    def merged(one: list[int], two: list[int], depth: int) -> list[int]:
        large, small = (one, two) if len(one) >= len(two) else (two, one)
        reach = depth // (power - 1)
        for x in small:
            k = bisect_left(large, x)
            if k and x - large[k - 1] <= reach and left[x] != left[large[k - 1]]:
                found.append((large[k - 1], x - large[k - 1], depth))
            if k < len(large) and large[k] - x <= reach and left[x] != left[large[k]]:
                found.append((x, large[k] - x, depth))
        if len(small) * 8 < len(large):
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
        return large

    found: list[tuple[int, int, int]] = []
    opened: list[tuple[int, list[int]]] = []
    branch = [places[0]]
    for place, depth in zip([*places[1:], -1], [*shared, 0], strict=True):
        while opened and opened[-1][0] >= depth:
            above, members = opened.pop()
            branch = merged(members, branch, above)
        opened.append((depth, branch))
        branch = [place]
    return iter(found)


def periodic_runs(words: Words, shortest: int = 6, power: int = 4) -> Runs:
    """All runs of at least ``shortest`` words and ``power`` periods that cannot be extended."""
    none = np.zeros(0, dtype=np.int64)
    depth = min(max(shortest - q, (power - 1) * q) for q in range(1, shortest + 1))
    own = mix(words.text.astype(np.uint64) + np.uint64(R))
    starts, heads = word_windows(words, depth)
    heads = mix(heads ^ own[starts])
    order = np.argsort(heads)
    same = heads[order][1:] == heads[order][:-1]
    if not same.any():
        return Runs(none, none, none, none)
    # only texts in which some words of this number stand twice
    texts = np.unique(words.text[starts[order[1:][same]]])
    at = ranges(words.first[texts], words.first[texts + 1])
    ends = np.repeat(np.cumsum(words.counts[texts]), words.counts[texts])
    names = mix(words.hashes[at] ^ own[at])
    suffixes = suffix_order(names, ends, np.argsort(names))

    head = np.zeros(len(words.text), dtype=np.uint64)
    head[starts] = heads
    head = head[at][suffixes]
    alike = (head[1:] == head[:-1]) & (head[1:] != 0)
    a, b = suffixes[:-1][alike], suffixes[1:][alike]
    shared = np.zeros(len(suffixes), dtype=np.int64)
    shared[:-1][alike] = shared_words(prefix_sums(names), a, b, depth, ends[a] - np.maximum(a, b))

    # a branch of the tree matters only if two of its suffixes are near enough for its longest prefix
    branch = np.r_[0, np.cumsum(~alike)]
    inside = np.r_[alike, False] | np.r_[False, alike]
    place, branch, shared = suffixes[inside], branch[inside], shared[inside]
    order = np.lexsort((place, branch))
    gap = np.diff(place[order], append=0)
    cuts = np.flatnonzero(np.r_[True, branch[1:] != branch[:-1]])
    last = np.r_[cuts[1:], len(branch)]
    gap[last - 1] = len(at)
    near = (power - 1) * np.minimum.reduceat(gap, cuts) <= np.maximum.reduceat(shared, cuts)

    before = np.r_[np.uint64(0), names[:-1]]
    before[np.r_[0, ends[:-1]] == np.arange(len(at))] = 0  # the first word of a text has none before it
    found = []
    for s, e in zip(cuts[near].tolist(), last[near].tolist(), strict=True):
        places = place[s:e].tolist()
        found += maximal_pairs(places, shared[s:e - 1].tolist(), dict(zip(places, before[place[s:e]].tolist())), power)
    if not found:
        return Runs(none, none, none, none)
    start, period, length = np.array(found, dtype=np.int64).T
    length = length + period
    order = np.lexsort((period, length, start))
    order = order[length[order] >= shortest]
    start, period, length = start[order], period[order], length[order]
    # several periods of one stretch are multiples of the smallest
    new = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][:len(start)]
    start, period, length = at[start[new]], period[new], length[new]
    text = words.text[start]
    order = np.lexsort((period, start))
    return Runs(*(x[order] for x in (text, start - words.first[text], length, period)))


def collapse_runs(docs: DataFrame, shortest: int = 6, power: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` of every document, and its ``text`` with one period of each run left.

    A run is a stretch of words with smallest period ``period`` and a length of at least ``shortest``
    and ``power * period`` that no word next to it extends.  Words stand in ``text`` with single spaces
    between them.  A null text, or one without words, has no runs and an empty ``text``.  Every row is
    treated by itself, so repeated rows give repeated results.  Other columns are ignored.
    """
    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            words = words_of(data, offsets)
            runs = periodic_runs(words, shortest, power)
            begin = words.first[runs.text] + runs.start
            change = np.bincount(begin + runs.period, minlength=len(words.text) + 1)
            change -= np.bincount(begin + runs.length, minlength=len(words.text) + 1)
            keep = np.cumsum(change[:-1]) == 0
            each = pa.StructArray.from_arrays([pa.array(x) for x in runs[1:]], names=["start", "length", "period"])
            at = np.searchsorted(runs.text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()),
                                   "runs": pa.ListArray.from_arrays(pa.array(at), each), "text": kept_words(data, words, keep)})

    own = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return own.mapInArrow(collapse, RESULT)


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's runs in short: how many, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                                 (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("text")).alias("collapsed_sha256"))
