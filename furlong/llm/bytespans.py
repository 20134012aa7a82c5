"""Removes byte runs that already stand earlier in the corpus, by longest previous factors.

A run of ``size`` bytes is a repeat when the same bytes start earlier: in a
document with a smaller id, or further up in the same one.  Every byte under a
repeated run goes; the first occurrence stays.

A suffix array of the whole corpus would be many times its size.  So each run is
first assigned to an anchor, the smallest hash of a short byte string inside it;
equal runs have equal anchors wherever they stand.  The runs of one anchor form a
fragment.  A fragment that stands earlier as a whole is settled by one hash.
Only where an anchor occurs in fragments that differ, which is at the edges of
copied text, are single runs compared: suffix order and longest previous factors
settle those within a group of documents, and one hash per run those in other groups.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm import exchange as ex
from furlong.llm.hashing import BYTE_VALUES, covered, prefix_sums, ranges, run_hashes, text_buffer
from furlong.llm.suffixes import longest_previous_factors

CHUNK = 1 << 20
PLACE_BITS = 31
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, rest binary"


class Fragments(NamedTuple):
    """Runs of starts with one anchor: first and last start, anchor hash and hash of all their bytes."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    length = 1
    while length < width:
        step = min(length, width - length)
        values = np.minimum(values[:-step], values[step:])
        length += step
    return values


def fragments_of(data: np.ndarray, offsets: np.ndarray, size: int) -> Fragments:
    """The fragments of all texts, in the order of their starts."""
    seed = max(1, size // 3)
    width = size - seed + 1
    low = np.uint64((1 << PLACE_BITS) - 1)
    found = []
    cuts = np.unique(np.r_[np.searchsorted(offsets, np.arange(0, offsets[-1], CHUNK)), len(offsets) - 1])
    for a, b in zip(np.r_[0, cuts[:-1]], cuts, strict=True):
        at, end = int(offsets[a]), int(offsets[b])
        if end - at < size:
            continue
        sums = prefix_sums(BYTE_VALUES[data[at:end]])
        grams = np.arange(end - at - seed + 1)
        hashes = run_hashes(sums, grams, grams + seed)
        anchor = _window_minima((hashes & ~low) | grams.astype(np.uint64), width) & low
        # starts whose run ends within the same text
        bounds = offsets[a:b + 1] - at
        lengths = np.diff(bounds)
        inside = np.repeat(bounds[1:] - size, lengths)[:len(anchor)] >= grams[:len(anchor)]
        starts = np.flatnonzero(inside)
        if not len(starts):
            continue
        new = np.r_[True, (anchor[starts][1:] != anchor[starts][:-1]) | (np.diff(starts) > 1)]
        first = starts[new]
        last = starts[np.r_[np.flatnonzero(new)[1:], len(starts)] - 1]
        found.append((first + at, last + at, hashes[anchor[first].astype(np.int64)], run_hashes(sums, first, last + size)))
    if not found:
        return Fragments(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64)))
    return Fragments(*(np.concatenate(x) for x in zip(*found, strict=True)))


def _places(order: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct document orders, and a number for each start that grows with document and start."""
    documents, rank = np.unique(order, return_inverse=True)
    text = np.searchsorted(offsets, starts, side="right") - 1
    return documents, (rank[text] << PLACE_BITS) | (starts - offsets[text])


class _Edges(NamedTuple):
    """Fragments that no single hash settles: the bytes of all, and each run's start there and in the texts."""

    text: np.ndarray
    local: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    documents: np.ndarray

    def hashes(self, size: int) -> np.ndarray:
        return run_hashes(prefix_sums(BYTE_VALUES[self.text]), self.local, self.local + size)


def _settle(table: pa.Table, data: np.ndarray, offsets: np.ndarray, size: int, told: pa.Table) -> tuple[np.ndarray, _Edges]:
    """Starts of the runs in fragments that stand earlier as a whole, and what is left open."""
    parts = fragments_of(data, offsets, size)
    order = table.column("ord").to_numpy()
    documents, place = _places(order, offsets, parts.first)
    later = ex.first_places(parts.whole, place)[2] | ex.among(parts.whole, ex.told_keys(told))
    anchors, value = ex.one_value(parts.anchor, parts.whole)
    several = (value == 0)[np.searchsorted(anchors, parts.anchor)] | ex.among(parts.anchor, ex.told_keys(told, 1))
    edge = several & ~later
    first, last = parts.first[edge], parts.last[edge]
    shift = np.r_[0, np.cumsum(last - first + size)][:-1]
    starts = ranges(first, last + 1)
    return ranges(parts.first[later], parts.last[later] + 1), _Edges(
        data[ranges(first, last + size)], ranges(shift, shift + last - first + 1), starts,
        _places(order, offsets, starts)[1], documents)


def remove_repeated_bytes(docs: DataFrame, size: int = 100, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes as ``rest``.

    Texts are UTF-8 bytes, so what remains may begin or end inside a character.  A null text is
    empty.  Matches never cross documents.  Rows that repeat an id count as one document: the same
    bytes at the same place in them are not repeats of each other.  Documents without an id come
    last.  Other columns are ignored.
    """
    groups = ex.group_count(docs)
    texts = ex.in_groups(docs, groups, id_col, text_col)

    def fragments(key: tuple, table: pa.Table) -> pa.Table:
        data, offsets = text_buffer(table.column("text"))
        parts = fragments_of(data, offsets, size)
        documents, place = _places(table.column("ord").to_numpy(), offsets, parts.first)
        keys, least, _ = ex.first_places(parts.whole, place)
        grp = key[0].as_py()
        return pa.concat_tables([
            ex.question(grp, groups, keys, documents[least >> PLACE_BITS] if len(least) else least),
            ex.question(grp, groups, *ex.one_value(parts.anchor, parts.whole), kind=1)])

    def edges(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        data, offsets = text_buffer(table.column("text"))
        if not len(data):
            return ex.question(0, groups, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        own = _settle(table, data, offsets, size, told)[1]
        keys, least, _ = ex.first_places(own.hashes(size), own.places)
        return ex.question(key[0].as_py(), groups, keys, own.documents[least >> PLACE_BITS] if len(least) else least)

    def cut(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        data, offsets = text_buffer(table.column("text"))
        whole, own = _settle(table, data, offsets, size, told)
        again = longest_previous_factors(own.text, own.local, own.places, size) >= size
        again |= ex.among(own.hashes(size), ex.told_keys(told, 2))
        gone = covered(np.r_[whole, own.starts[again]], size, len(data))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        begins[inner] = gone[inner]
        total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][offsets])
        left = np.r_[0, np.cumsum(~gone)][offsets]
        return pa.table({
            "doc_id": table.column("id"), "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(total(gone)),
            "n_spans": pa.array(total(begins)),
            "rest": pa.Array.from_buffers(pa.large_binary(), len(left) - 1, [None, pa.py_buffer(left.astype(np.int64)),
                                                                             pa.py_buffer(data[~gone])]).cast(pa.binary())})

    settled = ex.answered(texts.groupBy("grp").applyInArrow(fragments, ex.MESSAGES), groups,
                          ex.earlier_elsewhere, ex.differs)
    runs = ex.answered(texts.groupBy("grp").cogroup(settled.groupBy("grp")).applyInArrow(edges, ex.MESSAGES),
                       groups, ex.earlier_elsewhere)
    told = settled.unionByName(runs.withColumn("kind", F.lit(2)))
    return texts.groupBy("grp").cogroup(told.groupBy("grp")).applyInArrow(cut, RESULT)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from each document because they stand earlier, and a digest of the rest."""
    left = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
