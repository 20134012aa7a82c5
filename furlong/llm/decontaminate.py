"""Finds documents that hold benchmark items, also with their parts in another order.

Greedy string tiling: a rolling hash finds the word windows that a document
shares with an item, shared windows on one diagonal join into matches, and the
longest match is marked first, again and again, until no unmarked match of
``min_tile`` words is left.  The share of the item's words under tiles decides.

Benchmark items are the query set.  They are read in blocks of ``BLOCK_WORDS``
words, and every block is held against all documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from furlong.llm.hashing import Words, slices, text_buffer, word_windows, words_of

BLOCK_WORDS = 1 << 20
RESULT = "doc_id bigint, item_id bigint, coverage double, n_tiles int, longest_tile int"


class Block(NamedTuple):
    """Some benchmark items and their word windows, in the order of the hashes."""

    ids: list[int | None]
    words: np.ndarray  # words of each item
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray


def benchmark_blocks(items: DataFrame, min_tile: int, id_col: str = "item_id", text_col: str = "text") -> Iterator[Block]:
    """The items in blocks that fit a task; items with fewer than ``min_tile`` words cannot match."""
    ids, texts, size = [], [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len((row[1] or "").split())
        if size >= BLOCK_WORDS:
            yield _block(ids, texts, min_tile)
            ids, texts, size = [], [], 0
    if ids:
        yield _block(ids, texts, min_tile)


def _block(ids: list, texts: list, min_tile: int) -> Block:
    words = words_of(*text_buffer(pa.array(texts, pa.string())), lower=True)
    starts, hashes = word_windows(words, min_tile)
    order = np.argsort(hashes)
    return Block(ids, words.counts, hashes[order], words.text[starts][order], words.place[starts][order])


class Matches(NamedTuple):
    """Stretches of a text that equal a stretch of an item: where they begin in both, and of how many windows they consist."""

    text: np.ndarray
    item: np.ndarray
    item_at: np.ndarray
    doc_at: np.ndarray
    windows: np.ndarray


def _joined(found: Matches) -> Matches:
    """The matches in order, those that continue each other as one."""
    order = np.lexsort((found.item_at, found.doc_at - found.item_at, found.item, found.text))
    text, item, i, j, n = (x[order] for x in found)
    apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (i[1:] != (i + n)[:-1]) | (j[1:] != (j + n)[:-1])
    begin = np.flatnonzero(np.r_[True, apart])
    return Matches(text[begin], item[begin], i[begin], j[begin], np.add.reduceat(n, begin))


def shared_stretches(words: Words, block: Block, min_tile: int, at_once: int = 1 << 20) -> Matches | None:
    """All longest matches of at least ``min_tile`` words.

    A window that is frequent in text and items has many pairs of places, so about ``at_once`` pairs
    are made at a time and joined into matches before the next.
    """
    starts, hashes = word_windows(words, min_tile)
    low = np.searchsorted(block.hashes, hashes)
    hit = np.flatnonzero(low < len(block.hashes))
    hit = hit[block.hashes[low[hit]] == hashes[hit]]
    if not len(hit):
        return None
    low, starts, place = low[hit], starts[hit], words.place
    times = np.searchsorted(block.hashes, hashes[hit], side="right") - low
    cuts = np.flatnonzero(np.diff(np.cumsum(times) // at_once)) + 1
    parts = []
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(hit)], strict=True):
        t = times[a:b]
        entry = np.repeat(low[a:b] - np.r_[0, np.cumsum(t)][:-1], t) + np.arange(t.sum())
        start = np.repeat(starts[a:b], t)
        parts.append(_joined(Matches(words.text[start], block.item[entry], block.place[entry], place[start], np.ones_like(entry))))
    return parts[0] if len(parts) == 1 else _joined(Matches(*map(np.concatenate, zip(*parts, strict=True))))


def tiles(item_at: np.ndarray, doc_at: np.ndarray, length: np.ndarray, n_words: int, min_tile: int) -> list[tuple[int, int, int]]:
    """Tiles as (length, place in the item, place in the document), longest first.

    The arguments are the matches of a document and an item of ``n_words`` words.  Of equally long
    matches the first in the item, then in the document, is marked.

    Matches of one length and place in the item exclude each other.  Tiles hold ``n_words`` words of
    the document at most, so they can stand in the way of so many of these matches and no more; the
    ones after that are never needed.
    """
    order = np.lexsort((doc_at, item_at, length))
    i, j, length = item_at[order], doc_at[order], length[order]
    first = np.flatnonzero(np.r_[True, (np.diff(i) != 0) | (np.diff(length) != 0)])
    rank = np.arange(len(i)) - np.repeat(first, np.diff(np.r_[first, len(i)]))
    use = rank <= n_words * (1 + n_words // min_tile)
    i, j, length = i[use], j[use], length[use]
    heap = [(-n, a, b) for n, a, b in zip(length.tolist(), i.tolist(), j.tolist(), strict=True)]
    heapq.heapify(heap)
    in_item = np.zeros(n_words, dtype=bool)
    low = int(j.min())
    in_doc = np.zeros(int((j + length).max()) - low, dtype=bool)
    found = []
    while heap:
        n, a, b = heapq.heappop(heap)
        taken = in_item[a:a - n] | in_doc[b - low:b - low - n]
        if not taken.any():
            found.append((-n, a, b))
            in_item[a:a - n] = in_doc[b - low:b - low - n] = True
            continue
        edges = np.flatnonzero(np.diff(np.r_[True, taken, True]))
        for x, y in edges.reshape(-1, 2).tolist():
            if y - x >= min_tile:
                heapq.heappush(heap, (x - y, a + x, b + x))
    return found


def _matches(words: Words, block: Block, min_tile: int, threshold: float) -> Iterator[tuple[int, int, float, int, int]]:
    """Text number, item number, coverage, number of tiles and longest tile of every match."""
    shared = shared_stretches(words, block, min_tile)
    if shared is None:
        return
    text, item, item_at, doc_at, windows = shared
    cuts = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(item) != 0)])
    length, need = windows + min_tile - 1, threshold * block.words[item[cuts]]
    enough = np.add.reduceat(length, cuts) >= need  # the others cannot cover enough
    for a, b, least in zip(cuts[enough], np.r_[cuts[1:], len(text)][enough], need[enough], strict=True):
        n_words = int(block.words[item[a]])
        edge = np.bincount(item_at[a:b], minlength=n_words + 1) - np.bincount((item_at + length)[a:b], minlength=n_words + 1)
        if np.count_nonzero(np.cumsum(edge)) < least:
            continue
        found = tiles(item_at[a:b], doc_at[a:b], length[a:b], n_words, min_tile)
        total = sum(t[0] for t in found)
        if total >= least:
            yield int(text[a]), int(item[a]), total / n_words, len(found), found[0][0]


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, min_tile: int = 4) -> DataFrame:
    """One row for each document and benchmark item whose words the document covers to ``threshold``.

    Words are runs without white space, compared without the case of A-Z.  Null and empty texts, and
    items shorter than ``min_tile`` words, match nothing.  Repeated rows are reported once each.
    Other columns are ignored.
    """
    found = None
    for block in benchmark_blocks(items, min_tile):
        def scan(batches: Iterable[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                words = words_of(*text_buffer(batch.column("text")), lower=True)
                rows = list(_matches(words, block, min_tile, threshold))
                text, item, coverage, n, longest = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(text, pa.int64())),
                    "item_id": pa.array([block.ids[i] for i in item], pa.int64()),
                    "coverage": pa.array(coverage, pa.float64()), "n_tiles": pa.array(n, pa.int32()),
                    "longest_tile": pa.array(longest, pa.int32())})

        part = docs.select("doc_id", "text").mapInArrow(scan, RESULT)
        found = part if found is None else found.unionByName(part)
    return docs.sparkSession.createDataFrame([], RESULT) if found is None else found


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, min_tile: int = 4) -> DataFrame:
    """The documents, with all their columns, that cover no benchmark item to ``threshold``."""
    for block in benchmark_blocks(items, min_tile):
        def clean(batches: Iterable[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                words = words_of(*text_buffer(batch.column("text")), lower=True)
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[m[0] for m in _matches(words, block, min_tile, threshold)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they cover."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
