"""Document fingerprints from locally consistent parsing.

Deterministic coin tossing cuts a sequence into phrases by looking only at a few
neighbouring symbols: a label says at which bit a symbol differs from the one
before it, labels of labels shrink to a handful of values, and phrases begin at
their local maxima.  Equal substrings are therefore cut alike away from their
ends, at any offset.  Phrases are named, and the names are parsed again.  The
names of the third level, of about five words each, stand for the text; a
fingerprint keeps the smallest name of each of ``SLOTS`` classes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from furlong.llm import exchange as ex
from furlong.llm.hashing import BYTE_VALUES, R, mix, prefix_sums, ranges, run_hashes, text_buffer

SLOTS = 64
EMPTY = 0xFFFF
LEVELS = 3
#: Relabelling 64-bit symbols leaves at most 128, 14, 8 and then 6 labels.
TOSSES = 4
RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def parse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of every text.  ``first`` has the place of each text's first symbol, then the total."""
    n = len(symbols)
    opens = np.zeros(n + 1, dtype=bool)
    opens[first] = True
    # a run of one symbol becomes one symbol, so that neighbours differ
    new = opens[:-1].copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(new)
    length = np.diff(np.r_[at, n]).astype(np.uint64)
    symbols = np.where(length > 1, mix(symbols[at] * np.uint64(R) + length), symbols[at])
    opens, first = opens[:-1][at], np.searchsorted(at, first)
    label = symbols
    for _ in range(TOSSES):
        differ = label ^ np.r_[np.uint64(0), label[:-1]]
        bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64) & np.uint64(63)
        label = np.uint64(2) * bit + ((label >> bit) & np.uint64(1))
        label[opens] = 0
    # a text ends as if another one followed, so its phrases never depend on its neighbours
    peak = opens.copy()
    peak[1:] |= (label[1:] > label[:-1]) & (label[1:] >= np.r_[label[2:], np.uint64(0)][:len(label) - 1])
    starts = np.flatnonzero(peak)
    return run_hashes(prefix_sums(symbols), starts, np.r_[starts[1:], len(symbols)][:len(starts)]), np.searchsorted(starts, first)


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``SLOTS`` 16-bit values for each text; slots without a phrase are ``EMPTY``, all of them for an empty text."""
    out = np.full((len(offsets) - 1) * SLOTS, EMPTY, dtype=np.uint64)
    if len(data):
        names, first = BYTE_VALUES[data], offsets
        for _ in range(LEVELS):
            names, first = parse(names, first)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        slot = text * SLOTS + (names % np.uint64(SLOTS)).astype(np.int64)
        order = np.lexsort((names, slot))
        lead = order[np.flatnonzero(np.r_[True, np.diff(slot[order]) != 0])]
        out[slot[lead]] = (names[lead] >> np.uint64(8)) % np.uint64(EMPTY)
    return out.reshape(-1, SLOTS).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots among those that either fingerprint fills; 1 for two empty texts."""
    filled = ((a != EMPTY) | (b != EMPTY)).sum(1)
    return np.where(filled > 0, ((a == b) & (a != EMPTY)).sum(1) / np.maximum(filled, 1), 1.0)


def _half_swapped(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text but the last with its later half replaced from the next, and all lengths in code points."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(begins, offsets)
    size = np.diff(first)
    half = size[:-1] // 2
    byte = np.r_[begins, len(data)]
    keep = np.minimum(byte[first[:-2] + size[:-1] - half], offsets[1:-1])
    taken = np.minimum(byte[first[1:-1] + np.minimum(half, size[1:])], offsets[2:])
    starts = np.column_stack([offsets[:-2], offsets[1:-1]]).ravel()
    ends = np.column_stack([keep, taken]).ravel()
    return data[ranges(starts, ends)], np.r_[0, np.cumsum((ends - starts).reshape(-1, 2).sum(1))], size


def compare_with_next(docs: DataFrame, slice_bytes: int = 2 << 20) -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, and their likeness.

    The next document is the one with the next smaller id; after the smallest comes the largest.
    In the edited copy the later half of the code points is replaced by as many from the start of
    the next document.  A null text is empty.  Documents without an id count as having the largest
    ones, and rows that repeat an id follow each other in the order of their texts.
    """
    groups = ex.group_count(docs)
    own = ex.in_groups(docs, 1)

    def ends(batches):
        low = high = None
        for batch in batches:
            if batch.num_rows:
                a, b = (f(batch.column(0)).as_py() for f in (pa.compute.min, pa.compute.max))
                low, high = (a, b) if low is None else (min(low, a), max(high, b))
        if low is not None:
            yield pa.record_batch({"low": [low], "high": [high]})

    # one pair of numbers for each range of ids
    bounds = own.select("ord").repartitionByRange(groups, "ord").mapInArrow(ends, "low bigint, high bigint").collect()
    low = np.array(sorted(b.low for b in bounds), dtype=np.int64)
    high = np.array(sorted(b.high for b in bounds), dtype=np.int64)

    def deal(batches):
        for batch in batches:
            order = batch.column("ord").to_numpy()
            part = np.searchsorted(low, order, side="right") - 1
            yield _labelled(batch, part, False)
            last = np.flatnonzero(order == high[part])
            if len(last):  # also the next document of the range above
                yield _labelled(batch.take(pa.array(last)), (part[last] + 1) % len(low), True)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        # within the range by falling id, then the document that follows it
        table = table.sort_by([("guest", "ascending"), ("ord", "descending"), ("text", "ascending")]).combine_chunks()
        hosts = table.num_rows - pa.compute.sum(table.column("guest").cast(pa.int64())).as_py()
        reach = np.cumsum(np.diff(text_buffer(table.column("text"))[1])[:hosts]) // slice_bytes
        cuts = np.r_[0, np.flatnonzero(np.diff(reach)) + 1, hosts]
        return pa.concat_tables([_compared(table.slice(a, b - a + 1)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])

    dealt = own.select("ord", "id", "text").mapInArrow(deal, "part int, guest boolean, ord bigint, id bigint, text string")
    return dealt.groupBy("part").applyInArrow(compare, RESULT)


def _labelled(batch: pa.RecordBatch, part: np.ndarray, guest: bool) -> pa.RecordBatch:
    return pa.record_batch([pa.array(part, pa.int32()), pa.array(np.full(batch.num_rows, guest)), *batch.columns],
                           names=["part", "guest", *batch.schema.names])


def _compared(table: pa.Table) -> pa.Table:
    """Results for all rows but the last, which only follows the others."""
    data, offsets = text_buffer(table.column("text"))
    edited, at, size = _half_swapped(data, offsets)
    prints, changed = fingerprints(data, offsets), fingerprints(edited, at)
    raw = edited.tobytes()
    return pa.table({
        "doc_id": table.column("id").slice(0, table.num_rows - 1), "n_chars": pa.array(size[:-1], pa.int64()),
        "edited_sha256": [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)],
        "fingerprint": [p.tobytes().hex() for p in prints[:-1]], "edited_fingerprint": [p.tobytes().hex() for p in changed],
        "near_edited": likeness(prints[:-1], changed), "near_next": likeness(prints[:-1], prints[1:])})


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint beside that of a half-changed copy and of its neighbour."""
    return compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet"))
