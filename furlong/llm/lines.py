"""Removes line runs that already stand earlier in the corpus.

Documents are sequences of line ids.  Prefix doubling names every run of 1, 2,
4, 8 .. lines by the names of its two halves, and two overlapping ones name a run
of any length.  Suffixes that share a name form the interval of suffix order with
that common prefix, and all but the first suffix of an interval begin a copy.
Of the runs with enough words, only the shortest from each line and the shortest
up to each line are named.  Every line of a longer copied run lies in one of these
inside it, so removing every copied named run removes it whole.

Names are hashes, not ranks: intervals need equal names for equal runs, and no
order between different ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from furlong.llm import exchange as ex
from furlong.llm.hashing import BYTE_VALUES, IS_SPACE, R, mix, prefix_sums, run_hashes, text_buffer

PLACE_BITS = 31
NEWLINE = 0x0A


class Lines(NamedTuple):
    """Byte range (with the line feed), text number and word count of each line, and its id."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    words: np.ndarray
    ids: np.ndarray


class Runs(NamedTuple):
    """Named runs of lines: first line, number of lines and name."""

    first: np.ndarray
    length: np.ndarray
    name: np.ndarray


def lines_of(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """The lines of all texts; an empty text has none."""
    breaks = np.flatnonzero(data == NEWLINE) + 1
    starts = np.unique(np.r_[offsets[:-1], breaks])
    starts = starts[starts < len(data)]
    ends = np.r_[starts[1:], len(data)][:len(starts)]
    text = np.searchsorted(offsets, starts, side="right") - 1
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[starts] = inside[starts]
    words = np.diff(np.r_[0, np.cumsum(begins)][np.r_[starts, len(data)]])
    bare = ends - (data[ends - 1] == NEWLINE) if len(ends) else ends
    return Lines(starts, ends, text, words, run_hashes(prefix_sums(BYTE_VALUES[data]), starts, bare))


def named_runs(lines: Lines, min_words: int) -> Runs:
    """The shortest run of ``min_words`` words that starts at each line, and the shortest that ends at each.

    Runs lie within a text.  One of 2, 4, 8 .. lines or more, but fewer than twice as many, is named by
    the doubled names of its first and its last lines, which overlap.
    """
    n = len(lines.ids)
    total = np.r_[0, np.cumsum(lines.words)]
    at = np.arange(n)
    # the first line after the shortest run from each line, and the first line of the shortest run up to each line
    after = np.maximum(np.searchsorted(total, total[:-1] + min_words), at + 1)
    since = np.minimum(np.searchsorted(total, total[1:] - min_words, side="right") - 1, at)
    first, end = np.r_[at, since], np.r_[after, at + 1]
    whole = (first >= 0) & (end <= n)
    first, end = first[whole], end[whole]
    whole = lines.text[first] == lines.text[end - 1]
    first, end = np.divmod(np.unique(first[whole] * (n + 1) + end[whole]), n + 1)
    length = end - first
    name, doubled, step = np.zeros(len(first), np.uint64), lines.ids, 1
    while step <= length.max(initial=0):
        here = (length >= step) & (length < 2 * step)
        name[here] = mix(doubled[first[here]] * np.uint64(R) + doubled[end[here] - step] + length[here].astype(np.uint64))
        # names of runs that reach into the next text are made too, but no run asks for them
        doubled = mix(doubled[:-step] * np.uint64(R) + doubled[step:] + np.uint64(step))
        step *= 2
    return Runs(first, length, name)


def _firsts(table: pa.Table, lines: Lines, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names, the first document with each, and which runs are copies within the group."""
    documents, rank = np.unique(table.column("ord").to_numpy(), return_inverse=True)
    opening = np.searchsorted(lines.text, lines.text[runs.first])
    place = (rank[lines.text[runs.first]] << PLACE_BITS) | (runs.first - opening)
    names, least, later = ex.first_places(runs.name, place)
    return names, documents[least >> PLACE_BITS] if len(least) else least, later


def remove_repeated_lines(docs: DataFrame, min_words: int = 10, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id``, remaining ``text``, ``n_lines``, ``n_removed`` and the other columns as ``row``.

    A run of lines with ``min_words`` words or more is removed where it also starts earlier: in a
    document with a smaller id, or further up in the same one.  Shorter runs, such as headings and
    blank lines, stay unless they lie inside a longer copied run.  A null text stays null and an
    empty one empty.  Rows that repeat an id count as one document: the same lines at the same
    place in them are not copies of each other.  Documents without an id come last.
    """
    groups = ex.group_count(docs)
    texts = ex.in_groups(docs, groups, id_col, text_col, whole_rows=True)

    def names(key: tuple, table: pa.Table) -> pa.Table:
        lines = lines_of(*text_buffer(table.column("text")))
        keys, first, _ = _firsts(table, lines, named_runs(lines, min_words))
        return ex.question(key[0].as_py(), groups, keys, first)

    def cut(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        data, offsets = text_buffer(table.column("text"))
        lines = lines_of(data, offsets)
        runs = named_runs(lines, min_words)
        copy = _firsts(table, lines, runs)[2] | ex.among(runs.name, ex.told_keys(told))
        n = len(lines.ids)
        ends = runs.first[copy] + runs.length[copy]
        gone = np.cumsum(np.bincount(runs.first[copy], minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0
        per_text = np.searchsorted(lines.text, np.arange(len(offsets)))
        count = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][per_text])
        keep = np.repeat(~gone, lines.ends - lines.starts)
        # where the last line of a text goes, the line feed before it goes too
        kept = np.flatnonzero(~gone)
        closing = kept[np.r_[lines.text[kept][1:] != lines.text[kept][:-1], True][:len(kept)]]
        cut_short = closing[closing + 1 != per_text[lines.text[closing] + 1]]
        keep[lines.ends[cut_short] - 1] = False
        at = np.r_[0, np.cumsum(keep)][offsets]
        left = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[keep]))
        left = pa.compute.if_else(table.column("text").combine_chunks().is_valid(), left, None)
        return pa.table({"doc_id": table.column("id"), "text": left.cast(pa.string()),
                         "n_lines": pa.array(np.diff(per_text), pa.int64()), "n_removed": pa.array(count(gone), pa.int64()),
                         "row": table.column("row")})

    first = ex.answered(texts.groupBy("grp").applyInArrow(names, ex.MESSAGES), groups, ex.earlier_elsewhere)
    result = ex.with_row("doc_id bigint, text string, n_lines bigint, n_removed bigint", texts)
    return texts.groupBy("grp").cogroup(first.groupBy("grp")).applyInArrow(cut, result)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier, with the number of lines it had and lost."""
    left = remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_removed", "text")
