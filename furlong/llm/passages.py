"""Removes word passages that already stand earlier in the corpus.

A window of ``size`` words is a repeat when the same words start earlier: in a
document with a smaller id, or further up in the same one.  Every word under a
repeated window goes; the first occurrence stays.

Repeats are found with difference-cover anchors.  Only word positions whose
remainder by a period lies in a difference cover are hashed, four in thirteen.
For any two positions some common shift puts both on the cover, so two equal
windows always share an aligned anchor, and a window without an anchor that
recurs cannot be a repeat.  Only around recurring anchors are whole windows
hashed and traced to their first occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm import exchange as ex
from furlong.llm.hashing import covered, text_buffer, word_windows, words_of

#: Period and residues of difference covers: every difference is one of two residues.
COVERS = ((13, (0, 1, 3, 9)), (7, (0, 1, 3)), (3, (0, 1)), (1, (0,)))
RESULT = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def _cover(size: int) -> tuple[int, tuple[int, ...]]:
    """The widest cover that leaves anchors of at least two fifths of the window."""
    return next(c for c in COVERS if size - c[0] + 1 >= max(1, 2 * size // 5))


def _anchors(words, size: int) -> tuple[np.ndarray, np.ndarray]:
    period, residues = _cover(size)
    starts, hashes = word_windows(words, size - period + 1)
    on = np.isin(words.place[starts] % period, residues)
    return starts[on], hashes[on]


def _places(table: pa.Table, words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of documents, and a number for each window that grows with document and start."""
    documents, rank = np.unique(table.column("ord").to_numpy(), return_inverse=True)
    return documents, (rank[words.text[starts]] << 32) | words.place[starts]


def remove_repeated_passages(docs: DataFrame, size: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` of every document.

    Words are runs without white space; the remaining ones are joined by single spaces.  A null or
    empty text has no words and stays empty.  Rows that repeat an id count as one document: the
    same words at the same place in them are not repeats of each other.  Documents without an id
    come last.  Other columns are ignored.
    """
    groups = ex.group_count(docs)
    texts = ex.in_groups(docs, groups, id_col, text_col)
    period = _cover(size)[0]

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        words = words_of(*text_buffer(table.column("text")))
        keys = np.unique(_anchors(words, size)[1])
        return ex.question(key[0].as_py(), groups, keys, np.zeros(len(keys), np.int64))

    def windows(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return ex.question(0, groups, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        words = words_of(*text_buffer(table.column("text")))
        at, hashes = _anchors(words, size)
        keys, counts = np.unique(hashes, return_counts=True)
        known = (counts > 1) | ex.among(keys, ex.told_keys(told))
        recurs = at[known[np.searchsorted(keys, hashes)]]
        near = covered(np.maximum(recurs - period + 1, 0), period, len(words.text))
        starts, hashes = word_windows(words, size)
        starts, hashes = starts[near[starts]], hashes[near[starts]]
        documents, place = _places(table, words, starts)
        keys, least, _ = ex.first_places(hashes, place)
        return ex.question(key[0].as_py(), groups, keys, documents[least >> 32] if len(least) else least)

    def cut(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        data, offsets = text_buffer(table.column("text"))
        words = words_of(data, offsets)
        starts, hashes = word_windows(words, size)
        later = ex.first_places(hashes, _places(table, words, starts)[1])[2]
        gone = covered(starts[later | ex.among(hashes, ex.told_keys(told))], size, len(words.text))
        return pa.table({"doc_id": table.column("id"), "n_words": pa.array(words.counts, pa.int64()),
                         "n_removed": pa.array(np.diff(np.r_[0, np.cumsum(gone)][words.first]), pa.int64()),
                         "text": kept_words(data, words, ~gone)})

    common = ex.answered(texts.groupBy("grp").applyInArrow(anchors, ex.MESSAGES), groups, ex.elsewhere_too)
    first = ex.answered(texts.groupBy("grp").cogroup(common.groupBy("grp")).applyInArrow(windows, ex.MESSAGES),
                        groups, ex.earlier_elsewhere)
    return texts.groupBy("grp").cogroup(first.groupBy("grp")).applyInArrow(cut, RESULT)


def kept_words(data: np.ndarray, words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    lengths = (words.ends - words.starts)[keep] + 1
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    source = np.repeat(words.starts[keep] - (ends - lengths), lengths) + np.arange(total)
    out = np.append(data, np.uint8(0x20))[np.minimum(source, len(data))]
    out[ends - 1] = 0x20
    per_text = np.r_[0, np.cumsum(keep)][words.first]
    at = np.r_[0, ends][per_text]
    # every text but an empty one ends in a space that is not part of it
    drop = np.zeros(total, dtype=bool)
    drop[at[1:][np.diff(at) > 0] - 1] = True
    at = at - np.r_[0, np.cumsum(np.diff(at) > 0)]
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)),
                                            pa.py_buffer(out[~drop])).cast(pa.string())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because their passage stands earlier, and a digest of the rest."""
    left = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
