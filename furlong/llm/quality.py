"""Scores document quality with gradient-boosted trees over text statistics.

The trees see only statistics of the text itself.  They are grown on histograms
in numpy from a bounded sample of labelled rows, and kept as flat arrays, so a
batch of documents goes through each level of all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.hashing import slices, text_buffer, words_of

FEATURES = ("log_bytes", "log_words", "word_bytes", "space", "digits", "upper", "other_letters", "sentence_marks",
            "bars", "symbols", "line_feeds", "distinct_words", "doubled_words", "common_word", "longest_word")
#: Byte classes whose shares are features, by the bytes in them.
CLASSES = {"space": b" \t\r\v\f", "digits": b"0123456789", "upper": bytes(range(65, 91)), "other_letters": bytes(range(128, 256)),
           "sentence_marks": b".,;:!?'\"-()", "bars": b"|", "symbols": b"#$%&*+/<=>@[\\]^_`{}~", "line_feeds": b"\n"}


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; those of an empty or null text are zero."""
    data, offsets = text_buffer(column)
    size = np.diff(offsets)
    words = words_of(data, offsets)
    n = words.counts
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(n, 1)
    count = lambda flags, at: np.diff(np.r_[0, np.cumsum(flags)][at])
    found = {"log_bytes": np.log1p(size), "log_words": np.log1p(n),
             "word_bytes": count(words.ends - words.starts, words.first) * per_word}
    for name, members in CLASSES.items():
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        found[name] = count(table[data], offsets) * per_byte
    order = np.lexsort((words.hashes, words.text))
    h, t = words.hashes[order], words.text[order]
    new = np.r_[True, (h[1:] != h[:-1]) | (t[1:] != t[:-1])][:len(h)]
    found["distinct_words"] = count(new, words.first) * per_word
    same = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])][:len(h)]
    found["doubled_words"] = count(same, words.first) * per_word
    starts = np.flatnonzero(new)
    most, longest = np.zeros(len(n)), np.zeros(len(n))
    np.maximum.at(most, t[starts], np.diff(np.r_[starts, len(h)]))
    np.maximum.at(longest, words.text, words.ends - words.starts)
    found["common_word"], found["longest_word"] = most * per_word, np.log1p(longest)
    return np.column_stack([found[f] for f in FEATURES])


class Trees(NamedTuple):
    """Complete binary trees of one depth: split feature and bound of each inner node, value of each leaf."""

    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, bound, leaf in zip(self.feature, self.bound, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              least: float = 5.0, ridge: float = 1.0) -> Trees:
    """Boosts logistic loss on histograms.  Without rows the score is 0.5; with one label it nears that label."""
    inner, leaves = 2 ** depth - 1, 2 ** depth
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)])
    out = np.full(len(y), start)
    trees = []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-out))
        g, h = y - p, p * (1 - p)
        feature, bound = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f, e in enumerate(edges):
                cell = (node - first) * bins + binned[:, f]
                gs, hs = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(1) for w in (g, h))
                gt, ht = gs[:, -1:], hs[:, -1:]
                gain = gs ** 2 / (hs + ridge) + (gt - gs) ** 2 / (ht - hs + ridge) - gt ** 2 / (ht + ridge)
                gain[(hs < least) | (ht - hs < least)] = 0
                gain[:, len(e):] = 0
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                for k in np.flatnonzero(top > best):
                    best[k], cut[k], feature[first + k], bound[first + k] = top[k], at[k], f, e[at[k]]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[own])
        leaf = node - inner
        value = rate * np.bincount(leaf, g, leaves) / (np.bincount(leaf, h, leaves) + ridge)
        out += value[leaf]
        trees.append((feature, bound, value))
    return Trees(*(np.array(t) for t in zip(*trees, strict=True)), start)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 40_000) -> Trees:
    """Trees fitted on up to ``sample_rows`` labelled documents, taken in the order of a hash of their ids."""
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = text_features(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "x": pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))})

    learn = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    rows = (learn.mapInArrow(features, "doc_id bigint, x array<double>").join(known, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "x").limit(sample_rows).toArrow())
    x = rows.column("x").combine_chunks()
    x = np.asarray(pa.concat_arrays(x.chunks).flatten() if isinstance(x, pa.ChunkedArray) else x.flatten())
    return fit_trees(x.reshape(-1, len(FEATURES)), rows.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every document, empty and null ones too."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": pa.array(trees.scores(text_features(batch.column("text"))))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def keep_good(docs: DataFrame, trees: Trees, threshold: float = 0.7) -> DataFrame:
    """The documents, with all their columns, that score at least ``threshold``."""
    def good(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(trees.scores(text_features(batch.column("text"))) >= threshold))

    return docs.mapInArrow(good, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, whether its label was held out, and the label it gets."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    trees = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, trees).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                             (F.col("score") >= 0.7).cast("int").alias("predicted"))
