"""Filters documents by quality rules, and by how odd their rule statistics are together.

Two fixed rules drop very short and very repetitive texts.  An isolation forest judges
the rest: random splits separate an unusual row of statistics from the others after few
steps, so short paths mark anomalous documents.  How short is too short is calibrated on
labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.hashing import R, covered, mix, prefix_sums, run_hashes, slices, text_buffer, word_windows, words_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS = ("word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "marks", "digits", "bare_words")
SYMBOLS, MARKS = b"#*$%&|<>", b"!?.,;:'\"()-"
LEAST_WORDS, MOST_REPEATED = 50, 50
RESULT = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "base_failed boolean, anomaly double, kept boolean")


class Rules(NamedTuple):
    """The counts that the fixed rules use, and the shares that the forest judges, one row for each text."""

    counts: np.ndarray
    shares: np.ndarray

    @property
    def failed(self) -> np.ndarray:
        """Texts of fewer than 50 words, or with more than half of their words in repeated three-word windows."""
        words, repeated = self.counts[:, 0], self.counts[:, 4]
        return (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * words)


def rule_statistics(column: pa.Array) -> Rules:
    """Counts and shares of every text; those of a null or empty text are zero."""
    data, offsets = text_buffer(column)
    words = words_of(data, offsets)
    inside = lambda flags, at: np.diff(np.r_[0, np.cumsum(flags)][at])
    member = lambda letters: np.isin(np.arange(256), list(letters))[data]
    starts_char = (data & 0xC0) != 0x80
    chars = np.r_[0, np.cumsum(starts_char)]
    word_chars = inside(chars[words.ends] - chars[words.starts], words.first)

    # lines end at a line feed or at the end of their text
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    edge[1:][data == 10] = True
    line = np.flatnonzero(edge)
    ends = np.r_[line[1:], len(data)][:len(line)]
    bare = ends - ((ends > line) & (np.r_[data, 0][np.maximum(ends - 1, 0)] == 10))
    text = np.searchsorted(offsets, line, side="right") - 1
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, line)
    line, bare, text = line[worded], bare[worded], text[worded]
    own = mix(np.arange(len(offsets), dtype=np.uint64) + np.uint64(R))
    names = run_hashes(prefix_sums((data.astype(np.uint64) + np.uint64(1)) * np.uint64(R)), line, bare) ^ own[text]
    order = np.argsort(names, kind="stable")
    again = text[order[1:][names[order][1:] == names[order][:-1]]]

    starts, windows = word_windows(words, 3)
    windows = windows ^ own[words.text[starts]]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(starts), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    repeated = covered(starts[twice], 3, len(words.text))

    n = len(offsets) - 1
    counts = np.column_stack([words.counts, word_chars, inside(member(SYMBOLS), offsets), np.bincount(again, minlength=n)[:n],
                              inside(repeated, words.first)]).astype(np.int64)
    marked = np.r_[0, np.cumsum(~member(SYMBOLS + MARKS))]
    per_word, per_char = 1 / np.maximum(words.counts, 1), 1 / np.maximum(word_chars, 1)
    shares = np.column_stack([
        word_chars * per_word, counts[:, 2] * per_char, counts[:, 3] / np.maximum(np.bincount(text, minlength=n)[:n], 1),
        counts[:, 4] * per_word, inside(member(range(65, 91)), offsets) * per_char, inside(member(MARKS), offsets) * per_char,
        inside(member(b"0123456789"), offsets) * per_char,
        inside(marked[words.ends] == marked[words.starts], words.first) * per_word])
    return Rules(counts, shares)


class Forest(NamedTuple):
    """Trees as flat arrays: split statistic, bound and path length of each node; the children of ``i`` are ``2i+1`` and ``2i+2``."""

    split: np.ndarray
    bound: np.ndarray
    path: np.ndarray
    usual: float
    most: float

    def anomaly(self, shares: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher for rows that fewer splits isolate."""
        total, rows = np.zeros(len(shares)), np.arange(len(shares))
        for split, bound, path in zip(self.split, self.bound, self.path, strict=True):
            node = np.zeros(len(shares), dtype=np.int64)
            while (inner := split[node] >= 0).any():
                node = np.where(inner, 2 * node + 1 + (shares[rows, split[node]] >= bound[node]), node)
            total += path[node]
        return 2.0 ** -(total / max(len(self.path), 1) / self.usual)


def usual_path(n: np.ndarray | int) -> np.ndarray:
    """The mean path length to a row in a random tree over ``n`` rows."""
    n = np.asarray(n, dtype=float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


def grow_forest(shares: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 11) -> Forest:
    """Random trees over ``rows`` rows each.  ``most`` is 1, so nothing is anomalous until it is calibrated."""
    r = np.random.default_rng(seed)
    rows = min(rows, len(shares))
    depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
    nodes = 2 ** (depth + 1) - 1
    split, bound, path = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for t in range(trees if len(shares) else 0):
        held = {0: shares[r.choice(len(shares), rows, replace=False)]}
        for node in range(nodes):
            x = held.pop(node, None)
            if x is None:
                continue
            level = (node + 1).bit_length() - 1
            wide = np.flatnonzero(x.max(0) > x.min(0)) if len(x) else []
            if level == depth or len(wide) == 0:
                path[t, node] = level + usual_path(len(x))
                continue
            f = r.choice(wide)
            cut = r.uniform(x[:, f].min(), x[:, f].max()) or np.nextafter(0, 1)
            split[t, node], bound[t, node] = f, cut
            held[2 * node + 1], held[2 * node + 2] = x[x[:, f] < cut], x[x[:, f] >= cut]
    return Forest(split, bound, path, max(float(usual_path(rows)), 1.0), 1.0)


def calibrated(forest: Forest, shares: np.ndarray, good: np.ndarray) -> Forest:
    """The forest with the bound that best separates good from bad rows, both weighing the same.

    Without rows of both kinds nothing is anomalous.
    """
    if good.all() or not good.any():
        return forest._replace(most=1.0)
    score = forest.anomaly(shares)
    order = np.argsort(score)
    score, good = score[order], good[order]
    right = np.cumsum(good) / good.sum() - np.cumsum(~good) / (~good).sum()  # if all up to here are kept
    right[:-1][score[1:] == score[:-1]] = -1
    best = int(right.argmax())
    return forest._replace(most=float(score[best] + score[min(best + 1, len(score) - 1)]) / 2)


def fit_anomalies(docs: DataFrame, labels: DataFrame, sample_rows: int = 40_000) -> Forest:
    """A calibrated forest over up to ``sample_rows`` labelled documents, taken in the order of a hash of their ids.

    The bound is set on those that pass the fixed rules.  Rows without an id or a label of 0 or 1 are
    not learned from; an id with several labels counts as good, and repeated documents are one.
    """
    mixed = F.xxhash64("doc_id")
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg(F.max("quality").cast("int").alias("quality")).orderBy(mixed, "doc_id").limit(sample_rows))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rules = rule_statistics(batch.column("text"))
            shares = pa.FixedSizeListArray.from_arrays(pa.array(rules.shares.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "quality": batch.column("quality"),
                                   "failed": pa.array(rules.failed), "shares": shares})

    # sample_rows bounds the broadcast side
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id")
            .mapInArrow(describe, "doc_id bigint, quality int, failed boolean, shares array<double>")
            .groupBy("doc_id").agg(F.min(F.struct("shares", "failed", "quality")).alias("row"))
            .orderBy(mixed, "doc_id").select("row.*").toPandas())
    shares = np.array(rows["shares"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    passed = ~rows["failed"].to_numpy(dtype=bool)
    return calibrated(grow_forest(shares), shares[passed], rows["quality"].to_numpy()[passed] == 1)


def judge(docs: DataFrame, forest: Forest) -> DataFrame:
    """The counts behind the rules, ``base_failed``, the ``anomaly`` and whether the document is ``kept``, for every document.

    A null text is an empty one and fails the fixed rules.  Every row is judged by itself, so repeated
    rows get equal verdicts.  Other columns are ignored.
    """
    def verdicts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rules = rule_statistics(batch.column("text"))
            anomaly = forest.anomaly(rules.shares)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **{c: pa.array(x) for c, x in zip(COUNTS, rules.counts.T)},
                                   "base_failed": pa.array(rules.failed), "anomaly": pa.array(anomaly),
                                   "kept": pa.array(~rules.failed & (anomaly <= forest.most))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(verdicts, RESULT)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules use."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge(docs, fit_anomalies(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
