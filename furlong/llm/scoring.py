"""Scores texts with a log-bilinear neural language model over learned word classes.

The most frequent words are classes of their own.  Every other word of the corpus
has a vector, gathered from the frequent words around all its places, and the signs
of the vector are its class; so words of one language or field share a class, and a
larger corpus tells more words apart.  A text's probability is that of its classes,
each given the two before it, times that of each word within its class.

Words are counted and placed in Spark, and their texts are stored as classes.  The
counts of class triples have a fixed size, so the log-bilinear model is trained on
them with noise-contrastive estimation in numpy, and one product of matrices gives
the normalised probability of every class in every context.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm import exchange as ex
from furlong.llm.hashing import mix, slices, text_buffer, words_of
from furlong.session import new_run_dir

HEADS = 64
AXES = 4  # one byte each, above the 32 bits of a count
CLASSES = HEADS + (1 << AXES)
START = CLASSES  # the context before a text
UNSEEN = CLASSES  # the class of words that no training text has
REACH = 4  # words on either side that tell what a word is like
END = mix(np.array([1], dtype=np.uint64))
CODED = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, inner double, classes binary"
RESULT = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
          "score double")


class Tokens(NamedTuple):
    """Tokens of all texts, each text closed by an end token."""

    keys: np.ndarray
    text: np.ndarray


def tokens_of(column: pa.Array) -> Tokens:
    """Words without the case of A-Z, then one end token for each text, null ones too."""
    words = words_of(*text_buffer(column), lower=True)
    at = words.first[1:]
    return Tokens(np.insert(words.hashes, at, END[0]), np.insert(words.text, at, np.arange(len(at))))


def is_held_out(ids: pa.Array) -> np.ndarray:
    """The seventh of documents that nothing is learned from; those without an id are learned from."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in ids.to_pylist()], dtype=bool)


class Vocabulary(NamedTuple):
    """Head words in the order of their keys; all tokens and distinct words of the training texts."""

    heads: np.ndarray
    tokens: int
    types: int

    def head_of(self, keys: np.ndarray) -> np.ndarray:
        """The number of each head word, and ``HEADS`` for all others."""
        if not len(self.heads):
            return np.full(len(keys), HEADS)
        at = np.minimum(np.searchsorted(self.heads, keys), len(self.heads) - 1)
        return np.where(self.heads[at] == keys, at, HEADS)


def learn_vocabulary(docs: DataFrame, batch_words: int = 1 << 21) -> Vocabulary:
    """Counts every word of the training texts."""
    buckets = ex.group_count(docs)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in slices(batches, "text"):
            tokens = tokens_of(batch.column("text"))
            waiting.append(tokens.keys[~is_held_out(batch.column("doc_id"))[tokens.text]])
            if sum(map(len, waiting)) >= batch_words:
                yield from message(waiting)
                waiting = []
        yield from message(waiting)

    def message(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if sum(map(len, waiting)):
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            yield from ex.question(0, buckets, keys, n).to_batches()

    def summarise(key: tuple, table: pa.Table) -> pa.Table:
        _, keys, n = ex.unpacked(table, "grp", "keys", "vals")
        order = np.argsort(keys)
        starts, _ = ex.runs(keys[order])
        keys, n = keys[order][starts], np.add.reduceat(n[order], starts)
        top = np.lexsort((keys, -n))[:HEADS]
        return pa.table({"word": pa.array([None, *keys[top].tolist()], pa.int64()), "n": pa.array(np.r_[n.sum(), n[top]]),
                         "types": pa.array(np.r_[len(keys), np.ones(len(top), np.int64)])})

    found = (docs.select("doc_id", "text").mapInArrow(count, ex.MESSAGES).groupBy("bucket")
             .applyInArrow(summarise, "word bigint, n bigint, types bigint"))
    # one sum of all words; of the words themselves only the most frequent of all buckets are wanted
    rows = (found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("types").alias("types"))
            .orderBy(F.col("word").isNotNull(), F.desc("n"), "word").limit(1 + HEADS).collect())
    heads = np.array([r.word for r in rows[1:]], dtype=np.int64).view(np.uint64)
    return Vocabulary(np.sort(heads), *((rows[0].n, rows[0].types) if rows else (0, 0)))


def learn_axes(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """A vector of small whole numbers for each head word, and zeros for all others.

    Head words that stand near each other more often than by chance get like vectors: the main
    directions of their mutual information.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((HEADS + 1) ** 2, dtype=np.int64)
        for batch in slices(batches, "text"):
            tokens = tokens_of(batch.column("text"))
            learn, head = ~is_held_out(batch.column("doc_id"))[tokens.text], vocabulary.head_of(tokens.keys)
            for d in range(1, REACH + 1):
                near = learn[d:] & (tokens.text[d:] == tokens.text[:-d])
                total += np.bincount((head[:-d] * (HEADS + 1) + head[d:])[near], minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.record_batch({"cell": cell, "n": total[cell]})

    sums = (docs.select("doc_id", "text").mapInArrow(count, "cell bigint, n bigint")
            .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros((HEADS + 1) ** 2)
    pairs[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
    pairs = pairs.reshape(HEADS + 1, -1)[:HEADS, :HEADS]
    pairs = (pairs + pairs.T + 0.1) / (pairs + pairs.T + 0.1).sum()
    share = pairs.sum(1)
    root = np.sqrt(share)
    directions = np.linalg.svd(root[:, None] * np.log(pairs / np.outer(share, share)) * root)[0][:, :AXES] / root[:, None]
    directions -= share @ directions
    directions /= np.abs(directions).max(0) + 1e-12
    return np.vstack([np.rint(directions * 1000), np.zeros(AXES)]).astype(np.int64)


def _surroundings(tokens: Tokens, head: np.ndarray, axes: np.ndarray) -> Iterator[np.ndarray]:
    """For each axis, the sum over the tokens up to ``REACH`` places away in the same text."""
    size = np.bincount(tokens.text)
    place, last = np.arange(len(tokens.text)), np.cumsum(size)[tokens.text]
    low, high = np.maximum(place - REACH, last - size[tokens.text]), np.minimum(place + REACH + 1, last)
    for axis in axes.T:
        own = axis[head]
        upto = np.r_[0, np.cumsum(own)]
        yield upto[high] - upto[low] - own


def _pack(n: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """A word's count in a group of documents with the mean of its surroundings, one byte for each axis."""
    mean = np.clip(np.rint(sums / (8 * np.maximum(n, 1))[:, None]), -127, 127).astype(np.int64)
    return n + (((mean + 128) << (32 + 8 * np.arange(AXES))).sum(1))


def _merge(keys: np.ndarray, vals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of entries, total count and class of the word of each entry; ``keys`` are in order."""
    starts, run = ex.runs(keys)
    if not len(starts):
        return vals, vals, vals
    n = vals & 0xFFFFFFFF
    kind = np.zeros(len(starts), dtype=np.int64)
    for axis in range(AXES):
        mean = ((vals >> (32 + 8 * axis)) & 255) - 128
        kind += (np.add.reduceat(mean * n, starts) > 0).astype(np.int64) << axis
    return np.diff(np.r_[starts, len(keys)])[run], np.add.reduceat(n, starts)[run], kind[run]


def _totals(keys: np.ndarray, vals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tells each group the total and the class of a word that other groups have too."""
    entries, n, kind = _merge(keys, vals)
    return entries > 1, n | (kind << 56)


def coded_texts(docs: DataFrame, vocabulary: Vocabulary, axes: np.ndarray) -> DataFrame:
    """Each text as the classes of its tokens, one byte each, with the sums of the logarithms of their words' counts."""
    groups = ex.group_count(docs)
    texts = ex.in_groups(docs, groups)

    def own_words(rows: pa.Table) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
        tokens = tokens_of(rows.column("text"))
        keys, at = np.unique(tokens.keys, return_inverse=True)
        learn = ~is_held_out(rows.column("id"))[tokens.text]
        around = _surroundings(tokens, vocabulary.head_of(keys)[at], axes)
        sums = np.stack([np.bincount(at[learn], near[learn], len(keys)) for near in around], axis=1)
        return tokens, keys, _pack(np.bincount(at[learn], minlength=len(keys)), sums), at

    def words(key: tuple, rows: pa.Table) -> pa.Table:
        return ex.question(key[0].as_py(), groups, *own_words(rows)[1:3])

    def code(key: tuple, rows: pa.Table, told: pa.Table) -> pa.Table:
        tokens, keys, own, at = own_words(rows)
        _, n, kind = _merge(keys, own)
        known, total = ex.told(told)
        if len(known):
            shared = ex.among(keys, known)
            total = total[np.searchsorted(known.view(np.int64), keys[shared].view(np.int64))]
            n[shared], kind[shared] = total & ((1 << 56) - 1), total >> 56
        head = vocabulary.head_of(keys)
        classes = np.where(n == 0, UNSEEN, np.where(head < HEADS, head, HEADS + kind)).astype(np.uint8)[at]
        inner = np.where(head < HEADS, 0, np.log10(np.maximum(n, 1)))[at]
        size = np.bincount(tokens.text, minlength=rows.num_rows)
        total_of = lambda x: np.bincount(tokens.text, x, rows.num_rows)
        ends = pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int64))
        return pa.table({"doc_id": rows.column("id"), "held_out": is_held_out(rows.column("id")), "n_tokens": size,
                         "n_known": total_of((n > 0)[at]).astype(np.int64), "base": total_of(np.log10(n + 1.0)[at]),
                         "inner": total_of(inner),
                         "classes": pa.Array.from_buffers(pa.large_binary(), len(size), [None, ends, pa.py_buffer(classes)])
                         .cast(pa.binary())})

    totals = ex.answered(texts.groupBy("grp").applyInArrow(words, ex.MESSAGES), groups, _totals)
    return texts.groupBy("grp").cogroup(totals.groupBy("grp")).applyInArrow(code, CODED)


def _coded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, class and text number of every token; a context is a pair of classes as one number.

    Words that no training text has tell nothing about the next, so contexts pass over them.
    """
    text = np.repeat(np.arange(batch.num_rows), batch.column("n_tokens").to_numpy())
    classes = np.frombuffer(b"".join(batch.column("classes").to_pylist()), dtype=np.uint8).astype(np.int64)
    first = np.r_[True, text[1:] != text[:-1]][:len(text)]
    # an unseen first word keeps its number, which as a context is that of the start
    use = np.flatnonzero((classes != UNSEEN) | first)
    before = np.r_[START, classes[use][:-1]][:len(use)]
    before[first[use]] = START
    further = np.r_[START, before[:-1]][:len(use)]
    further[first[use]] = START
    last = np.cumsum((classes != UNSEEN) | first) - 1
    skipped = (classes == UNSEEN) & ~first
    near = np.where(skipped, classes[use][last], before[last])
    far = np.where(skipped, before[last], further[last])
    return far * (CLASSES + 1) + near, classes, text


def count_triples(coded: DataFrame) -> np.ndarray:
    """How often each class (columns) follows each context (rows) in the training texts."""
    width = (CLASSES + 1) * CLASSES

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 1) * width, dtype=np.int64)
        for batch in batches:
            context, classes, _ = _coded(batch)
            total += np.bincount(context * CLASSES + classes, minlength=len(total))
        cell = np.flatnonzero(total)
        part, (cells, n) = ex.packed(cell // width, cell, total[cell])
        yield pa.record_batch([pa.array(part, pa.int32()), cells, n], names=["part", "cells", "n"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        _, cells, n = ex.unpacked(table, "part", "cells", "n")
        cells, at = np.unique(cells, return_inverse=True)
        return pa.table({"cell": cells, "n": np.bincount(at, n).astype(np.int64)})

    sums = (coded.where("not held_out").select("n_tokens", "classes")
            .mapInArrow(count, "part int, cells array<bigint>, n array<bigint>")
            .groupBy("part").applyInArrow(add, "cell bigint, n bigint").toArrow())
    total = np.zeros((CLASSES + 1) * width)
    total[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
    return total.reshape(-1, CLASSES)


def fit_log_bilinear(counts: np.ndarray, size: int = 24, steps: int = 250, rate: float = 0.05, noise: float = 10.0) -> np.ndarray:
    """Log-10 probability of each class (columns) in each context (rows), normalised.

    A context is the sum of its two classes' vectors, one matrix for each position, and the score
    of a class is its product with the class's own vector.  Training tells observed classes from
    ``noise`` times as many drawn from their overall distribution; the sum over all draws is taken
    at its expected value.
    """
    random = np.random.default_rng(5)
    n = CLASSES + 1
    share = (counts.sum(0) + 0.5) / (counts.sum() + 0.5 * CLASSES)
    parts = [random.normal(0, 0.1, (n, size)), random.normal(0, 0.1, (n, size)), random.normal(0, 0.1, (CLASSES, size)), np.log(share)]
    seen = np.flatnonzero(counts.sum(1))
    observed = counts[seen] / max(counts.sum(), 1)
    drawn = noise * observed.sum(1, keepdims=True) * share
    one, two = np.divmod(seen, n)
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    pick_one, pick_two = np.eye(n)[one].T, np.eye(n)[two].T
    for step in range(1, steps + 1 if len(seen) else 1):
        far, near, target, bias = parts
        context = far[one] + near[two]
        real = 1 / (1 + np.exp(-(context @ target.T + bias - np.log(noise * share))))
        slope = observed * (1 - real) - drawn * real
        back = slope @ target
        for i, g in enumerate((pick_one @ back, pick_two @ back, slope.T @ context, slope.sum(0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            parts[i] = parts[i] + rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-9)
    far, near, target, bias = parts
    scores = (far[:, None] + near[None]).reshape(-1, size) @ target.T + bias
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def token_table(counts: np.ndarray) -> np.ndarray:
    """What a token of each class (columns) adds to the score in each context (rows), but for its own word's count.

    A class that holds many words shares its probability by their counts, and one count is kept for
    all words that no training text has; the last column is the sum of what the classes keep.
    """
    chance = fit_log_bilinear(counts)
    shared = np.log10(counts.sum(0) + 1.0)
    shared[:HEADS] = 0
    unseen = np.log10((10 ** (chance - shared)[:, HEADS:]).sum(1, keepdims=True))
    return np.hstack([chance - shared, unseen])


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Scores are log-10 probabilities of whole texts: ``base_score`` from smoothed word counts alone,
    ``score`` from the model.  A null or empty text is one end token.  Repeated rows are learned from
    and scored once each.  Other columns are ignored.
    """
    vocabulary = learn_vocabulary(docs)
    coded = ex.stored(coded_texts(docs, vocabulary, learn_axes(docs, vocabulary)), f"{new_run_dir(docs.sparkSession, 'coded')}/texts")
    table = token_table(count_triples(coded)).astype(np.float32).ravel()
    all_total = float(np.log10(vocabulary.tokens + vocabulary.types + 1.0))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, classes, text = _coded(batch)
            size = batch.column("n_tokens").to_numpy()
            value = np.bincount(text, table[context * (CLASSES + 1) + classes], batch.num_rows)
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known")},
                "train_tokens": np.full(batch.num_rows, vocabulary.tokens),
                "base_score": batch.column("base").to_numpy() - size * all_total,
                "score": batch.column("inner").to_numpy() + value})

    return coded.mapInArrow(score, RESULT)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under word counts and under the language model."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
