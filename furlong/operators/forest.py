"""Random forests of limited depth, several of them grown together, on any number of rows.

Rows travel as bin numbers, one byte for each feature, with their bootstrap count in
every tree.  The first levels of all trees are split by sums over all rows: tasks add up
labels by node and bin, and only these sums are dealt out, by tree.  Once a node holds few
enough rows, the rows of each node are brought together and the tree is finished there.
The number of passes over the rows depends on the logarithm of their number, and not on
the number of trees or forests.

A forest can leave out rows that others learn from.  Its bin limits and the medians that
replace missing values come from its own rows only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators import models as MD
from furlong.operators.stats import exact_quantiles, value_counts

BINS = 32
# Rows that a node holds on average, at most, when its part of the tree is finished in one place.
PART_ROWS = 100_000
TREE_SCHEMA = "feature array<int>, last array<int>, left array<int>, value array<double>"


@dataclass
class Tree:
    """Per node the split feature, the last bin that goes left, the left child and the mean label.

    The right child follows the left one.  A leaf is its own left child, and no bin goes right of it.
    """

    feature: np.ndarray
    last: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def leaves(cls, value: np.ndarray, first: int = 0) -> Tree:
        n = len(value)
        return cls(np.zeros(n, dtype=np.int32), np.full(n, BINS, dtype=np.int32), np.arange(first, first + n, dtype=np.int32), value)

    def arrays(self) -> list[np.ndarray]:
        return [self.feature, self.last, self.left, self.value]

    def joined(self, other: Tree) -> Tree:
        return Tree(*[np.concatenate(a) for a in zip(self.arrays(), other.arrays())])

    def reached(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """The node that each row of ``bins`` is in after so many levels."""
        at, flat, start = np.zeros(len(bins), dtype=np.int32), bins.ravel(), np.arange(len(bins)) * bins.shape[1]
        for _ in range(levels):
            at = self.left[at] + (flat[start + self.feature[at]] > self.last[at])
        return at


@dataclass
class Forest:
    """Trees with the bin limits of each feature and the value that replaces a missing one."""

    features: list[str]
    limits: list[np.ndarray]
    medians: list[float]
    trees: list[Tree]

    def bins(self, x: pd.DataFrame) -> np.ndarray:
        columns = [x[c].to_numpy(dtype=float) for c in self.features]
        return np.column_stack([np.searchsorted(cuts, np.where(np.isnan(v), median, v))
                                for v, cuts, median in zip(columns, self.limits, self.medians)]).astype(np.uint8)

    def draws(self) -> Column:
        """The array of all trees' predictions for a row, in tree order."""
        levels = self.levels()

        @F.pandas_udf("array<double>")
        def scores(x: pd.DataFrame) -> pd.Series:
            bins = self.bins(x)
            return pd.Series([*np.stack([t.value[t.reached(bins, levels)] for t in self.trees], axis=1)])

        return scores(F.struct(*self.features))

    def mean(self) -> Column:
        """The mean of all trees' predictions for a row."""
        levels = self.levels()

        @F.pandas_udf("double")
        def score(x: pd.DataFrame) -> pd.Series:
            bins = self.bins(x)
            return pd.Series(sum(t.value[t.reached(bins, levels)] for t in self.trees) / len(self.trees))

        return score(F.struct(*self.features))

    def levels(self) -> int:
        """The depth of the deepest tree."""
        def depth(tree: Tree) -> int:
            found, level = 0, np.zeros(1, dtype=np.int32)
            while len(level := level[tree.left[level] != level]):
                found, level = found + 1, np.concatenate([tree.left[level], tree.left[level] + 1])
            return found
        return max(map(depth, self.trees))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the feature list with its preparation, and the trees, as two tables below ``path``."""
        listed = [(i, f, [float(c) for c in cuts], float(m)) for i, (f, cuts, m) in enumerate(zip(self.features, self.limits, self.medians))]
        spark.createDataFrame(listed, "position int, feature string, limits array<double>, median double").coalesce(1).write.parquet(f"{path}/features")
        trees = {c: pa.array([t.arrays()[i] for t in self.trees]) for i, c in enumerate(("feature", "last", "left", "value"))}
        spark.createDataFrame(pa.table({"tree": pa.array(range(len(self.trees)), pa.int32()), **trees})).write.parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        listed = spark.read.parquet(f"{path}/features").orderBy("position").collect()
        stored = spark.read.parquet(f"{path}/trees").orderBy("tree").toArrow().to_pandas()
        return cls([r["feature"] for r in listed], [np.array(r["limits"]) for r in listed], [r["median"] for r in listed],
                   [_tree(t) for t in stored.itertuples(index=False)])


def _tree(row: tuple) -> Tree:
    return Tree(*[np.array(a, dtype=np.int32) for a in (row.feature, row.last, row.left)], np.array(row.value, dtype=float))


def _picks(seed: int, tree: int, part: int, level: int, nodes: int, features: int) -> np.ndarray:
    """``sqrt`` random features for each node of a level."""
    rng = np.random.default_rng([seed, tree, part, level])
    return rng.random((nodes, features)).argsort(axis=1)[:, :math.ceil(math.sqrt(features))]


def _sums(bins: np.ndarray, at: np.ndarray, count: np.ndarray, label: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Counts and label sums by ``[which, pick, node, bin]`` of rows in the nodes ``at`` of a level."""
    found, flat, start = np.empty((2, picks.shape[1], len(picks) * BINS)), bins.ravel(), np.arange(len(bins)) * bins.shape[1]
    count = count.astype(float)
    total, first = count * label, at * BINS
    for j in range(picks.shape[1]):
        where = first + flat[start + picks[at, j]]
        found[0, j], found[1, j] = (np.bincount(where, v, found.shape[2]) for v in (count, total))
    return found.reshape(2, picks.shape[1], len(picks), BINS)


def _split(tree: Tree, first: int, sums: np.ndarray, picks: np.ndarray) -> Tree:
    """``tree`` with its nodes from ``first`` on split wherever that lowers the squared error."""
    left = sums.cumsum(axis=3)
    total = left[..., -1:]
    right = total - left
    part = lambda s: np.divide(s[1] ** 2, s[0], out=np.zeros(s.shape[1:]), where=s[0] > 0)
    gain = np.where((left[0] > 0) & (right[0] > 0), part(left) + part(right) - part(total), 0.0)
    node = np.arange(len(picks))
    pick, last = np.divmod(gain.transpose(1, 0, 2).reshape(len(picks), picks.shape[1] * BINS).argmax(axis=1), BINS)
    node = np.flatnonzero(gain[pick, node, last] > 1e-9 * total[0, 0, :, 0])
    pick, last = pick[node], last[node]
    sides = np.stack([left[:, pick, node, last], right[:, pick, node, last]], axis=2)
    grown = Tree(*[a.copy() for a in tree.arrays()])
    grown.feature[first + node], grown.last[first + node] = picks[node, pick], last
    grown.left[first + node] = len(tree.value) + 2 * np.arange(len(node))
    return grown.joined(Tree.leaves((sides[1] / sides[0]).ravel(), len(tree.value)))


def uniforms(hashes: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows of uniform numbers in [0, 1), one for each hash, that depend on the hash and the row's number only."""
    z = hashes.astype(np.int64).view(np.uint64) + (np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


def _empty_forests(train: DataFrame, features: list[str], forests: int, left_out: Column) -> list[Forest]:
    """Forests without trees: each has the limits and medians of the rows it learns from."""
    own = train.select(*[F.when(left_out != k, F.col(c)).alias(f"{k} {c}") for k in range(forests) for c in features])
    found = {r["column_name"]: r["quantiles"] for r in exact_quantiles(
        value_counts(own, own.columns), [i / BINS for i in range(1, BINS)]).collect()}
    limits = [[found.get(f"{k} {c}", [0.0]) for c in features] for k in range(forests)]
    return [Forest(features, [np.unique(q) for q in of], [q[len(q) // 2] for q in of], []) for of in limits]


def fit(train: DataFrame, features: list[str], keys: list[str], label: str = "label", trees: int = 100, depth: int = 12,
        seed: int = 42, forests: int = 1, left_out: Column | None = None) -> list[Forest]:
    """Grow ``forests`` forests of ``trees`` trees each, with ``sqrt`` feature sampling and bootstrap rows.

    ``left_out`` is the number, from 0, of the forest that must not learn from a row; any other number leaves it in all
    of them.  ``keys`` name a row: what the trees draw depends on them and on ``seed`` only.
    """
    left_out = F.lit(-1) if left_out is None else left_out
    n, every = len(features), range(forests * trees)
    train = train.where(F.col(label).isNotNull())
    means = train.agg(*[F.avg(F.when(left_out != k, F.col(label))) for k in range(forests)]).first()
    if None in means:
        raise ValueError("a forest has no rows to learn from")
    empty = _empty_forests(train, features, forests, left_out)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in filter(len, batches):
            # Poisson(1) counts: how often each tree draws each row
            counts = np.searchsorted(MD.POISSON_CDF, uniforms(b["_hash"].to_numpy(), len(every)), side="right").astype(np.uint8)
            for k in range(forests):
                counts[k * trees:(k + 1) * trees, b["_out"].to_numpy() == k] = 0
            yield pd.DataFrame({"bins": [np.stack([f.bins(b) for f in empty]).tobytes()],
                                "labels": [b["_label"].to_numpy(dtype=float).tobytes()], "counts": [counts.tobytes()]})

    def drawn(batches: Iterator[pd.DataFrame], grown: list[Tree], level: int) -> Iterator[tuple]:
        """Per block and tree the rows that the tree has drawn, and their nodes."""
        for block in (x for b in batches for x in b.itertuples(index=False)):
            labels = np.frombuffer(block.labels)
            bins, counts = np.frombuffer(block.bins, np.uint8).reshape(forests, -1, n), np.frombuffer(block.counts, np.uint8).reshape(len(every), -1)
            for t in every:
                rows = np.flatnonzero(counts[t])
                own = bins[t // trees][rows]
                yield t, own, grown[t].reached(own, level), counts[t, rows], labels[rows]

    rows = train.select(*features, F.col(label).cast("double").alias("_label"), left_out.cast("int").alias("_out"),
                        F.xxhash64(*keys, F.lit(seed)).alias("_hash"))
    state = MD.spread(train.sparkSession, rows).mapInPandas(blocks, "bins binary, labels binary, counts binary").persist(StorageLevel.MEMORY_AND_DISK)
    shared = max(0, math.ceil(math.log2(max(1, train.count()) / PART_ROWS)))
    # bringing rows together for the last two levels would cost more than it saves
    shared = depth if shared >= depth - 2 else shared
    grown, first = [Tree.leaves(np.array([means[t // trees]])) for t in every], [0 for _ in every]
    for level in range(shared):
        grown, first = _next_level(state, drawn, grown, first, level, n, seed), [len(t.value) for t in grown]
    if shared < depth:
        grown = _finished(state, drawn, grown, first, shared, depth, n, seed)
    state.unpersist()
    return [Forest(features, f.limits, f.medians, grown[k * trees:(k + 1) * trees]) for k, f in enumerate(empty)]


def _next_level(state: DataFrame, drawn: Callable, grown: list[Tree], first: list[int], level: int, n: int, seed: int) -> list[Tree]:
    """All trees with the nodes of their last level split."""
    def picks(t: int) -> np.ndarray:
        return _picks(seed, t, 0, level, len(grown[t].value) - first[t], n)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chosen, found = [picks(t) for t in range(len(grown))], [0.0] * len(grown)
        for t, bins, at, count, label in drawn(batches, grown, level):
            last = at >= first[t]
            if not last.all():
                bins, at, count, label = bins[last], at[last], count[last], label[last]
            found[t] = found[t] + _sums(bins, at - first[t], count, label, chosen[t])
        if isinstance(found[0], np.ndarray):
            yield pd.DataFrame({"tree": range(len(found)), "sums": [s.tobytes() for s in found]})

    def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        t = int(key[0])
        chosen = picks(t)
        total = sum(np.frombuffer(s) for s in parts["sums"]).reshape(2, chosen.shape[1], len(chosen), BINS)
        tree = grown[t]
        if not level and total[0].any():
            tree = Tree.leaves(np.array([total[1, 0].sum() / total[0, 0].sum()]))
        return pd.DataFrame([[t, *_split(tree, first[t], total, chosen).arrays()]], columns=["tree", "feature", "last", "left", "value"])

    found = state.mapInPandas(sums, "tree int, sums binary").groupBy("tree").applyInPandas(split, f"tree int, {TREE_SCHEMA}").toArrow().to_pandas()
    new = {r.tree: _tree(r) for r in found.itertuples(index=False)}
    return [new.get(t, tree) for t, tree in enumerate(grown)]


def _finished(state: DataFrame, drawn: Callable, grown: list[Tree], first: list[int], level: int, depth: int, n: int, seed: int) -> list[Tree]:
    """All trees with the nodes of their last level grown down to ``depth``, each from its own rows."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for t, bins, at, count, label in drawn(batches, grown, level):
            order = np.argsort(at.astype(np.uint16), kind="stable")
            order = order[np.searchsorted(at[order], first[t]):]
            packed = np.column_stack([label[order].view(np.uint8).reshape(-1, 8), count[order], bins[order]])
            part, starts = np.unique(at[order], return_index=True)
            yield pd.DataFrame({"tree": t, "part": part, "rows": [packed[i:j].tobytes() for i, j in zip(starts, [*starts[1:], len(order)])]})

    def finish(key: tuple, packs: pd.DataFrame) -> pd.DataFrame:
        packed = np.frombuffer(b"".join(packs["rows"]), np.uint8).reshape(-1, n + 9)
        label, count, bins = packed[:, :8].copy().view(float)[:, 0], packed[:, 8], packed[:, 9:].copy()
        tree, start, at = Tree.leaves(np.array([np.average(label, weights=count)])), 0, np.zeros(len(label), dtype=np.int32)
        for k in range(level, depth):
            picks = _picks(seed, int(key[0]), int(key[1]) + 1, k, len(tree.value) - start, n)
            tree, start = _split(tree, start, _sums(bins, at - start, count, label, picks), picks), len(tree.value)
            at = tree.left[at] + (bins[np.arange(len(at)), tree.feature[at]] > tree.last[at])
            if not (stay := at >= start).all():
                bins, at, count, label = bins[stay], at[stay], count[stay], label[stay]
            if not len(at):
                break
        return pd.DataFrame([[*key, *tree.arrays()]], columns=["tree", "part", "feature", "last", "left", "value"])

    parts = state.mapInPandas(deal, "tree int, part int, rows binary").groupBy("tree", "part").applyInPandas(
        finish, f"tree int, part int, {TREE_SCHEMA}").toArrow().to_pandas().sort_values(["tree", "part"])
    out = list(grown)
    for row in parts.itertuples(index=False):
        tree, part, below = out[row.tree], row.part, _tree(row)
        # the part's first node takes the place of the leaf; the others follow the nodes there are
        moved = below.left + len(tree.value) - 1
        below.left = np.where(below.left > 0, moved, part).astype(np.int32)
        joined = tree.joined(Tree(*[a[1:] for a in below.arrays()]))
        for a, b in zip(joined.arrays(), below.arrays()):
            a[part] = b[0]
        out[row.tree] = joined
    return out
