"""Boosted regression trees fitted on many bootstraps at once, on any number of rows.

Boosting adds one small tree after another, and each level of a tree needs a look
at all rows.  With one model per bootstrap these looks add up to thousands of
short jobs.  Here every look serves all bootstraps: tasks return sums of the
residuals by node and feature bin, and these few numbers are all that is needed to
split the nodes of every model.  Rows and residuals stay spread over the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.operators import models as MD
from furlong.session import shared_dir

BINS = 32
BLOCK_SCHEMA = "bins binary, counts binary, residuals binary"
# Trees after which the residuals are written out, so that a lost executor costs little work.
STORED_EVERY = 10


@dataclass
class Trees:
    """One tree for each model: per inner node the split feature and the last bin that goes left, per leaf its value."""

    feature: np.ndarray
    last: np.ndarray
    value: np.ndarray

    def nodes(self, bins: np.ndarray, model: int, depth: int) -> np.ndarray:
        """The node of level ``depth``, counted from 0 within the level, that each row reaches."""
        at, rows = np.zeros(len(bins), dtype=np.int64), np.arange(len(bins))
        for level in range(depth):
            inner = at + 2 ** level - 1
            at = 2 * at + (bins[rows, self.feature[model, inner]] > self.last[model, inner])
        return at


def _binned(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of each value; missing values get the middle one."""
    return np.column_stack([np.where(np.isnan(v), len(c) // 2, np.searchsorted(c, v)) for v, c in zip(values.T, cuts)]).astype(np.uint8)


def _unpacked(block: tuple, features: int, models: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(block.bins, np.uint8).reshape(-1, features), np.frombuffer(block.counts, np.uint8).reshape(models, -1),
            np.frombuffer(block.residuals).reshape(models, -1))


def _split(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """The best split of each model's nodes from ``sums[model, node, feature, bin]`` of counts and residuals, and both sides' means."""
    left = sums.cumsum(axis=3)
    total = left[:, :, :, -1:]
    right = total - left
    part = lambda s: np.divide(s[..., 1] ** 2, s[..., 0], out=np.zeros(s.shape[:-1]), where=s[..., 0] > 0)
    gain = np.where((left[..., 0] > 0) & (right[..., 0] > 0), part(left) + part(right) - part(total), 0.0)
    best = gain.reshape(*gain.shape[:2], -1).argmax(axis=2)
    feature, last = np.divmod(best, sums.shape[3])
    # without a gain all rows stay together on the left
    last = np.where(np.take_along_axis(gain.reshape(*gain.shape[:2], -1), best[..., None], 2)[..., 0] > 1e-9, last, sums.shape[3] - 1)
    m, n = np.indices(feature.shape)
    sides = np.stack([left[m, n, feature, last], right[m, n, feature, last]], axis=2)
    return feature, last, np.divide(sides[..., 1], sides[..., 0], out=np.zeros(sides.shape[:-1]), where=sides[..., 0] > 0)


def fit(train: DataFrame, features: list[str], label: str, chances: list[Column], trees: int, depth: int,
        step: float = 0.2) -> tuple[list[np.ndarray], list[Trees]]:
    """Fit one boosted model for each of ``chances`` and return the bin limits and the trees.

    ``chances`` are uniform numbers that set how often each model's bootstrap holds a row.  The first tree
    predicts the label, each later one a ``step`` of what the trees before it left over.
    """
    shared_dir(train.sparkSession)
    limits = train.approxQuantile(features, [i / BINS for i in range(1, BINS)], 0.001)
    cuts, n, models = [np.unique(c) for c in limits], len(features), len(chances)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            counts = np.searchsorted(MD.POISSON_CDF, np.stack(b["_chances"]).T, side="right").astype(np.uint8)
            residuals = np.tile(b["_label"].to_numpy(dtype=float), (models, 1))
            yield pd.DataFrame([[_binned(b[features].to_numpy(dtype=float), cuts).tobytes(), counts.tobytes(), residuals.tobytes()]],
                               columns=["bins", "counts", "residuals"])

    def measured(state: DataFrame, tree: Trees, level: int) -> np.ndarray:
        shape = (models, 2 ** level, n, BINS, 2)

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = np.zeros((models, n, 2, 2 ** level * BINS))
            for block in (x for b in batches for x in b.itertuples(index=False)):
                bins, counts, residuals = _unpacked(block, n, models)
                for m in range(models):
                    start, w = tree.nodes(bins, m, level) * BINS, counts[m].astype(float)
                    for j in range(n):
                        for k, v in enumerate((w, w * residuals[m])):
                            found[m, j, k] += np.bincount(start + bins[:, j], v, found.shape[3])
            yield pd.DataFrame({"sums": [found.tobytes()]})

        total = sum((np.frombuffer(r["sums"]) for r in state.mapInPandas(sums, "sums binary").collect()), np.zeros(int(np.prod(shape))))
        return total.reshape(models, n, 2, 2 ** level, BINS).transpose(0, 3, 1, 4, 2)

    def after(state: DataFrame, tree: Trees) -> DataFrame:
        def left_over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                rest = []
                for block in b.itertuples(index=False):
                    bins, _counts, residuals = _unpacked(block, n, models)
                    rest.append(np.stack([residuals[m] - tree.value[m, tree.nodes(bins, m, depth)] for m in range(models)]).tobytes())
                yield b.assign(residuals=rest)
        return state.mapInPandas(left_over, BLOCK_SCHEMA)

    rows = train.where(F.col(label).isNotNull()).select(*features, F.col(label).cast("double").alias("_label"), F.array(*chances).alias("_chances"))
    state = MD.spread(train.sparkSession, rows).mapInPandas(blocks, BLOCK_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    grown: list[Trees] = []
    for t in range(trees):
        inner = (models, 2 ** depth - 1)
        tree = Trees(np.zeros(inner, dtype=np.int64), np.zeros(inner, dtype=np.int64), np.zeros((models, 2 ** depth)))
        for level in range(depth):
            feature, last, means = _split(measured(state, tree, level))
            here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            tree.feature[:, here], tree.last[:, here] = feature, last
        tree.value = means.reshape(models, -1) * (step if t else 1.0)
        grown.append(tree)
        if t:
            before.unpersist()
        before, state = state, after(state, tree)
        state = state.checkpoint() if t % STORED_EVERY == STORED_EVERY - 1 and t < trees - 1 else state.persist(StorageLevel.MEMORY_AND_DISK)
    before.unpersist()
    state.unpersist()
    return cuts, grown


def predicted(features: list[str], cuts: list[np.ndarray], grown: list[Trees]) -> Column:
    """The array of all models' predictions for a row."""
    models, depth = len(grown[0].value), int(np.log2(grown[0].value.shape[1]))

    @F.pandas_udf("array<double>")
    def scores(x: pd.DataFrame) -> pd.Series:
        bins = _binned(x.to_numpy(dtype=float), cuts)
        found = np.stack([sum(tree.value[m, tree.nodes(bins, m, depth)] for tree in grown) for m in range(models)], axis=1)
        return pd.Series([*found])

    return scores(F.struct(*features))
