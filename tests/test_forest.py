"""Forests grown together: few passes over the rows, rows left out where asked, and the same trees every time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from furlong.operators import forest as FR


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(3000).select("id", F.rand(1).alias("a"), F.when(F.col("id") % 9 > 0, F.rand(2)).alias("b"), (F.col("id") % 400).alias("race_id")).withColumn(
        "label", F.when(F.col("a") > 0.5, 6.0).otherwise(2.0) + F.round(F.coalesce("b", F.lit(0.5)) * 2)).localCheckpoint()


def _jobs(spark, run):
    count = spark._jsc.sc().dagScheduler().numTotalJobs
    before = count()
    run()
    return count() - before


@pytest.mark.parametrize("part_rows, depth", [(100_000, 8), (400, 8), (10, 6)])
def test_trees_fit_their_rows_wherever_they_are_grown(spark, rows, monkeypatch, tmp_path, part_rows, depth):
    """In one place, by shared levels with parts below them, and by shared levels alone."""
    monkeypatch.setattr(FR, "PART_ROWS", part_rows)
    forest, = FR.fit(rows, ["a", "b"], ["id"], trees=12, depth=depth)
    found = rows.select("label", forest.draws().alias("draws"), forest.mean().alias("pred")).collect()
    assert all(len(r.draws) == 12 and np.isclose(np.mean(r.draws), r.pred) and 2 <= min(r.draws) <= max(r.draws) <= 8 for r in found)
    assert np.mean([(r.pred - r.label) ** 2 for r in found]) < 0.1 and forest.levels() <= depth
    again, = FR.fit(rows.repartition(5, "b"), ["a", "b"], ["id"], trees=12, depth=depth)
    forest.save(spark, str(tmp_path / "forest"))
    for other in (again, FR.Forest.load(spark, str(tmp_path / "forest"))):
        assert all(np.array_equal(x, y) for s, t in zip(forest.trees, other.trees) for x, y in zip(s.arrays(), t.arrays()))


def test_a_forest_does_not_learn_from_rows_left_out(rows):
    odd = rows.withColumn("label", F.when(F.col("id") % 2 == 1, 100.0).otherwise(F.col("label")))
    one, other, both = FR.fit(odd, ["a", "b"], ["id"], trees=4, depth=3, forests=3, left_out=F.col("id") % 2)
    low, high, between = odd.agg(F.max(other.mean()), F.min(one.mean()), F.avg(both.mean())).first()
    assert low <= 8 and high == 100 and 40 < between < 65


def test_forests_share_their_passes(spark, rows):
    run = lambda forests: lambda: FR.fit(rows, ["a", "b"], ["id"], trees=3, depth=3, forests=forests)
    assert _jobs(spark, run(2)) <= _jobs(spark, run(1)) + 2
