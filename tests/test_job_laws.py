"""Laws of the jobs whose output is not fixed row for row: bounds, brute-force checks and round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from furlong.plans import jobs, learning


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_approx_profile_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.column_name: r for r in jobs.approx_profile_starters(spark, folder).collect()}
    s = spark.read.parquet(os.path.join(folder, "card_starters.parquet"))
    n = s.count()
    for c in ("horse_name", "sire", "trainer_last", "weight_carried", "year_of_birth"):
        exact = s.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert got[c].rows == n
        assert abs(got[c].approx_distinct - exact) <= 0.05 * exact
    for c in ("weight_carried", "year_of_birth"):
        vals = sorted(r[0] for r in s.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect())
        for p, v in ((0.25, got[c].q1), (0.5, got[c].median), (0.75, got[c].q3)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * len(vals)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_split_rows_law(spark, small):
    a = jobs.split_rows(spark, small)
    b = jobs.split_rows(spark, small)
    assert a.exceptAll(b).count() == 0
    assert a.groupBy("race_id").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0
    assert set(r[0] for r in a.select("split").distinct().collect()) <= {"train", "test"}


def test_sample_draws_shares_ids(spark, small):
    out = jobs.sample_draws(spark, small, n=25, seed=5)
    per_row = out.groupBy("race_id", "slot").agg(F.sort_array(F.collect_set("draw")).alias("ids"))
    sets = {tuple(r.ids) for r in per_row.collect()}
    assert len(sets) == 1 and len(next(iter(sets))) == 25
    again = jobs.sample_draws(spark, small, n=25, seed=5)
    assert out.exceptAll(again).count() == 0
    d = spark.read.parquet(os.path.join(small, "model_draws.parquet")).dropDuplicates(["race_id", "slot"])
    check = out.join(d, ["race_id", "slot"]).where(~F.get(F.col("draws"), F.col("draw") - 1).eqNullSafe(F.col("score")))
    assert check.count() == 0


def test_exports_round_trip(spark, small):
    probs = jobs.race_probabilities(spark, small)
    back = jobs.export_probabilities_csv(spark, small)
    assert back.exceptAll(probs).count() == 0 and probs.exceptAll(back).count() == 0
    stage = jobs.stage_roundtrip(spark, small)
    entries = jobs.ingest_race_cards(spark, small).select("race_id", "slot", "horse", "odds")
    assert stage.exceptAll(entries).count() == 0 and entries.exceptAll(stage).count() == 0


def test_probability_laws(spark, small):
    p = jobs.race_probabilities(spark, small)
    assert p.where("p_win > p_place OR p_place > p_show").count() == 0
    sums = p.groupBy("race_id").agg(F.sum("p_win").alias("w"), F.sum("p_place").alias("pl"), F.sum("p_show").alias("s"))
    assert sums.where("w > 1 + 1e-9 OR pl > 2 + 1e-9 OR s > 3 + 1e-9").count() == 0
    soft = jobs.softmax_probability(spark, small).groupBy("race_id").agg(F.sum("p").alias("t"))
    assert soft.where("abs(t - 1) > 1e-9").count() == 0


def test_forest_draws_law(spark, small):
    d = learning.ensemble_draws(spark, small)
    mean = F.aggregate("draws", F.lit(0.0), lambda a, v: a + v) / F.size("draws")
    assert d.where(F.size("draws") != 200).count() == 0
    assert d.where(F.abs(mean - F.col("pred")) > 1e-9).count() == 0
    labels = learning.assemble_features(spark, small).agg(F.min("label").alias("lo"), F.max("label").alias("hi")).first()
    flat = d.select(F.explode("draws").alias("v"))
    assert flat.where((F.col("v") < labels.lo) | (F.col("v") > labels.hi)).count() == 0
    imp = learning.feature_importance(spark, small)
    assert abs(sum(r.share for r in imp.collect()) - 1.0) < 1e-9
