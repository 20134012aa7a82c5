"""Costly inputs are computed once, and wide rows are not gathered to find copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from furlong.operators import evaluate as V
from furlong.operators import stats as A
from furlong.plans import jobs
from furlong.plans.context import Racing


def test_rank_correlation_computes_its_pairs_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(v):
        seen.add(1)
        return v

    pairs = spark.range(40).select(F.udf(noted, "long").asNondeterministic()("id").alias("pred"), (F.col("id") % 7).alias("actual"))
    assert V.rank_correlation(pairs).first()["n"] == 40
    assert seen.value == 40


def test_position_accuracy_computes_its_pairs_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(v):
        seen.add(1)
        return v

    pairs = spark.range(40).select(F.udf(noted, "long").asNondeterministic()("id").alias("pred"), (F.col("id") % 7).alias("actual"))
    # 0 to 6 are exact, and the later ones are clipped to 6
    assert V.position_accuracy(pairs).first() == (40, 11 / 40)
    assert seen.value == 40


def test_position_accuracy_of_odd_pairs(spark):
    def of(*pairs):
        return tuple(V.position_accuracy(spark.createDataFrame(pairs, "pred double, actual int")).first())

    # halves go to the even side, and what lies outside 1 to 8 counts as 1 or 8
    assert of((2.5, 2), (3.5, 4), (20.0, 8), (-3.0, 1), (2.5, 3)) == (5, 0.8)
    # pairs without a number on one side count neither as pairs nor for the range; repeated pairs count each time
    assert of((9.0, 5), (9.0, 5), (0.0, 5), (None, 9), (9.0, None), (None, None)) == (3, 1.0)
    assert of((float("nan"), 3), (float("nan"), 1), (1.0, 1)) == (3, 2 / 3)
    assert of() == of((None, 1)) == (0, None)


def test_mount_form_does_not_gather_past_races(spark, odd_dir):
    plan = A.mount_form(Racing(spark, odd_dir).raw("card_starters"))._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("past_performances" in line for line in grouped)


def test_ingest_report_does_not_gather_past_races(spark, odd_dir):
    plan = jobs.ingest_report(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("past_performances" in line.split("], [")[0] for line in grouped)
