"""Jobs that hold draws and bets against the official placings of the scoring races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators import betting as B
from furlong.operators import outcomes as O
from furlong.plans.context import Racing


def draw_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decile of model win probability, the share of starters that won."""
    ctx = Racing(spark, tables_dir)
    return O.calibration(ctx.probabilities, O.latest_placings(ctx.raw("scoring_results")))


def settle_bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best Kelly bet of each scoring race with its outcome and profit; scratches after post time do not count."""
    ctx = Racing(spark, tables_dir)
    notices = O.timely_notices(ctx.raw("scratch_notices"), ctx.raw("scoring_races"))
    bets = B.best_bets(B.kelly_stakes(ctx.stakes_after(notices))).where(F.col("slot").isNotNull())
    return O.settle(bets, O.latest_placings(ctx.raw("scoring_results")))


def compare_model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored model runs compared on charted races: Brier score and share of picks that won."""
    ctx = Racing(spark, tables_dir)
    return O.compare_runs(ctx.raw("run_draws"), O.latest_placings(ctx.raw("scoring_results")))
