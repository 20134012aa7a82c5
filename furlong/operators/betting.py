"""Kelly staking and best-bet selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def kelly_fraction(p: Column, decimal_odds: Column) -> Column:
    """``max(0, (b p - (1 - p)) / b)`` with ``b = odds - 1``; 0 when odds are missing or ``b <= 0``."""
    b = decimal_odds - 1
    raw = F.try_divide(b * p - (1 - p), b)
    return F.when(decimal_odds.isNotNull() & (b > 0) & p.isNotNull(),
                  F.when(raw > 0, raw).otherwise(F.lit(0.0))).otherwise(F.lit(0.0))


def kelly_stakes(df: DataFrame, p: str = "p_win", odds: str = "odds", real: str = "real_starter") -> DataFrame:
    """Adds ``kelly``: the stake fraction of real starters, 0 for the others."""
    stake = F.when(F.coalesce(F.col(real), F.lit(False)), kelly_fraction(F.col(p), F.col(odds))).otherwise(F.lit(0.0))
    return df.withColumn("kelly", stake)


def best_bets(stakes: DataFrame) -> DataFrame:
    """One row per race: the real starter with the largest stake, or a no-bet row.

    Ties go to higher win probability, then higher odds, then higher slot.
    A race whose largest stake is 0 keeps a row with slot, odds, p_win and
    kelly NULL.  The choice is a max over a struct, so it aggregates map-side.
    """
    pick = F.when(F.col("real_starter"), F.struct("kelly", "p_win", "odds", "slot"))
    best = stakes.groupBy("race_id").agg(F.max(pick).alias("b"))
    bet = F.col("b.kelly") > 0
    return best.select(
        "race_id",
        F.when(bet, F.col("b.slot")).alias("slot"),
        F.when(bet, F.col("b.odds")).alias("odds"),
        F.when(bet, F.col("b.p_win")).alias("p_win"),
        F.when(bet, F.col("b.kelly")).alias("kelly"),
    )
