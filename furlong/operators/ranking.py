"""Rankings and finish probabilities from ensemble draws and model scores.

Draws stay compact (one array per starter) until they have been hash
partitioned by ``race_id``; only then are they exploded.  Every later window
and aggregate is keyed by ``race_id`` plus something, which the existing
partitioning already satisfies, so the whole chain costs one exchange of
compact arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.history import array_mean


def by_race(draws: DataFrame) -> DataFrame:
    """Draw rows partitioned by ``race_id``, one row per ``(race_id, slot)``.

    Copies of a row (same key) collapse; the dedupe runs inside the race
    partitioning so it adds no exchange.
    """
    return draws.repartition("race_id").dropDuplicates(["race_id", "slot"])


def mean_score(draws: Column) -> Column:
    """Mean of the non-NULL elements of a draws array."""
    return array_mean(F.filter(draws, lambda v: v.isNotNull()))


def ranked_draws(draws: DataFrame, lowest_wins: bool = False) -> DataFrame:
    """Long draws ``(race_id, slot, draw, score, place)``.

    In each race and draw, starters with a score above 0 are placed highest
    first, ties to the lower slot; ``place`` is NULL for the others.  With
    ``lowest_wins`` the draws are finish positions: the lowest comes first,
    and only starters without a value have no place.
    """
    long = draws.select("race_id", "slot", F.posexplode("draws").alias("pos", "score"))
    long = long.withColumn("draw", (F.col("pos") + 1).cast("int")).drop("pos")
    eligible = F.col("score").isNotNull() if lowest_wins else F.coalesce(F.col("score") > 0, F.lit(False))
    best = F.col("score").asc() if lowest_wins else F.col("score").desc()
    w = Window.partitionBy("race_id", "draw").orderBy(eligible.desc(), best, F.col("slot").asc())
    return long.withColumn("place", F.when(eligible, F.row_number().over(w)))


def podium_per_draw(draws: DataFrame, lowest_wins: bool = False) -> DataFrame:
    """First, second and third slot of each race in each draw; NULL where unfilled."""
    ranked = ranked_draws(by_race(draws), lowest_wins)
    return ranked.groupBy("race_id", "draw").agg(
        *[F.max(F.when(F.col("place") == k, F.col("slot"))).alias(name)
          for k, name in ((1, "first"), (2, "second"), (3, "third"))])


def race_probabilities(draws: DataFrame, lowest_wins: bool = False) -> DataFrame:
    """Win, place and show shares per starter over all of its race's draws.

    A starter never placed gets 0.  The denominator is the race's number of
    draws, so per race the shares sum to at most 1, 2 and 3.
    """
    base = by_race(draws)
    base = base.withColumn("_n", F.max(F.size("draws")).over(Window.partitionBy("race_id")))
    ranked = ranked_draws(base, lowest_wins).where(F.col("place").isNotNull())
    counts = ranked.groupBy("race_id", "slot").agg(
        F.count_if(F.col("place") == 1).alias("_w"),
        F.count_if(F.col("place") <= 2).alias("_p"),
        F.count_if(F.col("place") <= 3).alias("_s"),
    )
    out = base.select("race_id", "slot", "_n").join(counts, ["race_id", "slot"], "left")

    def share(c):
        return F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("_n")), F.lit(0.0))

    return out.select("race_id", "slot", share("_w").alias("p_win"), share("_p").alias("p_place"),
                      share("_s").alias("p_show"))


def rank_predictions(scores: DataFrame, score: str = "score", descending: bool = True) -> DataFrame:
    """Rank within each race; equal scores share the lowest rank, NULL scores last."""
    order = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    return scores.withColumn("rank", F.rank().over(Window.partitionBy("race_id").orderBy(order)).cast("int"))


def inverse_finish_probability(df: DataFrame, finish: str = "rank") -> DataFrame:
    """``(1 / finish) / sum(1 / finish)`` within each race."""
    inv = F.try_divide(F.lit(1.0), F.col(finish))
    return df.withColumn("p", F.try_divide(inv, F.sum(inv).over(Window.partitionBy("race_id"))))


def softmax_probability(df: DataFrame, score: str = "score") -> DataFrame:
    """Softmax of the score within each race, shifted by the race maximum to avoid overflow."""
    race = Window.partitionBy("race_id")
    e = F.exp(F.col(score) - F.max(score).over(race))
    return df.withColumn("_e", e).withColumn("p", F.col("_e") / F.sum("_e").over(race)).drop("_e")


def array_percentile(sorted_values: Column, p: float) -> Column:
    """Linearly interpolated percentile of an ascending NULL-free array."""
    n = F.size(sorted_values)
    pos = (n - 1).cast("double") * F.lit(p)
    lo = F.floor(pos).cast("int")
    frac = pos - lo
    a = F.get(sorted_values, lo)
    b = F.coalesce(F.get(sorted_values, lo + 1), a)
    return F.when(n > 0, a + (b - a) * frac)


def summarize_draws(draws: DataFrame, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Per starter: mean, median, population deviation and an interval of its draws."""
    from furlong.operators.history import array_sd_pop
    vals = F.array_sort(F.filter("draws", lambda v: v.isNotNull()))
    d = draws.select("race_id", "slot", vals.alias("_v"))
    return d.select(
        "race_id", "slot",
        array_mean(F.col("_v")).alias("mean"),
        array_percentile(F.col("_v"), 0.5).alias("median"),
        array_sd_pop(F.col("_v")).alias("sd"),
        array_percentile(F.col("_v"), lo).alias("lo"),
        array_percentile(F.col("_v"), hi).alias("hi"),
    )


def top_per_race(df: DataFrame, order: list[Column], k: int, rank_col: str = "pick") -> DataFrame:
    """The ``k`` first rows of each race by ``order``, numbered from 1."""
    w = Window.partitionBy("race_id").orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def leaderboard(df: DataFrame, score: str, k: int = 10) -> DataFrame:
    """The ``k`` highest scores over all races, ties by race and slot."""
    return df.orderBy(F.col(score).desc_nulls_last(), F.col("race_id").asc(), F.col("slot").asc()).limit(k)


def top_finishers(results: DataFrame, k: int = 3) -> DataFrame:
    """Every result row placed 1 to ``k``; dead-heaters sharing a place all stay."""
    return results.where(F.col("finish_position").between(1, k))
