"""What the official placings of scoring races say about draws and bets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import normalize as N
from furlong.operators.ordering import dense_index
from furlong.operators.stats import with_totals

# The stake that a printed payoff belongs to.
PAYOFF_STAKE = 2


def latest_placings(results: DataFrame) -> DataFrame:
    """One row per ``(race_id, slot)`` of each race's latest chart version.

    ``won`` is true for a first place, dead heats included, and NULL when no placing is known;
    ``payoff`` is the highest win payoff.  Repeated rows change nothing.
    """
    rows = results.select(N.race_id("track_code", N.parse_date("race_date"), F.col("race_number")).alias("race_id"),
                          F.col("post_pos").cast("int").alias("slot"), "official_fin", "win_payoff", "loaded_at")
    latest = F.max("loaded_at").over(Window.partitionBy("race_id"))
    rows = rows.where(F.col("race_id").isNotNull()).withColumn("_latest", latest).where(F.col("loaded_at").eqNullSafe(F.col("_latest")))
    return rows.groupBy("race_id", "slot").agg(F.max(F.col("official_fin") == 1).alias("won"), F.max("win_payoff").alias("payoff"))


def calibration(probabilities: DataFrame, placings: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted and actual share of winners for ``bins`` equally large groups by win probability."""
    p = probabilities.select("race_id", "slot", "p_win").join(placings, ["race_id", "slot"])
    placed = dense_index(p, [F.col("p_win").asc(), F.col("race_id").asc(), F.col("slot").asc()], "_place")
    sized = with_totals(placed, placed.agg(F.count(F.lit(1)).alias("_n")))
    decile = (F.lit(1) + F.floor(F.lit(bins) * F.col("_place") / F.col("_n"))).cast("int")
    return sized.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("starters"), F.count_if("won").alias("winners"), F.min("p_win").alias("min_p"),
        F.max("p_win").alias("max_p"), F.avg("p_win").alias("mean_p"),
    ).withColumn("win_share", F.col("winners") / F.col("starters"))


def timely_notices(notices: DataFrame, races: DataFrame) -> DataFrame:
    """Scratch notices from before their race's post time; all of them where that time is unknown."""
    posts = races.select(N.race_id("track_code", N.parse_date("race_date"), F.col("race_number")).alias("_race"), "post_time")
    posts = posts.groupBy("_race").agg(F.max("post_time").alias("post_time"))
    keyed = notices.withColumn("_race", N.race_id("track_code", N.parse_date("race_date"), F.col("race_number")))
    return keyed.join(posts, "_race", "left").where(
        F.col("post_time").isNull() | (F.col("noted_at") < F.col("post_time"))).select(notices.columns)


def settle(bets: DataFrame, placings: DataFrame) -> DataFrame:
    """Outcome, payoff and profit of each bet; the profit is a share of the bankroll.

    A race without placings leaves its bet open, and so does a slot whose placing is not known.  A slot
    that is missing from the placings did not run, so its stake is refunded.
    """
    charted = placings.select("race_id").distinct().withColumn("_charted", F.lit(True))
    slots = placings.where(F.col("slot").isNotNull()).withColumn("_ran", F.lit(True))
    b = bets.join(charted, "race_id", "left").join(slots, ["race_id", "slot"], "left")
    outcome = (F.when(F.col("_charted").isNull(), "open").when(F.col("_ran").isNull(), "refunded")
               .when(F.col("won"), "won").when(F.col("won").isNull(), "open").otherwise("lost"))
    b = b.withColumn("outcome", outcome).withColumn("payoff", F.when(F.col("outcome") == "won", F.col("payoff")))
    gain = F.coalesce(F.col("payoff") / PAYOFF_STAKE, F.col("odds")) - 1
    profit = (F.when(F.col("outcome") == "won", F.col("kelly") * gain).when(F.col("outcome") == "lost", -F.col("kelly"))
              .when(F.col("outcome") == "refunded", F.lit(0.0)))
    return b.select("race_id", "slot", "odds", "kelly", "outcome", "payoff", profit.alias("profit"))


def compare_runs(draws: DataFrame, placings: DataFrame) -> DataFrame:
    """Per model run: Brier score of its win probabilities and how often its pick won.

    ``draws`` are predicted finish positions, so the lowest value of a draw wins.  Only slots with a
    placing run.
    """
    race = ["run_id", "race_id"]
    runners = (draws.select("run_id", "race_id", F.col("slot").cast("int").alias("slot"), "draws").join(placings, ["race_id", "slot"])
               .repartition(*race).dropDuplicates([*race, "slot"]))
    runners = runners.withColumn("_n", F.max(F.size("draws")).over(Window.partitionBy(*race)))
    values = runners.select(*race, "slot", F.posexplode("draws").alias("draw", "value")).where(F.col("value").isNotNull())
    wins = (values.groupBy(*race, "draw").agg(F.min(F.struct("value", "slot")).alias("first"))
            .groupBy(*race, F.col("first.slot").alias("slot")).agg(F.count(F.lit(1)).alias("_wins")))
    p = F.coalesce(F.try_divide(F.col("_wins"), F.col("_n")), F.lit(0.0))
    scored = runners.join(wins, [*race, "slot"], "left").select(
        *race, "slot", p.alias("p_win"), F.coalesce("won", F.lit(False)).cast("int").alias("won"))
    races = scored.groupBy(*race).agg(
        F.count(F.lit(1)).alias("runners"), F.sum((F.col("p_win") - F.col("won")) ** 2).alias("_error"),
        F.max(F.struct("p_win", (-F.col("slot")).alias("_slot"), "won")).alias("pick"))
    return races.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("races"), F.sum("runners").alias("runners"),
        (F.sum("_error") / F.sum("runners")).alias("brier"), F.avg("pick.won").alias("pick_share"))
