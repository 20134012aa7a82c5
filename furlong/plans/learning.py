"""Model jobs: training tables, forest draws, boosted replicates, classifiers and card scoring.

Training rows are card entries labelled with today's official finish; their
features come only from the card and the horse's past races, so a model
fitted on them can score a new card before the race is run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.operators import betting as B
from furlong.operators import deep_forest as DF
from furlong.operators import encode as E
from furlong.operators import evaluate as V
from furlong.operators import forest as FR
from furlong.operators import history as H
from furlong.operators import match as M
from furlong.operators import models as MD
from furlong.operators import stats as A
from furlong.operators.ranking import race_probabilities
from furlong.plans.context import Racing
from furlong.session import new_run_dir

log = logging.getLogger(__name__)

# Features of the finish models, in vector order.
BASE_FEATURES = ["odds", "distance_f", "purse", "weight", "mean_finish"]
# Features of the card-scoring model, all known before the race.
CARD_FEATURES = ["odds", "distance_f", "purse", "weight", "mean_finish", "win_rate", "mean_speed", "layoff",
                 "field_size"]
CARD_TREE_DEPTH = 12
SPLIT_SEED = 42


def labelled_features(ctx: Racing) -> DataFrame:
    """Labelled, non-scratched card entries with a finish, and their base features."""
    form = H.form_averages(ctx.with_history).select("race_id", "slot", "mean_finish")
    lab = ctx.labelled.where(F.col("finish_position").isNotNull() & ~F.col("scratched"))
    return lab.join(form, ["race_id", "slot"], "left")


def assembled(ctx: Racing) -> DataFrame:
    """Rows with every base feature present, their feature array and finish label."""
    return E.assemble_features(labelled_features(ctx), BASE_FEATURES, "finish_position")


def scoring_features(ctx: Racing) -> DataFrame:
    """Scoring-card entries with the base features; odds as decimal odds (morning line + 1)."""
    s = ctx.runners
    fin = F.filter(F.transform("history", lambda x: x["finish_position"]), lambda v: v.isNotNull())
    return s.select("race_id", "slot", (F.col("odds") + 1).alias("odds"), "distance_f", "purse",
                    F.col("weight").cast("double").alias("weight"), H.array_mean(fin).alias("mean_finish"))


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    s = E.split_rows(df, (0.8, 0.2), ("train", "test"), SPLIT_SEED, "race_id")
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


def _cached(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store a training table once so repeated fits read it instead of recomputing it."""
    path = new_run_dir(spark, name) + "/rows"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def _store_quality(spark: SparkSession, name: str, **figures: float | None) -> None:
    """Store the quality figures of a fitted model as a table of one row per figure."""
    rows = [(k, None if v is None else float(v)) for k, v in figures.items()]
    spark.createDataFrame(rows, "figure string, value double").coalesce(1).write.parquet(new_run_dir(spark, name) + "/quality")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered feature array and finish label per labelled starter."""
    return assembled(Racing(spark, tables_dir)).select("race_id", "slot", "features", "label")


def build_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled starter: form, field and connection features from before the race, and the finish.

    Every form feature is an array expression over the starter's own history,
    so they are added to the labelled rows in one projection, with no join.
    Field features are windows over the race; connection features come from
    per-person daily aggregates joined back on ``(person, race_date)``.
    """
    ctx = Racing(spark, tables_dir)
    lab = M.label_entries(ctx.with_history, ctx.results).where(
        F.col("finish_position").isNotNull() & ~F.col("scratched"))
    out = lab.select("race_id", "slot", "race_date", "jockey", "trainer", "odds", "distance_f", "purse", "weight",
                     "post_position", "finish_position", "surface", "history")
    for f in (H.form_averages, H.past_win_rate, H.weighted_form, H.distance_fit, H.surface_fit, H.class_move,
              H.field_adjusted_form, H.closing_gain, H.layoff_days):
        out = f(out, keep=out.columns)
    out = out.drop("history", "surface", "days")
    race = Window.partitionBy("race_id")
    out = out.withColumn("field_size", F.count(F.lit(1)).over(race)).withColumn(
        "field_strength", F.avg("mean_finish").over(race))
    for who in ("jockey", "trainer"):
        # only entries that ran count as earlier starts
        ran = ctx.labelled.where(F.col(who).isNotNull() & F.col("charted") & F.col("matched"))
        s = A.prior_day_stats(ran, who, "race_date").select(
            who, "race_date", F.coalesce(F.col("_n_prior"), F.lit(0)).alias(f"{who}_prior_starts"),
            F.try_divide(F.col("_wins_prior").cast("double"), F.col("_n_prior")).alias(f"{who}_prior_win_rate"))
        out = out.join(s, [who, "race_date"], "left")
    return out


def _forest(spark: SparkSession, ctx: Racing) -> str:
    """Grow and store the 200-tree finish forest; its folder."""
    train = _cached(spark, assembled(ctx), "forest_train")
    path = new_run_dir(spark, "finish_forest")
    DF.fit(spark, train, BASE_FEATURES, ["race_id", "slot"], path, label="label", trees=200, seed=42)
    return path


def ensemble_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prediction per forest tree for every scoring starter, from a 200-tree finish forest."""
    ctx = Racing(spark, tables_dir)
    return DF.draws(spark, _forest(spark, ctx), scoring_features(ctx), ["race_id", "slot"])


def feature_importance(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each base feature's share of all splits in the finish forest."""
    path = _forest(spark, Racing(spark, tables_dir))
    return MD.feature_importance(spark, DF.split_counts(spark, path), BASE_FEATURES, k)


def fit_additive_trees(spark: SparkSession, tables_dir: str, replicates: int = 20) -> DataFrame:
    """Boosted finish regression on bootstrap replicates of training races, scored on held-out races."""
    ctx = Racing(spark, tables_dir)
    rows = _cached(spark, assembled(ctx), "additive_rows")
    train, test = _split(rows)
    out = MD.boosted_replicates(train, test, BASE_FEATURES, ["race_id", "slot", "label"], replicates=replicates,
                                trees=50, depth=3, seed=42, label="label")
    out = MD.with_interval(out, 0.05, 0.95)
    stored = _cached(spark, out, "additive_predictions")
    cover = stored.agg(F.avg(((F.col("label") >= F.col("lo")) & (F.col("label") <= F.col("hi"))).cast("double")).alias("c"),
                       F.sqrt(F.avg((F.col("pred") - F.col("label")) ** 2)).alias("rmse")).first()
    _store_quality(spark, "additive_quality", interval_coverage=cover["c"], rmse=cover["rmse"])
    return stored.select("race_id", "slot", "pred", "lo", "hi", "draws")


def fit_win_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win probability per held-out starter from a forest classifier, with class and 95 percent interval."""
    ctx = Racing(spark, tables_dir)
    rows = _cached(spark, assembled(ctx).withColumn("win", (F.col("label") == 1).cast("int")), "win_rows")
    train, test = _split(rows)
    path = new_run_dir(spark, "win_forest") + "/model"
    out, auc, base_auc = MD.win_classifier(spark, train, test, BASE_FEATURES, ["race_id", "slot"], path)
    _store_quality(spark, "win_quality", auc=auc, logistic_auc=base_auc)
    return out.select("race_id", "slot", "p_win", (F.col("p_win") > 0.5).alias("predicted"), "lo", "hi")


def fit_multi_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish, speed rating and winning time predicted for held-out starters, each stopped early."""
    ctx = Racing(spark, tables_dir)
    res = ctx.results.select("race_id", "horse_key", "speed_rating", "win_time")
    rows = assembled(ctx).join(res, ["race_id", "horse_key"], "left").select(
        "race_id", "slot", *BASE_FEATURES, F.col("label").alias("finish"),
        F.col("speed_rating").cast("double").alias("speed"), F.col("win_time").alias("time"))
    rows = _cached(spark, rows, "multi_target_rows")
    train, test = _split(rows)
    keys = ["race_id", "slot"]
    out = test.select(*keys)
    for found in MD.early_stopped_gbts(train, test, BASE_FEATURES, keys, ["finish", "speed", "time"]):
        out = out.join(found, keys, "left")
    return out.select("race_id", "slot", "pred_finish", "pred_speed", "pred_time")


def predictive_draws(spark: SparkSession, tables_dir: str, sigma: float = 1.0, seed: int = 42) -> DataFrame:
    """Model draws with seeded normal observation noise added to every element."""
    return MD.predictive_draws(Racing(spark, tables_dir).draws, sigma, seed)


def _card_features(df: DataFrame, finish: str, speed: str) -> DataFrame:
    h = F.slice(F.col("history"), 1, 5)
    fin = F.filter(F.transform(h, lambda x: x[finish]), lambda v: v.isNotNull())
    spd = F.filter(F.transform(h, lambda x: x[speed]), lambda v: v.isNotNull())
    wins = F.size(F.filter(fin, lambda v: v == 1))
    return df.select(
        "*",
        H.array_mean(fin).alias("mean_finish"),
        F.coalesce(F.try_divide(wins.cast("double"), F.size(fin)), F.lit(0.0)).alias("win_rate"),
        H.array_mean(spd).alias("mean_speed"),
        F.datediff(F.col("race_date"), F.get(h, 0)["race_date"]).cast("double").alias("layoff"),
        F.count(F.lit(1)).over(Window.partitionBy("race_id")).cast("double").alias("field_size"),
    )


def card_training_rows(ctx: Racing) -> DataFrame:
    """Labelled card entries with the pre-race card features and the finish label."""
    lab = ctx.labelled.where(F.col("finish_position").isNotNull() & ~F.col("scratched")).select(
        "race_id", "slot", F.col("finish_position").cast("double").alias("label"))
    e = ctx.with_history.select("race_id", "slot", "race_date", "odds", "distance_f", "purse",
                                F.col("weight").cast("double").alias("weight"), "history")
    f = _card_features(e, "finish_pos", "speed_figure")
    return f.join(lab, ["race_id", "slot"]).drop("history", "race_date")


def card_scoring_rows(ctx: Racing) -> DataFrame:
    """Scoring-card entries with the same pre-race features (decimal odds = morning line + 1)."""
    s = ctx.runners.select("race_id", "slot", "race_date", (F.col("odds") + 1).alias("odds"), "distance_f",
                                "purse", F.col("weight").cast("double").alias("weight"), "history")
    return _card_features(s, "finish_position", "speed_figure").drop("history", "race_date")


def train_and_score_cards(spark: SparkSession, tables_dir: str, trees: int = 100) -> DataFrame:
    """Fit a finish forest on labelled past races, save and reload it, and score the scoring cards.

    A trial forest that learns from the training split of races gives the
    RMSE and Spearman correlation on held-out races, which are stored.  The
    forest that scores the cards learns from all of them.  Both are grown
    together.  The reloaded forest must score exactly as the fitted one did.
    Draws and predictions are stored.
    """
    ctx = Racing(spark, tables_dir)
    keys = ["race_id", "slot"]
    rows = E.split_rows(_cached(spark, card_training_rows(ctx), "card_model_rows"), (0.8, 0.2), ("train", "test"), SPLIT_SEED, "race_id")
    tested = F.col("split") == "test"
    run = new_run_dir(spark, "card_model")
    trial, model = FR.fit(rows, CARD_FEATURES, keys, "label", trees, CARD_TREE_DEPTH, forests=2, left_out=F.when(tested, 0).otherwise(-1))
    model.save(spark, f"{run}/model")
    reloaded = FR.Forest.load(spark, f"{run}/model")
    held = _cached(spark, rows.where(tested).select(trial.mean().alias("pred"), F.col("label").alias("actual")), "held_out_scores")
    mean_label = rows.where(~tested).agg(F.avg("label")).first()[0]
    m = V.regression_metrics(held).first()
    base = held.agg(F.sqrt(F.avg((F.col("actual") - F.lit(mean_label)) ** 2))).first()[0]
    rho = V.rank_correlation(held).first()["rho"]
    _store_quality(spark, "card_quality", rmse=m["rmse"], rmse_of_mean=base, spearman=rho)
    scoring = _cached(spark, card_scoring_rows(ctx), "scoring_rows")
    scored = _cached(spark, scoring.select(*keys, reloaded.mean().alias("pred"), reloaded.draws().alias("draws"), model.mean().alias("_fresh")), "card_draws")
    if not scored.where(F.col("pred") != F.col("_fresh")).isEmpty():
        raise RuntimeError("the reloaded card model scores differently from the fitted one")
    return scored.drop("_fresh")


def model_to_bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoring entry with its finish draws, win, place and show probability, Kelly stake and the race's best bet.

    The forest predicts finish positions, so the lowest draw wins.  Only real starters are ranked;
    the others have probability and stake 0.  Probabilities and bets are stored as tables.
    """
    ctx = Racing(spark, tables_dir)
    keys = ["race_id", "slot"]
    draws = train_and_score_cards(spark, tables_dir).select(*keys, "draws")
    entries, _unknown = ctx.scratched_scoring
    starters = _cached(spark, entries.select(*keys, "real_starter", (F.col("odds") + 1).alias("odds")).join(draws, keys, "left"),
                       "starters_with_draws")
    ranked = race_probabilities(starters.where("real_starter AND race_id IS NOT NULL").select(*keys, "draws"), lowest_wins=True)
    probs = _cached(spark, ranked, "card_probabilities")
    shares = [F.coalesce(p, F.lit(0.0)).alias(p) for p in ("p_win", "p_place", "p_show")]
    stakes = B.kelly_stakes(starters.join(probs, keys, "left").select(*keys, "draws", "real_starter", "odds", *shares))
    bets = _cached(spark, B.best_bets(stakes.where(F.col("race_id").isNotNull())), "card_bets")
    order = Window.partitionBy("race_id").orderBy(F.col("real_starter").desc(), F.col("p_win").desc(), F.col("slot").asc())
    place = F.row_number().over(order)
    likely = F.when(F.col("real_starter") & F.col("race_id").isNotNull() & (place <= 3), place)
    return stakes.join(bets.select("race_id", F.col("slot").alias("_bet")), "race_id", "left").select(
        *keys, "draws", "real_starter", "odds", "p_win", "p_place", "p_show", "kelly", likely.alias("likely_rank"),
        F.coalesce(F.col("slot") == F.col("_bet"), F.lit(False)).alias("best_bet"))


def shared_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-card rows projected onto the wanted features that training rows also carry as numbers.

    Training rows are labelled card entries with pre-race features; scoring
    rows come from the positional cards.  Wanted columns that only one side
    has, or has as text, are left out and logged, so a model fitted on the
    training table can score the cards column for column.
    """
    ctx = Racing(spark, tables_dir)
    train = card_training_rows(ctx)
    score = card_scoring_rows(ctx).join(
        ctx.runners.select("race_id", "slot", F.col("surface").alias("surface_code")), ["race_id", "slot"], "left")
    wanted = CARD_FEATURES + ["label", "surface_code", "post_position"]
    shared, one_sided = E.shared_features(train, score, wanted)
    if one_sided:
        log.info("features left out, not numeric on both sides: %s", ", ".join(one_sided))
    return score.select("race_id", "slot", *shared)
