"""Evaluation: regression, position, rank, classification, ROC and top-k metrics.

All metrics are aggregates; global orders (ranks, ROC sweeps) use the
range-partitioned running sums of :mod:`furlong.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.ordering import average_ranks, running_sum
from furlong.operators.stats import with_totals
from furlong.session import shared_dir


def regression_metrics(pairs: DataFrame, pred: str = "pred", actual: str = "actual", target: str = "finish") -> DataFrame:
    """n, MSE, RMSE, MAE and ``R2 = 1 - SSE/SST`` (SST around the mean actual)."""
    p = pairs.where(F.col(pred).isNotNull() & F.col(actual).isNotNull())
    e = F.col(pred).cast("double") - F.col(actual).cast("double")
    g = p.agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
              F.sum(e * e).alias("_sse"), (F.var_pop(F.col(actual).cast("double")) * F.count(F.lit(1))).alias("_sst"))
    return g.select(F.lit(target).alias("target"), "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                    (1 - F.try_divide(F.col("_sse"), F.when(F.col("_sst") != 0, F.col("_sst")))).alias("r2"))


def position_accuracy(pairs: DataFrame, pred: str = "pred", actual: str = "actual") -> DataFrame:
    """Share of pairs whose prediction, rounded half to even and clipped to the actual range, is exact.

    The pairs are computed once: both numbers of each are checkpointed, then read for the range and for the share.
    """
    shared_dir(pairs.sparkSession)
    p = pairs.where(F.col(pred).isNotNull() & F.col(actual).isNotNull()).select(
        F.bround(F.col(pred).cast("double"), 0).alias("_r"), F.col(actual).alias("_a")).checkpoint()
    b = with_totals(p, p.agg(F.min("_a").alias("_lo"), F.max("_a").alias("_hi")))
    r = F.col("_r")
    clipped = F.when(r < F.col("_lo"), F.col("_lo")).when(r > F.col("_hi"), F.col("_hi")).otherwise(r)
    return b.agg(F.count(F.lit(1)).alias("n"), F.avg((clipped == F.col("_a")).cast("double")).alias("accuracy"))


def rank_correlation(pairs: DataFrame, pred: str = "pred", actual: str = "actual") -> DataFrame:
    """Spearman correlation: Pearson correlation of average ranks over all pairs.

    NULL with fewer than two pairs, or where one side is constant.  The pairs are computed once:
    equal ones are counted and checkpointed, and both rankings start from the counts.
    """
    shared_dir(pairs.sparkSession)
    p = pairs.where(F.col(pred).isNotNull() & F.col(actual).isNotNull()).select(
        F.col(pred).cast("double").alias("_p"), F.col(actual).cast("double").alias("_a"))
    counted = p.groupBy("_p", "_a").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    r = average_ranks(average_ranks(counted, "_p", "_rp", "_n"), "_a", "_ra", "_n")
    r = with_totals(r, counted.agg(((F.sum("_n") + 1) / 2.0).alias("_mean")))
    x, y, n = F.col("_rp") - F.col("_mean"), F.col("_ra") - F.col("_mean"), F.col("_n")
    return r.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n"), F.try_divide(
        F.sum(n * x * y), F.sqrt(F.sum(n * x * x)) * F.sqrt(F.sum(n * y * y))).alias("rho"))


def classification_metrics(scored: DataFrame, score: str = "score", actual: str = "actual",
                           threshold: float = 0.5) -> DataFrame:
    """Confusion counts and accuracy, precision, recall, F1, specificity, NPV; 0 on a zero denominator."""
    pred = F.col(score) > threshold
    act = F.coalesce(F.col(actual), F.lit(False))
    g = scored.agg(F.count_if(pred & act).alias("tp"), F.count_if(pred & ~act).alias("fp"),
                   F.count_if(~pred & ~act).alias("tn"), F.count_if(~pred & act).alias("fn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), F.when(b != 0, b)), F.lit(0.0))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    return g.select("tp", "fp", "tn", "fn", ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    ratio(2 * precision * recall, precision + recall).alias("f1"),
                    ratio(tn, tn + fp).alias("specificity"), ratio(tn, tn + fn).alias("npv"))


def roc_curve(scored: DataFrame, score: str = "score", actual: str = "actual") -> DataFrame:
    """One ROC point per distinct score (call a win at ``score >= s``) and the trapezoid AUC."""
    s = scored.where(F.col(score).isNotNull()).select(
        F.col(score).alias("threshold"), F.coalesce(F.col(actual), F.lit(False)).alias("_y"))
    per = s.groupBy("threshold").agg(F.count_if("_y").alias("_pos"), F.count_if(~F.col("_y")).alias("_neg"))
    cum = running_sum(per, [F.col("threshold").desc()], "_pos", "_tp")
    cum = running_sum(cum, [F.col("threshold").desc()], "_neg", "_fp")
    tot = per.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    c = with_totals(cum, tot)
    tpr = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_P")), F.lit(0.0))
    fpr = F.coalesce(F.try_divide(F.col("_fp").cast("double"), F.col("_N")), F.lit(0.0))
    tpr0 = F.coalesce(F.try_divide((F.col("_tp") - F.col("_pos")).cast("double"), F.col("_P")), F.lit(0.0))
    fpr0 = F.coalesce(F.try_divide((F.col("_fp") - F.col("_neg")).cast("double"), F.col("_N")), F.lit(0.0))
    pts = c.select("threshold", tpr.alias("tpr"), fpr.alias("fpr"), ((fpr - fpr0) * (tpr + tpr0) / 2).alias("_area"))
    auc = pts.agg(F.sum("_area").alias("_auc"))
    tail = with_totals(pts, auc)
    # The closing segment to (1, 1) adds nothing once every score is included.
    return tail.select("threshold", "tpr", "fpr", F.col("_auc").alias("auc"))


def top_k_accuracy(results: DataFrame, ks=(1, 3)) -> DataFrame:
    """Per k: overlap of the market's and the actual top k per race, over ``k`` times the races."""
    race = Window.partitionBy("race_id")
    r = results.withColumn("_pr", F.row_number().over(race.orderBy(F.col("odds").asc_nulls_last(), F.col("slot"))))
    r = r.withColumn("_ar", F.row_number().over(race.orderBy(F.col("finish_position").asc_nulls_last(), F.col("slot"))))
    per = r.groupBy("race_id").agg(*[F.count_if((F.col("_pr") <= k) & (F.col("_ar") <= k)).alias(f"o{k}") for k in ks])
    g = per.agg(F.count(F.lit(1)).alias("races"), *[F.sum(f"o{k}").alias(f"o{k}") for k in ks])
    rows = F.array(*[F.struct(F.lit(k).alias("k"), F.col("races").alias("races"),
                              F.try_divide(F.col(f"o{k}").cast("double"), F.col("races") * k).alias("accuracy")) for k in ks])
    return g.select(F.inline(rows))
