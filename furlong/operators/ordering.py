"""Global running totals without a single-partition window.

Several jobs need an order over a whole table: dense vocabulary ids, average
ranks with ties, cumulative counts along a ROC curve.  A window with an
ORDER BY and no PARTITION BY would pull every row into one task.  Instead the
(distinct, already reduced) rows are range partitioned on the order key,
each range is summed on its own, and per-range totals — one row per range,
so their size is bounded by the partition count — give each range its offset.
The range-partitioned frame is checkpointed to the shared checkpoint folder
so partition ids stay stable between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.session import shared_dir


def running_sum(df: DataFrame, order: list[Column], weight: str, out: str = "cum",
                partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``weight`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order (ties broken by the caller).
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.sum(weight).over(
        Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_tot"))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_tot")
    return local.join(F.broadcast(offsets), "_pid").withColumn(out, F.col("_off") + F.col("_local")).drop(
        "_pid", "_local", "_off")


def dense_index(values: DataFrame, order: list[Column], out: str = "id", start: int = 0) -> DataFrame:
    """Adds a dense 0-based (or ``start``-based) index in ``order`` over distinct rows."""
    ones = values.withColumn("_one", F.lit(1))
    return running_sum(ones, order, "_one", "_cum").withColumn(out, (F.col("_cum") - 1 + start).cast("long")).drop(
        "_one", "_cum")


def average_ranks(df: DataFrame, value: str, out: str, times: str) -> DataFrame:
    """Adds ``out``: the 1-based rank of ``value`` if each row stood there ``times`` times, ties given their average rank."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.sum(times).alias("_c"))
    cum = running_sum(counts, [F.col(value).asc()], "_c", "_cum")
    ranks = cum.select(value, ((F.col("_cum") - F.col("_c") + 1 + F.col("_cum")) / 2.0).alias(out))
    return df.join(ranks, value, "left")
