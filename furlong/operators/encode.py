"""Feature encoding fitted on training rows and reused for scoring rows.

Fitted state is a handful of numbers or a short category list,
held like model parameters and applied as literals; vocabularies are
tables, built with a distributed global order and joined.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.functions import normalize as N
from furlong.operators.ordering import dense_index
from furlong.operators.stats import with_totals


def build_vocabulary(df: DataFrame, col: str, field: str, order: str = "sorted", seed: int = 42) -> DataFrame:
    """An integer id per distinct trimmed, lower-cased value (NULL and empty skipped).

    ``sorted`` numbers values from 0 in code-point order; ``first`` numbers
    them from 1 by first appearance (lowest ``_order`` column, which the
    caller supplies); ``shuffled`` from 0 in a seeded hash order.
    """
    v = F.lower(F.trim(F.col(col)))
    base = df.select(v.alias("value"), *([F.col("_order")] if order == "first" else [])).where(
        F.col("value").isNotNull() & (F.col("value") != ""))
    if order == "sorted":
        distinct = base.select("value").distinct()
        return dense_index(distinct, [F.col("value").asc()]).select(F.lit(field).alias("field"), "value", "id")
    if order == "first":
        first = base.groupBy("value").agg(F.min("_order").alias("_first"))
        return dense_index(first, [F.col("_first").asc(), F.col("value").asc()], start=1).select(
            F.lit(field).alias("field"), "value", "id")
    if order == "shuffled":
        distinct = base.select("value").distinct().withColumn("_h", F.xxhash64(F.col("value"), F.lit(seed)))
        return dense_index(distinct, [F.col("_h").asc(), F.col("value").asc()]).select(
            F.lit(field).alias("field"), "value", "id")
    raise ValueError(f"unknown vocabulary order {order!r}")


def name_places(train: DataFrame, roles: list[str]) -> DataFrame:
    """``(role, name, place)``: a place from 0 for every distinct name of each role column, roles in the given order.

    Names are compared trimmed, in lower case and with single spaces; within a role they stand in code-point order.
    """
    named = F.inline(F.array(*[F.struct(F.lit(i).alias("role"), N.collapse_spaces_lower(c).alias("name")) for i, c in enumerate(roles)]))
    distinct = train.select(named).where(F.col("name").isNotNull()).distinct()
    return dense_index(distinct, [F.col("role").asc(), F.col("name").asc()], "place").select(
        F.element_at(F.array(*[F.lit(c) for c in roles]), F.col("role") + 1).alias("role"), "name", "place")


def sparse_names(df: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """Per row of ``df``, told apart by ``keys``: the ascending places of its names (``ones``) and the number of all places (``width``).

    ``df`` has a column for each role of :func:`name_places`.  Missing and unknown names add no place.
    The names are joined, not turned into columns, so there may be any number of them.
    """
    roles = [c for c in df.columns if c not in keys]
    names = F.array(*[F.struct(F.lit(c).alias("role"), N.collapse_spaces_lower(c).alias("name")) for c in roles])
    long = df.select(*keys, F.explode_outer(F.filter(names, lambda x: x["name"].isNotNull())).alias("_n")).select(*keys, "_n.*")
    found = long.join(places, ["role", "name"], "left").groupBy(*keys).agg(F.sort_array(F.collect_list("place")).alias("ones"))
    return with_totals(found, places.agg(F.count(F.lit(1)).alias("width")))


def fit_categories(train: DataFrame, col: str) -> list[str]:
    """Sorted distinct upper-cased categories of ``col`` in the training rows.

    Each becomes a column, so the list is part of a schema.  For names of horses or people use :func:`sparse_names`.
    """
    found = train.select(F.upper(F.trim(col)).alias("c")).where(F.col("c").isNotNull()).distinct()
    return sorted(r["c"] for r in found.collect())


def one_hot(df: DataFrame, col: str, categories: list[str], prefix: str | None = None,
            drop_first: bool = False) -> DataFrame:
    """One indicator column per training category; unseen values and NULL give all 0."""
    prefix = prefix or col
    v = F.upper(F.trim(col))
    cats = categories[1:] if drop_first else categories
    return df.select("*", *[F.coalesce((v == c).cast("int"), F.lit(0)).alias(f"{prefix}_{c}") for c in cats])


def fit_moments(train: DataFrame, cols: Iterable[str], ddof: int = 1) -> dict[str, tuple]:
    """Mean and deviation (sample for ``ddof=1``, population for 0) of each column."""
    cols = list(cols)
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                    *[sd(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, moments: dict[str, tuple], suffix: str = "_z") -> DataFrame:
    """``(x - mean) / sd``; a column whose deviation is 0 or NULL is left unchanged."""
    out = []
    for c, (m, s) in moments.items():
        x = F.col(c).cast("double")
        out.append((x if (s is None or s == 0 or m is None) else (x - F.lit(m)) / F.lit(s)).alias(c + suffix))
    return df.select("*", *out)


def fit_ranges(train: DataFrame, cols: Iterable[str]) -> dict[str, tuple]:
    """Minimum and maximum of each column."""
    cols = list(cols)
    row = train.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                    *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def min_max_scale(df: DataFrame, ranges: dict[str, tuple], suffix: str = "_scaled") -> DataFrame:
    """``(x - min) / (max - min)``, not clipped; 0 for a constant column; NULL stays NULL."""
    out = []
    for c, (lo, hi) in ranges.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None:
            e = F.lit(None).cast("double")
        elif hi == lo:
            e = F.when(x.isNotNull(), F.lit(0.0))
        else:
            e = (x - F.lit(lo)) / F.lit(hi - lo)
        out.append(e.alias(c + suffix))
    return df.select("*", *out)


def hash_unit(key: F.Column, seed: int) -> F.Column:
    """A uniform number in [0, 1) that depends only on the key and the seed."""
    h = F.xxhash64(key, F.lit(seed))
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)


def split_rows(df: DataFrame, weights=(0.8, 0.2), names=("train", "test"), seed: int = 42,
               group: str = "race_id") -> DataFrame:
    """Seeded split by a hash of ``group``: all rows of a group share it, whatever the partitioning."""
    total = float(sum(weights))
    u = hash_unit(F.col(group), seed)
    expr, acc = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn("split", expr)


def stratified_split(df: DataFrame, by: str, share: float = 0.2, seed: int = 42,
                     keys: tuple[str, ...] = ("race_id", "slot")) -> DataFrame:
    """Adds ``split``: ``share`` of the rows for which the boolean ``by`` is true, and of the others, are ``test``.

    Both sides are drawn in the order of a seeded hash of the keys, so the split depends only on the rows.
    """
    drawn = df.withColumn("_draw", F.xxhash64(*keys, F.lit(seed)))
    placed = dense_index(drawn, [F.col(by).asc(), F.col("_draw").asc(), *[F.col(k).asc() for k in keys]], "_place")
    strata = placed.groupBy(by).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    test = F.col("_place") - F.col("_first") < F.round(F.col("_rows") * share)
    # at most one row for true, false and NULL each
    return placed.join(F.broadcast(strata), placed[by].eqNullSafe(strata[by])).drop(strata[by]).withColumn(
        "split", F.when(test, "test").otherwise("train")).drop("_draw", "_place", "_first", "_rows")


def assemble_features(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Ordered ``features`` array and double ``label``; rows with a NULL feature dropped."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond & F.col(label).isNotNull()).select(
        "*", F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"))


def shared_features(train: DataFrame, score: DataFrame, wanted: list[str],
                    exclude: Iterable[str] = ("race_id", "slot", "label", "finish_position")) -> tuple[list[str], list[str]]:
    """Wanted columns that are numeric in both tables, in wanted order, and the one-sided ones.

    Only the two schemas are read; no data moves.  A column is one-sided when
    it is wanted but missing or not numeric on either side.
    """
    def numeric(df: DataFrame) -> set[str]:
        return {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}

    skip = set(exclude)
    both = numeric(train) & numeric(score)
    shared = [c for c in wanted if c in both and c not in skip]
    one_sided = [c for c in wanted if c not in both and c not in skip]
    return shared, one_sided
