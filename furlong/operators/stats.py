"""Aggregations: match and data checks, profiles, connection and market statistics.

Aggregates keyed by people (jockeys, trainers) face heavy skew — one trainer
holds about a tenth of all starters — so they are reduced to per-person,
per-day totals first (map-side partial aggregation collapses the hot key),
and only those small daily rows are windowed and joined back on
``(person, race_date)``, a key no bigger than one person's rides on one day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import normalize as N
from furlong.operators.ordering import running_sum
from furlong.session import shared_dir


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast, size one row)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(totals.withColumn("_k", F.lit(1))), "_k").drop("_k")


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row: equal for equal rows, and short however wide the row is."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])), 256))


def match_report(labelled: DataFrame, results: DataFrame) -> DataFrame:
    """Counts of card races, matched races, entries, matched horses, scratches and dead heats."""
    e = labelled.agg(
        F.count_distinct("race_id").alias("card_races"),
        F.count_distinct(F.when(F.col("charted"), F.col("race_id"))).alias("matched_races"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("matched")).alias("matched_horses"),
        F.count_if(F.col("scratched")).alias("scratched"),
    )
    matched_keys = labelled.where(F.col("matched")).select("race_id", "horse_key").distinct()
    r = results.join(matched_keys.withColumn("_m", F.lit(True)), ["race_id", "horse_key"], "left").agg(
        F.count_if(F.col("dead_heat")).alias("dead_heat_horses"),
        F.count_if(F.col("_m").isNull()).alias("unmatched_results"),
    )
    return with_totals(e, r)


def check_winners(results: DataFrame) -> DataFrame:
    """Races whose results do not have exactly one winner, with the winner count."""
    w = results.groupBy("race_id").agg(F.count_if(F.col("finish_position") == 1).alias("winners"))
    return w.where(F.col("winners") != 1)


def value_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``(column_name, value, n)``: how often each number occurs in each column, NULLs left out."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, shares: Iterable[float]) -> DataFrame:
    """``(column_name, quantiles)``: exact, linearly interpolated quantiles of the columns of :func:`value_counts`.

    The distinct values are put in order by range partitions and running sums, so no task holds them
    all; only those at the wanted ranks are gathered.  A column without numbers has no row.
    """
    shares = list(shares)
    ranked = running_sum(counts, [F.col("column_name").asc(), F.col("value").asc()], "n", "_to")
    # one row per column
    sizes = ranked.groupBy("column_name").agg(F.min(F.col("_to") - F.col("n")).alias("_start"), F.sum("n").alias("_size"))
    first, last = F.col("_to") - F.col("n") - F.col("_start"), F.col("_to") - F.col("_start") - 1
    wanted = F.transform(F.array(*[F.lit(float(p)) for p in shares]), lambda p: p * (F.col("_size") - 1))
    hits = ranked.join(F.broadcast(sizes), "column_name").select(
        "column_name", "value", first.alias("_first"), last.alias("_last"), F.posexplode(wanted).alias("_i", "_at")).where(
        (F.ceil("_at") >= F.col("_first")) & (F.floor("_at") <= F.col("_last")))
    part = F.col("_at") - F.floor("_at")
    ends = hits.groupBy("column_name", "_i").agg(F.min("value").alias("_low"), F.max("value").alias("_high"), F.first(part).alias("_part"))
    between = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        (1 - F.col("_part")) * F.col("_low") + F.col("_part") * F.col("_high"))
    return ends.groupBy("column_name").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("_i", between.alias("q")))), lambda x: x["q"]).alias("quantiles"))


def profile(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Per column: rows, valid count and share, distinct count, min, max, mean, sample deviation, quartiles.

    One aggregate gives the moments; distinct counts and exact quartiles come from a count per distinct value.
    """
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"v{i}"), F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}")]
    moments = df.agg(*aggs).select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"v{i}").alias("valid"),
        F.try_divide(F.col(f"v{i}").cast("double"), F.col("_rows")).alias("valid_share"), F.col(f"mn{i}").alias("min"),
        F.col(f"mx{i}").alias("max"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev")) for i, c in enumerate(cols)])))
    shared_dir(df.sparkSession)
    counts = value_counts(df, cols).checkpoint()
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    out = moments.join(distinct, "column_name", "left").join(exact_quantiles(counts, [0.25, 0.5, 0.75]), "column_name", "left")
    return out.select("column_name", "rows", "valid", "valid_share", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                      "min", "max", "mean", "stddev",
                      *[F.get("quantiles", i).alias(q) for i, q in enumerate(("q1", "median", "q3"))])


def approx_profile(df: DataFrame, distinct_only: Iterable[str], with_quartiles: Iterable[str],
                   rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++) and quartiles (Greenwald-Khanna) per column.

    Memory per column is fixed by ``rsd`` and ``accuracy``, whatever the table size.
    """
    a, b = list(distinct_only), list(with_quartiles)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(a + b):
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"d{i}"))
    for j, c in enumerate(b):
        aggs.append(F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{j}"))
    one = df.agg(*aggs)
    null = F.lit(None).cast("double")
    rows = []
    for i, c in enumerate(a + b):
        q = F.col(f"q{i - len(a)}") if i >= len(a) else None
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"d{i}").alias("approx_distinct"),
            (F.get(q, 0) if q is not None else null).alias("q1"),
            (F.get(q, 1) if q is not None else null).alias("median"),
            (F.get(q, 2) if q is not None else null).alias("q3"),
        ))
    return one.select(F.inline(F.array(*rows)))


def finish_distribution(results: DataFrame) -> DataFrame:
    """Rows per finish position (NULL its own row), with races and mean entries per race."""
    per = results.groupBy("finish_position").agg(F.count(F.lit(1)).alias("entries"))
    tot = results.agg(F.count_distinct("race_id").alias("races"), F.count(F.lit(1)).alias("_rows"))
    out = with_totals(per, tot)
    return out.select("finish_position", "entries", "races",
                      F.try_divide(F.col("_rows").cast("double"), F.col("races")).alias("mean_entries"))


def prior_day_stats(df: DataFrame, person: str, day: str, finish: str = "finish_position",
                    win: str | None = None) -> DataFrame:
    """Per ``(person, day)``: rows, finish sums and wins on earlier days, and over all days.

    The input is reduced to one row per person and day before any window,
    so a hot person costs one row per day they rode, not one per ride.
    """
    daily = df.groupBy(person, day).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(finish).cast("double")).alias("_fs"),
        F.count(finish).alias("_fc"),
        F.count_if(F.col(finish) == 1).alias("_wins"),
    )
    before = Window.partitionBy(person).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(person)
    out = daily
    for c in ("_n", "_fs", "_fc", "_wins"):
        out = out.withColumn(f"{c}_prior", F.sum(c).over(before)).withColumn(f"{c}_all", F.sum(c).over(every))
    return out.drop("_n", "_fs", "_fc", "_wins")


def connection_stats(results: DataFrame) -> DataFrame:
    """Per result row: the jockey's and trainer's starts and mean finish on earlier race days."""
    r = results.withColumn("_day", N.race_id_parts("race_id")[1])
    out = r.select("race_id", "slot", "jockey", "trainer", "_day")
    for who in ("jockey", "trainer"):
        s = prior_day_stats(r.where(F.col(who).isNotNull()), who, "_day")
        s = s.select(who, "_day",
                     F.col("_n_prior").alias(f"{who}_starts"),
                     F.try_divide(F.col("_fs_prior"), F.col("_fc_prior")).alias(f"{who}_mean_finish"))
        out = out.join(s, [who, "_day"], "left")
    return out.select(
        "race_id", "slot",
        F.coalesce("jockey_starts", F.lit(0)).cast("long").alias("jockey_starts"), "jockey_mean_finish",
        F.coalesce("trainer_starts", F.lit(0)).cast("long").alias("trainer_starts"), "trainer_mean_finish",
    )


def partnership_stats(results: DataFrame) -> DataFrame:
    """Per result row: starts, wins and mean finish of its jockey and trainer together on earlier race days."""
    r = results.withColumn("_day", N.race_id_parts("race_id")[1]).withColumn("_pair", F.struct("trainer", "jockey"))
    known = F.col("trainer").isNotNull() & F.col("jockey").isNotNull()
    s = prior_day_stats(r.where(known), "_pair", "_day")
    return r.join(s, ["_pair", "_day"], "left").select(
        "race_id", "slot", "horse_key", F.concat("trainer", F.lit("_"), "jockey").alias("pair_key"),
        F.coalesce("_n_prior", F.lit(0)).cast("long").alias("pair_starts"),
        F.coalesce("_wins_prior", F.lit(0)).cast("long").alias("pair_wins"),
        F.try_divide(F.col("_fs_prior"), F.col("_fc_prior")).alias("pair_mean_finish"))


def jockey_win_rate(results: DataFrame, by: str = "jockey") -> DataFrame:
    """The person's win share on each row, over all rows and over earlier days only."""
    r = results.withColumn("_day", N.race_id_parts("race_id")[1])
    s = prior_day_stats(r.where(F.col(by).isNotNull()), by, "_day").select(
        by, "_day",
        F.try_divide(F.col("_wins_all").cast("double"), F.col("_n_all")).alias("win_rate_all"),
        F.try_divide(F.col("_wins_prior").cast("double"), F.col("_n_prior")).alias("win_rate_prior"))
    return r.select("race_id", "slot", by, "_day").join(s, [by, "_day"], "left").select(
        "race_id", "slot", "win_rate_all", "win_rate_prior")


def mount_form(starters: DataFrame) -> DataFrame:
    """Per jockey on the cards: past races of the horses they ride, mean finish and win share."""
    ran = F.filter("past_performances", lambda p: p["start"].isNotNull())
    placed = F.filter(F.transform(ran, lambda p: p["start"]["official_finish"].cast("long")), lambda v: v > 0)
    # Copies are told by a digest, so the past races themselves are never gathered.
    s = starters.select(
        row_digest(starters).alias("_row"), F.concat_ws(" ", "jockey_first", "jockey_last").alias("jockey"),
        F.when(ran.isNotNull(), F.size(ran)).alias("_races"), F.when(ran.isNotNull(), F.size(placed)).alias("_placed"),
        F.aggregate(placed, F.lit(0).cast("long"), lambda a, v: a + v).alias("_sum"),
        F.when(ran.isNotNull(), F.size(F.filter(placed, lambda v: v == 1))).alias("_won")).dropDuplicates(["_row"])
    agg = s.groupBy("jockey").agg(
        F.coalesce(F.sum("_races"), F.lit(0)).alias("past_races"),
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_placed")).alias("mean_finish"),
        F.coalesce(F.sum("_won"), F.lit(0)).alias("_wins"),
    )
    return agg.select("jockey", "past_races", "mean_finish",
                      F.coalesce(F.try_divide(F.col("_wins").cast("double"), F.col("past_races")), F.lit(0.0)).alias("win_share"))


def favourite_hit_rates(results: DataFrame) -> DataFrame:
    """How often the lowest-odds starter (ties to the lower slot) finishes 1, top 2, top 3, 2nd, 3rd."""
    fav = results.groupBy("race_id").agg(
        F.min(F.when(F.col("odds").isNotNull(), F.struct("odds", "slot", "finish_position"))).alias("f")
    ).where(F.col("f").isNotNull())
    p = F.col("f.finish_position")

    def share(cond):
        return F.avg(F.coalesce(cond, F.lit(False)).cast("double"))

    return fav.agg(F.count(F.lit(1)).alias("races"), share(p == 1).alias("win"), share(p <= 2).alias("top2"),
                   share(p <= 3).alias("top3"), share(p == 2).alias("second"), share(p == 3).alias("third"))


def market_vs_model(starters: DataFrame) -> DataFrame:
    """Per race with a real starter: the favourite and the model's best, with odds and score."""
    real = starters.where(F.col("real_starter") & F.col("race_id").isNotNull())
    g = real.groupBy("race_id").agg(
        F.min(F.when(F.col("odds").isNotNull(), F.struct("odds", "slot", "score"))).alias("fav"),
        F.min(F.when(F.col("score").isNotNull(), F.struct((-F.col("score")).alias("neg"), "slot", "odds", "score"))).alias("best"),
    )
    return g.select(
        "race_id",
        F.col("fav.slot").alias("favourite_slot"), F.col("fav.odds").alias("favourite_odds"),
        F.col("fav.score").alias("favourite_score"),
        F.col("best.slot").alias("model_slot"), F.col("best.odds").alias("model_odds"),
        F.col("best.score").alias("model_score"),
    )


def histogram(df: DataFrame, value: str, bins: int = 20, by: str | None = None) -> DataFrame:
    """Equal-width counts over ``[min, max]``; the maximum falls in the last bin."""
    x = df.where(F.col(value).isNotNull())
    bounds = x.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    b = with_totals(x, bounds)
    width = (F.col("_hi") - F.col("_lo")) / bins
    raw = F.when(width > 0, F.floor((F.col(value) - F.col("_lo")) / width).cast("int") + 1).otherwise(F.lit(1))
    b = b.withColumn("bin", F.when(raw > bins, F.lit(bins)).otherwise(raw)).withColumn("_w", width)
    keys = ([by] if by else []) + ["bin"]
    g = b.groupBy(*keys, "_lo", "_w").agg(F.count(F.lit(1)).alias("rows"))
    return g.select(*keys, (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"), "rows")
