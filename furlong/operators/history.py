"""Past-performance history and the form features computed from it.

A starter's past races travel with the starter as an array, so every
feature here is a higher-order array expression evaluated on the starter's
own row: no exchange, no join.  :func:`with_history` derives the compact
``history`` array (last ``n`` races with call summaries) from the raw past
performances; the feature functions take a frame with ``history`` and the
entry's own ``race_date``, ``surface``, ``distance_f`` and ``purse``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions import normalize as N

# Recency weights of weighted_form, newest race first.
DEFAULT_FORM_WEIGHTS = (0.4, 0.3, 0.2, 0.1, 0.0)
# Columns every feature frame starts with; pass ``keep=df.columns`` to add features in place.
KEYS = ("race_id", "slot")

# Fields of a history element shown by the extract_history job.
HISTORY_FIELDS = [
    "race_date", "track", "finish_pos", "start_pos", "last_call_pos",
    "lengths_last_call", "lengths_finish", "speed_figure",
]


def history_element(pp: Column) -> Column:
    """One compact history element from a raw past-performance struct.

    The start position is the ``S`` call; the last call is the last call in
    list order that is neither ``S`` nor ``F`` and was printed; the finish
    lengths are those at ``F``, and 0 for a winner.  A finish of 0 is unknown.
    """
    calls = pp["start"]["points_of_call"]
    start_call = F.get(F.filter(calls, lambda c: c["call"] == "S"), 0)
    middle = F.filter(calls, lambda c: (c["call"] != "S") & (c["call"] != "F") & (c["printed"] == "Y"))
    last_call = F.try_element_at(middle, F.lit(-1))
    finish_call = F.get(F.filter(calls, lambda c: c["call"] == "F"), 0)
    official = pp["start"]["official_finish"]
    finish = F.when(official != 0, official)
    return F.struct(
        N.date_prefix(pp["race_date"]).alias("race_date"),
        pp["track_id"].alias("track"),
        finish.alias("finish_pos"),
        start_call["position"].alias("start_pos"),
        last_call["position"].alias("last_call_pos"),
        last_call["lengths_behind"].alias("lengths_last_call"),
        F.when(finish == 1, F.lit(0.0)).otherwise(finish_call["lengths_behind"]).alias("lengths_finish"),
        pp["start"]["speed_figure"].alias("speed_figure"),
        F.upper(F.trim(pp["surface"])).alias("surface"),
        N.distance_furlongs(pp["distance"]).alias("distance_f"),
        pp["purse_usa"].alias("purse"),
        pp["number_of_starters"].alias("starters"),
    )


def history_column(past_performances: Column, n: int = 5, order: str = "document") -> Column:
    """The last ``n`` past races as compact elements.

    ``document`` takes the first ``n`` in list order, then drops those with
    no start; ``date`` drops undated races, sorts newest first (list order
    breaks ties) and takes ``n``.
    """
    if order == "document":
        kept = F.filter(F.slice(past_performances, 1, n), lambda p: p["start"].isNotNull())
        return F.transform(kept, history_element)
    if order == "date":
        tagged = F.transform(past_performances, lambda p, i: F.struct(
            N.date_prefix(p["race_date"]).alias("d"), i.alias("i"), p.alias("p")))
        dated = F.filter(tagged, lambda t: t["d"].isNotNull())
        ordered = F.array_sort(dated, lambda a, b: F.when(a["d"] > b["d"], -1).when(a["d"] < b["d"], 1)
                               .otherwise(F.when(a["i"] < b["i"], -1).when(a["i"] > b["i"], 1).otherwise(0)))
        return F.transform(F.slice(ordered, 1, n), lambda t: history_element(t["p"]))
    raise ValueError(f"unknown history order {order!r}")


def with_history(entries: DataFrame, n: int = 5, order: str = "document",
                 source: str = "past_performances") -> DataFrame:
    """Entries with a ``history`` array derived from their raw past performances."""
    return entries.withColumn("history", history_column(F.col(source), n, order))


def _values(h: Column, field: str) -> Column:
    return F.filter(F.transform(h, lambda x: x[field]), lambda v: v.isNotNull())


def array_mean(values: Column) -> Column:
    """Mean of a NULL-free numeric array, NULL when empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v.cast("double"))
    return F.try_divide(total, F.size(values))


def array_sd_pop(values: Column) -> Column:
    """Population standard deviation of a NULL-free numeric array, NULL when empty."""
    def add(acc: Column, v: Column) -> Column:
        # count, mean and squared deviation so far, so that one pass is enough
        off = v.cast("double") - acc["mean"]
        mean = acc["mean"] + off / (acc["n"] + 1)
        return F.struct((acc["n"] + 1).alias("n"), mean.alias("mean"), (acc["ss"] + off * (v.cast("double") - mean)).alias("ss"))

    start = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("ss"))
    return F.aggregate(values, start, add, lambda acc: F.sqrt(F.try_divide(acc["ss"], acc["n"])))


def mean_of(h: Column, field: str) -> Column:
    """Mean of a history field over elements where it is not NULL."""
    return array_mean(_values(h, field))


def form_averages(df: DataFrame, keep=KEYS) -> DataFrame:
    """Mean finish, lengths at the finish and last call, distance, and finish deviation."""
    h = F.col("history")
    return df.select(
        *keep,
        mean_of(h, "finish_pos").alias("mean_finish"),
        mean_of(h, "lengths_finish").alias("mean_lengths_finish"),
        mean_of(h, "lengths_last_call").alias("mean_lengths_last_call"),
        mean_of(h, "distance_f").alias("mean_distance_f"),
        array_sd_pop(_values(h, "finish_pos")).alias("sd_finish"),
    )


def last_n_form(df: DataFrame, keep=KEYS) -> DataFrame:
    """Mean finish, top-three count, mean speed and mean days since, over ``history``.

    Means are rounded half up, to 2 places (finish, speed) and 1 place (days).
    """
    h = F.col("history")
    days = F.filter(F.transform(h, lambda x: F.datediff(F.col("race_date"), x["race_date"])), lambda v: v.isNotNull())
    top3 = F.size(F.filter(h, lambda x: (x["finish_pos"] >= 1) & (x["finish_pos"] <= 3)))
    return df.select(
        *keep,
        F.round(mean_of(h, "finish_pos"), 2).alias("mean_finish"),
        top3.cast("int").alias("top3"),
        F.round(mean_of(h, "speed_figure"), 2).alias("mean_speed"),
        F.round(array_mean(days), 1).alias("mean_days"),
    )


def past_win_rate(df: DataFrame, keep=KEYS) -> DataFrame:
    """Wins over past races with a finish, 0 when none have one."""
    h = F.col("history")
    wins = F.size(F.filter(h, lambda x: x["finish_pos"] == 1))
    known = F.size(_values(h, "finish_pos"))
    return df.select(*keep, F.coalesce(F.try_divide(wins.cast("double"), known), F.lit(0.0)).alias("win_rate"))


def weighted_form(df: DataFrame, weights=DEFAULT_FORM_WEIGHTS, keep=KEYS) -> DataFrame:
    """Recency-weighted sums of finish and lengths; missing races add 0, weights not rescaled."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    h = F.col("history")

    def weighted(field):
        terms = F.transform(h, lambda x, i: F.coalesce(x[field] * F.coalesce(F.get(w, i), F.lit(0.0)), F.lit(0.0)))
        return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)

    return df.select(*keep, weighted("finish_pos").alias("weighted_finish"),
                     weighted("lengths_finish").alias("weighted_lengths"))


def distance_fit(df: DataFrame, keep=KEYS) -> DataFrame:
    """Mean absolute gap between past and today's distance; today's minus the last."""
    h = F.col("history")
    today = F.col("distance_f")
    gaps = F.filter(F.transform(h, lambda x: F.abs(x["distance_f"] - today)), lambda v: v.isNotNull())
    return df.select(*keep, array_mean(gaps).alias("mean_gap"),
                     (today - F.get(h, 0)["distance_f"]).alias("last_change"))


def surface_fit(df: DataFrame, keep=KEYS) -> DataFrame:
    """Starts on today's surface, and wins on it over all past races with a known surface."""
    h = F.col("history")
    today = F.upper(F.col("surface"))
    on = F.filter(h, lambda x: x["surface"] == today)
    wins = F.size(F.filter(on, lambda x: x["finish_pos"] == 1))
    known = F.size(_values(h, "surface"))
    return df.select(
        *keep,
        F.coalesce(F.size(on), F.lit(0)).cast("int").alias("starts_on_surface"),
        F.coalesce(F.try_divide(wins.cast("double"), known), F.lit(0.0)).alias("surface_win_rate"),
    )


def usual_surface(df: DataFrame, keep=KEYS) -> DataFrame:
    """Most frequent past surface (ties to the smallest), and the first known one."""
    surfaces = _values(F.col("history"), "surface")
    counted = F.transform(F.array_distinct(surfaces), lambda s: F.struct(
        (-F.size(F.filter(surfaces, lambda t: t == s))).alias("neg"), s.alias("v")))
    return df.select(
        *keep,
        F.coalesce(F.array_min(counted)["v"], F.lit("Unknown")).alias("usual_surface"),
        F.coalesce(F.get(surfaces, 0), F.lit("Unknown")).alias("first_surface"),
    )


def class_move(df: DataFrame, keep=KEYS) -> DataFrame:
    """Mean past purse, and today's purse minus that mean and minus the last purse."""
    h = F.col("history")
    m = mean_of(h, "purse")
    return df.select(*keep, m.alias("mean_past_purse"), (F.col("purse") - m).alias("purse_vs_mean"),
                     (F.col("purse") - F.get(h, 0)["purse"]).alias("purse_vs_last"))


def field_adjusted_form(df: DataFrame, keep=KEYS) -> DataFrame:
    """Finish and lengths scaled by field size, mean field size, last field over mean."""
    h = F.col("history")

    def per_start(v):
        return lambda x: F.when(x["starters"] != 0, F.try_divide(v(x), x["starters"]))

    rel_finish = F.filter(F.transform(h, per_start(lambda x: x["finish_pos"].cast("double"))), lambda v: v.isNotNull())
    rel_lengths = F.filter(F.transform(h, per_start(lambda x: x["lengths_finish"] * x["distance_f"])),
                           lambda v: v.isNotNull())
    mean_field = mean_of(h, "starters")
    return df.select(
        *keep,
        array_mean(rel_finish).alias("mean_rel_finish"),
        array_mean(rel_lengths).alias("mean_rel_lengths"),
        mean_field.alias("mean_field"),
        F.try_divide(F.get(h, 0)["starters"].cast("double"), F.when(mean_field != 0, mean_field)).alias("last_field_ratio"),
    )


def layoff_days(df: DataFrame, keep=KEYS) -> DataFrame:
    """Days from each past race to today's; the first is the layoff."""
    days = F.transform(F.col("history"), lambda x: F.datediff(F.col("race_date"), x["race_date"]))
    return df.select(*keep, days.alias("days"), F.get(days, 0).alias("layoff"))


def closing_gain(df: DataFrame, keep=KEYS) -> DataFrame:
    """Mean of last-call position minus finish position over the history."""
    gains = F.filter(F.transform(F.col("history"), lambda x: x["last_call_pos"] - x["finish_pos"]),
                     lambda v: v.isNotNull())
    return df.select(*keep, array_mean(gains).alias("closing_gain"))


def widen_history(df: DataFrame, n: int = 5) -> DataFrame:
    """Past races as ``pp{i}_finish`` and ``pp{i}_speed`` columns, values as printed.

    ``df`` carries the raw ``past_performances``; the first ``n`` in list
    order are taken and those without a start dropped, as in the history
    column, but the official finish keeps its printed value (0 included).
    """
    h = F.filter(F.slice(F.col("past_performances"), 1, n), lambda p: p["start"].isNotNull())
    cols = []
    for i in range(n):
        start = F.get(h, i)["start"]
        cols += [start["official_finish"].alias(f"pp{i + 1}_finish"), start["speed_figure"].alias(f"pp{i + 1}_speed")]
    return df.select("race_id", "slot", *cols)
