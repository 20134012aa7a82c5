"""Equi-joins between cards, charts, scoring lines, draws and notices.

Every join is on full keys: the race id plus a normalised horse name or a
slot, never a race number alone.  Small sides (notices, vocabularies) are
left to adaptive execution, which broadcasts them only when the shuffle
statistics measured at run time show they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import normalize as N


def label_entries(entries: DataFrame, results: DataFrame) -> DataFrame:
    """Each entry with its official finish, dead-heat flag and scratched flag.

    Matching is on ``(race_id, horse_key)``; the results hold one row per
    horse and race, so the entry count is kept.  A starter is scratched when
    its race has results and none matches it; in an uncharted race nobody is.
    """
    hits = results.where(F.col("horse_key").isNotNull()).select(
        "race_id", "horse_key", "finish_position", "dead_heat", F.lit(True).alias("_hit"))
    charted = results.select("race_id").distinct().withColumn("_charted", F.lit(True))
    m = entries.join(hits, ["race_id", "horse_key"], "left").join(charted, "race_id", "left")
    return m.select(
        *[c for c in entries.columns],
        "finish_position",
        F.coalesce(F.col("dead_heat"), F.lit(False)).alias("dead_heat"),
        (F.coalesce(F.col("_charted"), F.lit(False)) & F.col("_hit").isNull()).alias("scratched"),
        F.coalesce(F.col("_charted"), F.lit(False)).alias("charted"),
        F.col("_hit").isNotNull().alias("matched"),
    )


def match_entries(left: DataFrame, right: DataFrame, keys=("race_id", "horse_key")) -> tuple[DataFrame, DataFrame]:
    """Left join on race and folded name with a ``both`` / ``left_only`` marker.

    Returns all left rows with the marker, and the unmatched left rows.
    """
    r = right.select(*keys, "finish_position", F.lit("both").alias("matched"))
    m = left.join(r, list(keys), "left").withColumn("matched", F.coalesce("matched", F.lit("left_only")))
    return m, m.where(F.col("matched") == "left_only")


def attach_race_conditions(entries: DataFrame, latest_races: DataFrame) -> DataFrame:
    """Each card race id with its latest chart's purse, distance and track condition."""
    races = entries.select("race_id").distinct()
    c = latest_races.select("race_id", F.col("purse").alias("chart_purse"),
                            F.col("distance").alias("chart_distance"), "track_condition")
    return races.join(c, "race_id", "left")


def join_by_slot(left: DataFrame, right: DataFrame, how: str = "inner",
                 suffixes: tuple[str, str] = ("_left", "_right")) -> DataFrame:
    """Join on ``(race_id, slot)``, suffixing columns present on both sides."""
    keys = ["race_id", "slot"]
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), keys, how)


NOTICE_COLUMNS = ["track_code", "race_date", "race_number"]


def keyed_notices(notices: DataFrame) -> DataFrame:
    """Distinct scratch notices as they name their race, with the ``race_id`` and ``slot`` they mean, NULL if unreadable."""
    day = F.try_to_date(F.trim("race_date"), "yyyyMMdd")
    return notices.select(N.race_id("track_code", day, F.col("race_number")).alias("race_id"),
                          F.col("starter_number").alias("slot"), *NOTICE_COLUMNS).distinct()


def scratch_keys(notices: DataFrame) -> DataFrame:
    """Distinct ``(race_id, slot)`` named by scratch notices; what cannot be read is NULL."""
    return keyed_notices(notices).select("race_id", "slot").distinct()


def apply_scratches(entries: DataFrame, notices: DataFrame, odds: str = "odds",
                    no_odds: float = 999.0) -> tuple[DataFrame, DataFrame]:
    """Scratched slots lose their odds; real starters have odds below ``no_odds``.

    Returns the entries with ``odds`` and ``real_starter``, and the distinct
    notices whose race or slot has no entry, also those of unreadable races.
    """
    keys = scratch_keys(notices)
    flagged = entries.join(keys.withColumn("_scratched", F.lit(True)), ["race_id", "slot"], "left")
    o = F.when(F.col("_scratched").isNull(), F.col(odds))
    out = flagged.withColumn(odds, o).withColumn(
        "real_starter", F.coalesce(F.col(odds).isNotNull() & (F.col(odds) < no_odds), F.lit(False))).drop("_scratched")
    unknown = keyed_notices(notices).join(entries.select("race_id", "slot"), ["race_id", "slot"], "left_anti")
    return out, unknown


def lookup_ids(df: DataFrame, vocabulary: DataFrame, name: str = "horse", field: str = "horse",
               unseen: int = -1) -> DataFrame:
    """Vocabulary id of a name, compared trimmed and lower-cased; ``unseen`` when absent."""
    v = vocabulary.where(F.col("field") == field).select(F.col("value").alias("_v"), F.col("id").alias("_id"))
    keyed = df.withColumn("_v", F.lower(F.trim(F.col(name))))
    return keyed.join(v, "_v", "left").withColumn(f"{field}_id", F.coalesce(F.col("_id"), F.lit(unseen).cast("long"))).drop("_v", "_id")


def resolve_race_ids(races: DataFrame) -> DataFrame:
    """One key per race, also where its number is missing; a key that several races could have is never guessed.

    ``races`` has ``kind``, ``source_file``, ``race_seq``, ``track``, ``race_date`` and ``race_number``.
    A race claims the key of its number, or else of its place in the document.  A key that several
    races of one kind claim goes to the only one that claims it by number, if there is one.
    ``claims`` counts the races of the kind that claim the key; ``paired`` tells whether a race of
    another kind has the same key.
    """
    numbered = F.coalesce(F.col("race_number") > 0, F.lit(False))
    claimed = races.select(
        "kind", "source_file", "race_seq", F.when(numbered, "number").otherwise("place").alias("claim"),
        N.race_id("track", "race_date", F.when(numbered, F.col("race_number")).otherwise(F.col("race_seq"))).alias("claimed_id"))
    per_kind = claimed.where(F.col("claimed_id").isNotNull()).groupBy("claimed_id", "kind").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col("claim") == "number").alias("_numbered"))
    settled = (F.col("claims") == 1) | (F.col("_numbered") == 1)
    kinds = per_kind.groupBy("claimed_id").agg(F.count_if(settled).alias("_kinds"))
    known = claimed.join(per_kind, ["claimed_id", "kind"], "left").join(kinds, "claimed_id", "left")
    mine = F.coalesce((F.col("claims") == 1) | (F.col("_numbered") == 1) & (F.col("claim") == "number"), F.lit(False))
    return known.select("kind", "source_file", "race_seq", "claim", "claimed_id", F.when(mine, F.col("claimed_id")).alias("race_id"),
                        (mine & (F.coalesce("_kinds", F.lit(0)) > 1)).alias("paired"), "claims")
