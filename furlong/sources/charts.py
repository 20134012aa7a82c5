"""Result-chart ingest: one results row per finisher of each race's latest chart.

Charts are re-issued with corrected placings and a newer ``loaded_at``; some
are loaded twice and a few have no race number.  The results table keeps,
per race key, only the entries of the latest chart version.  Streaming
ingest merges its batches by the same :func:`latest_versions` rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions import normalize as N
from furlong.session import new_run_dir
from furlong.sources.tables import read_raw

# Entry-level columns of the results table, in order.
ENTRY_RESULT_COLUMNS = [
    "race_id", "slot", "horse", "horse_key", "dead_heat", "finish_position", "lengths_back",
    "odds", "speed_rating", "jockey", "trainer", "win_payoff", "place_payoff", "show_payoff",
]
RACE_FACT_COLUMNS = ["surface", "track_condition", "distance", "purse", "win_time"]
RESULT_COLUMNS = ENTRY_RESULT_COLUMNS + RACE_FACT_COLUMNS + ["loaded_at"]
# Order that settles two differing rows of one horse and slot in one chart version.
TIE_BREAK_COLUMNS = ["finish_position", "odds", "speed_rating", "lengths_back",
                     "horse", "dead_heat", "jockey", "trainer", "win_payoff", "place_payoff", "show_payoff"]


def chart_race_id(track="track_code", day="race_date", number="race_number"):
    """Race id of chart rows."""
    return N.race_id(track, N.parse_date(day), F.col(number) if isinstance(number, str) else number)


def entry_rows(chart_entries: DataFrame) -> DataFrame:
    """Typed result rows of chart entries, every version kept; rows with no race number dropped."""
    e = chart_entries.where(F.col("race_number").isNotNull())
    final_call = F.get(F.filter("points_of_call", lambda p: p["which"] == "FINAL"), 0)
    return e.select(
        chart_race_id().alias("race_id"),
        F.col("entry_seq").alias("slot"),
        N.strip_dead_heat("horse_name").alias("horse"),
        N.horse_key("horse_name").alias("horse_key"),
        N.is_dead_heat("horse_name").alias("dead_heat"),
        F.col("official_fin").alias("finish_position"),
        final_call["lengths"].alias("lengths_back"),
        F.col("dollar_odds").alias("odds"),
        F.col("speed_rating"),
        N.full_name("jockey_first", "jockey_middle", "jockey_last").alias("jockey"),
        N.full_name("trainer_first", "trainer_middle", "trainer_last").alias("trainer"),
        F.col("win_payoff"), F.col("place_payoff"), F.col("show_payoff"),
        F.col("loaded_at"),
    ).where(F.col("race_id").isNotNull())


def latest_versions(rows: DataFrame) -> DataFrame:
    """Keep, per race id, the rows of the latest ``loaded_at``; one row per horse.

    Both windows are partitioned by ``race_id`` first, so a single exchange on
    the race key serves them.  Within a version a repeated horse keeps its
    highest slot, which also collapses identical reloaded rows; of rows of one
    slot that differ, the lowest by ``TIE_BREAK_COLUMNS`` stays, NULLs last.
    These are all other columns, so the choice never depends on row order.
    """
    race = Window.partitionBy("race_id")
    latest = rows.withColumn("_latest", F.max("loaded_at").over(race)).where(F.col("loaded_at") == F.col("_latest"))
    horse = F.coalesce(F.col("horse_key"), F.concat(F.lit("#"), F.col("slot").cast("string")))
    ties = [F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS]
    w = Window.partitionBy("race_id", horse).orderBy(F.col("slot").desc(), *ties)
    return latest.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_latest", "_rn")


def chart_race_facts(chart_races: DataFrame) -> DataFrame:
    """One row per chart race version (race id and ``loaded_at``) with its facts."""
    r = chart_races.where(F.col("race_number").isNotNull()).select(
        chart_race_id().alias("race_id"),
        F.col("loaded_at"),
        F.struct(*[F.col(c) for c in RACE_FACT_COLUMNS]).alias("facts"),
    ).where(F.col("race_id").isNotNull())
    return r.groupBy("race_id", "loaded_at").agg(F.max("facts").alias("facts")).select("race_id", "loaded_at", "facts.*")


def latest_chart_races(chart_races: DataFrame) -> DataFrame:
    """Facts of each race id's latest chart version."""
    v = chart_race_facts(chart_races)
    return (v.groupBy("race_id")
             .agg(F.max(F.struct("loaded_at", *RACE_FACT_COLUMNS)).alias("v"))
             .select("race_id", "v.*"))


def chart_results(chart_races: DataFrame, chart_entries: DataFrame) -> DataFrame:
    """The results table: latest-version entries with the facts of the same version."""
    entries = latest_versions(entry_rows(chart_entries))
    facts = chart_race_facts(chart_races)
    return entries.join(facts, ["race_id", "loaded_at"], "left").select(*RESULT_COLUMNS)


@dataclass
class ChartIngest:
    """What one chart ingest run produced."""

    results: DataFrame
    skipped: DataFrame
    results_path: str


def ingest_charts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> ChartIngest:
    """Load result charts, keep each race's latest version and store the results table."""
    races = read_raw(spark, tables_dir, "chart_races")
    entries = read_raw(spark, tables_dir, "chart_entries")
    out = out_dir or new_run_dir(spark, "chart_ingest")
    path = f"{out}/results"
    chart_results(races, entries).write.mode("error").parquet(path)
    # rows of no race are kept beside the results, with all their columns
    entries.where(chart_race_id().isNull()).write.mode("error").parquet(f"{out}/skipped")
    return ChartIngest(results=spark.read.parquet(path), skipped=spark.read.parquet(f"{out}/skipped"), results_path=path)
