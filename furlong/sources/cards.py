"""Race-card ingest: card races and starters into one typed entries table.

The card tables arrive as the XML reader leaves them: every leaf is text,
the track and date live only in the file name, a file is sometimes loaded
twice, and some starters have no race number.  :func:`card_entries` turns
them into one row per ``(race_id, slot)``; :func:`ingest_cards` also keeps the
rejects, counts starters per file and stores the entries partitioned by year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions import normalize as N
from furlong.session import new_run_dir
from furlong.sources.tables import read_raw

# Columns of the entries table, in order.
ENTRY_COLUMNS = [
    "race_id", "slot", "track", "race_date", "race_number", "surface", "distance_f",
    "purse", "horse", "horse_key", "jockey", "trainer", "program_number",
    "post_position", "weight", "odds_raw", "odds",
]

# What each column of the entries table holds.
ENTRY_NOTES = {
    "race_id": "race key TRACK-yyyy-MM-dd-Rnn", "slot": "starter order in the card file", "track": "track code",
    "race_date": "day of the race", "race_number": "number of the race on its card", "surface": "surface code",
    "distance_f": "distance in furlongs", "purse": "purse in US dollars", "horse": "horse name as printed, trimmed",
    "horse_key": "folded horse name used to match charts", "jockey": "jockey's full name", "trainer": "trainer's full name",
    "program_number": "number on the race program", "post_position": "starting gate", "weight": "weight carried in pounds",
    "odds_raw": "morning-line odds as printed", "odds": "morning-line decimal odds",
}

# Extra starter columns kept on the wide entries frame for feature jobs.
EXTRA_COLUMNS = [
    "source_file", "jockey_last", "trainer_last", "owner", "sire", "dam", "sex",
    "breed", "colour", "year_of_birth", "foaling_area", "medication", "equipment",
    "past_performances",
]


def card_race_facts(card_races: DataFrame) -> DataFrame:
    """One row per card race id with its typed facts; a reloaded race keeps its latest load."""
    r = card_races.select(
        N.race_id(N.card_file_track("source_file"), N.card_file_date("source_file"),
                  N.to_integer("race_number")).alias("race_id"),
        F.struct(
            F.col("loaded_at"),
            F.upper(F.trim("surface_code")).alias("surface"),
            N.distance_furlongs("distance_text").alias("distance_f"),
            N.to_number("purse_usa").alias("purse"),
            F.col("race_type"),
        ).alias("facts"),
    ).where(F.col("race_id").isNotNull())
    # max over a struct led by loaded_at picks the latest load; it aggregates map-side.
    return r.groupBy("race_id").agg(F.max("facts").alias("facts")).select("race_id", "facts.*").drop("loaded_at")


def _keyed_starters(card_starters: DataFrame) -> DataFrame:
    track = N.card_file_track("source_file")
    day = N.card_file_date("source_file")
    number = N.to_integer("race_number")
    return card_starters.select(
        "*",
        N.race_id(track, day, number).alias("race_id"),
        track.alias("track"),
        day.alias("race_date"),
        number.alias("race_number_int"),
    )


def card_entries(card_races: DataFrame, card_starters: DataFrame, wide: bool = False) -> DataFrame:
    """Typed entries, one row per distinct ``(race_id, slot)`` of the starters.

    Starters that cannot be keyed (blank race number, unreadable file name)
    are left out; :func:`card_rejects` returns them.  With ``wide`` the
    extra starter columns, the raw past performances among them, are kept.
    """
    s = _keyed_starters(card_starters).where(F.col("race_id").isNotNull())
    facts = card_race_facts(card_races)
    joined = s.join(facts, "race_id", "left")
    # Identical reloads collapse here; clashing rows on one key keep the first by name.
    w = Window.partitionBy("race_id", "starter_seq").orderBy(
        F.col("horse_name").asc_nulls_last(), F.col("program_number").asc_nulls_last(),
        F.col("odds").asc_nulls_last(), F.col("post_position").asc_nulls_last(),
        F.col("weight_carried").asc_nulls_last(),
    )
    one = joined.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    cols = [
        F.col("race_id"),
        F.col("starter_seq").alias("slot"),
        F.col("track"),
        F.col("race_date"),
        F.col("race_number_int").alias("race_number"),
        F.col("surface"),
        F.col("distance_f"),
        F.col("purse"),
        F.trim("horse_name").alias("horse"),
        N.horse_key("horse_name").alias("horse_key"),
        N.full_name("jockey_first", "jockey_last").alias("jockey"),
        N.full_name("trainer_first", "trainer_last").alias("trainer"),
        F.col("program_number"),
        F.col("post_position"),
        F.col("weight_carried").alias("weight"),
        F.col("odds").alias("odds_raw"),
        N.odds_decimal("odds").alias("odds"),
    ]
    if wide:
        cols += [F.col(c) for c in EXTRA_COLUMNS] + [F.col("race_type")]
    return one.select(*cols)


def card_rejects(card_starters: DataFrame) -> DataFrame:
    """Starter rows that cannot be keyed, with the reason."""
    s = _keyed_starters(card_starters).where(F.col("race_id").isNull())
    reason = (
        F.when(F.col("race_number_int").isNull(), F.lit("no usable race number"))
        .when(F.col("track").isNull() | F.col("race_date").isNull(), F.lit("unreadable file name"))
        .otherwise(F.lit("unusable race key"))
    )
    return s.select("source_file", "race_number", "starter_seq", "horse_name", reason.alias("reason"))


def starters_per_file(card_starters: DataFrame) -> DataFrame:
    """Per card file: starter rows read, keyed and rejected."""
    s = _keyed_starters(card_starters)
    return s.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("race_id").isNotNull()).alias("rows_keyed"),
        F.count_if(F.col("race_id").isNull()).alias("rows_rejected"),
    )


@dataclass
class CardIngest:
    """What one card ingest run produced."""

    entries: DataFrame
    rejects: DataFrame
    per_file: DataFrame
    entries_path: str
    rejects_path: str


def ingest_cards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> CardIngest:
    """Load card races and starters, store entries by year and quarantine rejects.

    The entries table is written below ``out_dir`` (a fresh folder under the
    shared checkpoint folder by default) partitioned by race year, and the
    returned frames are read back from the written tables.
    """
    races = read_raw(spark, tables_dir, "card_races")
    starters = read_raw(spark, tables_dir, "card_starters")
    out = out_dir or new_run_dir(spark, "card_ingest")
    entries_path, rejects_path, per_file_path = f"{out}/entries", f"{out}/rejects", f"{out}/per_file"
    staged = card_entries(races, starters).withColumn("year", F.year("race_date"))
    staged.write.mode("error").partitionBy("year").parquet(entries_path)
    rejects, per_file = card_rejects(starters), starters_per_file(starters)
    rejects.write.mode("error").parquet(rejects_path)
    per_file.write.mode("error").parquet(per_file_path)
    # Read back with the written schemas, so an empty load reads as no rows rather than failing.
    entries = spark.read.schema(staged.schema).parquet(entries_path).select(*ENTRY_COLUMNS)
    return CardIngest(
        entries=entries,
        rejects=spark.read.schema(rejects.schema).parquet(rejects_path),
        per_file=spark.read.schema(per_file.schema).parquet(per_file_path),
        entries_path=entries_path,
        rejects_path=rejects_path,
    )
