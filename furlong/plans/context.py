"""Shared stages of the racing jobs, built lazily from a folder of raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.operators import history as H
from furlong.operators import match as M
from furlong.operators.ranking import by_race, mean_score, race_probabilities
from furlong.sources import cards, charts, positional
from furlong.sources.tables import read_raw


class Racing:
    """Lazily built stages over the raw tables in ``tables_dir``.

    Each property is a DataFrame plan, not data; jobs compose them and
    Catalyst prunes what a job does not use.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, name)

    @cached_property
    def entries_wide(self) -> DataFrame:
        """Card entries with the extra starter columns and raw past performances."""
        return cards.card_entries(self.raw("card_races"), self.raw("card_starters"), wide=True)

    @cached_property
    def entries(self) -> DataFrame:
        """Card entries, one row per ``(race_id, slot)``."""
        return self.entries_wide.select(*cards.ENTRY_COLUMNS)

    @cached_property
    def with_history(self) -> DataFrame:
        """Card entries with the five-race document-order history."""
        return H.with_history(self.entries_wide)

    @cached_property
    def results(self) -> DataFrame:
        """Latest-version chart results, one row per ``(race_id, slot)``."""
        return charts.chart_results(self.raw("chart_races"), self.raw("chart_entries"))

    @cached_property
    def latest_chart_races(self) -> DataFrame:
        return charts.latest_chart_races(self.raw("chart_races"))

    @cached_property
    def labelled(self) -> DataFrame:
        """Card entries with official finish, dead heat, scratched, charted and matched flags."""
        return M.label_entries(self.entries, self.results)

    @cached_property
    def column_map(self) -> DataFrame:
        return self.raw("column_map")

    @cached_property
    def lines(self) -> DataFrame:
        """Positional card lines, copies collapsed."""
        return self.raw("card_lines").dropDuplicates(["source_file", "line_number"])

    @cached_property
    def positional_fields(self) -> DataFrame:
        return positional.mapped_fields(self.lines, self.column_map)

    @cached_property
    def scoring_wide(self) -> DataFrame:
        """Scoring entries, one row per positional line; what a line does not tell is NULL."""
        return positional.positional_entries(self.positional_fields, wide=True)

    @cached_property
    def runners(self) -> DataFrame:
        """Scoring entries that can be told apart, one row per ``(race_id, slot)``: what draws and models refer to."""
        e = self.scoring_wide.where(F.col("race_id").isNotNull() & F.col("slot").isNotNull())
        w = Window.partitionBy("race_id", "slot").orderBy("source_file", "line_number")
        return e.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")

    @cached_property
    def scoring(self) -> DataFrame:
        return self.scoring_wide.select(
            "race_id", "slot", "track", "race_date", "race_number", "horse", "jockey", "trainer", "odds",
            "distance_f", "surface", "history")

    @cached_property
    def draws(self) -> DataFrame:
        """Model draws, partitioned by race, one row per ``(race_id, slot)``."""
        return by_race(self.raw("model_draws"))

    @cached_property
    def probabilities(self) -> DataFrame:
        return race_probabilities(self.raw("model_draws"))

    @cached_property
    def scratched_scoring(self) -> tuple[DataFrame, DataFrame]:
        """Scoring entries with scratched odds removed and the real-starter flag, and unknown notices."""
        return M.apply_scratches(self.scoring, self.raw("scratch_notices"))

    @cached_property
    def stake_inputs(self) -> DataFrame:
        """Per draw row: win probability, decimal card odds (morning line + 1) and the real-starter flag."""
        return self.stakes_after(self.raw("scratch_notices"))

    def stakes_after(self, notices: DataFrame) -> DataFrame:
        """The stake inputs when only these scratch ``notices`` count."""
        odds = self.runners.select("race_id", "slot", (F.col("odds") + 1).alias("odds"))
        keys = M.scratch_keys(notices).withColumn("_scr", F.lit(True))
        d = self.probabilities.select("race_id", "slot", "p_win").join(odds, ["race_id", "slot"], "left").join(
            keys, ["race_id", "slot"], "left")
        real = F.col("_scr").isNull() & F.col("odds").isNotNull()
        return d.withColumn("real_starter", real).drop("_scr")
