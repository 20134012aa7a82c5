"""Race-level window features: field size and strength, relative values, numbering.

Every window is partitioned by the race (or, for card ordinals, by the
track and day), a group no larger than one race card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _relative(value: str, race: Window) -> F.Column:
    mean = F.avg(value).over(race)
    return F.when(mean != 0, F.try_divide(F.col(value).cast("double"), mean))


def field_context(df: DataFrame) -> DataFrame:
    """Field size, field strength (race mean of ``mean_finish``) and values over race means."""
    race = Window.partitionBy("race_id")
    return df.select(
        "race_id", "slot",
        F.count(F.lit(1)).over(race).alias("field_size"),
        F.avg("mean_finish").over(race).alias("field_strength"),
        _relative("last_finish", race).alias("rel_last_finish"),
        _relative("purse", race).alias("rel_purse"),
        _relative("post_position", race).alias("rel_post"),
    )


def number_starters(entries: DataFrame) -> DataFrame:
    """Slot by post position within the race (NULL posts last), and the race's ordinal on its card."""
    race = Window.partitionBy("race_id").orderBy(F.col("post_position").asc_nulls_last(), F.col("slot").asc())
    card = Window.partitionBy("track", "race_date").orderBy("race_number")
    return entries.select(
        "race_id", "slot",
        F.row_number().over(race).cast("int").alias("post_slot"),
        F.dense_rank().over(card).cast("int").alias("card_ordinal"),
    )
