"""Set operations between training cards and scoring cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import normalize as N


def entity_overlap(train_starters: DataFrame, scoring: DataFrame) -> DataFrame:
    """Lower-cased horse names and trainer surnames present on both sides."""
    horses = train_starters.select(N.collapse_spaces_lower("horse_name").alias("name")).intersect(
        scoring.select(N.collapse_spaces_lower("horse").alias("name")))
    trainers = train_starters.select(N.collapse_spaces_lower("trainer_last").alias("name")).intersect(
        scoring.select(N.collapse_spaces_lower(N.surname("trainer")).alias("name")))
    return (horses.where(F.col("name").isNotNull()).select(F.lit("horse").alias("kind"), "name")
            .unionByName(trainers.where(F.col("name").isNotNull()).select(F.lit("trainer").alias("kind"), "name")))


def unseen_entities(scoring: DataFrame, train_starters: DataFrame) -> DataFrame:
    """Distinct scoring horse keys that no training card carries."""
    s = scoring.select(N.horse_key("horse").alias("horse_key")).where(F.col("horse_key").isNotNull()).distinct()
    t = train_starters.select(N.horse_key("horse_name").alias("horse_key")).where(F.col("horse_key").isNotNull())
    return s.join(t, "horse_key", "left_anti")
