"""Reshaping: nest starters into races, flatten and widen histories, pivot slots, unpivot blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.functions import normalize as N
from furlong.sources import positional as P

# Slots kept in race-wide frames.
RACE_WIDE_SLOTS = 14
# Odds given to an empty or scratched slot in race-wide frames.
NO_ODDS = 999.0


def nest_races(entries: DataFrame) -> DataFrame:
    """One row per race with its starters sorted by slot; race facts from the lowest slot."""
    g = entries.groupBy("race_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "horse", "odds"))).alias("starters"),
        F.min(F.struct("slot", "surface", "distance_f")).alias("first"),
    )
    return g.select("race_id", F.col("first.surface").alias("surface"), F.col("first.distance_f").alias("distance_f"),
                    F.size("starters").cast("int").alias("field_size"), "starters")


def flatten_history(entries: DataFrame) -> DataFrame:
    """One row per starter and past race; a starter with no past races is kept once."""
    e = entries.select("race_id", "slot", F.posexplode_outer("past_performances").alias("pp_index", "pp"))
    return e.select(
        "race_id", "slot", F.col("pp_index").cast("int").alias("pp_index"),
        F.col("pp.race_date").alias("pp_date"), F.col("pp.track_id").alias("pp_track"),
        F.col("pp.start.official_finish").alias("finish"),
    )


def race_wide_frames(labelled: DataFrame, slots: int = RACE_WIDE_SLOTS, points=(3, 2, 1)) -> DataFrame:
    """One row per charted race with ``st{i}_odds`` and ``st{i}_pts`` for slots 1 to ``slots``.

    Absent, scratched and odds-less slots get odds 999; points are 3, 2, 1 for
    the first three and 0 otherwise.  Slots past ``slots`` have no columns.
    """
    l = labelled.where("charted")
    pts = F.lit(0.0)
    for place in range(len(points), 0, -1):
        pts = F.when(F.col("finish_position") == place, F.lit(float(points[place - 1]))).otherwise(pts)
    l = l.withColumn("_odds", F.when(~F.col("scratched"), F.col("odds"))).withColumn(
        "_pts", F.when(F.col("scratched"), F.lit(0.0)).otherwise(pts))
    aggs = [F.min(F.struct("slot", "distance_f", "purse")).alias("_f")]
    for i in range(1, slots + 1):
        aggs.append(F.coalesce(F.max(F.when(F.col("slot") == i, F.col("_odds"))), F.lit(NO_ODDS)).alias(f"st{i}_odds"))
        aggs.append(F.coalesce(F.max(F.when(F.col("slot") == i, F.col("_pts"))), F.lit(0.0)).alias(f"st{i}_pts"))
    g = l.groupBy("race_id").agg(*aggs)
    cols = [c for i in range(1, slots + 1) for c in (f"st{i}_odds", f"st{i}_pts")]
    return g.select("race_id", F.col("_f.distance_f").alias("distance_f"), F.col("_f.purse").alias("purse"), *cols)


def unpivot_blocks(fields: DataFrame, blocks: int = P.PAST_BLOCKS) -> DataFrame:
    """The positional past-race column blocks as rows, empty blocks skipped."""
    f = P.field_getter(fields)
    track = F.upper(F.trim(f("track")))
    rid = N.race_id(track, N.parse_date(f("race_date")), N.to_integer(f("race_number")))
    rows = F.array(*[F.when(N.blank_to_null(f(f"pp_date_{k}")).isNotNull(), F.struct(
        F.lit(k).alias("k"),
        N.parse_date(f(f"pp_date_{k}")).alias("pp_date"),
        N.blank_to_null(f(f"pp_track_{k}")).alias("pp_track"),
        N.to_integer(f(f"pp_finish_position_{k}")).alias("finish"),
        N.to_integer(f(f"pp_speed_figure_{k}")).alias("speed"),
        N.to_number(f(f"pp_odds_{k}")).alias("odds"),
    )) for k in range(1, blocks + 1)])
    kept = F.filter(rows, lambda x: x.isNotNull())
    return fields.select(rid.alias("race_id"), N.to_integer(f("post_position")).alias("slot"),
                         F.inline(kept))


def union_batches(*frames: DataFrame) -> DataFrame:
    """Append frames by column name; a column one side lacks is NULL there; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None,
            defaults: dict[str, object] | None = None) -> DataFrame:
    """``df`` brought to ``schema``: columns renamed, absent ones added, types cast, schema order.

    An absent column takes its value from ``defaults`` or is NULL; columns
    the schema does not name are dropped.
    """
    renames = renames or {}
    defaults = defaults or {}
    named = df.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in df.columns])
    have = set(named.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return named.select(*cols)
