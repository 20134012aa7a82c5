"""Positional card ingest: headerless comma-separated card lines to typed entries.

A scoring card arrives as one text line per starter with over a thousand
comma-separated fields, most of them empty, named only by a separate column
map.  Lines are parsed with ``from_csv`` against an all-string declared
schema, the mapped fields are projected once straight after the parse (the
optimizer prunes the rest of the parsed struct), and the named fields are
conformed to the entries schema with ten past races as an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import normalize as N

# Past-race blocks on a positional line.
PAST_BLOCKS = 10
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def field_names(column_map: DataFrame) -> dict[int, str]:
    """Field position (1-based) to name, from a column map; NULL rows are ignored.

    The map is schema metadata: it has one row per field of a line, however
    many lines there are, and the driver needs it to build the parse schema.
    """
    rows = (column_map.where(F.col("column_number").isNotNull() & F.col("header_name").isNotNull())
            .select("column_number", "header_name").distinct().collect())
    return {int(r["column_number"]): str(r["header_name"]).strip() for r in rows}


def field_count(line) -> F.Column:
    """Number of comma-separated fields of a line, commas inside quotes not counted."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ","))


def parse_schema(names: dict[int, str], width: int) -> str:
    """All-string DDL schema of ``width`` fields, named from the map or ``col_N``."""
    return ", ".join(f"`{names.get(i, f'col_{i}')}` STRING" for i in range(1, width + 1))


def parse_lines(card_lines: DataFrame, names: dict[int, str], width: int | None = None) -> DataFrame:
    """Card lines as one all-string column per field; ``source_file`` and ``line_number`` kept."""
    w = width or max(names)
    parsed = F.from_csv(F.col("line"), parse_schema(names, w), CSV_OPTIONS)
    # a generator keeps the optimizer from repeating the parse for every field that a filter reads
    return card_lines.select("source_file", "line_number", F.inline(F.array(parsed)))


def mapped_fields(card_lines: DataFrame, column_map: DataFrame) -> DataFrame:
    """Only the mapped fields of each line, as strings."""
    names = field_names(column_map)
    fields = parse_lines(card_lines, names)
    return fields.select("source_file", "line_number", *[f"`{n}`" for n in names.values()])


def field_getter(fields: DataFrame):
    """A function from field name to column; a name the map lacks reads as NULL text."""
    have = set(fields.columns)

    def get(name: str) -> F.Column:
        return F.col(f"`{name}`") if name in have else F.lit(None).cast("string")

    return get


def _past_race(f, k: int) -> F.Column:
    return F.when(
        N.blank_to_null(f(f"pp_date_{k}")).isNotNull(),
        F.struct(
            N.parse_date(f(f"pp_date_{k}")).alias("race_date"),
            N.blank_to_null(f(f"pp_track_{k}")).alias("track"),
            N.to_integer(f(f"pp_finish_position_{k}")).alias("finish_position"),
            N.to_integer(f(f"pp_speed_figure_{k}")).alias("speed_figure"),
            N.yards_to_furlongs(f(f"pp_distance_yards_{k}")).alias("distance_f"),
        ),
    )


def past_race_history(fields: DataFrame) -> F.Column:
    """The non-empty past-race blocks of a line as an array, block order kept."""
    f = field_getter(fields)
    return F.filter(F.array(*[_past_race(f, k) for k in range(1, PAST_BLOCKS + 1)]), lambda x: x.isNotNull())


def positional_entries(fields: DataFrame, wide: bool = False) -> DataFrame:
    """Typed scoring entries from named positional fields, one row per line."""
    f = field_getter(fields)
    track = F.upper(F.trim(f("track")))
    day = N.parse_date(f("race_date"))
    number = N.to_integer(f("race_number"))
    history = past_race_history(fields)
    cols = [
        N.race_id(track, day, number).alias("race_id"),
        N.to_integer(f("post_position")).alias("slot"),
        N.blank_to_null(f("track")).alias("track"),
        day.alias("race_date"),
        number.alias("race_number"),
        N.blank_to_null(f("horse_name")).alias("horse"),
        N.blank_to_null(f("jockey")).alias("jockey"),
        N.blank_to_null(f("trainer")).alias("trainer"),
        N.to_number(f("morning_line_odds")).alias("odds"),
        (N.to_number(f("distance_yards")) / N.YARDS_PER_FURLONG).alias("distance_f"),
        F.upper(N.blank_to_null(f("surface"))).alias("surface"),
        history.alias("history"),
    ]
    if wide:
        cols += [
            N.to_number(f("purse")).alias("purse"),
            N.to_integer(f("weight")).alias("weight"),
            N.blank_to_null(f("program_number")).alias("program_number"),
            f("morning_line_odds").alias("odds_raw"),
            F.col("source_file"), F.col("line_number"),
        ]
    return fields.select(*cols)
