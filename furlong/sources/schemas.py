"""Declared schemas of the raw racing tables.

Jobs read raw tables with these schemas instead of inferring them, so a
changed upstream file fails loudly and nested fields can be pruned.
"""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CARD_RACES = _struct(
    ("source_file", S), ("race_number", S), ("post_time", S), ("surface_code", S),
    ("course_type", S), ("distance_text", S), ("purse_usa", S), ("race_type", S),
    ("race_type_desc", S), ("grade", S), ("condition_text", S), ("loaded_at", TS),
)

POINT_OF_CALL = _struct(("call", S), ("position", I), ("lengths_behind", D), ("printed", S))

PAST_START = _struct(
    ("official_finish", I), ("speed_figure", I), ("jockey_last", S), ("trainer_last", S),
    ("points_of_call", T.ArrayType(POINT_OF_CALL, True)),
)

PAST_PERFORMANCE = _struct(
    ("race_date", S), ("track_id", S), ("race_number", I), ("number_of_starters", I),
    ("surface", S), ("distance", S), ("purse_usa", D), ("start", PAST_START),
)

CARD_STARTERS = _struct(
    ("source_file", S), ("race_number", S), ("starter_seq", I), ("program_number", S),
    ("post_position", I), ("weight_carried", I), ("odds", S), ("horse_name", S),
    ("year_of_birth", I), ("foaling_area", S), ("sex", S), ("breed", S), ("colour", S),
    ("sire", S), ("dam", S), ("jockey_first", S), ("jockey_last", S),
    ("trainer_first", S), ("trainer_last", S), ("owner", S), ("medication", S),
    ("equipment", S), ("past_performances", T.ArrayType(PAST_PERFORMANCE, True)),
)

CHART_RACES = _struct(
    ("track_code", S), ("track_name", S), ("race_date", S), ("race_number", I),
    ("race_type", S), ("surface", S), ("track_condition", S), ("weather", S),
    ("distance", D), ("purse", D), ("win_time", D), ("fraction_1", D), ("fraction_2", D),
    ("fraction_3", D), ("par_time", D), ("class_rating", I), ("pace_call1", I),
    ("pace_call2", I), ("pace_final", I), ("loaded_at", TS),
)

CHART_CALL = _struct(("which", S), ("lengths", D))

CHART_ENTRIES = _struct(
    ("track_code", S), ("race_date", S), ("race_number", I), ("entry_seq", I),
    ("horse_name", S), ("program_num", S), ("post_pos", I), ("start_position", I),
    ("official_fin", I), ("speed_rating", I), ("dollar_odds", D), ("win_payoff", D),
    ("place_payoff", D), ("show_payoff", D), ("finish_time", D), ("comment", S),
    ("jockey_first", S), ("jockey_middle", S), ("jockey_last", S),
    ("trainer_first", S), ("trainer_middle", S), ("trainer_last", S),
    ("loaded_at", TS), ("points_of_call", T.ArrayType(CHART_CALL, True)),
)

CARD_LINES = _struct(("source_file", S), ("line_number", L), ("line", S))

COLUMN_MAP = _struct(("column_number", L), ("header_name", S))

MODEL_DRAWS = _struct(("race_id", S), ("slot", I), ("draws", T.ArrayType(D, True)))

SCRATCH_NOTICES = _struct(
    ("track_code", S), ("race_date", S), ("race_number", I), ("starter_number", I),
    ("reason", S), ("noted_at", TS),
)

SCORING_RACES = _struct(("track_code", S), ("race_date", S), ("race_number", L), ("post_time", TS))

SCORING_RESULTS = _struct(
    ("track_code", S), ("race_date", S), ("race_number", L), ("post_pos", L), ("horse_name", S),
    ("official_fin", L), ("win_payoff", D), ("loaded_at", TS),
)

RUN_DRAWS = _struct(("run_id", S), ("race_id", S), ("slot", L), ("draws", T.ArrayType(D, True)))

CHART_FILES = _struct(("source_file", S), ("content", S))

CARD_FILES = CHART_FILES

RAW_TABLES = {
    "card_races": CARD_RACES,
    "card_starters": CARD_STARTERS,
    "chart_races": CHART_RACES,
    "chart_entries": CHART_ENTRIES,
    "card_lines": CARD_LINES,
    "column_map": COLUMN_MAP,
    "model_draws": MODEL_DRAWS,
    "scratch_notices": SCRATCH_NOTICES,
    "scoring_races": SCORING_RACES,
    "scoring_results": SCORING_RESULTS,
    "run_draws": RUN_DRAWS,
    "chart_files": CHART_FILES,
    "card_files": CARD_FILES,
}
