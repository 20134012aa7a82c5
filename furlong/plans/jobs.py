"""The named racing jobs.

Each job takes a Spark session and the folder holding the raw racing tables
and returns a DataFrame.  Jobs that store stages write below the session's
shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.functions import normalize as N
from furlong.operators import betting as B
from furlong.operators import clean as C
from furlong.operators import encode as E
from furlong.operators import evaluate as V
from furlong.operators import field as W
from furlong.operators import history as H
from furlong.operators import match as M
from furlong.operators import ranking as R
from furlong.operators import reshape as RS
from furlong.operators import setops as U
from furlong.operators import stats as A
from furlong.operators import text as X
from furlong.plans.context import Racing
from furlong.session import new_run_dir
from furlong.sources import cards, charts, sinks
from furlong.sources import positional as P
from furlong.sources.card_xml import card_document_races, read_card_documents
from furlong.sources.chart_xml import chart_document_races, read_chart_documents
from furlong.sources.documents import catalogue

# Training races are those before this day in the imputation job.
TRAINING_CUTOFF = "2024-07-01"


# ---------------------------------------------------------------- ingest

def ingest_race_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card races and starters as one typed entries table, stored by year; rejects quarantined."""
    return cards.ingest_cards(spark, tables_dir).entries


def ingest_result_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result charts as one results table of each race's latest chart version, stored."""
    return charts.ingest_charts(spark, tables_dir).results


def _stored_load(spark: SparkSession, name: str, rows: DataFrame, unreadable: DataFrame, empty: str) -> DataFrame:
    """Stores what documents gave and the report of the others; a load without rows is an error."""
    run = new_run_dir(spark, name)
    rows.write.mode("error").parquet(f"{run}/rows")
    unreadable.write.mode("error").parquet(f"{run}/unreadable")
    stored = spark.read.parquet(f"{run}/rows")
    if stored.isEmpty():
        raise RuntimeError(f"{empty} gave a row; see {run}/unreadable")
    return stored


def load_chart_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result-chart XML documents as finisher rows; what cannot be read is stored as a report.  An empty load is an error."""
    read = read_chart_documents(Racing(spark, tables_dir).raw("chart_files"))
    return _stored_load(spark, "chart_documents", read.rows, read.unreadable, f"no chart document in {tables_dir}")


def load_card_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race-card XML documents as starters with their past races; what cannot be read is stored as a report."""
    read = read_card_documents(Racing(spark, tables_dir).raw("card_files"))
    return _stored_load(spark, "card_documents", read.rows, read.unreadable, f"no card document in {tables_dir}")


#: What the race catalogue shows of each race, by the element's path.
CATALOGUE = [
    ("race_number", "RaceNumber"), ("surface", "Course/Surface/Value"), ("purse", "PurseUSA"), ("horses", "Starters/Horse/HorseName"),
    ("sires", "Starters/Horse/Sire/HorseName"), ("past_tracks", "Starters/PastPerformance/Track/TrackID"),
    ("scratches", "Scratch/Name"), ("wager_types", "WagerType"),
]


def catalog_from_paths(spark: SparkSession, tables_dir: str, paths: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per race of the card documents, with a column for every ``(column, path)`` the user lists."""
    columns = CATALOGUE if paths is None else paths
    found, unreadable = catalogue(Racing(spark, tables_dir).raw("card_files"), "Race", columns, {"num_horses": "Starters/Horse"})
    unreadable.write.mode("error").parquet(new_run_dir(spark, "card_catalogue") + "/unreadable")
    day = F.try_to_date(F.nullif(F.regexp_extract("source_file", r"(\d{8})", 1), F.lit("")), "yyyyMMdd")
    return found.select("source_file", "race_seq", day.alias("race_date"), "num_horses", *[name for name, _ in columns])


def resolve_race_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One race key for every race of the card and chart documents; the races of ambiguous keys are stored as a list."""
    ctx = Racing(spark, tables_dir)
    cards_ = card_document_races(ctx.raw("card_files")).select(
        F.lit("card").alias("kind"), "source_file", "race_seq", N.card_file_track("source_file").alias("track"),
        N.card_file_date("source_file").alias("race_date"), N.to_integer("race_number").alias("race_number"))
    charts_, _broken = chart_document_races(ctx.raw("chart_files"))
    charts_ = charts_.select(
        F.lit("chart").alias("kind"), "source_file", "race_seq", F.col("track_code").alias("track"),
        N.parse_date("race_date").alias("race_date"), N.to_integer("race._NUMBER").alias("race_number"))
    run = new_run_dir(spark, "race_ids")
    M.resolve_race_ids(cards_.unionByName(charts_)).write.mode("error").parquet(f"{run}/races")
    found = spark.read.parquet(f"{run}/races")
    found.where("claimed_id IS NOT NULL AND claims > 1").write.mode("error").parquet(f"{run}/ambiguous")
    return found.drop("claims")


def ingest_positional_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional card lines as typed scoring entries with ten past races."""
    return Racing(spark, tables_dir).scoring


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card file: races, starters loaded, rows rejected and duplicate rows, plus a total row.

    Rejected rows are stored as a table.  An empty load is an error.
    """
    run = cards.ingest_cards(spark, tables_dir)
    starters = Racing(spark, tables_dir).raw("card_starters")
    if run.entries.limit(1).count() == 0:
        raise RuntimeError(f"no card starters loaded from {tables_dir}")
    keyed = starters.select(
        "source_file", N.to_integer("race_number").alias("rn"),
        N.race_id(N.card_file_track("source_file"), N.card_file_date("source_file"),
                  N.to_integer("race_number")).alias("race_id"), "starter_seq")
    dup = starters.groupBy("source_file", A.row_digest(starters).alias("_row")).agg(F.count(F.lit(1)).alias("_c")).groupBy("source_file").agg(
        F.sum(F.col("_c") - 1).alias("duplicate_rows"))
    per = keyed.groupBy("source_file").agg(
        F.count_distinct(F.when(F.col("race_id").isNotNull(), F.col("rn"))).alias("races"),
        F.count_distinct(F.when(F.col("race_id").isNotNull(), F.struct("race_id", "starter_seq"))).alias("starters"),
        F.count_if(F.col("race_id").isNull()).alias("rejected"),
    ).join(dup, "source_file", "left")
    total = keyed.agg(
        F.count_distinct("race_id").alias("races"),
        F.count_distinct(F.when(F.col("race_id").isNotNull(), F.struct("race_id", "starter_seq"))).alias("starters"),
    )
    sums = per.agg(F.sum("rejected").alias("rejected"), F.sum("duplicate_rows").alias("duplicate_rows"))
    total_row = A.with_totals(total, sums).select(F.lit(None).cast("string").alias("source_file"), "*")
    cols = ["source_file", "races", "starters", "rejected", "duplicate_rows"]
    return per.select(*cols).unionByName(total_row.select(*cols)).select(
        "source_file", *[F.col(c).cast("long").alias(c) for c in cols[1:]])


def stage_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the entries stage by year with a description and column notes, reload and check it."""
    entries = Racing(spark, tables_dir).entries
    path = new_run_dir(spark, "entries_stage") + "/entries"
    notes = {c: cards.ENTRY_NOTES[c] for c in entries.columns}
    description = "Typed card entries, one row per race and slot, partitioned by race year."
    sinks.write_stage(entries.withColumn("year", F.year("race_date")), path, description, notes, ["year"])
    back, desc, got = sinks.read_stage(spark, path)
    back = back.select(*entries.columns)
    if desc != description or got != notes:
        raise RuntimeError("stage description or column notes did not survive the reload")
    if [(f.name, f.dataType) for f in back.schema.fields] != [(f.name, f.dataType) for f in entries.schema.fields]:
        raise RuntimeError("stage column types changed on reload")
    if not (entries.exceptAll(back).isEmpty() and back.exceptAll(entries).isEmpty()):
        raise RuntimeError("stage rows changed on reload")
    return back.select("race_id", "slot", "horse", "odds")


def export_probabilities_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race probabilities written as a sorted CSV with a header and read back with a declared schema."""
    probs = Racing(spark, tables_dir).probabilities
    path = new_run_dir(spark, "probabilities_csv") + "/probabilities"
    sinks.export_csv(probs, path, ["race_id", "slot"])
    schema = T.StructType([T.StructField("race_id", T.StringType()), T.StructField("slot", T.IntegerType()),
                           T.StructField("p_win", T.DoubleType()), T.StructField("p_place", T.DoubleType()),
                           T.StructField("p_show", T.DoubleType())])
    return sinks.read_csv(spark, path, schema)


def sample_draws(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """``n`` draw ids chosen by seeded hash order, shared by every starter, stored one folder per draw."""
    draws = Racing(spark, tables_dir).draws
    width = draws.agg(F.max(F.size("draws")).alias("w"))
    ids = width.select(F.explode(F.sequence(F.lit(1), F.col("w"))).alias("draw")).orderBy(
        F.xxhash64(F.col("draw"), F.lit(seed)), "draw").limit(n)
    chosen = ids.agg(F.sort_array(F.collect_list("draw")).alias("_ids"))
    picked = A.with_totals(draws, chosen).select(
        "race_id", "slot", F.inline(F.transform("_ids", lambda i: F.struct(
            i.cast("int").alias("draw"), F.get(F.col("draws"), i - 1).alias("score")))))
    path = new_run_dir(spark, "sampled_draws") + "/draws"
    picked.write.mode("error").partitionBy("draw").parquet(path)
    return spark.read.parquet(path).select("race_id", "slot", F.col("draw").cast("int").alias("draw"), "score")


# ---------------------------------------------------------------- normalisation

def normalize_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct card odds text as decimal odds and as a ratio."""
    s = Racing(spark, tables_dir).raw("card_starters").select(F.col("odds").alias("odds_raw")).distinct()
    return s.select("odds_raw", N.odds_decimal("odds_raw").alias("decimal"), N.odds_ratio("odds_raw").alias("ratio"))


def normalize_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct race distance text, trimmed, in furlongs and yards."""
    ctx = Racing(spark, tables_dir)
    a = ctx.raw("card_races").select(F.trim("distance_text").alias("distance_text"))
    b = ctx.raw("card_starters").select(F.explode("past_performances.distance").alias("d")).select(
        F.trim("d").alias("distance_text"))
    d = a.unionByName(b).distinct()
    f = N.distance_furlongs("distance_text")
    return d.select("distance_text", f.alias("furlongs"), (f * N.YARDS_PER_FURLONG).alias("yards"))


def normalize_race_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One race key from card files, chart fields and positional fields, and its parts read back."""
    ctx = Racing(spark, tables_dir)
    card = ctx.raw("card_races").select(
        F.lit("card").alias("source"), F.concat_ws("|", F.coalesce("source_file", F.lit("")),
                                                   F.coalesce("race_number", F.lit(""))).alias("raw"),
        N.race_id(N.card_file_track("source_file"), N.card_file_date("source_file"),
                  N.to_integer("race_number")).alias("race_id"))
    chart = ctx.raw("chart_races").select(
        F.lit("chart").alias("source"),
        F.concat_ws("|", F.coalesce("track_code", F.lit("")), F.coalesce("race_date", F.lit("")),
                    F.coalesce(F.col("race_number").cast("string"), F.lit(""))).alias("raw"),
        charts.chart_race_id().alias("race_id"))
    names = {1: "track", 2: "race_date", 3: "race_number"}
    first3 = P.parse_lines(ctx.lines, names, 3)
    lines = first3.select(
        F.lit("lines").alias("source"),
        F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ("track", "race_date", "race_number")]).alias("raw"),
        N.race_id(F.col("track"), N.parse_date("race_date"), N.to_integer("race_number")).alias("race_id"))
    keys = card.unionByName(chart).unionByName(lines).distinct()
    track, day, number = N.race_id_parts("race_id")
    return keys.select("source", "raw", "race_id", track.alias("track"), day.alias("race_date"), number.alias("race_number"))


def normalize_horse_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct chart horse name folded to its match key, with the dead-heat flag."""
    d = Racing(spark, tables_dir).raw("chart_entries").select("horse_name").distinct()
    return d.select("horse_name", N.horse_key("horse_name").alias("horse_key"), N.is_dead_heat("horse_name").alias("dead_heat"))


def normalize_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full chart names of jockeys and trainers, and surnames of positional card names."""
    ctx = Racing(spark, tables_dir)
    ce = ctx.raw("chart_entries")
    parts = []
    for role in ("jockey", "trainer"):
        parts.append(ce.select(F.lit(role).alias("role"), F.col(f"{role}_first").alias("first"),
                               F.col(f"{role}_middle").alias("middle"), F.col(f"{role}_last").alias("last")))
    chart = parts[0].unionByName(parts[1]).distinct().select(
        "role", "first", "middle", "last", N.full_name("first", "middle", "last").alias("full_name"),
        N.blank_to_null("last").alias("surname"))
    s = ctx.scoring
    csv = (s.select(F.lit("csv_trainer").alias("role"), F.col("trainer").alias("first"))
           .unionByName(s.select(F.lit("csv_jockey").alias("role"), F.col("jockey").alias("first")))
           .where(F.col("first").isNotNull()).distinct())
    csv = csv.select("role", "first", F.lit(None).cast("string").alias("middle"), F.lit(None).cast("string").alias("last"),
                     F.col("first").alias("full_name"), N.surname("first").alias("surname"))
    return chart.unionByName(csv)


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct past-race date text read as a date."""
    ctx = Racing(spark, tables_dir)
    a = ctx.raw("card_starters").select(F.explode("past_performances.race_date").alias("date_text"))
    f = ctx.positional_fields
    get = P.field_getter(f)
    b = f.select(F.explode(F.array(*[get(f"pp_date_{k}") for k in range(1, P.PAST_BLOCKS + 1)])).alias("date_text"))
    d = a.unionByName(b).where(N.blank_to_null("date_text").isNotNull()).distinct()
    return d.select("date_text", N.parse_date("date_text").alias("race_date"))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card race purse and race number as numbers, junk as NULL, raw text kept."""
    return C.coerce_card_numbers(Racing(spark, tables_dir).raw("card_races"))


# ---------------------------------------------------------------- the flagship and result checks

def top_three_finishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three finishers of every charted race; dead-heaters sharing a place all stay."""
    r = R.top_finishers(Racing(spark, tables_dir).results, 3)
    return r.select("race_id", "finish_position", "horse", "jockey", "trainer", "odds")


def check_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races whose results do not have exactly one winner."""
    return A.check_winners(Racing(spark, tables_dir).results)


def check_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required entry columns that are missing or hold NULLs."""
    required = ["race_id", "slot", "horse", "odds", "distance_f", "purse", "surface"]
    return C.check_contract(spark, Racing(spark, tables_dir).entries, required)


def profile_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of the numeric result columns."""
    cols = ["finish_position", "odds", "speed_rating", "lengths_back", "win_time"]
    return A.profile(Racing(spark, tables_dir).results, cols)


def approx_profile_starters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts and quartiles of card starter columns."""
    s = Racing(spark, tables_dir).raw("card_starters")
    return A.approx_profile(s, ["horse_name", "sire", "trainer_last"], ["weight_carried", "year_of_birth"])


def finish_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per finish position with races and mean entries per race."""
    return A.finish_distribution(Racing(spark, tables_dir).results)


def match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of matched races, entries, horses, scratches and dead heats between cards and charts."""
    ctx = Racing(spark, tables_dir)
    return A.match_report(ctx.labelled, ctx.results)


def select_races(spark: SparkSession, tables_dir: str, race_ids=None) -> DataFrame:
    """Result rows of the listed races (default: the earliest race day), in finishing order."""
    r = C.select_races(spark, Racing(spark, tables_dir).results, race_ids)
    return r.select("race_id", "slot", "horse", "finish_position")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows with a horse name, a finish position and odds."""
    return C.drop_incomplete(Racing(spark, tables_dir).results).select("race_id", "slot", "horse", "finish_position", "odds")


def fill_constants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries with NULLs filled by name rules."""
    e = Racing(spark, tables_dir).entries.select("race_id", "slot", "odds", "purse", "distance_f", "surface", "trainer")
    return C.fill_constants(e)


def impute_by_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing speed, lengths and odds filled with statistics fitted on training races only."""
    r = Racing(spark, tables_dir).results.select("race_id", "slot", "speed_rating", "lengths_back", "odds")
    train = r.where(N.race_id_parts("race_id")[1] < F.lit(TRAINING_CUTOFF).cast("date"))
    fitted = C.fit_imputer(train, {"speed_rating": "mean", "lengths_back": "median", "odds": "mode"})
    return C.apply_fill(r, fitted)


def replace_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds, lengths back and win time far outside the interquartile range replaced by the median."""
    r = Racing(spark, tables_dir).results.select("race_id", "slot", "odds", "lengths_back", "win_time")
    return C.replace_outliers(r, ["odds", "lengths_back", "win_time"], 3.0)


def recode_and_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface codes spelled out and lengths back capped at 100."""
    r = Racing(spark, tables_dir).results.select("race_id", "slot", "surface", "lengths_back")
    return C.recode_and_cap(r)


def dedupe_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One card entry per race and horse key, the lowest slot."""
    return C.dedupe_entries(Racing(spark, tables_dir).entries)


def horse_record(spark: SparkSession, tables_dir: str, horses=None) -> DataFrame:
    """Every charted race of the named horses (default: the horses of the first charted race)."""
    ctx = Racing(spark, tables_dir)
    if horses is None:
        first = ctx.results.agg(F.min("race_id").alias("race_id"))
        horses = ctx.results.join(first, "race_id", "left_semi").select(F.col("horse").alias("name"))
    return C.horse_record(spark, ctx.results, horses)


def label_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner flags and 3-2-1 finish points."""
    return C.label_outcomes(Racing(spark, tables_dir).results)


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank counts of every positional field and whether the field is kept."""
    ctx = Racing(spark, tables_dir)
    return C.blank_field_report(ctx.lines, ctx.column_map).select(
        F.col("column_number").cast("int").alias("column_number"), "column_name", "blank_rows", "kept")


# ---------------------------------------------------------------- matching

def label_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card entries with official finish and scratched flag, stored as the labelled table."""
    l = Racing(spark, tables_dir).labelled.select(
        "race_id", "slot", "horse", "horse_key", "finish_position", "dead_heat", "scratched")
    path = new_run_dir(spark, "labelled_entries") + "/labelled"
    l.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def match_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries left-joined to results on race and folded name, marked both or left_only."""
    ctx = Racing(spark, tables_dir)
    m, _unmatched = M.match_entries(ctx.entries, ctx.results)
    return m.select("race_id", "slot", "horse_key", "finish_position", "matched")


def unmatched_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card entries no result row matches."""
    ctx = Racing(spark, tables_dir)
    _m, unmatched = M.match_entries(ctx.entries, ctx.results)
    return unmatched.select("race_id", "slot", "horse_key", "finish_position", "matched")


def attach_race_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card race with its latest chart's purse, distance and track condition."""
    ctx = Racing(spark, tables_dir)
    return M.attach_race_conditions(ctx.entries, ctx.latest_chart_races)


def join_by_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw means joined to positional entries by race and slot, horse names put back."""
    ctx = Racing(spark, tables_dir)
    left = ctx.draws.select("race_id", "slot", R.mean_score(F.col("draws")).alias("pred"))
    right = ctx.scoring.select("race_id", "slot", "horse", "odds")
    return M.join_by_slot(left, right, "inner").select("race_id", "slot", "pred", "horse", "odds")


def apply_scratches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring entries with scratched odds removed and the real-starter flag; notices without an entry are stored."""
    out, unknown = Racing(spark, tables_dir).scratched_scoring
    unknown.write.mode("error").parquet(new_run_dir(spark, "unknown_scratches") + "/notices")
    return out.select("race_id", "slot", "odds", "real_starter")


def unknown_scratches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scratch notices naming a race or slot that no scoring entry has."""
    _out, unknown = Racing(spark, tables_dir).scratched_scoring
    return unknown


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense sorted ids of lower-cased training horse names."""
    return E.build_vocabulary(Racing(spark, tables_dir).raw("card_starters"), "horse_name", "horse")


def lookup_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring horse names mapped to training vocabulary ids, -1 when unseen."""
    ctx = Racing(spark, tables_dir)
    vocab = E.build_vocabulary(ctx.raw("card_starters"), "horse_name", "horse")
    return M.lookup_ids(ctx.scoring.select("race_id", "slot", "horse"), vocab).select("race_id", "slot", "horse_id")


# ---------------------------------------------------------------- reshaping and sets

def nest_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per card race with its starters in slot order."""
    return RS.nest_races(Racing(spark, tables_dir).entries)


def flatten_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per card starter and past race; starters without history kept once."""
    return RS.flatten_history(Racing(spark, tables_dir).entries_wide)


def widen_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recent past races as pp1 to pp5 columns."""
    return H.widen_history(Racing(spark, tables_dir).entries_wide)


def race_wide_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per charted race with per-slot odds and points for slots 1 to 14."""
    return RS.race_wide_frames(Racing(spark, tables_dir).labelled)


def unpivot_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positional past-race blocks back as rows."""
    return RS.unpivot_blocks(Racing(spark, tables_dir).positional_fields)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-born and positional-born entries appended by column name, duplicates kept."""
    ctx = Racing(spark, tables_dir)
    a = ctx.entries.withColumn("source", F.lit("card"))
    # Positional entries brought to the card schema first: absent card columns become NULL.
    b = RS.conform(ctx.scoring.drop("history"), ctx.entries.schema).withColumn("source", F.lit("lines"))
    return RS.union_batches(a, b).select("race_id", "slot", "source", "horse", "odds")


def entity_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Horse names and trainer surnames present on both the training and the scoring cards."""
    ctx = Racing(spark, tables_dir)
    return U.entity_overlap(ctx.raw("card_starters"), ctx.scoring)


def unseen_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring horse keys no training card carries."""
    ctx = Racing(spark, tables_dir)
    return U.unseen_entities(ctx.scoring, ctx.raw("card_starters"))


# ---------------------------------------------------------------- history features

def extract_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card starter's last five past races with call summaries."""
    h = Racing(spark, tables_dir).with_history
    return h.select("race_id", "slot", F.transform("history", lambda x: F.struct(
        *[x[f].alias(f) for f in H.HISTORY_FIELDS])).alias("history"))


def _feature(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(Racing(spark, tables_dir).with_history)
    job.__doc__ = fn.__doc__
    job.__name__ = fn.__name__
    return job


form_averages = _feature(H.form_averages)
past_win_rate = _feature(H.past_win_rate)
weighted_form = _feature(H.weighted_form)
distance_fit = _feature(H.distance_fit)
surface_fit = _feature(H.surface_fit)
usual_surface = _feature(H.usual_surface)
class_move = _feature(H.class_move)
field_adjusted_form = _feature(H.field_adjusted_form)
layoff_days = _feature(H.layoff_days)
closing_gain = _feature(H.closing_gain)


def last_n_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over the latest five dated races: mean finish, top-three count, mean speed and mean days since."""
    e = H.with_history(Racing(spark, tables_dir).entries_wide, n=5, order="date")
    return H.last_n_form(e)


def mount_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card jockey: past races of the horses they ride, mean finish and win share."""
    return A.mount_form(Racing(spark, tables_dir).raw("card_starters"))


def field_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field size, field strength and last finish, purse and post over their race means."""
    h = Racing(spark, tables_dir).with_history
    f = h.select("race_id", "slot", "purse", "post_position", H.mean_of(F.col("history"), "finish_pos").alias("mean_finish"),
                 F.get(F.col("history"), 0)["finish_pos"].alias("last_finish"))
    return W.field_context(f)


def number_starters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot by post position within the race, and the race's ordinal on its card."""
    return W.number_starters(Racing(spark, tables_dir).entries)


def connection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jockey and trainer starts and mean finish on earlier race days, per result row."""
    return A.connection_stats(Racing(spark, tables_dir).results)


def jockey_trainer_combo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts, wins and mean finish of each result row's jockey and trainer together on earlier race days."""
    return A.partnership_stats(Racing(spark, tables_dir).results)


def jockey_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jockey's win share on each result row, over all rows and over earlier days."""
    return A.jockey_win_rate(Racing(spark, tables_dir).results)


def favourite_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the lowest-odds starter wins or places."""
    return A.favourite_hit_rates(Racing(spark, tables_dir).results)


def odds_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width counts of final odds per outcome."""
    r = Racing(spark, tables_dir).results.withColumn(
        "outcome", F.when(F.col("finish_position") == 1, F.lit("win")).otherwise(F.lit("other")))
    return A.histogram(r, "odds", bins, "outcome").select(
        "outcome", F.col("bin").cast("int").alias("bin"), "lower", "upper", "rows")


def race_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per card race with chosen facts, its horses joined by semicolons and the horse count."""
    ctx = Racing(spark, tables_dir)
    races = ctx.raw("card_races").groupBy("source_file", "race_number").agg(
        F.max(F.struct("loaded_at", "race_type", "surface_code", "distance_text", "purse_usa", "grade")).alias("v"))
    s = ctx.raw("card_starters").select("source_file", "race_number", "starter_seq", F.trim("horse_name").alias("h"))
    # Every distinct name, placed at its first slot; the count is of distinct slots.
    first_seen = s.where(F.col("h").isNotNull()).groupBy("source_file", "race_number", "h").agg(
        F.min("starter_seq").alias("seq"))
    horses = first_seen.groupBy("source_file", "race_number").agg(
        F.sort_array(F.collect_list(F.struct("seq", "h"))).alias("hs"))
    counts = s.groupBy("source_file", "race_number").agg(F.count_distinct("starter_seq").alias("horse_count"))
    j = races.join(horses, ["source_file", "race_number"], "left").join(counts, ["source_file", "race_number"], "left")
    names = F.filter(F.transform("hs", lambda x: x["h"]), lambda v: v.isNotNull())
    return j.select(
        "source_file", "race_number", F.col("v.race_type").alias("race_type"), F.col("v.surface_code").alias("surface_code"),
        F.col("v.distance_text").alias("distance_text"), F.col("v.purse_usa").alias("purse_usa"),
        F.col("v.grade").alias("grade"),
        F.when(F.size(names) > 0, F.array_join(names, ";")).alias("horses"),
        F.coalesce("horse_count", F.lit(0)).cast("long").alias("horse_count"))


# ---------------------------------------------------------------- encoding

def one_hot_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface indicators fitted on the training cards and applied to the scoring cards."""
    ctx = Racing(spark, tables_dir)
    cats = E.fit_categories(ctx.entries, "surface")
    out = E.one_hot(ctx.scoring.select("race_id", "slot", "surface"), "surface", cats)
    return out.drop("surface")


def sparse_name_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of each scoring starter's horse, jockey and trainer names among all names of the training cards."""
    ctx = Racing(spark, tables_dir)
    places = E.name_places(ctx.raw("card_starters"), ["horse_name", "jockey_last", "trainer_last"])
    starters = ctx.scoring_wide.select("source_file", "line_number", "race_id", "slot", F.col("horse").alias("horse_name"),
                                       N.surname("jockey").alias("jockey_last"), N.surname("trainer").alias("trainer_last"))
    return E.sparse_names(starters, places, ["source_file", "line_number", "race_id", "slot"]).select("race_id", "slot", "width", "ones")


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring odds and purse z-scored with training mean and sample deviation."""
    ctx = Racing(spark, tables_dir)
    m = E.fit_moments(ctx.entries, ["odds", "purse"], ddof=1)
    s = ctx.scoring_wide.select("race_id", "slot", "odds", "purse")
    return E.standardize(s, m).select("race_id", "slot", "odds_z", "purse_z")


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring odds and weight scaled to the training range."""
    ctx = Racing(spark, tables_dir)
    r = E.fit_ranges(ctx.entries, ["odds", "weight"])
    s = ctx.scoring_wide.select("race_id", "slot", "odds", "weight")
    return E.min_max_scale(s, r).select("race_id", "slot", "odds_scaled", "weight_scaled")


def split_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the labelled entries keeping whole races together."""
    l = Racing(spark, tables_dir).labelled.select("race_id", "slot")
    return E.split_rows(l, (0.8, 0.2), ("train", "test"), seed, "race_id")


# ---------------------------------------------------------------- draws, probabilities and bets

def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled starters split 80 to 20 with the same share of winners on both sides."""
    finished = Racing(spark, tables_dir).labelled.where(F.col("finish_position").isNotNull())
    return E.stratified_split(finished.select("race_id", "slot", (F.col("finish_position") == 1).alias("won")), "won")


def race_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win, place and show shares per starter, stored and exported as CSV."""
    probs = Racing(spark, tables_dir).probabilities
    run = new_run_dir(spark, "race_probabilities")
    probs.write.mode("error").parquet(f"{run}/probabilities")
    back = spark.read.parquet(f"{run}/probabilities")
    sinks.export_csv(back, f"{run}/probabilities_csv", ["race_id", "slot"])
    return back


def podium_per_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, second and third slot of each race in each draw."""
    return R.podium_per_draw(Racing(spark, tables_dir).raw("model_draws"))


def summarize_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, population deviation and a 5 to 95 percent interval of each starter's draws."""
    return R.summarize_draws(Racing(spark, tables_dir).draws)


def rank_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starters ranked within each race by mean draw, ties sharing the lowest rank."""
    d = Racing(spark, tables_dir).draws.select("race_id", "slot", R.mean_score(F.col("draws")).alias("score"))
    return R.rank_predictions(d, "score")


def inverse_finish_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win probability from the predicted finish rank as normalised inverse finish."""
    ranked = rank_predictions(spark, tables_dir)
    return R.inverse_finish_probability(ranked, "rank").select("race_id", "slot", "p")


def softmax_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax of mean draws within each race."""
    d = Racing(spark, tables_dir).draws.select("race_id", "slot", R.mean_score(F.col("draws")).alias("score"))
    return R.softmax_probability(d, "score").select("race_id", "slot", "p")


def top_picks(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The best ``k`` starters of each scoring race by win probability with their draw interval."""
    ctx = Racing(spark, tables_dir)
    p = ctx.probabilities.join(R.summarize_draws(ctx.draws).select("race_id", "slot", "lo", "hi"), ["race_id", "slot"], "left")
    t = R.top_per_race(p, [F.col("p_win").desc(), F.col("slot").asc()], k, "pick")
    return t.select("race_id", F.col("pick").cast("int").alias("pick"), "slot", "p_win", "lo", "hi")


def leaderboard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest win probabilities over all scoring races."""
    return R.leaderboard(Racing(spark, tables_dir).probabilities.select("race_id", "slot", "p_win"), "p_win", k)


def kelly_stakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kelly stake fraction for every scoring starter."""
    s = B.kelly_stakes(Racing(spark, tables_dir).stake_inputs)
    return s.select("race_id", "slot", "odds", "p_win", "kelly")


def kelly_bet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring race the best Kelly bet or a no-bet row, stored as the bets table."""
    ctx = Racing(spark, tables_dir)
    bets = B.best_bets(B.kelly_stakes(ctx.stake_inputs))
    run = new_run_dir(spark, "kelly_bets")
    bets.write.mode("error").parquet(f"{run}/bets")
    _out, unknown = ctx.scratched_scoring
    unknown.write.mode("error").parquet(f"{run}/unknown_scratches")
    return spark.read.parquet(f"{run}/bets")


def market_vs_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring race: the market favourite and the model's best real starter."""
    ctx = Racing(spark, tables_dir)
    scratched, _unknown = ctx.scratched_scoring
    scores = ctx.draws.select("race_id", "slot", R.mean_score(F.col("draws")).alias("score"))
    s = scratched.select("race_id", "slot", "odds", "real_starter").join(scores, ["race_id", "slot"], "left")
    return A.market_vs_model(s)


# ---------------------------------------------------------------- evaluation of naive and market forecasts

def _finish_pairs(ctx: Racing) -> DataFrame:
    form = H.form_averages(ctx.with_history).select("race_id", "slot", F.col("mean_finish").alias("pred"))
    lab = ctx.labelled.select("race_id", "slot", F.col("finish_position").alias("actual"))
    return form.join(lab, ["race_id", "slot"]).where(F.col("pred").isNotNull() & F.col("actual").isNotNull())


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R squared of mean past finish against the official finish."""
    return V.regression_metrics(_finish_pairs(Racing(spark, tables_dir)))


def position_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of starters whose rounded, clipped mean past finish equals the official finish."""
    return V.position_accuracy(_finish_pairs(Racing(spark, tables_dir)))


def rank_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman correlation of mean past finish and official finish."""
    return V.rank_correlation(_finish_pairs(Racing(spark, tables_dir)))


def _market_scores(ctx: Racing) -> DataFrame:
    r = ctx.results.where(F.col("odds").isNotNull())
    return r.select("race_id", "slot", (1 / (F.col("odds") + 1)).alias("score"),
                    F.coalesce(F.col("finish_position") == 1, F.lit(False)).alias("actual"))


def classification_metrics(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and rates of the market's win call."""
    return V.classification_metrics(_market_scores(Racing(spark, tables_dir)), threshold=threshold)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points and area of the market's implied win probability."""
    return V.roc_curve(_market_scores(Racing(spark, tables_dir)))


def top_k_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of the market's and the actual top one and top three."""
    return V.top_k_accuracy(Racing(spark, tables_dir).results, (1, 3))


def rows_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One training text per result row with its target text."""
    fields = [("Horse", "horse", False), ("Jockey", "jockey", False), ("Trainer", "trainer", False),
              ("Odds", "odds", True), ("Distance", "distance", True), ("Surface", "surface", False)]
    targets = [("Finish", "finish_position", True), ("Speed", "speed_rating", True), ("Time", "win_time", True)]
    return X.rows_to_text(Racing(spark, tables_dir).results, fields, targets)


def heuristic_win_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model-free win score with a band, per scoring entry."""
    return X.heuristic_win_score(Racing(spark, tables_dir).scoring)


# ---------------------------------------------------------------- streaming

def _streamed_charts(spark: SparkSession, tables_dir: str) -> str:
    """Streams all chart entries into a fresh results store and returns its folder.

    A batch takes a file for each task slot: smaller ones would leave most of the cluster idle, batch after batch.
    """
    from furlong.streaming.charts import start_chart_stream
    run = new_run_dir(spark, "chart_stream")
    q = start_chart_stream(spark, f"{tables_dir.rstrip('/')}/chart_entries*.parquet", f"{run}/results", f"{run}/checkpoint",
                           files_per_batch=spark.sparkContext.defaultParallelism)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"chart stream failed: {q.exception()}")
    return f"{run}/results"


def stream_result_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart entries ingested as a stream and merged into a results table; the final table."""
    from furlong.streaming.charts import read_stream_results
    return read_stream_results(spark, _streamed_charts(spark, tables_dir))


def compact_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the streamed results store into the rows that count, and report per race what that replaced."""
    from furlong.streaming.charts import compact, read_stream_results, version_report
    store = _streamed_charts(spark, tables_dir)
    compact(spark, store)
    return version_report(Racing(spark, tables_dir).raw("chart_entries"), read_stream_results(spark, store))
