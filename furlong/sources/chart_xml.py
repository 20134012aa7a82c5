"""Result-chart XML documents to typed finisher rows, with reports of what cannot be read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions import normalize as N

PERSON = "STRUCT<FIRST_NAME: STRING, MIDDLE_NAME: STRING, LAST_NAME: STRING>"
ENTRY = (f"STRUCT<NAME: STRING, n: STRING, PROGRAM_NUM: STRING, POST_POS: STRING, OFFICIAL_FIN: STRING, SPEED_RATING: STRING, "
         f"DOLLAR_ODDS: STRING, WIN_PAYOFF: STRING, JOCKEY: {PERSON}, TRAINER: {PERSON}, "
         "POINT_OF_CALL: ARRAY<STRUCT<_WHICH: STRING, LENGTHS: STRING>>>")
RACE = ("STRUCT<_NUMBER: STRING, TYPE: STRING, SURFACE: STRING, TRK_COND: STRING, DISTANCE: STRING, PURSE: STRING, "
        f"WIN_TIME: STRING, ENTRY: ARRAY<{ENTRY}>>")
CHART = f"_RACE_DATE STRING, TRACK STRUCT<CODE: STRING>, RACE ARRAY<{RACE}>, _broken STRING"
XML_OPTIONS = {"rowTag": "CHART", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"}


@dataclass
class ChartDocuments:
    """Finisher rows, and the documents and races that gave none (``source_file``, ``race_seq``, ``reason``)."""

    rows: DataFrame
    unreadable: DataFrame


def _text(path: str, name: str) -> Column:
    return N.blank_to_null(path).alias(name)


def chart_document_races(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every race of the well-formed documents with its track, date and place (``race_seq``), and the other documents."""
    parsed = files.distinct().select("source_file", F.inline(F.array(F.from_xml("content", CHART, XML_OPTIONS))))
    broken = F.col("_broken").isNotNull() | F.col("RACE").isNull() & F.col("TRACK").isNull() & F.col("_RACE_DATE").isNull()
    races = parsed.where(~broken).select("source_file", _text("TRACK.CODE", "track_code"), _text("_RACE_DATE", "race_date"),
                                         F.posexplode("RACE").alias("_at", "race")).withColumn("race_seq", F.col("_at") + 1)
    return races, parsed.where(broken).select("source_file", F.lit("document is not well-formed").alias("reason"))


def read_chart_documents(files: DataFrame) -> ChartDocuments:
    """Reads one XML document per row of ``files(source_file, content)``.

    A document that is not well-formed is reported, and so is a race without a whole number; all
    else is kept.  Absent and blank elements, and text in a numeric place, are NULL.  Repeated rows
    count once.
    """
    races, broken = chart_document_races(files)
    number = N.to_integer("race._NUMBER")
    unreadable = broken.select("source_file", F.lit(None).cast("int").alias("race_seq"), "reason").unionByName(
        races.where(number.isNull()).select("source_file", "race_seq", F.lit("race has no whole number").alias("reason")))
    entries = races.where(number.isNotNull()).select("*", F.posexplode("race.ENTRY").alias("_place", "e"))
    calls = F.transform("e.POINT_OF_CALL", lambda p: F.struct(N.blank_to_null(p["_WHICH"]).alias("which"),
                                                              N.to_number(p["LENGTHS"]).alias("lengths")))
    people = [_text(f"e.{who.upper()}.{part.upper()}_NAME", f"{who}_{part}")
              for who in ("jockey", "trainer") for part in ("first", "middle", "last")]
    rows = entries.select(
        "source_file", "race_seq", (F.col("_place") + 1).alias("entry_seq"), "track_code", "race_date",
        number.alias("race_number"), _text("race.TYPE", "race_type"), _text("race.SURFACE", "surface"),
        _text("race.TRK_COND", "track_condition"), N.to_number("race.DISTANCE").alias("distance"),
        N.to_number("race.PURSE").alias("purse"), N.to_number("race.WIN_TIME").alias("win_time"),
        N.blank_to_null(F.coalesce("e.NAME", "e.n")).alias("horse_name"), _text("e.PROGRAM_NUM", "program_num"),
        N.to_integer("e.POST_POS").alias("post_pos"), N.to_integer("e.OFFICIAL_FIN").alias("official_fin"),
        N.to_integer("e.SPEED_RATING").alias("speed_rating"), N.to_number("e.DOLLAR_ODDS").alias("dollar_odds"),
        N.to_number("e.WIN_PAYOFF").alias("win_payoff"), *people,
        F.coalesce(calls, F.array().cast("array<struct<which:string,lengths:double>>")).alias("points_of_call"))
    return ChartDocuments(rows, unreadable)
