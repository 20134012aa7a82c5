"""Reading racing text: odds, distances, dates, race keys, horse and people names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from furlong.functions import normalize as N


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_odds(spark):
    texts = ["6/1", "8/5", "5-2", "4.00", " 5/2 ", "0", "1/0", "SCR", "", None, "abc", "3/0.5"]
    dec = _one(spark, texts, N.odds_decimal)
    ratio = _one(spark, texts, N.odds_ratio)
    assert dec == pytest.approx([7.0, 2.6, 3.5, 4.0, 3.5, None, None, None, None, None, None, 7.0], nan_ok=False)
    assert ratio == pytest.approx([6.0, 1.6, 2.5, 4.0, 2.5, None, None, None, None, None, None, 6.0])


def test_distances(spark):
    texts = ["6F", "5 1/2f", "1 1/16M", "1m 70y", "1M", "440y", "6", "", None, "7 1/2F", "1 1/0m"]
    got = _one(spark, texts, N.distance_furlongs)
    assert got == [6.0, 5.5, 8.5, 8.0, 8.0, None, None, None, None, 7.5, None]


def test_dates(spark):
    texts = ["2024-03-01", "2024-03-01+00:00", "2024-03-01T00:00:00", "20240301", "2024-3-1", "junk", None]
    got = _one(spark, texts, N.parse_date)
    d = dt.date(2024, 3, 1)
    assert got == [d, d, d, d, None, None, None]


def test_race_id_and_parts(spark):
    df = spark.createDataFrame([("SIMD20240301zz_USA.xml", "1"), ("SIMD20240301ZZ_USA.xml", " "),
                                ("bad.xml", "2")], "f string, n string")
    rid = N.race_id(N.card_file_track("f"), N.card_file_date("f"), N.to_integer("n"))
    rows = df.select(rid.alias("rid")).collect()
    assert [r.rid for r in rows] == ["ZZ-2024-03-01-R01", None, None]
    t, d, n = N.race_id_parts(F.lit("ZZ-2024-03-01-R01"))
    back = spark.range(1).select(t.alias("t"), d.alias("d"), n.alias("n")).first()
    assert (back.t, back.d, back.n) == ("ZZ", dt.date(2024, 3, 1), 1)


def test_horse_key_folds_case_space_apostrophes_and_dead_heat(spark):
    # Made-up horse names.
    names = ["DH-Blue  Kite", "blue kite", "Red Fern (IRE)", "O’Malley’s Dream", "o'malley's   dream ",
             "Café Noir", "dh-dh-x"]
    keys = _one(spark, names, N.horse_key)
    heats = _one(spark, names, N.is_dead_heat)
    assert keys == ["blue kite", "blue kite", "red fern ire", "o'malley's dream", "o'malley's dream", "caf noir", "dhx"]
    assert heats == [True, False, False, False, False, False, True]
    again = _one(spark, keys, N.horse_key)
    assert again == keys


def test_people(spark):
    df = spark.createDataFrame([("Ana", "", "Ruiz"), (" Ana ", None, "Ruiz"), ("", None, "")], "a string, b string, c string")
    assert [r[0] for r in df.select(N.full_name("a", "b", "c")).collect()] == ["Ana Ruiz", "Ana Ruiz", None]
    assert _one(spark, ["Ruiz, Ana", "Ruiz Ana", " Ruiz ", "", None], N.surname) == ["Ruiz", "Ruiz", "Ruiz", None, None]


def test_numbers(spark):
    assert _one(spark, ["45000", "45000.00", " 7 ", "", "nan", "Infinity", "1e5", None], N.to_number) == [
        45000.0, 45000.0, 7.0, None, None, None, None, None]
    assert _one(spark, ["3", " 12 ", "3.0", "", "x"], N.to_integer) == [3, 12, None, None, None]
