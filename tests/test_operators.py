"""Operators on small rows built here, odd rows included, checked by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.operators import betting as B
from furlong.operators import encode as E
from furlong.operators import history as H
from furlong.operators import ranking as R
from furlong.sources.schemas import PAST_PERFORMANCE

HIST_SCHEMA = T.StructType([
    T.StructField("race_id", T.StringType()), T.StructField("slot", T.IntegerType()),
    T.StructField("race_date", T.DateType()), T.StructField("surface", T.StringType()),
    T.StructField("distance_f", T.DoubleType()), T.StructField("purse", T.DoubleType()),
    T.StructField("past_performances", T.ArrayType(PAST_PERFORMANCE)),
])


def pp(finish, surface="D", date="2024-01-01", calls=None, starters=10, distance="6F", purse=20000.0, speed=80):
    """A past race; ``finish=None`` means the horse did not start."""
    start = None if finish is None else (finish, speed, "Jock", "Train", calls or [])
    return (date, "ZZ", 1, starters, surface, distance, purse, start)


def history_frame(spark, rows):
    df = spark.createDataFrame(rows, HIST_SCHEMA)
    return H.with_history(df)


def test_win_rate_and_weighted_form(spark):
    rows = [("R1", 1, dt.date(2024, 2, 1), "D", 6.0, 30000.0, [pp(3), pp(3), pp(1), pp(6), pp(1)]),
            ("R1", 2, dt.date(2024, 2, 1), "D", 6.0, 30000.0, [pp(2), pp(4)]),
            ("R1", 3, dt.date(2024, 2, 1), "D", 6.0, 30000.0, []),
            ("R1", 4, dt.date(2024, 2, 1), "D", 6.0, 30000.0, [pp(None), pp(0)])]
    h = history_frame(spark, rows)
    wr = {r.slot: r.win_rate for r in H.past_win_rate(h).collect()}
    assert wr == {1: pytest.approx(0.4), 2: 0.0, 3: 0.0, 4: 0.0}
    wf = {r.slot: r.weighted_finish for r in H.weighted_form(h).collect()}
    assert wf[2] == pytest.approx(2.0)
    assert wf[1] == pytest.approx(0.4 * 3 + 0.3 * 3 + 0.2 * 1 + 0.1 * 6)
    assert wf[3] == 0.0


def test_surface_fit_and_usual_surface(spark):
    rows = [("R1", 1, dt.date(2024, 2, 1), "D", 6.0, 30000.0, [pp(1, "D"), pp(1, "T"), pp(5, "d")]),
            ("R1", 2, dt.date(2024, 2, 1), "D", 6.0, 30000.0, [pp(2, "T"), pp(2, "D")]),
            ("R1", 3, dt.date(2024, 2, 1), "D", 6.0, 30000.0, [])]
    h = history_frame(spark, rows)
    sf = {r.slot: (r.starts_on_surface, r.surface_win_rate) for r in H.surface_fit(h).collect()}
    assert sf[1] == (2, pytest.approx(1 / 3))
    assert sf[3] == (0, 0.0)
    us = {r.slot: (r.usual_surface, r.first_surface) for r in H.usual_surface(h).collect()}
    assert us == {1: ("D", "D"), 2: ("D", "T"), 3: ("Unknown", "Unknown")}


def test_closing_gain_uses_last_printed_call(spark):
    calls = [("S", 4, 3.0, "Y"), ("1", 3, 2.0, "Y"), ("2", 2, 1.0, "N"), ("F", 1, 0.0, "Y")]
    rows = [("R1", 1, dt.date(2024, 2, 1), "D", 6.0, 30000.0, [pp(1, calls=calls)])]
    h = history_frame(spark, rows)
    el = h.select(F.col("history")[0].alias("e")).first().e
    assert (el.start_pos, el.last_call_pos, el.lengths_last_call, el.lengths_finish) == (4, 3, 2.0, 0.0)
    assert H.closing_gain(h).first().closing_gain == pytest.approx(2.0)


def test_kelly_fraction_examples(spark):
    df = spark.createDataFrame([(2.5, 0.55725), (1.8, 0.372625), (None, 0.5), (1.0, 0.9), (0.5, 0.9)],
                               "odds double, p double")
    got = [r.k for r in df.select(B.kelly_fraction(F.col("p"), F.col("odds")).alias("k")).collect()]
    assert got == pytest.approx([0.262083, 0.0, 0.0, 0.0, 0.0], abs=1e-6)


def test_race_probabilities_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for race in ("R1", "R2"):
        for slot in range(1, 7):
            draws = [None if rng.random() < 0.05 else round(rng.uniform(-1, 3), 1) for _ in range(40)]
            rows.append((race, slot, draws))
    rows.append(rows[0])  # a copied row must count once
    df = spark.createDataFrame(rows, "race_id string, slot int, draws array<double>")
    got = {(r.race_id, r.slot): (r.p_win, r.p_place, r.p_show) for r in R.race_probabilities(df).collect()}
    for race in ("R1", "R2"):
        starters = {s: d for (rc, s, d) in rows if rc == race}
        places = {s: [0, 0, 0] for s in starters}
        for i in range(40):
            order = sorted((s for s in starters if (starters[s][i] or 0) > 0), key=lambda s: (-starters[s][i], s))
            for k, s in enumerate(order[:3]):
                for j in range(k, 3):
                    places[s][j] += 1
        for s, (w, p, sh) in places.items():
            assert got[(race, s)] == pytest.approx((w / 40, p / 40, sh / 40))
    assert len(got) == 12


def test_rank_and_inverse_finish(spark):
    df = spark.createDataFrame([("R", 1, [3.0]), ("R", 2, [1.5]), ("R", 3, [1.5, None]), ("R", 4, [None])],
                               "race_id string, slot int, draws array<double>")
    scored = df.select("race_id", "slot", R.mean_score(F.col("draws")).alias("score"))
    ranks = {r.slot: r.rank for r in R.rank_predictions(scored).collect()}
    assert ranks == {1: 1, 2: 2, 3: 2, 4: 4}
    fin = spark.createDataFrame([("R", 1, 1), ("R", 2, 2), ("R", 3, 4)], "race_id string, slot int, rank int")
    p = {r.slot: r.p for r in R.inverse_finish_probability(fin).collect()}
    assert p == pytest.approx({1: 4 / 7, 2: 2 / 7, 3: 1 / 7})


def test_softmax_is_per_race_and_overflow_safe(spark):
    df = spark.createDataFrame([("A", 1, 1000.0), ("A", 2, 999.0), ("B", 1, 0.0), ("B", 2, None)],
                               "race_id string, slot int, score double")
    p = {(r.race_id, r.slot): r.p for r in R.softmax_probability(df).collect()}
    e = math.exp(-1)
    assert p[("A", 1)] == pytest.approx(1 / (1 + e))
    assert p[("B", 1)] == pytest.approx(1.0)
    assert p[("B", 2)] is None


def test_split_rows_keeps_races_together_and_ignores_partitioning(spark):
    df = spark.range(20000).select(F.concat(F.lit("R"), (F.col("id") % 5000).cast("string")).alias("race_id"),
                                   F.col("id").cast("int").alias("slot"))
    a = E.split_rows(df, seed=3).repartition(7)
    b = E.split_rows(df.repartition(3), seed=3)
    per_race = a.groupBy("race_id").agg(F.count_distinct("split").alias("n"))
    assert per_race.where("n > 1").count() == 0
    assert a.exceptAll(b).count() == 0
    share = a.select("race_id", "split").distinct().where("split = 'train'").count() / 5000
    assert abs(share - 0.8) <= 0.02


def test_conform_renames_adds_and_casts(spark):
    from furlong.operators.reshape import conform
    df = spark.createDataFrame([("R", "3", "Kite")], "race_id string, post string, name string")
    target = T.StructType([T.StructField("race_id", T.StringType()), T.StructField("slot", T.IntegerType()),
                           T.StructField("horse", T.StringType()), T.StructField("odds", T.DoubleType())])
    out = conform(df, target, renames={"post": "slot", "name": "horse"}, defaults={"odds": 999.0})
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in target.fields]
    assert out.first() == ("R", 3, "Kite", 999.0)


def test_shared_features_keeps_wanted_order_and_lists_one_sided(spark):
    train = spark.createDataFrame([(1.0, 2, "D", 3.0, 1.0)], "odds double, weight int, surface string, purse double, label double")
    score = spark.createDataFrame([(1.0, 2.0, "D", "x")], "odds double, weight double, surface string, purse string")
    shared, one_sided = E.shared_features(train, score, ["weight", "purse", "odds", "surface", "label", "speed"])
    assert shared == ["weight", "odds"]
    assert one_sided == ["purse", "surface", "speed"]


def test_stage_round_trip_keeps_notes_even_when_empty(spark, tmp_path):
    from furlong.sources.sinks import read_stage, write_stage
    df = spark.createDataFrame([("R", 1, 2024)], "race_id string, slot int, year int")
    for name, rows in (("full", df), ("empty", df.limit(0))):
        path = str(tmp_path / name)
        write_stage(rows, path, "made-up stage", {"slot": "starter order"}, ["year"])
        back, desc, notes = read_stage(spark, path)
        assert desc == "made-up stage" and notes == {"slot": "starter order"}
        assert back.count() == rows.count()
        assert [f.name for f in back.schema.fields] == ["race_id", "slot", "year"]
