"""Rankings in both directions, unreadable card lines, placings, bets and splits, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from furlong.operators import outcomes as O
from furlong.operators.encode import stratified_split
from furlong.operators.ranking import race_probabilities
from furlong.plans import learning
from furlong.sources.positional import mapped_fields, positional_entries

PLACINGS = "race_id string, slot int, won boolean, payoff double"


@pytest.mark.parametrize("lowest_wins", [False, True])
def test_probabilities_match_counting(spark, lowest_wins):
    rng = random.Random(4)
    values = [None, -1.0, 0.0, 1.0, 2.0, 2.5, 3.0]
    rows = [(race, slot, [rng.choice(values) for _ in range(30)]) for race in ("A", "B") for slot in range(1, 7)]
    got = {(r.race_id, r.slot): (r.p_win, r.p_place, r.p_show) for r in race_probabilities(
        spark.createDataFrame(rows, "race_id string, slot int, draws array<double>"), lowest_wins).collect()}
    counts = {k: Counter() for k in got}
    for race in ("A", "B"):
        for i in range(30):
            field = [(d[i], slot) for r, slot, d in rows if r == race and d[i] is not None and (lowest_wins or d[i] > 0)]
            for place, (_, slot) in enumerate(sorted(field, key=lambda x: (x[0] if lowest_wins else -x[0], x[1]))):
                counts[race, slot].update(range(place, 3))
    assert got == {k: pytest.approx(tuple(c[i] / 30 for i in range(3))) for k, c in counts.items()}


def test_card_lines_without_a_usable_key_stay(spark):
    names = ["track", "race_date", "race_number", "post_position", "horse_name"]
    columns = spark.createDataFrame([*enumerate(names, 1), (None, None)], "column_number long, header_name string")
    lines = ["ZZA,20240301,1,1,One", "ZZA,20240301,1,1,Same slot", "ZZA,20240301,1,x,No slot", "ZZA,someday,1,3,No day", ""]
    cards = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "source_file string, line_number long, line string")
    got = {(r.horse, r.race_id, r.slot) for r in positional_entries(mapped_fields(cards, columns)).collect()}
    race = "ZZA-2024-03-01-R01"
    assert got == {("One", race, 1), ("Same slot", race, 1), ("No slot", race, None), ("No day", None, 3), (None, None, None)}


def test_placings_take_the_latest_chart(spark):
    old, new = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 9)
    rows = [("ZZA", "2024-03-01", 1, 1, 1, 9.0, old), ("ZZA", "2024-03-01", 1, 1, 2, None, new),
            ("ZZA", "2024-03-01", 1, 2, 1, 7.0, new), ("ZZA", "2024-03-01", 1, 2, 1, 7.0, new), ("zza ", "2024-03-01", 1, 3, None, None, new)]
    got = O.latest_placings(spark.createDataFrame(
        rows, "track_code string, race_date string, race_number long, post_pos long, official_fin long, win_payoff double, loaded_at timestamp_ntz"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("ZZA-2024-03-01-R01", 1, False, None), ("ZZA-2024-03-01-R01", 2, True, 7.0), ("ZZA-2024-03-01-R01", 3, None, None)]


def test_bets_settle_by_outcome(spark):
    bets = spark.createDataFrame([(r, 1, 5.0, 0.2) for r in ("won", "unpaid", "lost", "refunded", "unknown", "later")],
                                 "race_id string, slot int, odds double, kelly double")
    placings = spark.createDataFrame([("won", 1, True, 12.0), ("unpaid", 1, True, None), ("lost", 1, False, None),
                                      ("refunded", 2, True, 4.0), ("unknown", 1, None, None)], PLACINGS)
    got = {r.race_id: (r.outcome, r.payoff, r.profit) for r in O.settle(bets, placings).collect()}
    assert got == {"won": ("won", 12.0, pytest.approx(1.0)), "unpaid": ("won", None, pytest.approx(0.8)), "lost": ("lost", None, -0.2),
                   "refunded": ("refunded", None, 0.0), "unknown": ("open", None, None), "later": ("open", None, None)}


def test_late_scratch_notices_do_not_count(spark):
    noon = dt.datetime(2024, 3, 1, 12)
    races = spark.createDataFrame([("ZZA", "2024-03-01", 1, noon), ("ZZA", "2024-03-01", 2, None)],
                                  "track_code string, race_date string, race_number long, post_time timestamp_ntz")
    notices = spark.createDataFrame([("ZZA", "20240301", n, s, noon + dt.timedelta(minutes=m)) for n, s, m in
                                     ((1, 1, -5), (1, 2, 0), (2, 3, 60), (3, 4, 60))],
                                    "track_code string, race_date string, race_number int, starter_number int, noted_at timestamp_ntz")
    assert sorted(r.starter_number for r in O.timely_notices(notices, races).collect()) == [1, 3, 4]


def test_stratified_split_keeps_shares_and_depends_on_rows_and_seed_only(spark):
    rows = spark.range(1003).select(F.concat(F.lit("R"), F.col("id")).alias("race_id"), F.lit(1).alias("slot"), (F.col("id") % 7 == 0).alias("won"))
    test = lambda df, seed=42: {r.race_id for r in stratified_split(df, "won", seed=seed).where("split = 'test'").collect()}
    chosen = test(rows)
    winners = {f"R{i}" for i in range(0, 1003, 7)}
    assert abs(len(chosen & winners) - 0.2 * len(winners)) < 1 and abs(len(chosen - winners) - 0.2 * (1003 - len(winners))) < 1
    assert chosen == test(rows.repartition(5, "race_id").orderBy(F.desc("race_id"))) and chosen != test(rows, 7)


def test_model_leads_to_bets(spark, small_dir):
    rows = learning.model_to_bets(spark, small_dir).collect()
    races = {}
    for r in rows:
        assert r.p_win <= r.p_place <= r.p_show and (r.real_starter or r.p_show == r.kelly == 0)
        races.setdefault(r.race_id, []).append(r)
    for field in races.values():
        real = [r for r in field if r.real_starter]
        if len(real) >= 3:
            assert [sum(r[c] for r in real) for c in ("p_win", "p_place", "p_show")] == pytest.approx([1, 2, 3])
        best = sorted(real, key=lambda r: (-r.p_win, r.slot))[:3]
        assert [r.likely_rank for r in best] == list(range(1, len(best) + 1))
        assert sum(r.best_bet for r in field) == (max(r.kelly for r in field) > 0)
