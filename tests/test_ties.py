"""Rows that differ only where the test tables never do: late tie columns, high slots and unreadable notices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furlong.operators import match as M
from furlong.operators.reshape import race_wide_frames
from furlong.sources.charts import entry_rows, latest_versions
from furlong.sources.schemas import RAW_TABLES


def _entries(spark, *rows):
    """Chart entries of one made-up race; what a row leaves out is equal in all of them."""
    base = {"track_code": "ZZA", "race_date": "2024-01-02", "race_number": 1, "entry_seq": 1, "horse_name": "Ann", "official_fin": 1,
            "loaded_at": dt.datetime(2024, 1, 3), "points_of_call": []}
    schema = RAW_TABLES["chart_entries"]
    return spark.createDataFrame([tuple({**base, **r}.get(c) for c in schema.names) for r in rows], schema)


def test_rows_that_differ_in_payoff_only_give_one_result(spark):
    rows = [{"win_payoff": 9.0}, {"win_payoff": 5.0}, {"win_payoff": None}]
    for order in (rows, rows[::-1]):
        found = latest_versions(entry_rows(_entries(spark, *order).coalesce(1))).collect()
        assert [r.win_payoff for r in found] == [5.0]


def test_race_with_high_slots_only_keeps_its_row(spark):
    rows = [("A", 15, 2.5, 1), ("B", 1, 3.0, 2), ("B", 16, 4.0, 1)]
    labelled = spark.createDataFrame(rows, "race_id string, slot int, odds double, finish_position int").select(
        "*", F.lit(True).alias("charted"), F.lit(False).alias("scratched"), F.lit(6.0).alias("distance_f"), F.lit(1.0).alias("purse"))
    found = {r.race_id: r for r in race_wide_frames(labelled).collect()}
    assert (found["A"].distance_f, found["A"].st1_odds, found["A"].st14_pts) == (6.0, 999.0, 0.0)
    assert (found["B"].st1_odds, found["B"].st1_pts) == (3.0, 2.0)


def test_unreadable_notices_of_one_slot_are_all_reported(spark):
    notices = spark.createDataFrame([("ZZA", "bad", 1, 4), ("ZZB", "worse", 2, 4), ("ZZB", "worse", 2, 4), ("ZZA", "20240102", 1, 4)],
                                    "track_code string, race_date string, race_number int, starter_number int")
    entries = spark.createDataFrame([("ZZA-2024-01-02-R01", 4, 3.0)], "race_id string, slot int, odds double")
    out, unknown = M.apply_scratches(entries, notices)
    assert {(r.track_code, r.race_date, r.slot) for r in unknown.collect()} == {("ZZA", "bad", 4), ("ZZB", "worse", 4)}
    assert unknown.count() == 2 and out.first().odds is None
