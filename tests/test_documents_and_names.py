"""Race keys of documents are never guessed, and names get sparse places.  All documents are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from furlong.operators.encode import name_places, sparse_names
from furlong.operators.match import resolve_race_ids
from furlong.plans import jobs


def test_ambiguous_keys_are_listed_not_guessed(spark):
    day = "2025-01-03"
    rows = [
        ("card", "a", 1, "zza ", day, 1), ("chart", "x", 1, "ZZA", day, None),      # paired, the chart by its place
        ("card", "a", 2, "ZZA", day, 3), ("card", "a", 3, "ZZA", day, None),        # the number wins over the place
        ("card", "a", 4, "ZZA", day, 5), ("card", "b", 1, "ZZA", day, 5),           # two numbers: nobody gets the key
        ("chart", "x", 5, "ZZA", day, 5),
        ("chart", "x", 7, "ZZA", day, None), ("chart", "y", 7, "ZZA", day, 0),      # two places: nobody gets the key
        ("card", "c", 1, None, day, 1), ("card", "c", 2, "ZZA", None, 2),
    ]
    races = spark.createDataFrame(rows, "kind string, source_file string, race_seq int, track string, race_date string, race_number int")
    found = {(r.kind, r.source_file, r.race_seq): r for r in resolve_race_ids(races.withColumn("race_date", F.to_date("race_date"))).collect()}
    assert len(found) == len(rows)
    ids = {k: r.race_id and r.race_id[-3:] for k, r in found.items()}
    assert ids == {("card", "a", 1): "R01", ("chart", "x", 1): "R01", ("card", "a", 2): "R03", ("card", "a", 3): None, ("card", "a", 4): None,
                   ("card", "b", 1): None, ("chart", "x", 5): "R05", ("chart", "x", 7): None, ("chart", "y", 7): None,
                   ("card", "c", 1): None, ("card", "c", 2): None}
    assert {k for k, r in found.items() if r.paired} == {("card", "a", 1), ("chart", "x", 1)}
    assert found["chart", "y", 7].claim == "place" and found["card", "c", 1].claimed_id is None


def test_document_races_have_one_key_each(spark, small_dir):
    found = jobs.resolve_race_ids(spark, small_dir).collect()
    assert {r.kind for r in found} == {"card", "chart"} and any(r.paired for r in found)
    taken = Counter((r.kind, r.race_id) for r in found if r.race_id)
    assert max(taken.values()) == 1
    assert {r.race_id for r in found if r.paired and r.kind == "card"} == {r.race_id for r in found if r.paired and r.kind == "chart"}


def test_names_have_places_by_role_and_code_point(spark):
    train = spark.createDataFrame([(" Ann  Lee", "Ray"), ("bo", "ray "), ("", None), ("Éa", "Bo"), ("bo", "Ray")], "horse string, rider string")
    places = name_places(train, ["horse", "rider"])
    assert sorted((r.place, r.role, r.name) for r in places.collect()) == [
        (0, "horse", "ann lee"), (1, "horse", "bo"), (2, "horse", "éa"), (3, "rider", "bo"), (4, "rider", "ray")]
    new = spark.createDataFrame([(1, "ANN LEE", "RAY"), (2, None, None), (3, "ray", "new"), (None, "bo", "bo")], "id int, horse string, rider string")
    found = {r.id: (r.ones, r.width) for r in sparse_names(new, places, ["id"]).collect()}
    assert found == {1: ([0, 4], 5), 2: ([], 5), 3: ([], 5), None: ([1, 3], 5)}


def test_every_scoring_line_has_name_features(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "card_lines.parquet")).dropDuplicates(["source_file", "line_number"]).count()
    assert jobs.sparse_name_features(spark, odd_dir).count() == lines == jobs.ingest_positional_cards(spark, odd_dir).count()
