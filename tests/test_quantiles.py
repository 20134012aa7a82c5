"""Quantiles by ranks equal those over all values in one place."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from furlong.operators.stats import exact_quantiles, profile, value_counts

SHARES = [0.0, 0.05, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.fixture(scope="module")
def numbers(spark):
    draw = random.Random(3)
    rows = [(draw.choice([None, 1, 1, 1, 2, 7]), draw.gauss(0, 5), None, float(i == 9)) for i in range(1001)]
    return spark.createDataFrame(rows, "few int, many double, none double, flag double").repartition(7)


def test_quantiles_equal_percentiles(numbers):
    for part in (numbers, numbers.limit(1), numbers.limit(2)):
        part = part.cache()
        found = {r.column_name: r.quantiles for r in exact_quantiles(value_counts(part, part.columns), SHARES).collect()}
        want = part.agg(*[F.percentile(F.col(c).cast("double"), SHARES).alias(c) for c in part.columns]).first()
        assert {c: found.get(c) for c in part.columns} == {c: want[c] and pytest.approx(want[c], abs=1e-12) for c in part.columns}


def test_empty_table_has_no_quantiles(numbers):
    none = numbers.where("false")
    assert exact_quantiles(value_counts(none, none.columns), SHARES).count() == 0
    assert {(r.column_name, r.rows, r.distinct, r.median) for r in profile(none, ["few", "many"]).collect()} == {
        ("few", 0, 0, None), ("many", 0, 0, None)}
