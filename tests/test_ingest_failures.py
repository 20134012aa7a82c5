"""Ingest refuses an empty load instead of reporting zero rows."""

from __future__ import annotations

import pytest

from furlong.plans import jobs
from furlong.sources.schemas import RAW_TABLES


def test_ingest_report_fails_on_empty_load(spark, tmp_path):
    folder = tmp_path / "tables"
    for name in ("card_races", "card_starters"):
        spark.createDataFrame([], RAW_TABLES[name]).write.parquet(str(folder / f"{name}.parquet"))
    with pytest.raises(RuntimeError):
        jobs.ingest_report(spark, str(folder))


def test_ingest_report_fails_when_no_starter_can_be_keyed(spark, tmp_path, small_dir):
    folder = tmp_path / "tables"
    races = spark.read.parquet(f"{small_dir}/card_races.parquet")
    races.write.parquet(str(folder / "card_races.parquet"))
    # Every starter gets a blank race number, so none can be keyed.
    from pyspark.sql import functions as F
    starters = spark.read.parquet(f"{small_dir}/card_starters.parquet").withColumn("race_number", F.lit(" "))
    starters.write.parquet(str(folder / "card_starters.parquet"))
    with pytest.raises(RuntimeError):
        jobs.ingest_report(spark, str(folder))
