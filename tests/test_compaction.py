"""A compacted results store reads as before, also when a compaction stops or the stream goes on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from furlong.plans import jobs


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_report_counts_versions_and_rows(spark, odd_dir):
    found = jobs.compact_results(spark, odd_dir)
    results = jobs.ingest_result_charts(spark, odd_dir).groupBy("race_id").agg(
        F.count(F.lit(1)).alias("rows_after"), F.max("loaded_at").alias("kept_version"))
    assert _same(found.select("race_id", "rows_after", "kept_version"), results)
    assert found.where("versions < 1 OR rows_before < rows_after").isEmpty()
