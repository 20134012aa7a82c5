"""Stage storage: Parquet tables with descriptions and column notes, and CSV exports.

Notes ride in each column's ``StructField.metadata``, which Spark stores in
the Parquet footer; the table description and the full schema (notes
included) are stored beside the data as a one-row table, so both survive a
reload on any file system Spark can reach, even for a stage with no rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DESCRIPTION_SUFFIX = "_description"


def with_notes(df: DataFrame, notes: dict[str, str]) -> DataFrame:
    """Attach a ``comment`` note to each named column's metadata."""
    return df.select(*[F.col(f"`{c}`").alias(c, metadata={"comment": notes[c]}) if c in notes else F.col(f"`{c}`")
                       for c in df.columns])


def write_stage(df: DataFrame, path: str, description: str, notes: dict[str, str],
                partition_by: list[str] | None = None) -> None:
    """Store a stage as Parquet with its description and column notes."""
    w = with_notes(df, notes).write.mode("error")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    spark = df.sparkSession
    schema_json = with_notes(df, notes).schema.json()
    spark.createDataFrame([(description, schema_json)], "description string, schema_json string").write.mode(
        "error").parquet(path + DESCRIPTION_SUFFIX)


def read_stage(spark: SparkSession, path: str) -> tuple[DataFrame, str, dict[str, str]]:
    """Reload a stage: its rows, description and column notes.

    The schema, notes included, is kept beside the description, so a stage
    with no rows (no data files to read a footer from) reloads as well.
    """
    meta = spark.read.parquet(path + DESCRIPTION_SUFFIX).first()
    schema = T.StructType.fromJson(json.loads(meta["schema_json"]))
    df = spark.read.schema(schema).parquet(path)
    notes = {f.name: f.metadata["comment"] for f in schema.fields if "comment" in f.metadata}
    return df, meta["description"], notes


def export_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Write ``df`` as CSV with a header, globally sorted by ``order``.

    The sort is a range partitioning, so part files hold consecutive key
    ranges in file-name order and each is sorted inside.
    """
    df.orderBy(*order).write.mode("error").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
