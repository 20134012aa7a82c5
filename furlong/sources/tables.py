"""Reading the raw racing tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.sources.schemas import RAW_TABLES


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``<folder>/<name>.parquet``) with its declared schema."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
