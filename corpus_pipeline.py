"""Turns raw documents into a training corpus, stage by stage.

Every stage takes the documents that the one before it kept and is stored before
the next one starts, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.decontaminate import drop_contaminated
from furlong.llm.exchange import stored
from furlong.llm.lines import remove_repeated_lines
from furlong.llm.mixing import MARGINS, sample_mixture
from furlong.llm.quality import fit_quality, keep_good
from furlong.llm.similar import similar_groups
from furlong.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes line runs that stand earlier, and documents of which no line is left."""
    left = remove_repeated_lines(docs).where("n_removed < n_lines or n_lines = 0")
    kinds = {f.name: f.dataType for f in docs.schema}
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text")}
    return left.select(*[new.get(c, F.col(f"row.`{c}`")).cast(kind).alias(c) for c, kind in kinds.items()])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: the smallest id, and the first of rows that share it or have none.

    Rows without words are like no other and stay.  Rows are told apart by a number that is stored
    with them, so it stays the same however often and on whatever machines they are read.
    """
    number = "_row"
    while number in map(str.lower, docs.columns):
        number += "_"
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), f"{new_run_dir(spark, 'numbered')}/rows")
    groups = (similar_groups(rows, id_col=number).select(F.col("doc_id").alias("row"), "component_id")
              .join(rows.select(F.col(number).alias("row"), "doc_id"), "row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "row")).alias("first")
    copies = groups.join(groups.groupBy("component_id").agg(first).select("first.row"), "row", "left_anti")
    return rows.join(copies.select(F.col("row").alias(number)), number, "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples the rest so that small sources, languages and topics count for more.

    The cell, the word count and the probability of each document take the place of columns with their names.
    """
    told = {**{f"cell_{m}": m for m in MARGINS}, "n_words": "n_words", "probability": "probability"}
    own = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() not in told]
    return sample_mixture(docs).select(*own, *[F.col(c).alias(name) for name, c in told.items()])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", sample_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sampled corpus: the columns of ``documents``, the mixture cell and the probability of each document."""
    base = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{base}/stage-{number}")
    return docs
