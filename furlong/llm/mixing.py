"""Samples documents so that sources, languages and topics reach target shares.

Token counts by source, language and topic are raked: each marginal is scaled to
its target in turn, again and again, until all of them hold (iterative
proportional fitting).  Sources can be as many as documents, so the counts stay in
Spark.  A document is kept with a probability that follows from
the fitted weight of its cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.exchange import stored, with_row
from furlong.llm.hashing import slices, text_buffer, words_of
from furlong.session import new_run_dir

MARGINS = ("source", "lang", "topic")
TOPIC_BITS = 3


def described(docs: DataFrame) -> DataFrame:
    """``source``, ``lang``, ``topic`` and ``n_words`` of each document, and all its columns as ``row``.

    A topic is a region of word space: for each of a few random directions, the side that the
    document's words of five bytes or more lie on.  Texts with much the same words share it.
    """
    whole = docs.select(F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
                        "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(*text_buffer(batch.column("text")), lower=True)
            content = words.ends - words.starts >= 5
            topic = np.zeros(batch.num_rows, dtype=np.int64)
            for bit in range(TOPIC_BITS):
                side = np.where(content, ((words.hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) * 2 - 1, 0)
                topic += (np.diff(np.r_[0, np.cumsum(side)][words.first]) > 0).astype(np.int64) << bit
            yield pa.record_batch({"source": batch.column("source"), "lang": batch.column("lang"),
                                   "topic": pa.array(topic).cast(pa.string()), "n_words": pa.array(words.counts, pa.int64()),
                                   "row": batch.column("row")})

    return whole.mapInArrow(describe, with_row("source string, lang string, topic string, n_words bigint", whole))


def tempered_targets(cells: DataFrame, power: float) -> dict[str, DataFrame]:
    """``share`` of each value of each marginal: its tokens raised to ``power``, so that below 1 small ones gain."""
    return {m: cells.groupBy(m).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share")) for m in MARGINS}


def rake(cells: DataFrame, targets: dict[str, DataFrame], base: str, sweeps: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """The cells with the token ``weight`` that gives their marginals shares in proportion to the targets; the total stays.

    Values without a target, and targets without tokens, take no part.  Where no weights reach all
    targets, the last marginal holds.  Sweeps end when one moves less than ``tolerance`` of the tokens.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    table = cells.withColumn("weight", F.col("tokens").cast("double"))
    for m, target in targets.items():
        target = target.join(cells.select(m).distinct(), m)
        whole = target.agg(F.sum("share")).first()[0] or 1.0
        table = (table.join(target.select(m, (F.col("share") / whole * total).alias(f"want_{m}")), m, "left")
                 .fillna(0.0, [f"want_{m}"]))
    table = stored(table, f"{base}/wanted")
    for sweep in range(sweeps):
        new = table.withColumn("old", F.col("weight"))
        for m in targets:
            have = new.groupBy(m).agg(F.sum("weight").alias("have"))
            scaled = F.when(F.col("have") > 0, F.col("weight") * F.col(f"want_{m}") / F.col("have")).otherwise(0.0)
            new = new.join(have, m).withColumn("weight", scaled).drop("have")
        table = stored(new, f"{base}/sweep-{sweep}")
        if (table.agg(F.sum(F.abs(F.col("weight") - F.col("old")))).first()[0] or 0) <= tolerance * total:
            break
    return table.select(*cells.columns, "weight")


def inclusion(cells: DataFrame, share: float) -> DataFrame:
    """The cells with a ``probability`` in proportion to ``weight / tokens``, at most 1, that keeps ``share`` of all tokens on average.

    Cells that reach 1 leave more to the others, so the common factor grows until no further cell reaches it.
    """
    total, weight = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    factor, larger = 0.0, share * total / weight if weight else 0.0
    while larger > factor * (1 + 1e-12):
        factor = larger
        full = F.col("weight") * factor >= F.col("tokens")
        taken, rest = cells.agg(F.sum(F.when(full, F.col("tokens")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        larger = (share * total - taken) / rest if rest else factor
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * factor / F.col("tokens")))


def sample_mixture(docs: DataFrame, share: float = 0.5, power: float = 0.5, seed: int = 7) -> DataFrame:
    """The sampled documents as ``row``, with ``source``, ``lang``, ``topic``, ``n_words`` and ``probability``.

    Targets are the observed token shares raised to ``power``, one for every source, language and
    topic, however small.  About ``share`` of all tokens is kept.  A null source or language counts
    as an empty one.  Documents without words carry no tokens, so no target asks for them and they
    are not sampled.  The draw depends on ``seed``, id and text only, so repeated rows are kept or
    left together.
    """
    own = described(docs).where("n_words > 0")
    base = new_run_dir(docs.sparkSession, "mixture")
    cells = stored(own.groupBy(*MARGINS).agg(F.sum("n_words").alias("tokens")), f"{base}/counts")
    fitted = inclusion(rake(cells, tempered_targets(cells, power), base), share).select(*MARGINS, "probability")
    draw = F.shiftrightunsigned(F.xxhash64(F.col("row.doc_id"), F.col("row.text"), F.lit(seed)), 11) / float(1 << 53)
    return (own.withColumn("draw", draw).join(fitted, list(MARGINS)).where("draw < probability")
            .select(*MARGINS, "n_words", "probability", "row"))


def mixture_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mixture in which small sources, languages and topics count for more."""
    sample = sample_mixture(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return sample.select("row.doc_id", *MARGINS, "n_words", "probability")
