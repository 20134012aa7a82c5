"""Questions that groups of documents ask the whole corpus about their keys.

Corpus-wide jobs (is this window repeated, where does it stand first, how often
does this word occur) compare billions of keys.  Shuffled as rows they would
cost far more than the text itself, and one very common key would fill a task.
Here documents are dealt into small groups; each group sends every distinct key
once, packed with its other keys of the same bucket, and gets back the answers
it needs.  A key that fills a third of the corpus is then one entry per group.

All steps are deterministic, so a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

GROUP_BYTES = 4 << 20
MESSAGES = "bucket int, grp int, keys array<bigint>, vals array<bigint>"
ANSWERS = "grp int, kind int, keys array<bigint>, vals array<bigint>"


def group_count(docs: DataFrame) -> int:
    """Groups of about ``GROUP_BYTES`` of stored input, and one for each shuffle partition at least."""
    size = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return int(min(max(parts, size // GROUP_BYTES), 1 << 24))


def bucket_count(groups: int) -> int:
    """Buckets that the keys of ``groups`` are sorted into: fewer than groups in large tables, where each would send a few keys only."""
    return max(min(groups, 256), groups // 8)


def in_groups(docs: DataFrame, groups: int, id_col: str = "doc_id", text_col: str = "text",
              whole_rows: bool = False) -> DataFrame:
    """``grp``, ``ord`` (the order of documents), ``id`` and ``text`` of every document.

    Documents are ordered by id.  Those without one come last, in an order taken from their text.
    With ``whole_rows`` the other columns travel along, as the struct ``row``.
    """
    own = F.col(f"`{id_col}`").cast("long")
    text = F.col(f"`{text_col}`")
    late = F.xxhash64(text).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    order = F.coalesce(own, late)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    filler = "_" * (1 + max(map(len, docs.columns)))  # a struct needs a field, also where no column is left
    row = [F.struct(*others, F.lit(True).alias(filler)).alias("row")] if whole_rows else []
    return docs.select(F.pmod(F.xxhash64(order), F.lit(groups)).cast("int").alias("grp"),
                       order.alias("ord"), own.alias("id"), text.alias("text"), *row)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes a table below a run's shared folder and reads it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_row(result: str, texts: DataFrame) -> StructType:
    """The schema ``result`` with the ``row`` column of ``texts`` at its end."""
    return StructType([*StructType.fromDDL(result).fields, texts.schema["row"]])


def packed(label: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The distinct labels, and each column as one list per label."""
    order = np.argsort(label, kind="stable")
    label = label[order]
    cuts = np.flatnonzero(np.r_[True, label[1:] != label[:-1]]) if len(label) else np.zeros(0, np.int64)
    offsets = pa.array(np.r_[cuts, len(label)].astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order].view(np.int64))) for c in columns]
    return label[cuts], lists


def unpacked(table: pa.Table, label: str, *columns: str) -> list[np.ndarray]:
    """The label of each list entry, then the entries of each column."""
    out = []
    for c in columns:
        lists = table.column(c).combine_chunks()
        if isinstance(lists, pa.ChunkedArray):
            lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], pa.list_(pa.int64()))
        if not out:
            out.append(np.repeat(table.column(label).to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False)))
        out.append(lists.flatten().to_numpy(zero_copy_only=False))
    return out


def question(grp: int, groups: int, keys: np.ndarray, vals: np.ndarray, kind: int = 0) -> pa.Table:
    """Messages of one of ``groups``: distinct ``keys`` with a value each.  ``kind`` tells several questions apart."""
    keys, buckets = keys.view(np.uint64), bucket_count(groups)
    bucket, (k, v) = packed(((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32) + np.int32(kind * buckets),
                            keys, vals)
    return pa.table({"bucket": pa.array(bucket, pa.int32()), "grp": pa.array(np.full(len(bucket), grp), pa.int32()),
                     "keys": k, "vals": v})


Answer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def answered(messages: DataFrame, groups: int, *answers: Answer) -> DataFrame:
    """What each of ``groups`` is told about its keys.

    ``answers[kind]`` gets the keys of a bucket in order, with their values, and returns which of
    them to tell and the value to tell for each.
    """
    buckets = bucket_count(groups)

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        kind = key[0].as_py() // buckets
        grp, keys, vals = unpacked(table, "grp", "keys", "vals")
        order = np.argsort(keys, kind="stable")
        grp, keys, vals = grp[order], keys[order], vals[order]
        told, value = answers[kind](keys, vals)
        to, (k, v) = packed(grp[told], keys[told], value[told])
        return pa.table({"grp": pa.array(to, pa.int32()), "kind": pa.array(np.full(len(to), kind), pa.int32()),
                         "keys": k, "vals": v})

    return messages.groupBy("bucket").applyInArrow(answer, ANSWERS)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each run of equal keys, and the run number of each key."""
    new = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
    return np.flatnonzero(new), np.cumsum(new) - 1


def first_places(keys: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest place of each, and which entries stand at a later one."""
    order = np.argsort(keys)
    starts, run = runs(keys[order])
    least = np.minimum.reduceat(place[order], starts) if len(starts) else place[:0]
    later = np.empty(len(keys), dtype=bool)
    later[order] = place[order] > least[run]
    return keys[order][starts], least, later


def elsewhere_too(keys: np.ndarray, vals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tells a group which of its keys other groups have too."""
    starts, run = runs(keys)
    return np.diff(np.r_[starts, len(keys)])[run] > 1, vals


def earlier_elsewhere(keys: np.ndarray, vals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tells a group which of its keys another group has with a smaller value, and the smallest."""
    starts, run = runs(keys)
    least = np.minimum.reduceat(vals, starts)[run] if len(keys) else vals
    return vals > least, least


def one_value(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, each with its value, or with 0 where it has several."""
    order = np.argsort(keys)
    starts, _ = runs(keys[order])
    if not len(starts):
        return keys, values
    v = values[order]
    low, high = np.minimum.reduceat(v, starts), np.maximum.reduceat(v, starts)
    return keys[order][starts], np.where(low == high, low, 0)


def differs(keys: np.ndarray, vals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tells groups about keys that do not have one and the same value, other than 0, in all of them."""
    starts, run = runs(keys)
    if not len(starts):
        return np.zeros(0, bool), vals
    return (np.minimum.reduceat(vals, starts) != np.maximum.reduceat(vals, starts))[run], vals


def told(answers: pa.Table, kind: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the answers of one kind, in the order of signed numbers, and the value told for each."""
    table = answers.filter(pa.compute.equal(answers.column("kind"), kind)) if answers.num_rows else answers
    if not table.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    _, keys, vals = unpacked(table, "grp", "keys", "vals")
    order = np.argsort(keys)
    return keys[order].view(np.uint64), vals[order]


def told_keys(answers: pa.Table, kind: int = 0) -> np.ndarray:
    """The keys of the answers of one kind, in the order of signed numbers."""
    return told(answers, kind)[0]


def among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which keys stand in ``ordered``, which is in the order of signed numbers."""
    if not len(ordered):
        return np.zeros(len(keys), dtype=bool)
    signed, keys = ordered.view(np.int64), keys.view(np.int64)
    return signed[np.minimum(np.searchsorted(signed, keys), len(signed) - 1)] == keys
