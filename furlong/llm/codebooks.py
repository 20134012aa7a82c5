"""Compresses vectors to one codebook index for each of their parts.

Components become integers, so distances, means and ties are exact and no result
depends on how the rows are spread.  The parts of a chunk of vectors are sorted along
a Hilbert curve and cut into flat blocks, stored once with their smallest and largest
components and their sums.  In every round the distances from a block's box to the
codebook entries leave a short list of entries that can be nearest to any of its
rows.  A list of one settles the block by its stored sums; otherwise a small exact
kernel compares the block's rows with the list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from furlong.llm.exchange import stored
from furlong.session import new_run_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
BLOCK_ROWS, CHUNK_ROWS = 64, 1 << 15
SCALE = 1024
#: Integer components beyond this are cut to it, so that squared distances fit 64 bits.
LARGEST = 1 << 26
CHUNKS = "vec_id array<bigint>, place array<int>, value array<int>, low array<int>, high array<int>, total array<bigint>"
#: Up to so many distinct labels, their sums are sent to all tasks.
FEW_LABELS = 100_000


class Blocks(NamedTuple):
    """The rows of one part in curve order, and the box and component sums of each block of ``BLOCK_ROWS``."""

    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def integers(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are kept, and their components as whole numbers, padded with zeros to ``length``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    kept = pc.is_valid(vectors).to_numpy(zero_copy_only=False).copy()
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy().astype(np.int64)
    flat = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null component is NaN here
    row = np.repeat(np.arange(len(sizes)), sizes)
    kept[row[~np.isfinite(flat)]] = False
    good = kept[row]
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), length), dtype=np.int32)
    out[row[good], place[good]] = np.clip(np.floor(flat[good] * SCALE), -LARGEST, LARGEST)
    return kept, out[kept]


def hilbert_order(value: np.ndarray) -> np.ndarray:
    """Row numbers along a Hilbert curve through the first 64 dimensions, so that near rows are near each other."""
    x = value[:, :64].astype(np.int64)
    if not x.size:
        return np.arange(len(x))
    dims = x.shape[1]
    bits = max(1, min(16, 64 // dims))
    low, high = x.min(0), x.max(0)
    x = ((x - low) << bits) // (high - low + 1)
    x = list(x.astype(np.uint64).T)
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations of the curve, the largest cube first
        bit, below = np.uint64(q), np.uint64(q - 1)
        for i in range(dims):
            inverted = (x[i] & bit) > 0
            swap = np.where(inverted, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] = np.where(inverted, x[0] ^ below, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
        q >>= 1
    for i in range(1, dims):
        x[i] = x[i] ^ x[i - 1]
    last = np.zeros(len(value), dtype=np.uint64)
    q = top
    while q > 1:
        last ^= np.where((x[-1] & np.uint64(q)) > 0, np.uint64(q - 1), np.uint64(0))
        q >>= 1
    key = np.zeros(len(value), dtype=np.uint64)
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << np.uint64(1)) | (((x[i] ^ last) >> np.uint64(b)) & np.uint64(1))
    return np.argsort(key, kind="stable")


def in_blocks(value: np.ndarray) -> Blocks:
    """Boxes and sums of rows that are in curve order."""
    cuts = np.arange(0, len(value), BLOCK_ROWS)
    return Blocks(value, np.minimum.reduceat(value, cuts), np.maximum.reduceat(value, cuts),
                  np.add.reduceat(value.astype(np.int64), cuts))


def short_lists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each box, which entries can be nearest to a point in it: none that is farther at best than another is at worst."""
    out = np.zeros((len(low), len(book)), dtype=bool)
    for a in range(0, len(low), 64):
        under, over = low[a:a + 64, None].astype(np.int64) - book, book - high[a:a + 64, None].astype(np.int64)
        near = (np.maximum(np.maximum(under, over), 0) ** 2).sum(2)
        far = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(2)
        out[a:a + 64] = near <= far.min(1, keepdims=True)
    return out


def nearest(blocks: Blocks, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each row, the lower one of equals, and the component sums and row count of each entry."""
    value, (size, width) = blocks.value, book.shape
    largest = max(int(np.abs(book).max(initial=0)), int(np.abs(value).max(initial=0)))
    exact = np.float64 if 4 * width * largest ** 2 < 1 << 53 else np.int64  # whole numbers up to 2**53 are exact
    rows, entries = value.astype(exact), book.astype(exact)
    squares = (entries ** 2).sum(1)
    at = np.zeros(len(value), dtype=np.int64)
    sums = np.zeros((size, width), dtype=np.int64)
    compared = np.ones(len(value), dtype=bool)
    for b, listed in enumerate(short_lists(blocks.low, blocks.high, book)):
        these = slice(b * BLOCK_ROWS, (b + 1) * BLOCK_ROWS)
        short = np.flatnonzero(listed)
        if len(short) == 1:
            at[these], compared[these] = short[0], False
            sums[short[0]] += blocks.total[b]
        else:
            at[these] = short[(squares[short] - 2 * (rows[these] @ entries[short].T)).argmin(1)]
    order = np.flatnonzero(compared)
    order = order[np.argsort(at[order], kind="stable")]
    if len(order):
        cuts = np.flatnonzero(np.r_[True, np.diff(at[order]) > 0])
        sums[at[order[cuts]]] += np.add.reduceat(value[order].astype(np.int64), cuts)
    return at, sums, np.bincount(at, minlength=size)


def _chunked(length: int, label: StructField):
    """Cuts tasks into chunks of vectors, with the parts of each chunk in blocks along a curve."""
    width = length // PARTS

    def chunk(ids: list[pa.Array], labels: list[pa.Array], values: list[np.ndarray]) -> pa.RecordBatch:
        value = np.concatenate(values)
        place, parts = [], []
        for p in range(PARTS):
            own = value[:, p * width:(p + 1) * width]
            place.append(hilbert_order(own))
            parts.append(in_blocks(own[place[-1]]))
        one = lambda arrays, kind: pa.array([np.concatenate([a.ravel() for a in arrays])], pa.list_(kind))
        lists = lambda arrays: pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), pa.concat_arrays(arrays))
        return pa.record_batch([lists(ids), one(place, pa.int32()), *(one(x, pa.int32()) for x in list(zip(*parts))[:3]),
                                one([x.total for x in parts], pa.int64()), lists(labels)],
                               names=[*(c.split()[0] for c in CHUNKS.split(", ")), "label"])

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = [], [], []
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                some = batch.slice(start, CHUNK_ROWS)
                kept, value = integers(some.column("vector"), length)
                some = some.filter(pa.array(kept))
                for to, what in zip(held, (some.column("vec_id"), some.column("label"), value), strict=True):
                    to.append(what)
                if sum(map(len, held[2])) >= CHUNK_ROWS:
                    yield chunk(*held)
                    held = [], [], []
        if sum(map(len, held[2])):
            yield chunk(*held)

    schema = StructType.fromDDL(CHUNKS)
    schema.add("label", ArrayType(label.dataType))
    return chunks, schema


def _parts(row: dict, width: int) -> Iterator[tuple[np.ndarray, Blocks]]:
    """The row places and blocks of each part of a stored chunk."""
    n = len(row["place"]) // PARTS
    shaped = {k: row[k].reshape(PARTS, -1, width) for k in ("value", "low", "high", "total")}
    for p in range(PARTS):
        yield row["place"][p * n:(p + 1) * n], Blocks(*(shaped[k][p] for k in Blocks._fields))


def _stored_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
    for batch in batches:
        for i in range(batch.num_rows):
            one = batch.slice(i, 1)
            yield one, {c: one.column(c).flatten().to_numpy() for c in ("place", "value", "low", "high", "total")}


def fit_codebooks(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it."""
    parts, size, width = books.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size, width + 1), dtype=np.int64)
        for _, row in _stored_chunks(batches):
            for p, (_, blocks) in enumerate(_parts(row, width)):
                _, own, count = nearest(blocks, books[p])
                total[p, :, :width] += own
                total[p, :, width] += count
        used = np.flatnonzero(total)
        yield pa.record_batch({"cell": pa.array(used, pa.int64()), "total": pa.array(total.ravel()[used])})

    found = (chunks.drop("vec_id", "label").mapInArrow(sums, "cell bigint, total bigint")
             .groupBy("cell").agg(F.sum("total").alias("total")).toArrow())
    total = np.zeros((parts, size, width + 1), dtype=np.int64)
    total.ravel()[found.column("cell").to_numpy()] = found.column("total").to_numpy()
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` of every kept vector, and the codebooks ``[part, entry, component]``.

    Vectors that are null or hold a null or non-finite component are left out.  A component ``x``
    counts as ``floor(1024 * x)``, cut to +-2**26.  Where lengths differ or are no multiple of four,
    vectors are filled up with zeros.  The codebooks start from the 256 smallest ids, or from as many
    as there are; repeated ids follow in the order of their vectors, and rows without an id never
    start an entry unless no row has one.  Equal distances go to the lower entry.  Repeated rows all
    get a code.  An empty table gives an empty result.  Other columns are ignored.
    """
    base = new_run_dir(vectors.sparkSession, "codebooks")
    own = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").alias("vector"),
                         F.col(f"`{label_col}`").alias("label"))
    longest = own.agg(F.max(F.size("vector"))).first()[0] or 0
    length = max(1, -(-longest // PARTS)) * PARTS
    width = length // PARTS
    make, schema = _chunked(length, own.schema["label"])
    chunks = stored(own.mapInArrow(make, schema), f"{base}/chunks")

    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    seeds = (own.where(F.col("vector").isNotNull() & usable).orderBy(F.col("vec_id").asc_nulls_last(), "vector")
             .limit(ENTRIES).select("vec_id", "vector").toArrow())
    if pc.any(pc.is_valid(seeds.column("vec_id"))).as_py():
        seeds = seeds.filter(pc.is_valid(seeds.column("vec_id")))
    start = integers(seeds.column("vector"), length)[1].astype(np.int64)
    books = start.reshape(len(start), PARTS, width).transpose(1, 0, 2)
    if len(start):
        for _ in range(ROUNDS):
            books = fit_codebooks(chunks, books)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([f"{i:02x}" for i in range(ENTRIES)])
        for batch, row in _stored_chunks(batches):
            n = len(row["place"]) // PARTS
            code, error = np.zeros((n, PARTS), dtype=np.int64), np.zeros(n, dtype=np.int64)
            for p, (place, blocks) in enumerate(_parts(row, width)):
                at = nearest(blocks, books[p])[0]
                code[place, p] = at
                error[place] += ((blocks.value - books[p][at]) ** 2).sum(1)
            text = names[code[:, 0]]
            for p in range(1, PARTS):
                text = np.char.add(text, names[code[:, p]])
            yield pa.record_batch([batch.column("vec_id").flatten(), pa.array(text), pa.array(error), batch.column("label").flatten()],
                                  names=["vec_id", "code", "error", "label"])

    result = StructType([*StructType.fromDDL("vec_id bigint, code string, error bigint").fields, own.schema["label"]])
    return stored(chunks.mapInArrow(encode, result), f"{base}/codes"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the summed error of all vectors with the same label; those without one count together."""
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    if codes.select("label").distinct().limit(FEW_LABELS + 1).count() <= FEW_LABELS:
        sums = F.broadcast(sums)
    return codes.join(sums, F.col("label").eqNullSafe(F.col("same"))).drop("same")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-byte code of every embedding, what it loses, and what its label loses in all."""
    codes, books = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return with_label_error(codes).select("vec_id", "code", "error", "label_error",
                                          F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
