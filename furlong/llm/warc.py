"""Writes web pages as WARC archives, and reads archives into an ordered capture index.

Archives are written by Spark's text writer: a record ends in two line breaks,
which serve as the line separator, so the files are plain WARC, gzipped.  They
are read back whole, record by record, by the lengths that the headers state.

Every read task leaves its captures as a sorted run.  Runs are dealt into ranges
of URL key and time, and each range merges its share of all runs with a loser
tree.  The ranges together are the capture history of every URL in order.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import Any
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.session import new_run_dir

BREAK = "\r\n"
VERSION = b"WARC/1.1\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CAPTURES = ("url_key string, captured_at string, page_id bigint, url string, record_type string, refers_to bigint, "
            "payload_bytes bigint, payload_digest string, file string, offset bigint")
KEY = ("url_key", "captured_at", "page_id")


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text in upper-case base 32: five hexadecimal digits are four base-32 digits."""
    digest = F.sha1(F.encode(text, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Writes a record for every page to gzipped WARC files below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest
    ``page_id`` is stored and the others refer to it.  A null payload is empty.  A page without an
    id is always stored.  Pages carry no capture time, so ids, which rise with time, stand in as
    seconds.  Other columns than ``page_id``, ``url`` and ``html`` are ignored.
    """
    own = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                       F.coalesce("html", F.lit("")).alias("html"))
    digest = base32_sha1(F.col("html"))
    keys = own.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", digest.alias("digest"))
    last = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (keys.join(last, "digest").where("page_id <> refers_to")
                .groupBy("page_id", "digest").agg(F.max("refers_to").alias("refers_to")))
    rows = own.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left")

    name = lambda c: F.concat(F.lit("<urn:capture:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    again = F.col("refers_to").isNotNull()
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), size,
                    F.lit(BREAK * 2))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    seconds = F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(1 << 33))
    header = F.concat_ws(
        BREAK, F.lit(VERSION.decode().strip()), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to")))),
        F.when(again, F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    (rows.select(F.concat(header, F.lit(BREAK * 2), block).alias("value"))
     .write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path))


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of every record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        if not data.startswith(VERSION, at):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in data[at + len(VERSION):end].decode().split(BREAK))
        begin = end + 4
        stop = begin + int(headers["Content-Length"])
        yield at, headers, data[begin:stop]
        if data[stop:stop + 4] != b"\r\n\r\n":
            raise ValueError(f"record at byte {at} does not end where its length says")
        at = stop + 4


def url_key(url: str) -> str:
    """A key that sorts the pages of a site together: host parts reversed, then path and query."""
    try:
        parts = urlsplit(url.lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    port = f":{port}" if port and port not in (80, 443) else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:capture:").removesuffix(">")
    return None if digits in ("", "none") else int(digits)


def _capture(file: str, offset: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload at {file}:{offset} does not match its digest")
    url = headers.get("WARC-Target-URI", "")
    return (url_key(url), headers["WARC-Date"], _number(headers["WARC-Record-ID"]), url, headers["WARC-Type"],
            _number(headers.get("WARC-Refers-To")), int(http.rsplit(b"Content-Length: ", 1)[1]), digest, file, offset)


def _order(row: tuple) -> tuple:
    return row[0], row[1], -1 if row[2] is None else row[2]


def sorted_runs(archives: DataFrame) -> DataFrame:
    """The captures of ``binaryFile`` rows; those of one file follow each other in order."""
    names = [c.split()[0] for c in CAPTURES.split(", ")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                data = gzip.decompress(content.as_buffer())  # of one member or one for each record
                rows = sorted((_capture(path, *r) for r in records(data)), key=_order)
                if rows:
                    yield pa.record_batch([pa.array(c, pa.int64() if n in ("page_id", "refers_to", "payload_bytes", "offset")
                                                    else pa.string()) for n, c in zip(names, zip(*rows, strict=True), strict=True)],
                                          names=names)

    return archives.select("path", "content").mapInArrow(read, CAPTURES)


def merge_runs(runs: list[list[Any]]) -> Iterator[Any]:
    """Merges sorted runs with a loser tree: each step replays only the winner's path to the root.

    Items are compared as they are; of equal ones that of the earlier run comes first.
    """
    k = len(runs)
    at = [0] * k
    beats = lambda a, b: at[b] >= len(runs[b]) or (at[a] < len(runs[a]) and (runs[a][at[a]], a) < (runs[b][at[b]], b))
    winners = [0] * k + list(range(k))
    losers = [0] * max(k, 1)
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    top = winners[1] if k > 1 else 0
    while k and at[top] < len(runs[top]):
        yield runs[top][at[top]]
        at[top] += 1
        node = (top + k) // 2
        while node:
            if beats(losers[node], top):
                top, losers[node] = losers[node], top
            node //= 2


def capture_index(runs: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page; partitions follow each other in that order."""
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema) if (batches := list(batches)) and (schema := batches[0].schema) else None
        if table is None or not table.num_rows:
            return
        parts: dict[str, list] = {}
        columns = (table.column(c).to_pylist() for c in ("file", *KEY))
        for i, (file, *key) in enumerate(zip(*columns, strict=True)):
            parts.setdefault(file, []).append((*_order(key), i))
        # a shuffle keeps the order within a run, unless a fetch was repeated
        merged = merge_runs([sorted(parts[f]) for f in sorted(parts)])
        yield from table.take(pa.array(np.fromiter((x[-1] for x in merged), np.int64))).combine_chunks().to_batches()

    return runs.repartitionByRange(*KEY).mapInArrow(merge, CAPTURES)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and returns the ordered index of captures."""
    base = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), f"{base}/warc")
    # a written run table, because dealing by ranges reads the runs twice
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{base}/warc")
    sorted_runs(archives).write.parquet(f"{base}/runs")
    index = capture_index(spark.read.parquet(f"{base}/runs"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at",
                        "url", "file", "offset")
