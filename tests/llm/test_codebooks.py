"""Vector compression against a plain loop over all rows and entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from furlong.llm import codebooks

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def _plain(rows, width):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = [(i, np.array([math.floor(1024 * x) for x in v] + [0] * (4 * width - len(v)), dtype=np.int64), label)
            for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    books = [[r[1][p * width:(p + 1) * width] for r in kept[:256]] for p in range(4)]

    def near(part, book):
        apart = ((np.array(book) - part) ** 2).sum(1).tolist()
        return min(apart), apart.index(min(apart))

    for _ in range(4):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for r in kept:
                part = r[1][p * width:(p + 1) * width]
                held[near(part, book)[1]].append(part)
            books[p] = [sum(h) // len(h) if h else e for h, e in zip(held, book)]
    out = {}
    for i, v, label in kept:
        found = [near(v[p * width:(p + 1) * width], books[p]) for p in range(4)]
        out[i] = "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), label
    text = ",".join(str(x) for book in books for e in book for x in e)
    return out, hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["random", "clustered", "few", "large"])
def rows(request):
    r = np.random.default_rng(5)
    n = 30 if request.param == "few" else 700
    value = r.normal(0, 0.2, (n, 12))
    if request.param == "clustered":
        value = value[r.integers(0, 9, n)] + r.normal(0, 0.002, (n, 12)).round(3)
    if request.param == "large":
        value *= 40_000
    made = [(int(i) * 3, [float(np.float32(x)) for x in v], int(i) % 5 or None) for i, v in enumerate(value)]
    odd = [(5000, None, 1), (5001, [1.0, None, *[0.0] * 10], 1), (5002, [float("nan")] * 12, 2), (5003, [float("inf")] * 12, None),
           (5004, [0.5] * 11, 2), (5005, [], 3)]
    return made + odd


def test_codes_equal_a_plain_search(spark, rows, monkeypatch):
    monkeypatch.setattr(codebooks, "CHUNK_ROWS", 150)
    want, digest = _plain(rows, 3)
    found, books = codebooks.compress_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3))
    result = codebooks.with_label_error(found).collect()
    assert {r.vec_id: (r.code, r.error, r.label) for r in result} == want
    assert codebooks.codebooks_digest(books) == digest
    lost = {label: sum(e for _, e, other in want.values() if other == label) for _, _, label in want.values()}
    assert all(r.label_error == lost[r.label] for r in result)


def test_repeated_missing_and_no_rows(spark):
    rows = [(1, [0.1] * 4, 1, "x")] * 3 + [(None, [0.3] * 4, None, "x")]
    found, books = codebooks.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id or 0, r.code) for r in found.collect()) == [(0, "00000000")] + [(1, "01010101")] * 3  # entry 0 moved to the mean of all
    assert books.shape == (4, 3, 1)
    found, _ = codebooks.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codebooks.with_label_error(found).count() == 0


def test_short_lists_settle_tight_blocks():
    book = np.array([[0, 0], [100, 0], [0, 100]])
    listed = codebooks.short_lists(np.array([[98, 1], [40, 0]]), np.array([[103, 4], [60, 9]]), book)
    assert listed.tolist() == [[False, True, False], [True, True, False]]
