"""Greedy string tiling against a plain version that looks at every pair of places."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from furlong.llm import decontaminate
from furlong.llm.hashing import text_buffer, words_of


def _plain_tiles(item, doc, min_tile):
    """Marks the longest common run of unmarked words until none of ``min_tile`` words is left."""
    item, doc, found = list(item), list(doc), []
    while True:
        best = (min_tile - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] is not None:
                    n += 1
                if n > best[0]:
                    best = n, i, j
        n, i, j = best
        if n < min_tile:
            return found
        found.append(n)
        item[i:i + n] = doc[j:j + n] = [None] * n


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcdefgh"])
def test_tiles_equal_plain_tiling(spark, letters):
    r = random.Random(letters)
    items = [r.choices(letters, k=r.randrange(3, 25)) for _ in range(8)]
    docs = [r.choices(letters, k=r.randrange(0, 50)) for _ in range(12)]
    docs += [[*items[0][5:], "x", *items[0][:5], "y", *items[1]], ["a"] * 400]
    want = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            found = _plain_tiles(item, doc[:120], 4)  # 120 equal words hold every tile that 400 do
            if found and sum(found) >= 0.5 * len(item):
                want[d, i] = round(sum(found) / len(item), 6), len(found), found[0]
    table = lambda rows, key: spark.createDataFrame([(n, " ".join(x)) for n, x in enumerate(rows)], f"{key} bigint, text string")
    rows = decontaminate.contaminated(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert {(x.doc_id, x.item_id): (round(x.coverage, 6), x.n_tiles, x.longest_tile) for x in rows} == want


def test_matches_do_not_depend_on_how_many_pairs_are_made_at_once(spark):
    r = random.Random(4)
    text = lambda n: " ".join(r.choices("ab", k=n))
    items = spark.createDataFrame([(i, text(30)) for i in range(5)], "item_id bigint, text string")
    block = next(decontaminate.benchmark_blocks(items, 4))
    words = words_of(*text_buffer(pa.array([text(200), None, "b " * 300])), lower=True)
    whole, parts = (decontaminate.shared_stretches(words, block, 4, n) for n in (1 << 20, 50))
    assert [x.tolist() for x in whole] == [x.tolist() for x in parts]
