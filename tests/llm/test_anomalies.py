"""Rule counts against plain counting, and the forest on made-up good and bad texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.llm import anomalies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    words = WORD.findall(text or "")
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(9)
    word = lambda: "".join(r.choice("abcdeéö") for _ in range(r.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    lines = [prose(12) for _ in range(5)]
    return [None, "", "\n\n", "a", "a\na\n a\na", "a\n\n\na\n", "# <b> $5\t|", "so " * 90, prose(80), prose(2000),
            "\n".join(r.choices(lines, k=30)), "\n".join([*lines, prose(300), lines[0], lines[0] + " "]), "\nx\r\nx\r\nx", "x\n", "x"]


def test_counts_equal_plain_counting(spark, texts):
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int, kept string")
    forest = anomalies.grow_forest(np.zeros((0, len(anomalies.STATISTICS))))
    found = {r.doc_id: r for r in anomalies.judge(docs.repartition(3), forest).collect()}
    for i, t in enumerate(texts):
        assert tuple(found[i][c] for c in (*anomalies.COUNTS, "base_failed")) == _plain(t), t
        assert found[i].kept != found[i].base_failed


def test_forest_drops_odd_documents_and_keeps_plain_ones(spark):
    r = random.Random(2)
    word = lambda bad: "".join(r.choice("abcde") for _ in range(r.randint(2, 8))) + (r.choice(["$$", "||", "#"]) if bad else "")
    rows = [(i, " ".join(word(i % 9 == 0) for _ in range(r.randint(60, 400))), int(i % 9 > 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    labels = docs.where("doc_id < 450").select("doc_id", "quality")
    forest = anomalies.fit_anomalies(docs.unionByName(docs.limit(3)), labels)
    new = anomalies.judge(docs.where("doc_id >= 450"), forest).join(docs.select("doc_id", "quality"), "doc_id").collect()
    assert all(not x.kept for x in new if not x.quality)
    assert sum(x.kept for x in new if x.quality) > 0.9 * sum(x.quality for x in new)


def test_without_labels_only_fixed_rules_apply(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    found = anomalies.judge(docs, anomalies.fit_anomalies(docs, labels)).collect()
    assert len(found) == len(texts) and all(r.kept != r.base_failed for r in found)
    assert anomalies.judge(docs.limit(0), anomalies.fit_anomalies(docs.limit(0), labels)).count() == 0


def test_paths_are_shorter_to_lone_rows():
    x = np.r_[np.random.default_rng(1).normal(0, 1, (500, 2)), [[9.0, 9.0]]]
    score = anomalies.grow_forest(x).anomaly(x)
    assert score.argmax() == 500 and 0 < score.min() < score.max() < 1
