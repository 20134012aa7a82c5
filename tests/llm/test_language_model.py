"""The language model against plain counts, and on made-up texts whose words follow a rule."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from furlong.llm import scoring

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, base double"


def _held_out(i: int) -> bool:
    return zlib.crc32(str(i).encode()) % 7 == 2


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two invented languages that share no words, with odd rows among them."""
    r = random.Random(8)
    common = [[f"{c}{i}" for i in range(12)] for c in "xy"]
    rare = [[f"{c}{''.join(r.choices('abcdefgh', k=4))}" for _ in range(900)] for c in "XY"]
    say = lambda k: " ".join(r.choice(common[k] if r.random() < 0.5 else rare[k]) for _ in range(r.randrange(20, 200)))
    texts = [None, "", " \n\t", "never-seen-before", *[say(i % 2) for i in range(400)]]
    rows = [(i, t, 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], rows[9]], DOCS).repartition(5)


def test_counts_equal_plain_counts(docs):
    tokens = lambda t: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    rows = [(x.doc_id, tokens(x.text)) for x in docs.collect()]
    count = Counter(w for i, t in rows if not _held_out(i) for w in t)
    n, v = sum(count.values()), len(count)
    want = sorted((i, _held_out(i), len(t), sum(count[w] > 0 for w in t), n, round(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in t), 6))
                  for i, t in rows)
    found = scoring.score_texts(docs).collect()
    assert sorted((*x[:5], round(x.base_score, 6)) for x in found) == want


def test_rare_words_are_told_apart_by_their_surroundings(docs):
    """Two languages without common words halve the choice, so a token gains about log10(2)."""
    held = [x for x in scoring.score_texts(docs).collect() if x.held_out and x.n_tokens > 1]
    gain = sum(x.score - x.base_score for x in held) / sum(x.n_tokens for x in held)
    assert len(held) > 20 and gain > 0.2


def test_probabilities_of_all_words_sum_to_one():
    counts = np.random.default_rng(1).integers(0, 9, ((scoring.CLASSES + 1) ** 2, scoring.CLASSES)).astype(float)
    table = 10 ** scoring.token_table(counts)
    words = np.where(np.arange(scoring.CLASSES) < scoring.HEADS, 1, counts.sum(0))  # the counts of a class's words sum to its own
    assert np.allclose((table * np.r_[words, 1]).sum(1), 1)
