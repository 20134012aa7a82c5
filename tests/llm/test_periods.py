"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import hashlib
import random
import re

from furlong.llm import periods

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(words, shortest=6, power=4):
    """For every period the longest stretches that keep it; of equal stretches the smallest period counts."""
    found = {}
    for q in range(len(words) // power, 0, -1):
        i = 0
        while i + q < len(words):
            e = i
            while e + q < len(words) and words[e] == words[e + q]:
                e += 1
            if e - i + q >= max(shortest, power * q):
                found[i, e - i + q] = q
            i = e + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def _texts():
    r = random.Random(8)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "so " * 700, "é ü " * 30 + "é", "x " + "a b c " * 4 + "a", "a a b a a b " * 9]
    for size, letters in [(40, "ab"), (200, "ab"), (400, "abc"), (60, "a"), (900, "abcdefgh")]:
        for _ in range(12):
            words = r.choices(letters, k=size)
            for _ in range(r.randrange(4)):  # made-up loops, also inside each other
                at, q = r.randrange(size), r.randrange(1, 9)
                words[at:at] = (words[at:at + q] * r.randrange(3, 9))[r.randrange(3):]
            texts.append("\t ".join(words))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int, runs string")
    found = {r.doc_id: r for r in periods.collapse_runs(docs.repartition(3)).collect()}
    report = {r.doc_id: r for r in periods.run_report(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        want = _plain(words)
        assert [tuple(r) for r in found[i].runs] == want, text
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        rest = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].text) == (len(words), rest)
        top = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (report[i].start, report[i].length, report[i].period) == top
        assert report[i].exponent_milli == (1000 * top[1] // top[2] if want else None)
        assert report[i].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in want).encode()).hexdigest()
        assert report[i].collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest() and report[i].n_runs == len(want)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b " * 5), (None, "a b " * 5)], "doc_id bigint, text string")
    assert [(r.doc_id, r.text) for r in periods.collapse_runs(docs).collect()] == [(None, "a b")] * 2
    assert periods.run_report(docs.limit(0)).count() == 0
