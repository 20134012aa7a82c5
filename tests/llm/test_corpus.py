"""Corpus operators against plain comparisons, on small made-up documents with odd rows among them."""

from __future__ import annotations

import gzip
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from furlong.llm import bytespans, decontaminate, fingerprints, lines, mixing, passages, quality, scoring, similar, warc

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, grp string, ord int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, base = prose(40), prose(120)
    near = base.split()
    near[60] = "changed"
    return [None, "", " \n\t ", "one", "two words", base, base, " ".join(near), base.upper(), prose(30) + "\n" + shared + "\n" + prose(25),
            shared + "\n" + prose(10), "so " * 300, prose(3000), prose(80) + "\n\n" + shared + "\nend", "ünï " + shared]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that share names with the operators' own are there to be ignored."""
    rows = [(i * 3, t, "en" if i % 2 else None, f"s{i % 3}", None, "x", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _rows(docs):
    return sorted((r.doc_id, r.text or "") for r in docs.collect())


def _covered(items, size, seen):
    gone = [False] * len(items)
    for i in range(len(items) - size + 1):
        key = tuple(items[i:i + size])
        if key in seen:
            gone[i:i + size] = [True] * size
        seen.add(key)
    return gone


@pytest.mark.parametrize("size", [1, 5, 20])
def test_passages_equal_plain_windows(docs, size):
    seen, want = set(), {}
    for i, text in _rows(docs):
        words = WORD.findall(text)
        gone = _covered(words, size, seen)
        want[i] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    found = passages.remove_repeated_passages(docs, size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == want


@pytest.mark.parametrize("size", [10, 100])
def test_bytes_equal_plain_windows(docs, size):
    seen, want = set(), {}
    for i, text in _rows(docs):
        data = text.encode()
        gone = _covered(data, size, seen)
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        want[i] = len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)
    found = bytespans.remove_repeated_bytes(docs, size).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.rest)) for r in found} == want


def test_first_copy_of_a_line_run_stays(docs):
    found = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    assert (found[15].n_removed, found[18].n_removed) == (0, 1)
    assert found[27].n_removed == 0 and found[30].n_removed == 1 and found[39].text.endswith("\n\nend")
    assert found[0].text is None and found[3].text == "" and found[30].row.source == "s1"


def test_copied_line_runs_of_any_length_go(spark):
    """Every line under a run of ten words or more that stands earlier goes, and no other."""
    r = random.Random(6)
    line = lambda n: " ".join(r.choice("abcdefghijklmnop") + str(r.randrange(900)) for _ in range(n))
    menu, verse = [line(1) for _ in range(15)], [line(4) for _ in range(3)]
    headed, short = [line(2), line(3), "", line(30), line(2), ""], [line(3) for _ in range(3)]
    texts = [[line(5), *part, line(6)] for part in (menu, verse, headed, short) for _ in range(3)]
    texts += [r.choices(["x", "y", "x y z", "", "z z z z z"], k=r.randrange(1, 40)) for _ in range(30)]
    texts = [[*t, "."] for t in texts]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        gone = [False] * len(text)
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                if sum(len(x.split()) for x in text[a:b]) >= 10:
                    if tuple(text[a:b]) in seen:
                        gone[a:b] = [True] * (b - a)
                    seen.add(tuple(text[a:b]))
        want[i] = len(text), sum(gone), "\n".join(x for x, g in zip(text, gone) if not g)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {x.doc_id: (x.n_lines, x.n_removed, x.text) for x in lines.remove_repeated_lines(docs).collect()}
    assert [want[i][1] for i in (1, 4, 7, 10)] == [15, 3, 6, 0]
    assert found == want


def _similar_groups_of_all_pairs(docs, percent, size):
    sets = {}
    for i, text in _rows(docs):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("percent", "size"), [(80, 5), (85, 4)])
def test_similar_groups_equal_all_pairs(docs, percent, size):
    found = similar.similar_groups(docs, percent, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _similar_groups_of_all_pairs(docs, percent, size)


def test_chains_of_near_copies_are_one_group(spark):
    """Each text is a window of one long text, a few words on; only neighbours are alike, and ids do not follow the chain."""
    r = random.Random(4)
    rows = []
    for chain in range(2):
        words = [f"{chain}w{i}" for i in range(300)]
        rows += [" ".join(words[i * 8:i * 8 + 100]) for i in range(25)]
    docs = spark.createDataFrame(list(zip(r.sample(range(1000), len(rows)), rows)), "doc_id bigint, text string")
    found = similar.similar_groups(docs).collect()
    assert len({x.component_id for x in found}) == 2
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == _similar_groups_of_all_pairs(docs, 80, 5)


def test_a_link_between_ordinary_members_joins_whole_groups(spark, tmp_path):
    labels = spark.createDataFrame([(1, 1), (3, 1), (2, 2), (5, 2), (6, 2), (7, 7)], "node bigint, label bigint")
    found = similar.joined(labels, spark.createDataFrame([(3, 5)], "a bigint, b bigint"), str(tmp_path / "links"))
    assert {r.node: r.label for r in found.collect()} == {1: 1, 3: 1, 2: 1, 5: 1, 6: 1, 7: 7}


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(5, a), (1, a), (1, a), (None, b), (2, b), (None, b), (3, c), (3, d), (None, None), (None, None), (None, "e"), (None, "e")]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(str(tmp_path / "docs"))
    left = corpus_pipeline.keep_one_of_similar(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    want = [(1, a), (2, b), (3, c), (3, d), (None, None), (None, None), (None, "e")]
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, want))


def test_reordered_benchmark_item_is_found(spark):
    a, b = "the quick brown fox jumps high", "over some very lazy sleeping dogs"
    items = spark.createDataFrame([(1, f"{a} {b}"), (2, "too short"), (3, None)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"x {b} y z {a.upper()} w"), (2, "the quick brown fox only"), (3, None), (4, "")],
                                 "doc_id bigint, text string")
    assert [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in decontaminate.contaminated(docs, items).collect()] == [(1, 1, 1.0, 2)]
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {2, 3, 4}


def test_archives_round_trip(spark, tmp_path):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"  # made up to look like a record
    rows = [(1, "http://b.example/x", "same"), (2, "http://a.example/", "same"), (3, None, None), (4, "http://a.example/", tricky),
            (None, "http://c.example/", "same")]
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "w"))
    runs = warc.sorted_runs(spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(str(tmp_path / "w")))
    found = warc.capture_index(runs).collect()
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        (1, 4, "revisit", 2), (2, 4, "response", None), (3, 0, "response", None), (4, len(tricky), "response", None),
        (None, 4, "response", None)}


def test_archives_with_a_gzip_member_for_each_record_are_read_whole(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", "x" * i) for i in range(5)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), str(tmp_path / "w"))
    data = b"".join(gzip.decompress(f.read_bytes()) for f in sorted((tmp_path / "w").glob("*.gz")))
    starts = [at for at, _headers, _block in warc.records(data)]
    (tmp_path / "m").mkdir()
    (tmp_path / "m" / "all.warc.gz").write_bytes(b"".join(gzip.compress(data[a:b]) for a, b in zip(starts, [*starts[1:], len(data)])))
    found = warc.sorted_runs(spark.read.format("binaryFile").load(str(tmp_path / "m"))).collect()
    assert {(r.page_id, r.payload_bytes) for r in found} == {(i, i) for i in range(5)}


def test_loser_tree_merges_any_number_of_runs():
    r = random.Random(1)
    for k in range(7):
        runs = [sorted(r.randrange(20) for _ in range(r.randrange(6))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(sum(runs, []))


def test_fingerprints_follow_likeness(docs):
    found = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    assert found[15].fingerprint == found[18].fingerprint and found[18].near_next == 1.0
    assert found[21].near_next > 0.7 and found[36].near_next < 0.1 < found[36].near_edited


def test_rake_reaches_targets(spark, tmp_path):
    import pandas as pd
    cells = pd.DataFrame({"source": list("aabb"), "lang": list("xyxy"), "topic": ["0"] * 4, "tokens": [10, 20, 30, 40]})
    want = {"source": {"a": .5, "b": .5}, "lang": {"x": .3, "y": .7}}
    targets = {m: spark.createDataFrame(list(shares.items()), f"{m} string, share double") for m, shares in want.items()}
    found = mixing.rake(spark.createDataFrame(cells), targets, str(tmp_path / "rake"))
    weight = found.toPandas().sort_values(["source", "lang"])["weight"].reset_index(drop=True)
    assert abs(weight[:2].sum() - 50) < 1e-3 and abs(weight[[0, 2]].sum() - 30) < 1e-3


def test_every_small_source_has_its_own_target(spark):
    """Of 300 small sources, those with one document count as much as those with nine."""
    sizes = {f"s{i}": 1 if i < 200 else 9 for i in range(300)}
    rows = [(s, "en", "some plain words") for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, source string, lang string, text string")
    found = mixing.sample_mixture(docs, share=0.1, power=0.0).collect()
    assert {(sizes[r.source], round(r.probability, 4)) for r in found} == {(1, round(110 / 300, 4)), (9, round(110 / 2700, 4))}


def test_mixture_and_scores_cover_odd_rows(docs):
    assert {r.row.doc_id for r in mixing.sample_mixture(docs, share=1.0, power=1.0).collect()} == {i for i, t in _rows(docs) if t.split()}
    scores = scoring.score_texts(docs).collect()
    assert len(scores) == docs.count() and all(r.score < 0 and r.n_tokens >= 1 for r in scores)


def test_quality_learns_from_text_statistics(spark):
    r = random.Random(2)
    text = lambda good: " ".join("".join(r.choice("abcde") for _ in range(5)) + ("" if good else "|") for _ in range(40))
    docs = spark.createDataFrame([(i, text(i % 2) if i else None) for i in range(400)], "doc_id bigint, text string")
    trees = quality.fit_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))
    found = quality.score_quality(docs, trees).collect()
    assert all((s.score > 0.5) == (s.doc_id % 2 == 1) for s in found if s.doc_id)


def test_empty_tables(docs):
    none = docs.limit(0)
    for made in (passages.remove_repeated_passages(none), bytespans.remove_repeated_bytes(none), lines.remove_repeated_lines(none),
                 similar.similar_groups(none), fingerprints.compare_with_next(none), mixing.sample_mixture(none), scoring.score_texts(none),
                 quality.score_quality(none, quality.fit_quality(none, none.withColumn("quality", F.lit(1))))):
        assert made.count() == 0
