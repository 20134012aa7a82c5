"""Links documents whose word shingles have a high Jaccard similarity, and names the linked groups.

Candidates come from PartEnum signatures.  Similar sets have similar sizes, so
sets are sorted into size bands, each about as wide as the similarity allows,
and only neighbouring bands can match.  Within two neighbouring bands, similar
sets differ in at most ``k`` shingles.  The shingle domain is cut into so many parts
that similar sets differ in one shingle at most in some of them, and each part into a
few cells; the subsets of a part's cells that leave one out are its signatures.  Sets
that share no signature are never compared, and sets of which too many shingles stand
in no other set get none.

Sets that are equal are one class with one representative.  A class is compared
with the most connected classes it shares signatures with; what these links do
not join yet is then compared exhaustively.  So no link between groups is lost,
and copies are never paired with each other.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.llm import exchange as ex
from furlong.llm.hashing import R, mix, run_hashes, prefix_sums, text_buffer, word_windows, words_of
from furlong.session import new_run_dir

CLASSES = "ord bigint, doc_id bigint, n_shingles bigint, class bigint, shingles array<bigint>"
#: How many shingles may differ in a part, and into how many cells it is cut; the second is for sets with few shingles to a cell.
SUBSETS = ((1, 3), (2, 5))


class Sets(NamedTuple):
    """Distinct shingles of all texts, text by text in the order of the hashes, and the size of each set."""

    text: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray


def shingle_sets(column: pa.Array, size: int) -> Sets:
    """Sets of ``size``-word shingles; a text with fewer words is one shingle, one without words has none."""
    words = words_of(*text_buffer(column), lower=True)
    starts, hashes = word_windows(words, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    sums = prefix_sums(words.hashes)
    text = np.r_[words.text[starts], short]
    hashes = np.r_[hashes, run_hashes(sums, words.first[short], words.first[short + 1])]
    order = np.argsort(hashes)
    kind = np.uint16 if len(words.counts) < 1 << 16 else np.int64  # short numbers are sorted by radix
    order = order[np.argsort(text[order].astype(kind), kind="stable")]
    text, hashes = text[order], hashes[order]
    new = np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])][:len(text)]
    return Sets(text[new], hashes[new], np.bincount(text[new], minlength=len(words.counts)))


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Smallest size of each band; sets that are similar to ``percent`` lie in one band or in neighbours."""
    lows = [1, 2]
    while lows[-1] <= largest:
        lows.append(max(lows[-1] + 1, (lows[-1] - 1) * 100 // percent + 1))
    lows.append(max(lows[-1] + 1, (lows[-1] - 1) * 100 // percent + 1))
    return np.array(lows)


def _cells(sets: Sets, parts: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each set cut into ``parts`` parts of ``cells`` cells: text number of each part, cell hashes, and which cells hold anything."""
    first = np.r_[0, np.cumsum(parts)]
    use = parts[sets.text] > 0
    text, hashes = sets.text[use], sets.hashes[use]
    cell = first[text] * cells + ((hashes >> np.uint64(24)) % (parts[text] * cells).astype(np.uint64)).astype(np.int64)
    total = np.zeros(first[-1] * cells, dtype=np.uint64)
    np.add.at(total, cell, mix(hashes))
    filled = np.bincount(cell, minlength=len(total)) > 0
    return np.repeat(np.arange(len(parts)), parts), total.reshape(-1, cells), filled.reshape(-1, cells)


def signatures(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and signature, for each set at the level of its band and at the next.

    Level ``b`` joins bands ``b - 1`` and ``b``.  Similar sets there differ in at most ``k`` shingles, so
    some of their parts differ in no more than ``apart``.  Such a part is cut into cells, and every way
    to leave out ``apart`` cells is a signature: one of them leaves out all that differs.  Cells left
    over may be empty, which says nothing.  A set with many such parts is also cut into larger ones,
    and if these are no better it gets a signature for each of its first shingles in hash order, of
    which similar sets share one.
    """
    lows = size_bands(int(sets.sizes.max(initial=1)), percent)
    begin = np.r_[0, np.cumsum(sets.sizes)]
    band = np.searchsorted(lows, sets.sizes, side="right") - 1
    found = []
    for step in (0, 1):
        level = band + step
        top = lows[np.minimum(level + 1, len(lows) - 1)] - 1
        k = (top + np.where(level > 0, lows[level] - 1, 0)) * (100 - percent) // (100 + percent)
        spare = 1 + k // 64
        open_ = sets.sizes > 0
        for apart, cells in SUBSETS:
            parts = np.where(open_, k // (apart + 1) + 1 + spare, 0)
            text, total, filled = _cells(sets, parts, cells)
            part = np.arange(len(text)) - np.r_[0, np.cumsum(parts)][text]
            weak = np.zeros(len(text), dtype=bool)
            for number, kept in enumerate(combinations(range(cells), cells - apart)):
                some = filled[:, kept].any(1)
                weak |= ~some
                seed = ((level[text] * 8 + apart) * (1 << 32) + part * 16 + number).astype(np.uint64)[some]
                found.append((text[some], mix(total[:, kept].sum(1)[some] ^ mix(seed + np.uint64(R)))))
            open_ = np.bincount(text[weak], minlength=len(parts)) > spare
        prefix = np.where(open_, sets.sizes - (sets.sizes * percent + 99) // 100 + 1, 0)
        rank = np.arange(len(sets.text)) - begin[sets.text]
        lead = rank < prefix[sets.text]
        found.append((sets.text[lead], mix(sets.hashes[lead] + level[sets.text[lead]].astype(np.uint64) * np.uint64(R))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _lists(text: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """The values of each text as a list; ``text`` is in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)),
                                    pa.array(values.view(np.int64)))


def _shared(text: np.ndarray, keys: np.ndarray, owner: np.ndarray, told: pa.Table, kind: int) -> np.ndarray:
    """Which keys another owner has too, in this group of documents or in another."""
    own, value = ex.one_value(keys, owner[text])
    return (value == 0)[np.searchsorted(own, keys)] | ex.among(keys, ex.told_keys(told, kind))


def _may_be_similar(text: np.ndarray, shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Sets with too many shingles of their own are similar to no other."""
    return 100 * np.bincount(text[~shared], minlength=len(sizes)) <= (100 - percent) * sizes


def similarity_classes(docs: DataFrame, percent: int, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document, with the first document that has the same shingles as its class.

    A quarter of the shingles, cut by hash, is looked up in all other classes.  Representatives of
    which too many of these stand nowhere else are similar to no other; the others carry their shingles.
    """
    groups = ex.group_count(docs)
    texts = ex.in_groups(docs, groups, id_col, text_col)

    def describe(table: pa.Table) -> tuple[Sets, np.ndarray, np.ndarray]:
        sets = shingle_sets(table.column("text"), size)
        whole = np.zeros(table.num_rows, dtype=np.uint64)
        np.add.at(whole, sets.text, mix(sets.hashes + np.uint64(R)))
        return sets, mix(whole + sets.sizes.astype(np.uint64)) | np.uint64(1), (sets.hashes >> np.uint64(40)) % np.uint64(4) == 0

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        sets, whole, quarter = describe(table)
        some = sets.sizes > 0
        keys, least, _ = ex.first_places(whole[some], table.column("ord").to_numpy()[some])
        return pa.concat_tables([ex.question(key[0].as_py(), groups, keys, least), ex.question(key[0].as_py(), groups, *ex.one_value(
            sets.hashes[quarter], whole.view(np.int64)[sets.text[quarter]]), kind=1)])

    def classify(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        sets, whole, quarter = describe(table)
        order = table.column("ord").to_numpy()
        keys, least, _ = ex.first_places(whole, order)
        first = least[np.searchsorted(keys, whole)]
        known, elsewhere = ex.told(told)
        earlier = ex.among(whole, known)
        first[earlier] = elsewhere[np.searchsorted(known.view(np.int64), whole[earlier].view(np.int64))]
        first = np.where(sets.sizes > 0, first, order)
        text = sets.text[quarter]
        member = _may_be_similar(text, _shared(text, sets.hashes[quarter], whole.view(np.int64), told, 1), sets.sizes, percent)
        member = (member & (first == order) & (sets.sizes > 0))[sets.text]
        return pa.table({"ord": table.column("ord"), "doc_id": table.column("id"), "n_shingles": pa.array(sets.sizes, pa.int64()),
                         "class": pa.array(first), "shingles": _lists(sets.text[member], sets.hashes[member], table.num_rows)})

    answers = ex.answered(texts.groupBy("grp").applyInArrow(ask, ex.MESSAGES), groups, ex.earlier_elsewhere, ex.differs)
    return texts.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(classify, CLASSES)


def marked_sets(classes: DataFrame, percent: int) -> DataFrame:
    """``ord``, ``shingles`` and ``signatures`` of the sets that share enough of all their shingles with other sets."""
    some = classes.where(F.size("shingles") > 0)
    groups = ex.group_count(some)
    dealt = some.select(F.pmod(F.xxhash64("ord"), F.lit(groups)).cast("int").alias("grp"), "ord", "shingles")

    def read(table: pa.Table) -> tuple[Sets, np.ndarray]:
        sizes = pa.compute.list_value_length(table.column("shingles")).to_numpy().astype(np.int64)
        text, hashes = np.repeat(np.arange(len(sizes)), sizes), ex.unpacked(table, "ord", "shingles")[1].view(np.uint64)
        return Sets(text, hashes, sizes), table.column("ord").to_numpy()

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        sets, order = read(table)
        return ex.question(key[0].as_py(), groups, *ex.one_value(sets.hashes, order[sets.text] + 1))  # 0 stands for several

    def mark(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"ord": pa.array([], pa.int64()), "shingles": pa.array([], pa.list_(pa.int64())),
                             "signatures": pa.array([], pa.list_(pa.int64()))})
        sets, order = read(table)
        kept = _may_be_similar(sets.text, _shared(sets.text, sets.hashes, order + 1, told, 0), sets.sizes, percent)
        inside, number = kept[sets.text], np.cumsum(kept) - 1
        sets = Sets(number[sets.text[inside]], sets.hashes[inside], sets.sizes[kept])
        text, marks = signatures(sets, percent)
        by_text = np.argsort(text, kind="stable")
        return pa.table({"ord": pa.array(order[kept]), "shingles": _lists(sets.text, sets.hashes, len(sets.sizes)),
                         "signatures": _lists(text[by_text], marks[by_text], len(sets.sizes))})

    answers = ex.answered(dealt.groupBy("grp").applyInArrow(ask, ex.MESSAGES), groups, ex.differs)
    return dealt.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(
        mark, "ord bigint, shingles array<bigint>, signatures array<bigint>")


def connected(nodes: DataFrame, links: DataFrame, base: str) -> DataFrame:
    """``node`` and ``label``, the smallest node that links lead to, for ``nodes(node, label)`` and ``links(a, b)``.

    Every node is its own label at first.  Every round it takes the smallest label next to it and then that
    label's own label, so the distance to the smallest node halves.  Labels are stored after every round.
    """
    both = ex.stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{base}/links")
    labels, turn = nodes, 0
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("a") == F.col("node"), "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("near", "label")).alias("step"))
        jump = lower.select(F.col("node").alias("step"), F.col("step").alias("jump"))
        new = ex.stored(lower.join(jump, "step", "left").select(
            "node", "old", F.least("step", F.coalesce("jump", "step")).alias("label")), f"{base}/labels-{turn}")
        labels, turn = new.select("node", "label"), turn + 1
        if new.where("old <> label").isEmpty():
            return labels


def joined(labels: DataFrame, links: DataFrame, base: str) -> DataFrame:
    """``labels(node, label)`` of connected groups after more ``links(a, b)``, each of which joins two whole groups."""
    one, two = (labels.select(F.col("node").alias(c), F.col("label").alias(f"{c}_label")) for c in "ab")
    ends = links.join(one, "a").join(two, "b").select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).distinct()
    ends = ex.stored(ends, f"{base}/ends")
    groups = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("label"))
    lower = connected(groups, ends, base).where("label < node").select(F.col("node").alias("group"), F.col("label").alias("lower"))
    return ex.stored(labels.join(lower, F.col("label") == F.col("group"), "left").select(
        "node", F.coalesce("lower", "label").alias("label")), f"{base}/joined")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, path: str) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar to ``percent``.

    Similar sets differ in few shingles.  A quarter of the shingles, cut by hash, already shows too many
    differences for most other pairs, so whole sets are moved for the few that are left.
    """
    def compared(pairs: DataFrame, shingles: Column) -> DataFrame:
        """The pairs that differ in no more of these shingles than similar sets may differ in all."""
        known = sets.select("ord", F.size("shingles").alias("n"), shingles.alias("s"))
        one, two = (known.select(F.col("ord").alias(c), F.col("n").alias(f"{c}_n"), F.col("s").alias(f"{c}_s")) for c in "ab")
        apart = F.size("a_s") + F.size("b_s") - 2 * F.size(F.array_intersect("a_s", "b_s"))
        close = (100 + percent) * apart <= (100 - percent) * (F.col("a_n") + F.col("b_n"))
        return pairs.join(one, "a").join(two, "b").where(close).select("a", "b")

    quarter = F.filter("shingles", lambda s: F.shiftrightunsigned(s, 40) % 4 == 0)
    return compared(ex.stored(compared(pairs, quarter), path), F.col("shingles"))


def _possible_links(shared: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, base: str) -> DataFrame:
    """Pairs across groups that may still be linked, of the sets that share a signature with another group.

    The shingles of every set are put in one order, the rarest first.  At the first shingle that two
    sets have in common, they can share no more than either has left from there on.  For most pairs
    this is too little for a link, so passages that many texts share do not pair these texts.  Groups
    are compared before their members, so members of one group never meet.
    Shingles of one set only stand first and join nothing, so they are left out before sets are ordered.
    """
    placed = shared.join(labels, F.col("ord") == F.col("node"))
    several = placed.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    members = ex.stored(placed.join(several, "signature").select("ord", "label").distinct()
                        .join(sets.select("ord", "shingles"), "ord"), f"{base}/members")
    every = members.select("ord", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    times = every.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    commonest = Window.partitionBy("ord").orderBy(F.desc("times"), F.desc("shingle"))
    front = ex.stored(every.join(times, "shingle").withColumn("rest", F.row_number().over(commonest))
                      .where(F.col("rest") * 100 >= percent * F.col("n"))
                      .select("shingle", "label", "ord", "n", "rest"), f"{base}/front")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("shingle", *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c != "shingle"])

    def reach(one: str, two: str) -> Column:
        return (100 + percent) * F.least(f"{one}_rest", f"{two}_rest") >= percent * (F.col(f"{one}_n") + F.col(f"{two}_n"))

    groups = front.groupBy("shingle", "label").agg(F.min("n").alias("n"), F.max("rest").alias("rest"))
    near = side(groups, "g").join(side(groups, "h").withColumnRenamed("shingle", "same"),
                                  (F.col("shingle") == F.col("same")) & F.expr("g_label < h_label") & reach("g", "h")).drop("same")
    for group, member in (("g", "a"), ("h", "b")):
        other = "h" if group == "g" else "a"
        near = near.join(side(front, member).withColumnRenamed("shingle", "same"),
                         (F.col("shingle") == F.col("same")) & (F.col(f"{group}_label") == F.col(f"{member}_label"))
                         & reach(member, other)).drop("same")
    return near.select(F.col("a_ord").alias("a"), F.col("b_ord").alias("b")).distinct()


def similar_groups(docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their distinct shingles have a Jaccard similarity of ``percent``
    or more; a component is named by the smallest id that links lead to.  Words are compared without
    the case of A-Z.  A null text, or one without words, has no shingles and is linked with nothing.
    Documents without an id take part; a component of such documents only has no id.  Other columns
    are ignored.
    """
    base = new_run_dir(docs.sparkSession, "similar")
    classes = ex.stored(similarity_classes(docs, percent, shingle_words, id_col, text_col), f"{base}/classes")
    sets = ex.stored(marked_sets(classes, percent), f"{base}/sets")
    every = sets.select("ord", F.explode("signatures").alias("signature")).distinct()
    several = every.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1").select("signature")
    shared = ex.stored(every.join(several, "signature"), f"{base}/shared")

    # the class that meets the most others is compared first
    crowd = shared.groupBy("signature").agg(F.count("*").alias("n"))
    weight = shared.join(crowd, "signature").groupBy("ord").agg(F.sum("n").alias("weight"))
    heads = (shared.join(weight, "ord").groupBy("signature")
             .agg(F.max(F.struct("weight", (-F.col("ord")).alias("minus"))).alias("head")))
    pairs = ex.stored(shared.join(heads, "signature").select(F.col("ord").alias("a"), (-F.col("head.minus")).alias("b"), "head.weight")
                    .where("a <> b").groupBy("a", "b").agg(F.count("*").alias("votes"), F.max("weight").alias("weight")), f"{base}/pairs")
    best = pairs.groupBy("a").agg(F.max(F.struct("votes", "weight", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    labels = sets.select(F.col("ord").alias("node"), F.col("ord").alias("label"))
    labels = connected(labels, _linked(best, sets, percent, f"{base}/close-best"), f"{base}/best")

    def apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
        """The pairs that no links join yet."""
        return (pairs.join(labels.select(F.col("node").alias("a"), F.col("label").alias("one")), "a")
                .join(labels.select(F.col("node").alias("b"), F.col("label").alias("two")), "b").where("one <> two").select("a", "b"))

    rest = apart(pairs.select("a", "b").join(best, ["a", "b"], "left_anti"), labels)
    labels = joined(labels, _linked(rest, sets, percent, f"{base}/close-rest"), f"{base}/rest")

    left = _possible_links(shared, labels, sets, percent, base)
    seen = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = left.join(seen, ["a", "b"], "left_anti")
    labels = joined(labels, _linked(left, sets, percent, f"{base}/close-left"), f"{base}/left")

    label = F.coalesce("label", "class")
    return classes.select("doc_id", "n_shingles", "class").join(labels, F.col("class") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.when(label < 1 << 62, label).alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies, alike in 85 percent of their four-word shingles, that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), percent=85, shingle_words=4)
