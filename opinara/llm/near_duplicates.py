"""Documents whose word shingles overlap, found with a grouped prefix join.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Under one fixed order of all shingles, two such sets must share a shingle among the first
``n - ceil(threshold * n) + 1`` of each: their prefixes. So only prefixes are joined:

1. Documents with equal sets become one class, and classes with equal size and prefix one
   group.
2. Groups that meet in a prefix shingle are candidates; the number of prefix shingles they
   share bounds their overlap and rules most of them out.
3. Surviving pairs are expanded to their members and verified on the full sets.

A shingle that very many documents hold would pair all of them. Shingles seen to repeat are
therefore last in the order, which keeps shared passages out of prefixes. What is still
frequent belongs to large groups of near copies. These are first linked to one pivot per
shingle, the copy that looks least edited; only pairs that are still in different components
are then compared, so a group of k near copies costs about k comparisons rather than k * k,
and no link between components is lost. Such a pair may share many shingles; it is compared
where it meets first.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinara.llm.filters import key_filter, may_contain
from opinara.llm.stages import small_batches, stored
from opinara.llm.words import SPACED, U64, find_words, mix, slices, window_hashes
from opinara.operators.components import link_components

#: Longest list of frequent shingles that tasks receive (8 bytes each).
MAX_FREQUENT = 1 << 20
#: Shingles that a task counts together (8 bytes each).
COUNTED_AT_ONCE = 1 << 21


def _shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in slices(batch):
        hashes, first = window_hashes(find_words(part.column("text"), SPACED), size)
        yield part, [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _set_key(tokens: np.ndarray) -> np.uint64:
    """A key of a set or sequence of hashes."""
    with np.errstate(over="ignore"):
        return mix(np.sum(mix(tokens), dtype=U64, keepdims=True) + U64(len(tokens)))[0]


def frequent_shingles(docs: DataFrame, size: int, least: int = 32) -> np.ndarray:
    """Hashes of shingles that repeat across documents, the most frequent ones at most.

    Only shingles that repeat among ``COUNTED_AT_ONCE`` consecutive ones are counted, and a task
    per core reads the rows, so that small files do not cut these runs short. The list sets the
    order in which shingles are compared; any list gives the same links.
    """
    def count(sets):
        tokens, n = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(tokens[n > 1].view(np.int64)), pa.array(n[n > 1])], ["t", "n"])

    def repeated(batches):
        waiting, total = [], 0
        for batch in batches:
            for _, sets in _shingle_sets(batch, size):
                waiting += sets
                total += sum(map(len, sets))
                if total >= COUNTED_AT_ONCE:
                    yield count(waiting)
                    waiting, total = [], 0
        if waiting:
            yield count(waiting)

    cores = docs.sparkSession.sparkContext.defaultParallelism
    counted = (docs.select("text").coalesce(cores).mapInArrow(repeated, "t long, n long")
               .groupBy("t").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
               .orderBy(F.desc("n"), "t").limit(MAX_FREQUENT))
    with small_batches(docs.sparkSession):
        found = counted.select("t").toArrow()
    return np.sort(found.column("t").to_numpy().view(U64))


def _least_overlap(threshold: Fraction):
    """SQL for the least overlap of linked sets of sizes n1 and n2."""
    return f"ceil({threshold.numerator} * (n1 + n2) / {threshold.numerator + threshold.denominator})"


def shingle_prefixes(docs: DataFrame, size: int, threshold: Fraction, frequent: np.ndarray) -> DataFrame:
    """Per document: ref (of its id and text), n (set size), seen (thousandths of the set that are
    frequent), cls (key of the set), grp (key of size and prefix) and the prefix itself."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    up, down = threshold.numerator, threshold.denominator

    def prefixes(batches):
        last = shared.value if len(shared.value) else np.zeros(1, U64)
        for batch in batches:
            for part, sets in _shingle_sets(batch, size):
                seen, cls, grp, heads = [], [], [], []
                for tokens in sets:
                    common = last[np.minimum(np.searchsorted(last, tokens), len(last) - 1)] == tokens
                    length = len(tokens) + (-up * len(tokens) // down) + 1 if len(tokens) else 0
                    head = np.concatenate((tokens[~common], tokens[common]))[:length]
                    heads.append(head)
                    seen.append(1000 * int(common.sum()) // max(len(tokens), 1))
                    cls.append(_set_key(tokens))
                    grp.append(_set_key(np.append(head, U64(len(tokens)))))
                ends = np.cumsum([0, *map(len, heads)], dtype=np.int32)
                flat = np.concatenate([*heads, np.zeros(0, U64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("ref"), pa.array([len(s) for s in sets], pa.int64()), pa.array(seen, pa.int32()),
                     pa.array(np.array(cls, U64).view(np.int64)), pa.array(np.array(grp, U64).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                    ["doc_id", "ref", "n", "seen", "cls", "grp", "prefix"])

    return docs.mapInArrow(prefixes, "doc_id long, ref long, n long, seen int, cls long, grp long, prefix array<long>")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough.

    Sets are computed again from the texts of one document per class in question, which a
    filter of fixed size picks."""
    pairs = stored(pairs, "shingle-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("cls")).distinct().join(classes, "cls")
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(wanted, "ref"))

    def needed(batches):
        for batch in batches:
            keep = may_contain(shared.value, batch.column("ref").to_numpy())
            for part, sets in _shingle_sets(batch.filter(pa.array(keep)), size):
                yield pa.RecordBatch.from_arrays(
                    [part.column("ref"), pa.array([s.tobytes() for s in sets], pa.binary())], ["ref", "tokens"])

    sets = (docs.select("ref", "text").mapInArrow(needed, "ref long, tokens binary")
            .join(classes, "ref").select("cls", "tokens"))
    sides = (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right"))
    up, down = threshold.numerator, threshold.denominator

    def similar(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(down * both >= up * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return sides.mapInArrow(similar, "a long, b long")


def near_duplicate_components(documents: DataFrame, size: int = 5, threshold: Fraction = Fraction(3, 4)) -> DataFrame:
    """Group the documents that are linked by similar shingle sets, directly or through others.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words end at white
    space and A-Z count as a-z. A text with fewer than ``size`` words has its whole sequence
    as its only shingle. Null, empty and blank texts have no shingles and stay alone.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` of the group. Repeated rows are linked like other copies. A group
    without any ``doc_id`` has a null ``component_id``.

    Hashes of 64 bits stand for shingles and sets.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("ref"))

    rows = stored(shingle_prefixes(docs, size, threshold, frequent_shingles(docs, size)), "shingle-prefixes")
    classes = stored(rows.where("n > 0").groupBy("cls").agg(
        F.min("ref").alias("ref"), F.min("n").alias("n"), F.min("seen").alias("seen"), F.min("grp").alias("grp"), F.min("doc_id").alias("doc_id")),
        "shingle-classes")
    groups = classes.groupBy("grp").agg(F.min("ref").alias("ref"), F.min("cls").alias("head"), F.min("n").alias("n"),
                                        F.max("seen").alias("seen"), F.count("*").alias("members"))

    # Prefix shingles that at least two classes share, with their groups.
    entries = (rows.drop("n", "seen").join(groups.select("ref", "grp", "seen", "members"), ["ref", "grp"])
               .select("grp", "seen", "members", F.posexplode("prefix").alias("at", "t")))
    met = (entries.groupBy("t").agg(F.sum("members").alias("m"), F.max(F.struct("seen", "grp")).alias("pivot")).where("m > 1")
           .select("t", F.col("pivot.grp").alias("pivot")))
    lists = stored(entries.join(met, "t").select("t", "grp", "at", "pivot"), "shingle-lists")
    shared = stored(lists.groupBy("grp").agg(F.sort_array(F.collect_list(F.struct("at", "t"))).alias("places")).join(groups, "grp")
                    .select("grp", "head", "n", F.col("places.t").alias("ts"), F.col("places.at").alias("ats")), "shared-prefixes")

    least = _least_overlap(threshold)

    def possible(pairs: DataFrame) -> DataFrame:
        """Pairs of groups (g1, g2) whose prefixes leave room for enough overlap."""
        one = shared.select(F.col("grp").alias("g1"), F.col("n").alias("n1"), F.col("ts").alias("ts1"), F.col("head").alias("h1"))
        two = shared.select(F.col("grp").alias("g2"), F.col("n").alias("n2"), F.col("ts").alias("ts2"), F.col("head").alias("h2"))
        beyond = f"ceil({threshold.numerator} * greatest(n1, n2) / {threshold.denominator}) - 1"
        return (pairs.join(one, "g1").join(two, "g2")
                .where(f"{threshold.denominator} * least(n1, n2) >= {threshold.numerator} * greatest(n1, n2)")
                .where(f"g1 = g2 OR size(array_intersect(ts1, ts2)) + {beyond} >= {least}"))

    # First each group against the pivots of its shingles, and members against their group's head.
    to_pivot = possible(lists.where("grp <> pivot").select(F.col("grp").alias("g1"), F.col("pivot").alias("g2")).distinct())
    to_head = classes.join(groups.select("grp", "head"), "grp").where("cls <> head")
    first = stored(_verified(to_pivot.select(F.col("h1").alias("a"), F.col("h2").alias("b"))
                             .union(to_head.select(F.col("cls").alias("a"), F.col("head").alias("b"))),
                             classes.select("cls", "ref"), docs, size, threshold), "shingle-links")
    labels = stored(link_components(first, "a", "b"), "shingle-components")

    # Then every pair that meets in a shingle but is still in different components.
    placed = (classes.select("cls", "grp", "n").join(labels, F.col("cls") == F.col("node"), "left")
              .select("cls", "grp", "n", F.coalesce("component", "cls").alias("c")))
    cells = stored(placed, "shingle-cells")
    here = (shared.select("grp", "ts", "ats").join(cells.select("grp", "c", "n").distinct(), "grp")
            .select("grp", "c", "n", "ts", F.posexplode(F.arrays_zip("ts", "ats")).alias("i", "place"))
            .select("grp", "c", "n", F.col("place.ts").alias("t"), (F.col("n") - F.col("place.ats")).alias("left"),
                    F.get("ts", F.col("i") - 1).alias("before"), F.get("ts", F.col("i") - 2).alias("earlier")))
    homes = (here.groupBy("t", "c").agg(F.count("*").alias("k")).groupBy("t")
             .agg(F.max_by("c", F.struct("k", "c")).alias("home"), F.count("*").alias("cs")).where("cs > 1").select("t", "home"))
    strays = here.join(homes, "t").where("c <> home").select(
        "t", "home", *(F.col(old).alias(f"{old}1") for old in ("grp", "c", "n", "left", "before", "earlier")))
    others = here.select("t", *(F.col(old).alias(f"{old}2") for old in ("grp", "c", "n", "left", "before", "earlier")))
    # A pair that shares one of the last two shingles has met there. Where it meets first, it shares
    # no more than what is left of either set.
    apart = (strays.alias("s").join(others.alias("o"), F.expr(f"""
                 s.t = o.t AND c1 <> c2 AND (c2 = home OR c1 < c2)
                 AND {threshold.denominator} * least(n1, n2) >= {threshold.numerator} * greatest(n1, n2)
                 AND (grp1 = grp2 OR least(left1, left2) >= {least})
                 AND NOT coalesce(before1 IN (before2, earlier2) OR earlier1 IN (before2, earlier2), false)"""))
             .select(F.col("grp1").alias("g1"), "c1", F.col("grp2").alias("g2"), "c2").distinct())
    members = cells.select("cls", "grp", "c")
    rest = (possible(apart).select("g1", "c1", "g2", "c2")
            .join(members.toDF("a", "g1", "c1"), ["g1", "c1"]).join(members.toDF("b", "g2", "c2"), ["g2", "c2"]).select("a", "b"))
    second = _verified(rest, classes.select("cls", "ref"), docs, size, threshold)
    bridges = cells.select(F.col("cls").alias("a"), F.col("c").alias("b")).where("a <> b")
    with small_batches(docs.sparkSession):
        final = link_components(second.union(bridges), "a", "b")

    placed = classes.select("cls", "doc_id").join(final, F.col("cls") == F.col("node"), "left").select(
        "cls", "doc_id", F.coalesce("component", "cls").alias("c"))
    smallest = placed.groupBy("c").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "c").select("cls", "component_id")
    return (rows.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("cls")).alias("cls"))
            .join(named, "cls", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
