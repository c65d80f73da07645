"""The documents that match each search item best, by the rarity of the terms they share.

The terms of the items are dealt to owners, the rarest terms first. A bundle for each item and
block of documents visits the owners in turn, with the scores of the documents found so far;
each owner adds what its terms contribute. Rare terms decide most of a ranking, so after each
owner, documents that can no longer reach the best ones are left behind, and once no new
document can, the commonest terms only add to the few that remain. Nothing is cut that could
still be in a result.

Scores are whole numbers. With N documents that have terms, L terms in all of them, n in one
and df documents that hold a term, a term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and
tf occurrences add ``weight * (10^9 tf div (1000 tf + 8 (25 + 75 n N div L)))``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinara.llm.filters import key_filter, may_contain
from opinara.llm.stages import stored
from opinara.llm.words import ALNUM, find_words, slices
from opinara.operators.relational import top_k_per_group

#: Documents and occurrences after which a block of the index is closed.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 1 << 13, 1 << 20
#: Items whose bundles for one block meet in one task.
GROUP_ITEMS = 256
#: An owner has the terms that at most this share of the documents hold; the last one has the rest.
OWNERS = (0.001, 0.01, 0.1, 1.0)
#: No occurrence adds as much as this times its term's weight.
MOST = 1_000_000

_INDEX = "block long, term long, docs array<int>, counts array<int>, lengths array<int>, ids array<long>"
_SCORES = "array<struct<doc: int, score: long>>"
_BUNDLE = f"part int, block long, item_id long, found {_SCORES}, best {_SCORES}"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashed terms of each item, with their numbers of occurrences."""
    for batch in batches:
        words = find_words(batch.column("text"), ALNUM)
        item = batch.column("item_id").take(pa.array(words.owner()))
        yield pa.RecordBatch.from_arrays([item, pa.array(words.hash.view(np.int64))], ["item_id", "term"])


def index_documents(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """An index of whole ``documents`` (``doc_id``, ``text``) over a column of hashed ``terms``.

    A row lists, for one block of documents and one term, the places in the block of documents
    that hold it, its occurrences and the documents' lengths in terms. A row without a term
    lists the ids of the block's documents, in ascending order, and all their lengths. The index
    may hold a few terms more than asked for.
    """
    wanted = documents.sparkSession.sparkContext.broadcast(key_filter(terms, "term"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, lengths, postings, size, docs = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            doc_ids, length = pa.concat_arrays(ids), np.concatenate(lengths)
            by_id = pc.sort_indices(doc_ids).to_numpy()
            place = np.empty(docs, np.int64)
            place[by_id] = np.arange(docs)
            term, doc, count = (np.concatenate(x) for x in zip(*postings, strict=True))
            doc = place[doc]
            order = np.lexsort((doc, term))
            term, doc, count = term[order], doc[order], count[order]
            first = np.flatnonzero(np.concatenate(([True] * bool(len(term)), term[1:] != term[:-1])))
            offsets = pa.array(np.concatenate((first, [len(term)])).astype(np.int32))
            length = length[by_id]
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (doc, count, length[doc])]
            n, whole, none = len(first), pa.array([0, docs], pa.int32()), pa.nulls(1, pa.list_(pa.int32()))
            all_lengths = pa.ListArray.from_arrays(whole, pa.array(length.astype(np.int32)))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n + 1, block)), pa.concat_arrays([pa.array(term[first]), pa.nulls(1, pa.int64())]),
                 *(pa.concat_arrays([a, b]) for a, b in zip(lists, (none, none, all_lengths), strict=True)),
                 pa.concat_arrays([pa.nulls(n, pa.list_(pa.int64())), pa.ListArray.from_arrays(whole, doc_ids.take(pa.array(by_id)))])],
                ["block", "term", "docs", "counts", "lengths", "ids"])

        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), ALNUM)
                hit = may_contain(wanted.value, words.hash)
                doc, term = words.owner()[hit] + docs, words.hash[hit].view(np.int64)
                order = np.lexsort((term, doc))
                doc, term = doc[order], term[order]
                first = np.flatnonzero(np.concatenate(([True] * bool(len(doc)), (doc[1:] != doc[:-1]) | (term[1:] != term[:-1]))))
                postings.append((term[first], doc[first], np.diff(np.append(first, len(doc)))))
                ids.append(part.column("doc_id"))
                lengths.append(words.counts())
                docs, size = docs + part.num_rows, size + len(first)
                if docs >= BLOCK_DOCUMENTS or size >= BLOCK_POSTINGS:
                    yield close()
                    block, ids, lengths, postings, size, docs = block + 1, [], [], [], 0, 0
        if docs:
            yield close()

    return stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, _INDEX), "term-index")


def _visit(documents: int, terms: int, limit: int):
    """What an owner does with the bundles of one block."""

    def visit(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        gains = {}
        for term, docs, counts, lengths in zip(*(postings.column(c) for c in ("term", "docs", "counts", "lengths")), strict=True):
            tf, n = (x.values.to_numpy().astype(np.int64) for x in (counts, lengths))
            gains[term.as_py()] = docs.values.to_numpy(), 1_000_000_000 * tf // (1000 * tf + 8 * (25 + 75 * n * documents // terms))
        size = 1 + max((int(docs.max()) for docs, _ in gains.values()), default=0)
        size = max([size, *(1 + int(x.values.field("doc").to_numpy().max()) for x in bundles.column("found") if x.is_valid and len(x))])
        out = []
        for row in range(bundles.num_rows):
            bundle = {c: bundles.column(c)[row] for c in bundles.column_names}
            score = np.zeros(size, np.int64)
            before = bundle["found"].values
            known = before.field("doc").to_numpy()
            score[known] = before.field("score").to_numpy()
            for ask in bundle["asked"].as_py() or ():
                if ask["term"] in gains:
                    docs, gain = gains[ask["term"]]
                    score[docs] += ask["weight"] * gain
            floor, now, later = (bundle[c].as_py() for c in ("floor", "now", "later"))
            found = np.flatnonzero(score) if now + later >= floor else known
            found = found[(score[found] > 0) & (score[found] + later >= floor)]
            best = found[np.argsort(-score[found], kind="stable")[:limit]]
            if not later:
                found = best
            out.append((bundle, [(docs, score[docs]) for docs in (found, best)]))
        columns = [bundles.column(c) for c in ("part", "block", "item_id")]
        for k in (0, 1):
            sizes = np.cumsum([0, *(len(scores[k][0]) for _, scores in out)]).astype(np.int32)
            docs, score = (np.concatenate([np.zeros(0, int), *(scores[k][i] for _, scores in out)]) for i in (0, 1))
            columns.append(pa.ListArray.from_arrays(sizes, pa.StructArray.from_arrays(
                [pa.array(docs.astype(np.int32)), pa.array(score.astype(np.int64))], ["doc", "score"])))
        return pa.table(columns, ["part", "block", "item_id", "found", "best"])

    return visit


def rank_documents(documents: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are
    runs of letters, digits and non-ASCII characters, A-Z as a-z, compared by 64-bit hashes.
    Equal scores rank by ascending ``doc_id``, those without one last; documents without a term
    of the item are no match. Null and empty texts have no terms. Rows with the same item id are
    one item with the terms of all its different texts; items without an id are left out.
    """
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL").distinct()
    asked = asked.mapInArrow(_terms, "item_id long, term long").groupBy("item_id", "term").agg(F.count("*").alias("times"))
    groups = F.lit(-(-max(asked.select("item_id").distinct().count(), 1) // GROUP_ITEMS))
    asked = stored(asked.withColumn("part", F.pmod(F.xxhash64("item_id"), groups).cast("int")), "search-terms")
    index = index_documents(documents, asked)

    n, terms = index.where("term IS NULL").agg(
        F.coalesce(F.sum(F.expr("size(filter(lengths, n -> n > 0))")), F.lit(0)),
        F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)"))).first()
    held = index.where("term IS NOT NULL").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    owner = sum((F.col("df") > share * n).cast("int") for share in OWNERS[:-1])
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("df") + 1))) * F.col("times")
    asked = stored(asked.join(held, "term").select("part", "item_id", "term", owner.alias("owner"), weight.alias("weight")), "search-weights")

    postings = index.where("term IS NOT NULL").select("block", "term", "docs", "counts", "lengths")
    needed = asked.select("part", "term", "owner").distinct()
    blocks = needed.join(postings.select("term", "block"), "term").select("part", "block").distinct()
    bundles = blocks.join(asked.select("part", "item_id").distinct(), "part").withColumn("found", F.array().cast(_SCORES))
    floors = asked.select("item_id").distinct().withColumn("floor", F.lit(0).cast("long"))
    for stage in range(len(OWNERS)):
        plan = asked.groupBy("item_id").agg(
            F.collect_list(F.when(F.col("owner") == stage, F.struct("term", "weight"))).alias("asked"),
            *(F.coalesce(F.sum(F.when(when, F.col("weight"))), F.lit(0)).alias(name) * MOST
              for name, when in (("now", F.col("owner") == stage), ("later", F.col("owner") > stage))))
        plan = plan.toDF("item_id", "asked", "now", "later").join(floors, "item_id")
        visiting = bundles.select("part", "block", "item_id", "found").join(plan, "item_id").withColumn(
            "found", F.expr("filter(found, x -> x.score + now + later >= floor)"))
        owned = needed.where(F.col("owner") == stage).join(postings, "term").select("part", *postings.columns)
        owned = owned.toDF(*owned.columns)  # columns of its own, as both sides come from the index
        bundles = stored(visiting.groupBy("part", "block").cogroup(owned.groupBy("part", "block"))
                         .applyInArrow(_visit(n, terms, limit), _BUNDLE), f"bundles-{stage}")
        best = bundles.select("item_id", "block", F.explode("best").alias("best")).select("item_id", "block", "best.*")
        top = top_k_per_group(best, ["item_id"], [F.desc("score")], limit, "rank")
        floors = floors.select("item_id").join(top.where(F.col("rank") == limit).select("item_id", F.col("score").alias("floor")),
                                               "item_id", "left").fillna(0, ["floor"])

    ids = index.where("term IS NULL").select("block", "ids")
    named = best.join(ids, "block").select("item_id", F.expr("ids[doc]").alias("doc_id"), "score")
    return top_k_per_group(named, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], limit, "rank").select(
        "item_id", "rank", "doc_id", "score")
