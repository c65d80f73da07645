"""Passages that stand in several documents, found by hashing stretches of 20 words or a few more.

A passage can be pasted into the middle of a text, so stretches begin and end only at line ends
and after words whose hash is a multiple of ``CUT_EVERY``: a passage has the same stretches
wherever it stands. They are compared without regard to case and white space.

Over all documents each stretch belongs to the document with the smallest id that holds it.
Elsewhere, and where it returns within its document, it is a repeat. Overlapping repeats make up
a passage to remove. Every part of it thus stands in one piece in an earlier text; phrases that
other texts hold one by one are no repeat, however many follow each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinara.llm.filters import key_filter, may_contain
from opinara.llm.stages import stored
from opinara.llm.words import SPACED, U64, find_words, mix, run_hashes, slices, text_bytes

CUT_EVERY = 4
LEAST_WORDS = 20


def _stretches(texts: pa.Array, least_words: int) -> dict[str, np.ndarray]:
    """Stretches of all texts in order: text, key, first word and end, first character and end, and
    whether the text holds an equal one before.

    From each cut, one runs to the first cut that makes it long enough; to each cut, one runs
    from the last such cut. So they cover a passage from its first cut to its last.
    """
    words = find_words(texts, SPACED)
    if not len(words.hash):
        return dict.fromkeys(("owner", "key", "at", "to", "start", "end"), np.zeros(0, np.int64)) | {"again": np.zeros(0, bool)}
    data, offsets = text_bytes(texts)
    newlines = np.concatenate(([0], np.cumsum(data == 0x0A)))
    owner = words.owner()
    opens = np.ones(len(words.hash), bool)
    opens[1:] = ((words.hash[:-1] % U64(CUT_EVERY) == 0) | (newlines[words.start[1:]] > newlines[words.start[:-1]])
                 | (owner[1:] != owner[:-1]))
    begins = np.flatnonzero(opens)
    ends = np.append(begins[1:], len(words.hash))
    forward = np.searchsorted(ends, begins + least_words)
    back = np.searchsorted(begins, ends - least_words, "right") - 1
    each = np.arange(len(begins))
    pairs = np.concatenate((np.stack((each, forward)), np.stack((back, each))), axis=1)
    pairs = pairs[:, (pairs[0] >= 0) & (pairs[1] < len(begins))]
    codes = np.unique(pairs[0] * len(begins) + pairs[1])
    at, to = begins[codes // len(begins)], ends[codes % len(begins)]
    within = owner[at] == owner[to - 1]
    at, to = at[within], to[within]
    of = owner[at]
    keys = run_hashes(words, at, to)
    _, earliest = np.unique(mix(keys ^ mix(of.astype(U64) + U64(1))), return_index=True)
    again = np.ones(len(keys), bool)
    again[earliest] = False
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    base = characters[offsets[of]]
    return {"owner": of, "key": keys.view(np.int64), "at": at - words.first[of], "to": to - words.first[of],
            "start": characters[words.start[at]] - base, "end": characters[words.end[to - 1]] - base, "again": again}


def _rank() -> Column:
    """A document's id; rows without one rank last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find the passages of ``documents`` (``doc_id``, ``text``) to remove as repeats.

    Returns one row per passage: ``text_id``, a hash of the document's id and text, ``doc_id``, ``start`` and ``end`` (characters of the original
    text, from 0), ``n_words`` and ``first_doc_id``, the smallest id among the documents that
    hold its longest stretch (the document itself for a repeat within it). Documents
    without repeats have no rows; null and empty texts have none. Rows without a ``doc_id``
    rank last. Repeated rows rank equal, keep the same text and are reported once.
    """
    ranked = documents.select(_rank().alias("rank"), "text")

    def count(batches):
        for batch in batches:
            for part in slices(batch):
                found = _stretches(part.column("text"), least_words)
                new = ~found["again"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["key"][new]), part.column("rank").take(pa.array(found["owner"][new]))], ["key", "rank"])

    owners = stored(ranked.mapInArrow(count, "key long, rank long").groupBy("key")
                    .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
                    .where("first < last").select("key", "first"), "repeated-stretches")
    shared = documents.sparkSession.sparkContext.broadcast(key_filter(owners, "key"))

    def locate(batches):
        for batch in batches:
            for part in slices(batch):
                found = _stretches(part.column("text"), least_words)
                keep = found["again"] | may_contain(shared.value, found["key"])
                at = pa.array(found["owner"][keep])
                yield pa.RecordBatch.from_arrays(
                    [part.column("rank").take(at), part.column("ref").take(at),
                     *(pa.array(found[k][keep]) for k in ("key", "at", "to", "start", "end", "again"))],
                    ["rank", "ref", "key", "at", "to", "start", "end", "again"])

    found = ranked.withColumn("ref", F.xxhash64("rank", "text")).mapInArrow(
        locate, "rank long, ref long, key long, at long, to long, start long, end long, again boolean")
    repeats = (found.join(owners, "key", "left").where("again OR first < rank")
               .select("rank", "ref", "at", "to", "start", "end", F.coalesce("first", "rank").alias("first")))
    # One shuffle brings a document's repeats together for all three steps that follow.
    order = Window.partitionBy("ref").orderBy("at", "to")
    before = F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = repeats.withColumn("opens", F.coalesce(F.col("at") >= before, F.lit(True)).cast("int"))
    return (opened.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("ref", "run")
            .agg(F.min("rank").alias("rank"), F.min("start").alias("start"), F.max("end").alias("end"), (F.max("to") - F.min("at")).alias("n_words"),
                 F.max_by("first", F.struct(F.col("to") - F.col("at"), -F.col("first"))).alias("first"))
            .select(F.col("ref").alias("text_id"), *(F.when(F.col(c) < (1 << 63) - 1, F.col(c)).alias(name) for c, name in (("rank", "doc_id"),)),
                    "start", "end", "n_words", F.when(F.col("first") < (1 << 63) - 1, F.col("first")).alias("first_doc_id")))


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut the ``passages`` that :func:`repeated_passages` found out of the documents' texts.

    All columns stay. ``kept_spans`` is added: what remains of the original text, as characters
    from 0; and ``passages``: what was cut, in order. Documents without passages keep their text
    in one span; null texts have no spans. Rows are matched by id and text, so that rows that
    share an id, or have none, lose their own passages only.
    """
    cut = F.struct("start", "end", "n_words", "first_doc_id")
    cuts = passages.groupBy(F.col("text_id").alias("__text_id")).agg(F.array_sort(F.collect_list(cut)).alias("__cuts"))
    joined = documents.withColumn("__row_id", F.xxhash64(_rank(), "text")).join(cuts, F.col("__row_id") == F.col("__text_id"), "left")
    none = F.array().cast("array<struct<start:bigint,end:bigint,n_words:bigint,first_doc_id:bigint>>")
    joined = joined.withColumn("passages", F.coalesce("__cuts", none))
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform("passages", lambda c: c["end"]))
    ends = F.concat(F.transform("passages", lambda c: c["start"]), F.array(F.length("text").cast("long")))
    spans = F.filter(F.transform(F.arrays_zip(begins.alias("start"), ends.alias("end")),
                                 lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))), lambda s: s["start"] < s["end"])
    texts = F.transform("kept_spans", lambda s: F.substring(F.col("text"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    return (joined.withColumn("kept_spans", F.when(F.col("text").isNotNull(), spans))
            .withColumn("text", F.when(F.size("passages") > 0, F.array_join(texts, "")).otherwise(F.col("text")))
            .select(*documents.columns, "kept_spans", "passages"))
