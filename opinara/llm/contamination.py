"""Benchmark text inside training documents, found by winnowing.

Both sides are reduced to fingerprints: of every ``WINDOW`` consecutive words, the smallest
hash among its runs of ``GRAM`` words. Equal windows have equal fingerprints, so every
shared span of ``WINDOW`` words or more meets in one. Fingerprints that meet are extended to
the whole windows around them, whose own hashes decide.

A benchmark item shorter than a window counts as one window of its own length; documents are
then also searched for runs of that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinara.llm.filters import key_filter, may_contain
from opinara.llm.stages import row_type, stored
from opinara.llm.words import ALNUM, U64, Words, find_words, slices, window_hashes

WINDOW = 13
GRAM = 8

_SPAN = "print: long, key: long, start: int, size: int"


def _spans(words: Words, size: int, gram: int) -> tuple[np.ndarray, ...]:
    """Of all windows of ``size`` words: text, first word (from 0), hash and fingerprint.

    Texts with fewer words have none here.
    """
    keys, first = window_hashes(words, size)
    enough = np.repeat(words.counts() >= size, np.diff(first))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.arange(len(keys)) - first[owner]
    owner, start, keys = owner[enough], start[enough], keys[enough]
    if not len(keys):
        return owner, start, keys, keys
    grams, gram_first = window_hashes(words, gram)
    least = np.lib.stride_tricks.sliding_window_view(grams, size - gram + 1).min(axis=1)
    return owner, start, keys, least[gram_first[owner] + start]


def item_windows(benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per benchmark item (``item_id``, ``text``) its windows: print, key, start, size."""
    def scan(batches):
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), ALNUM)
                counts = words.counts()
                for size in {window, *counts[(counts > 0) & (counts < window)].tolist()}:
                    owner, start, keys, prints = _spans(words, size, min(size, gram) if size == window else size)
                    own = (counts[owner] == size) | (size == window)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("item_id").take(pa.array(owner[own])), pa.array(prints[own].view(np.int64)),
                         pa.array(keys[own].view(np.int64)), pa.array(start[own], pa.int32()),
                         pa.array(np.full(own.sum(), size), pa.int32())], ["item_id", "print", "key", "start", "size"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(scan, "item_id string, print long, key long, start int, size int")


def _document_spans(documents: DataFrame, bits: np.ndarray, sizes: list[int], window: int, gram: int) -> DataFrame:
    """Per row its number of words, and the windows whose fingerprint a benchmark item may have."""
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def scan(batches):
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), ALNUM)
                found = []
                for size in sizes:
                    owner, start, keys, prints = _spans(words, size, gram if size == window else size)
                    hit = may_contain(shared.value, prints)
                    found.append((owner[hit], prints[hit], keys[hit], start[hit], np.full(hit.sum(), size)))
                owner, prints, keys, start, size = map(np.concatenate, zip(*found, strict=True))
                order = np.argsort(owner, kind="stable")
                spans = pa.StructArray.from_arrays(
                    [pa.array(prints[order].view(np.int64)), pa.array(keys[order].view(np.int64)),
                     pa.array(start[order], pa.int32()), pa.array(size[order], pa.int32())], ["print", "key", "start", "size"])
                ends = np.searchsorted(owner[order], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts()), pa.ListArray.from_arrays(pa.array(ends), spans)],
                    ["doc_id", "n_words", "spans"])

    return (documents.select("doc_id", "text")
            .mapInArrow(scan, row_type([documents.schema["doc_id"]], f"n_words long, spans array<struct<{_SPAN}>>"))
            .withColumn("row", F.monotonically_increasing_id()))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. A-Z count as a-z; words are runs of ASCII letters, digits and
    non-ASCII characters.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside windows of
    an item) and ``items`` (sorted ids, as strings, of the items with such windows). Null and
    empty texts have no words and match nothing. An item without an id still counts in
    ``n_hit``. Repeated rows are judged one by one.
    """
    items = stored(item_windows(benchmark, window, gram), "benchmark-windows")
    sizes = sorted({window, *(r["size"] for r in items.select("size").distinct().collect())})
    rows = stored(_document_spans(documents, key_filter(items, "print"), sizes, window, gram), "document-spans")
    met = (rows.select("row", F.inline("spans"))
           .join(items.select("print", "key", "size", "item_id").distinct(), ["print", "key", "size"]))
    joined = met.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "size"))).alias("places"), F.array_sort(F.collect_set("item_id")).alias("items"))
    covered = F.expr("""aggregate(places, struct(0L AS n, 0L AS reach), (a, x) -> struct(
        a.n + greatest(0L, x.start + x.size - greatest(a.reach, CAST(x.start AS LONG))) AS n,
        greatest(a.reach, CAST(x.start + x.size AS LONG)) AS reach)).n""")
    return (rows.select("row", "doc_id", "n_words").join(joined.select("row", covered.alias("n_hit"), "items"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated(share: int = 20) -> F.Column:
    """Whether at least one word in ``share`` of a document stands in a benchmark item."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
