"""Contiguous shards: order, sizes and places."""

from __future__ import annotations

import random
import zlib

from opinara.llm.sharding import contiguous_shards


def dealt(spark, rows, shards):
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, size int")
    return [(r["document"]["doc_id"], r["document"]["text"], r["size"], r["text_crc32"], r["shard"], r["slot"])
            for r in contiguous_shards(docs.repartition(5), shards).collect()]


def test_contiguous_and_balanced(spark):
    rng = random.Random(4)
    rows = [(i, "é" * rng.randrange(200), "a", 1) for i in range(900)]
    rows += [(5000, "same", "a", 1)] * 400 + [(None, "x", "a", 1), (None, None, None, None), (6000, "y" * 3000, "a", 1)]
    out = sorted(dealt(spark, rows, 8), key=lambda r: r[4:])
    assert sorted((r[0] or -1, r[1] or "") for r in out) == sorted((r[0] or -1, r[1] or "") for r in rows)
    assert [r[0] for r in out] == [None, None, *sorted(r[0] for r in rows if r[0] is not None)]
    begin, total = 0, sum(r[2] for r in out)
    places = [0] * 8
    for _, text, size, crc, shard, slot in out:
        data = (text or "").encode()
        assert (size, crc) == (len(data) + 1, zlib.crc32(data))
        assert shard == (2 * begin + size) * 8 // (2 * total) and slot == places[shard]
        places[shard] += 1
        begin += size


def test_one_large_document_and_none(spark):
    assert [r[4:] for r in dealt(spark, [(1, "x" * 999, "", 0)], 16)] == [(8, 0)]
    assert dealt(spark, [], 16) == []
