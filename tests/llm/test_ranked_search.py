"""Ranked search against scores of every item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from opinara.llm import ranked_search


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, limit=10):
    counted = [(doc, Counter(words(text))) for doc, text in docs]
    n = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 25 + 75 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in words(text) if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores)[:limit])]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 4096])
def test_same_ranking_as_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "GROUP_ITEMS", 3)
    rng = random.Random(2)
    vocabulary = [f"Wort{i}" for i in range(300)] + ["é", "日本"]
    weights = [1 / (1 + i) for i in range(len(vocabulary))]
    docs = [(i * 7 % 500, " ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 40])))) for i in range(500)]
    docs += [(1000 + i, docs[3][1] + "!") for i in range(60)] + [(2000, None), (2001, ""), (2002, "?! -"), (2003, "wort1 " * 5000)]
    items = [(i, ", ".join(rng.choices(vocabulary, weights, k=12))) for i in range(9)] + [(20, docs[3][1]), (21, None), (22, "unknown"), (23, "WORT0 wort0")]
    found = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3).selectExpr("*", "1 AS term", "2 AS block"),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked_search.rank_documents(none, some.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert ranked_search.rank_documents(some, none.withColumnRenamed("doc_id", "item_id")).collect() == []
