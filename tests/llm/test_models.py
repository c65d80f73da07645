"""Classifiers on held-out texts, and mixing rates, over words made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from opinara.llm.language import fit_languages, identify_languages
from opinara.llm.mixing import mixing_rates, repeat_to_mix
from opinara.llm.quality import fit_quality, score_quality
from opinara.llm.toxicity import fit_toxicity, score_toxicity

ODD = [(9001, None), (9002, ""), (9003, "?! 12"), (9004, "zzz " * 20000)]


def words(rng, letters, n=60):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(3, 8))) for _ in range(n))


def split(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4], "doc_id long, label int")
    return docs, labels, {i: y for i, _, y in rows if not i % 4}


def held_out_accuracy(scored, truth):
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert all(0 <= s <= 1 for s in got.values()) and {i for i, _ in ODD} <= set(got)
    return sum((got[i] >= 0.3) == bool(y) for i, y in truth.items()) / len(truth)


def test_quality(spark):
    rng = random.Random(1)
    docs, labels, truth = split(spark, [(i, words(rng, "aeioustrnl") if i % 3 else words(rng, "#%ab|") , int(i % 3 > 0)) for i in range(400)])
    assert held_out_accuracy(score_quality(docs, fit_quality(docs, labels)), truth) > 0.95
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).count() == docs.count()


def test_quality_keeps_the_share_of_good_text_when_sampling(spark):
    """Texts of both labels are alike, so scores of new ones are near the share of good ones, sampled or not."""
    rng = random.Random(5)
    docs, labels, _ = split(spark, [(i, words(rng, "aeioustrnl"), int(i % 10 > 0)) for i in range(1200)])
    for per_label in (4000, 60):
        scores = [r["score"] for r in score_quality(docs, fit_quality(docs, labels, per_label)).where("doc_id < 9000 AND doc_id % 4 = 0").collect()]
        assert abs(sum(scores) / len(scores) - labels.agg(F.avg("label")).first()[0]) < 0.06, per_label


def test_toxicity(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, "aeioustrnl") + (" you " + rng.choice(["grumbick", "snorvel", "plugwort"]) if i % 4 == 1 or i % 16 == 0 else " you "),
             int(i % 4 == 1 or i % 16 == 0)) for i in range(400)]
    docs, labels, truth = split(spark, rows)
    assert held_out_accuracy(score_toxicity(docs, fit_toxicity(docs, labels, trees=4)), truth) > 0.95
    assert {r["score"] for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()} == {0.0}


def test_languages(spark):
    rng = random.Random(3)
    kinds = {"aa": "aeiklm", "bb": "oustrn", "cc": "éñüabc"}
    rows = [(i, words(rng, kinds[name]), name) for i in range(150) for name in [sorted(kinds)[i % 3]]]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5], "doc_id long, label string")
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, fit_languages(docs, labels)).collect()}
    assert all(got[i] == y for i, _, y in rows if not i % 5)
    assert [got[i] for i in (9001, 9002, 9003)] == ["und"] * 3
    assert {r["lang_pred"] for r in identify_languages(docs, fit_languages(docs, labels.limit(0))).collect()} == {"und"}


def test_mixing(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, "aeiklm" if i % 5 else "oustrn"), "big" if i % 5 else "small") for i in range(300)]
    docs = spark.createDataFrame([*rows, *((i, t, None) for i, t in ODD[:3])], "doc_id long, text string, source string")
    rates = mixing_rates(docs, "source")
    total = {r["domain"]: r for r in rates.groupBy("domain").agg(F.sum("n_words").alias("n"), F.sum(F.col("n_words") * F.col("rate")).alias("mixed")).collect()}
    big, small = (240 ** 0.7, 60 ** 0.7)
    assert rates.where("rate < 0").count() == 0 and rates.count() == docs.count()
    assert abs(total["small"]["mixed"] / 18000 - small / (big + small)) < 0.03
    repeated = repeat_to_mix(docs, "source")
    assert repeated.columns == docs.columns and repeated.select("doc_id").distinct().count() == docs.count()
    assert repeated.where("source = 'small'").count() > 60 and repeat_to_mix(docs.limit(0), "source").count() == 0
