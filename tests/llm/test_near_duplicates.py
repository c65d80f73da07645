"""Near-duplicate groups against every pair compared by brute force."""

from __future__ import annotations

import random
import re
from fractions import Fraction

from opinara.llm.near_duplicates import near_duplicate_components


def brute_force(rows, size=5):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                parent[find(i)] = find(j)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(groups[find(i)])) for i, (doc, _) in enumerate(rows))


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS component_id")
    return sorted(map(tuple, near_duplicate_components(docs, **options).collect()))


def test_edited_copies_and_shared_passage(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    rows = []
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 12, 40, 90]))
        for _ in range(rng.choice([1, 2, 9])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words + passage * (family % 2))))
    near = rng.choices(vocabulary, k=60)
    for _ in range(70):
        words = list(near)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(60)] = rng.choice(vocabulary)
        rows.append((len(rows), "\n".join(words)))
    assert found(spark, rows) == brute_force(rows)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "two one"), (7, "a b c d e"),
            (7, "a b c d e"), (8, "É a b c d"), (9, "é a b c d"), (10, "x " * 30000), (11, "x x x x x"),
            (12, "one two"), (13, "one\x0btwo")]
    assert found(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert found(spark, [], threshold=Fraction(3, 4)) == []
