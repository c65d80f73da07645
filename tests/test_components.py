"""Survey families against a brute-force union-find, including a question shared by
a third of the surveys and long chains that need many propagation rounds."""

from __future__ import annotations

import random

from opinara.operators.components import shared_key_components


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in links:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_matches_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(1, 301))
    links = [(n, 1000) for n in nodes[:100]]                         # hot key
    links += [(n, 2000 + n) for n in range(150, 250)] + [(n + 1, 2000 + n) for n in range(150, 250)]  # chain
    links += [(rng.choice(nodes), 5000 + rng.randrange(60)) for _ in range(40)]
    links += [(9999, 1)]                                               # a link to a node that is not listed
    expected = _union_find(nodes, [(n, k) for n, k in links if n in set(nodes)])
    node_df = spark.createDataFrame([(n,) for n in nodes], "s bigint")
    link_df = spark.createDataFrame(links, "s bigint, q bigint").join(node_df, "s", "left_semi")
    got = {r[0]: r[1] for r in shared_key_components(node_df, link_df, "s", "q").collect()}
    assert got == expected


def test_long_chain_in_random_order(spark):
    rng = random.Random(11)
    order = list(range(1, 5001))
    rng.shuffle(order)
    links = [(n, i) for i, n in enumerate(order)] + [(n, i + 1) for i, n in enumerate(order)]
    got = shared_key_components(spark.createDataFrame([(n,) for n in order], "s bigint"),
                                spark.createDataFrame(links, "s bigint, q bigint"), "s", "q")
    assert got.count() == 5000
    assert [r[0] for r in got.select("componente").distinct().collect()] == [1]
