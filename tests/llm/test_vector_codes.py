"""Vector codes against Lloyd's algorithm over single points."""

from __future__ import annotations

import math
import random

import numpy as np

from opinara.llm.vector_codes import CoverTree, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_lloyd(rows):
    kept = sorted((i, [math.floor(4096 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    codes, errors, books = [[] for _ in kept], [0] * len(kept), []
    for p in range(8):
        points = [v[p * width:(p + 1) * width] for _, v in kept]
        book = [list(x) for x in points[:16]]

        def nearest(x):
            return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

        for _ in range(6):
            near = [nearest(x)[1] for x in points]
            for k in range(len(book)):
                mine = [x for x, n in zip(points, near) if n == k]
                if mine:
                    book[k] = [sum(c) // len(mine) for c in zip(*mine)]
        for i, x in enumerate(points):
            square, k = nearest(x)
            errors[i] += square
            codes[i].append(k)
        books.append(book)
    return [(i, bytes(c), e) for (i, _), c, e in zip(kept, codes, errors)], books


def test_same_codes_as_point_by_point(spark):
    rng = random.Random(5)
    hot = [rng.uniform(-1, 1) for _ in range(24)]
    rows = []
    for i in range(400):
        centre = rng.randrange(5)
        vector = hot if i % 3 == 0 else [rng.gauss(centre / 5, 0.05) for _ in range(24)]
        rows.append((i * 3, vector, None if i % 7 == 0 else centre, "x"))
    rows += [(1, None, 1, "x"), (2, [], 1, "x"), (4, [float("nan")] * 24, 1, "x"), (5, [None] * 24, 1, "x"),
             (7, [float("inf")] * 24, 1, "x"), (8, [0.0] * 24, 1, "x"), (10, [0.25] * 24, 1, "x"), (11, [-0.25] * 24, 1, "x")]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    expected, expected_books = plain_lloyd(rows)
    assert books.tolist() == expected_books
    assert sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in codes.collect()) == expected


def test_few_and_no_vectors(spark):
    few = [(3, [float(k)] * 8, 1, "x") for k in range(3)] + [(3, [1.0] * 16, 1, "x")]
    codes, books = compress_vectors(spark.createDataFrame(few, SCHEMA))
    assert books.shape == (8, 3, 1) and [r["error"] for r in codes.collect()] == [0, 0, 0]
    codes, _ = compress_vectors(spark.createDataFrame([(1, None, None, None)], SCHEMA))
    assert codes.columns == ["vec_id", "label", "code", "error"] and not codes.count()


def test_balls_hold_their_points():
    rng = np.random.default_rng(1)
    vectors = np.concatenate((rng.integers(-4096, 4096, (600, 16)), np.zeros((300, 16), int)))
    tree = CoverTree.build(vectors)
    for (begin, end, centre, first, last, part), radius in zip(tree.balls.tolist(), tree.radius, strict=True):
        members = tree.order[begin:end]
        assert set(members // len(vectors)) == {part} and centre in members
        far = np.sqrt(((tree.points[members] - tree.points[centre]) ** 2).sum(axis=1)).max()
        assert abs(far - radius) < 1e-6
        if first < last:
            inner = tree.balls[first:last]
            assert inner[0, 0] == begin and inner[-1, 1] == end and (inner[1:, 0] == inner[:-1, 1]).all()
