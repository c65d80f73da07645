"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's algorithm in whole numbers, so any split of the work gives
the same ones. Blocks of vectors are kept as cover trees: balls within balls, with running sums
over the points in tree order. When all of a ball is nearer to one entry than to any other, its
points are assigned at once, by the difference of two running sums. Only balls that lie between
entries are opened, and only the points of the smallest of these are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinara.llm.stages import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components become whole multiples of 1 / SCALE.
SCALE = 4096
#: Numbers in a block of vectors, which bounds the memory of a task.
BLOCK_NUMBERS = 1 << 19
#: Balls of so few points are not divided further.
LEAF_POINTS = 12

#: Arrays of a stored tree.
_ARRAYS = {"points": np.int64, "order": np.int64, "balls": np.int64, "radius": np.float64}


@dataclass
class CoverTree:
    """Balls over ``points``, the parts of a block's vectors; ``order`` puts each ball's together.

    A row of ``balls`` holds the first and last place (exclusive) in ``order``, the point at the
    centre, the first and last child (none for a leaf) and the part; ``radius`` covers all points.
    """

    points: np.ndarray
    order: np.ndarray
    balls: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> CoverTree:
        """A tree for each part of ``vectors``; balls shrink by half from level to level."""
        count, width = vectors.shape[0], vectors.shape[1] // PARTS
        points = vectors.reshape(count, PARTS, width).transpose(1, 0, 2).reshape(PARTS * count, width)
        order = np.arange(len(points))
        begin = np.arange(PARTS) * count
        level = np.column_stack((begin, begin + count, begin, np.zeros((PARTS, 2), int), np.arange(PARTS)))
        far = _distance(points, points[np.repeat(begin, count)])
        reach = np.maximum.reduceat(far, begin)
        levels, radii, done = [], [], 0
        while len(level):
            levels.append(level)
            radii.append(reach)
            done += len(level)
            open_ = np.flatnonzero((reach > 0) & (level[:, 1] - level[:, 0] > LEAF_POINTS))
            if not len(open_):
                break
            owner = np.repeat(open_, level[open_, 1] - level[open_, 0])
            first = np.cumsum(np.concatenate(([0], (level[open_, 1] - level[open_, 0])[:-1])))
            place = np.arange(len(owner)) - np.repeat(first - level[open_, 0], level[open_, 1] - level[open_, 0])
            near, centre = _cover(points, order[place], owner, level[:, 2], reach / 2)
            by_child = np.lexsort((centre, owner))
            order[place] = order[place][by_child]
            owner, centre, near = owner[by_child], centre[by_child], near[by_child]
            starts = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (centre[1:] != centre[:-1]))))
            ends = np.append(starts[1:], len(owner))
            parents = owner[starts]
            level[open_, 3] = done + np.searchsorted(parents, open_)
            level[open_, 4] = done + np.searchsorted(parents, open_, side="right")
            # Places of one ball follow each other, so a child's end is its start and its size.
            level = np.column_stack((place[starts], place[starts] + ends - starts, centre[starts],
                                     np.zeros((len(starts), 2), int), level[parents, 5]))
            reach = np.maximum.reduceat(near, starts)
        return cls(points, order, np.concatenate(levels), np.concatenate(radii))

    def assign(self, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of places in ``order`` with their nearest entry of ``books`` (part, entry, component)."""
        at = np.arange(PARTS)
        while len(at):
            balls = self.balls[at]
            squares = _squares(self.points[balls[:, 2]], books[balls[:, 5]])
            best = squares.argmin(axis=1)
            roots = np.sort(np.sqrt(squares), axis=1)
            gap = roots[:, 1] - roots[:, 0] if roots.shape[1] > 1 else np.full(len(at), np.inf)
            # The margin is far above what square roots lose to rounding; ties are never settled here.
            whole = (self.radius[at] == 0) | (gap > 2 * self.radius[at] + 1e-3)
            yield balls[whole, 0], balls[whole, 1], best[whole]
            leaf = ~whole & (balls[:, 3] == balls[:, 4])
            places = _ranges(balls[leaf, 0], balls[leaf, 1])
            part = np.repeat(balls[leaf, 5], balls[leaf, 1] - balls[leaf, 0])
            yield places, places + 1, _squares(self.points[self.order[places]], books[part]).argmin(axis=1)
            opened = ~whole & ~leaf
            at = _ranges(balls[opened, 3], balls[opened, 4])


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=1))


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its row of ``entries``."""
    return ((points[:, None, :] - entries) ** 2).sum(axis=2)


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``first`` to its ``end``."""
    sizes = end - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _cover(points: np.ndarray, members: np.ndarray, owner: np.ndarray, centres: np.ndarray,
           reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cover the members of each ball by smaller balls of radius ``reach``, its own centre's first,
    then that of the first member left over. Returns each one's distance to its new centre."""
    near, centre = np.zeros(len(members)), centres[owner]
    left = np.arange(len(members))
    while len(left):
        away = _distance(points[members[left]], points[centre[left]])
        inside = away <= reach[owner[left]]
        near[left[inside]] = away[inside]
        left = left[~inside]
        if len(left):
            balls, first = np.unique(owner[left], return_index=True)
            centre[left] = members[left][first][np.searchsorted(balls, owner[left])]
    return near, centre


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of whole numbers as blocks with their trees."""
    for batch in batches:
        if not batch.num_rows:
            continue
        width = len(batch.column("vector")[0])
        step = max(1, BLOCK_NUMBERS // width)
        for begin in range(0, batch.num_rows, step):
            part = batch.slice(begin, step)
            tree = CoverTree.build(part.column("vector").flatten().to_numpy().reshape(part.num_rows, width))
            whole = np.array([0, part.num_rows], np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(whole, part.column(c)) for c in ("vec_id", "label")),
                 *(pa.array([getattr(tree, c).tobytes()], pa.binary()) for c in _ARRAYS)], ["ids", "labels", *_ARRAYS])


def _trees(batch: pa.RecordBatch) -> Iterator[tuple[CoverTree, pa.Array, pa.Array]]:
    """The blocks of a batch as trees, with ids and labels of their vectors."""
    for i in range(batch.num_rows):
        points, order, balls, radius = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in _ARRAYS.items())
        yield (CoverTree(points.reshape(len(order), -1), order, balls.reshape(-1, 6), radius),
               batch.column("ids")[i].values, batch.column("labels")[i].values)


def fit_codebooks(blocks: DataFrame, books: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Move each entry of ``books`` (part, entry, component) to the floored mean of its points,
    ``rounds`` times. Entries without points stay. Per round, one row of sums for each entry
    reaches the driver."""
    parts, entries, width = books.shape

    for _ in range(rounds):
        def totals(batches, books=books):
            sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
            for batch in batches:
                for tree, _, _ in _trees(batch):
                    running = np.concatenate((np.zeros((1, width), np.int64), np.cumsum(tree.points[tree.order], axis=0)))
                    size = len(tree.order) // parts
                    for first, end, entry in tree.assign(books):
                        key = first // size * entries + entry
                        np.add.at(sums, key, running[end] - running[first])
                        np.add.at(counts, key, end - first)
            used = np.flatnonzero(counts)
            key, axis = np.repeat(used, width), np.tile(np.arange(width), len(used))
            yield pa.record_batch([pa.array(key), pa.array(axis), pa.array(sums[used].ravel()),
                                   pa.array(np.repeat(counts[used], width))], ["key", "axis", "total", "n"])

        found = (blocks.mapInArrow(totals, "key long, axis long, total long, n long").groupBy("key", "axis")
                 .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())
        books = books.reshape(parts * entries, width).copy()
        books[found["key"], found["axis"]] = found["total"] // found["n"]
        books = books.reshape(parts, entries, width)
    return books


def _codes(blocks: DataFrame, books: np.ndarray, label_type: str) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, ids, labels in _trees(batch):
                nearest = np.empty(len(tree.order), np.int64)
                for first, end, entry in tree.assign(books):
                    nearest[tree.order[_ranges(first, end)]] = np.repeat(entry, end - first)
                part = np.repeat(np.arange(PARTS), len(ids))
                errors = ((tree.points - books[part, nearest]) ** 2).sum(axis=1).reshape(PARTS, -1).sum(axis=0)
                codes = nearest.reshape(PARTS, -1).T.astype(np.uint8)
                yield pa.record_batch([ids, labels, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                                      ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(encode, f"vec_id long, label {label_type}, code binary, error long")


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks they refer to.

    The codes have ``vec_id``, ``label``, ``code`` (a byte for each part) and ``error`` (squared
    distance to the entries named). Vectors that are null or empty, or hold nulls, infinities or
    NaN, are left out, and so are those with another number of components than the vector with
    the smallest id; that number must be divisible by 8. Components up to 65,536 are exact. The
    codebooks start from the 16 vectors with the smallest ids, or from all if there are fewer.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)
             .select(F.col("vec_id").cast("long").alias("vec_id"), "label", scaled.alias("vector")))
    label_type = vectors.schema["label"].dataType.simpleString()
    smallest = whole.orderBy("vec_id", "vector").select("vector").limit(ENTRIES).collect()
    if not smallest:
        return vectors.sparkSession.createDataFrame([], f"vec_id long, label {label_type}, code binary, error long"), np.zeros((PARTS, 0, 0), int)
    width = len(smallest[0]["vector"])
    if width % PARTS:
        raise ValueError(f"vectors of {width} components cannot be cut into {PARTS} equal parts")
    start = np.array([row["vector"] for row in smallest if len(row["vector"]) == width], np.int64)
    tree = f"ids array<long>, labels array<{label_type}>, " + ", ".join(f"{c} binary" for c in _ARRAYS)
    blocks = stored(whole.where(F.size("vector") == width).mapInArrow(_blocks, tree), "vector-trees")
    books = fit_codebooks(blocks, start.reshape(len(start), PARTS, -1).transpose(1, 0, 2))
    return stored(_codes(blocks, books, label_type), "vector-codes"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, written as decimal numbers."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
