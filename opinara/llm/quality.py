"""Quality scores from how well a text compresses with good or bad examples at hand.

Two zstandard dictionaries are trained, one on text labelled good and one on text labelled
bad. A document is compressed with each, in chunks small enough for the dictionary to
matter throughout a long text. The difference of the two sizes, relative to the larger, says
which kind of text it resembles, and a logistic curve turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinara.llm.labelled import sample_per_label, with_texts
from opinara.llm.stages import row_type
from opinara.llm.words import slices

CHUNK_BYTES = 1024
DICTIONARY_BYTES = 112_640


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of bad and good text, and the curve from size difference to score."""

    bad: bytes
    good: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.intercept, -50, 50)))


def chunks(text: str | None, size: int = CHUNK_BYTES) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + size] for i in range(0, len(data), size)]


def size_difference(model: CompressionModel) -> Callable[[str | None], float]:
    """A function giving (bad size - good size) / larger size of a whole text; 0 without text."""
    compress = []
    for dictionary in (model.bad, model.good):
        trained = zstandard.ZstdCompressionDict(dictionary)
        trained.precompute_compress(level=3)
        compress.append(zstandard.ZstdCompressor(dict_data=trained, write_content_size=False, write_dict_id=False).compress)

    def difference(text: str | None) -> float:
        parts = chunks(text)
        bad, good = (sum(len(f(p)) for p in parts) for f in compress)
        return (bad - good) / max(bad, good, 1)

    return difference


def _differences(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``difference`` and drop ``text``."""
    kept = [f for f in docs.schema.fields if f.name != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        difference = size_difference(shared.value)
        for batch in batches:
            for part in slices(batch):
                values = pa.array([difference(t.as_py()) for t in part.column("text")], pa.float64())
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), values],
                                                 [*(f.name for f in kept), "difference"])

    return docs.mapInArrow(measure, row_type(kept, "difference double"))


def _train_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


def fit_curve(x: np.ndarray, y: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through labels y at x, each counting ``counts``
    times, by Newton's method."""
    design, weights = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (counts * (p - y)) + 1e-3 * weights
        curvature = (design * (counts * p * (1 - p))[:, None]).T @ design + np.diag([1e-3, 1e-3])
        weights = weights - np.clip(np.linalg.solve(curvature, gradient), -20, 20)
    return float(weights[0]), float(weights[1])


def fit_quality(documents: DataFrame, labels: DataFrame, per_label: int = 4000, chunks_per_text: int = 8) -> CompressionModel:
    """Fit a model on ``labels`` (``doc_id``, ``label`` 1 for good and 0 for bad).

    At most ``per_label`` documents of each label are used: odd ones for the dictionaries,
    with up to ``chunks_per_text`` chunks from all over each text, even ones, whole, for the
    curve. There each counts for as many labelled documents as it stands for, so that scores
    follow the true share of good text however large the table is. Without labelled text of
    both kinds every score is the share of good labels.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna().distinct()
    labelled = {0: 0, 1: 0} | {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    sample = with_texts(documents, sample_per_label(labels, per_label)).where("text IS NOT NULL")

    def pieces(batches):
        for batch in batches:
            out = []
            for text in batch.column("text"):
                parts = chunks(text.as_py())
                out.append(parts[::-(-len(parts) // chunks_per_text)] if parts else [])
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(out, pa.list_(pa.binary()))], ["label", "parts"])

    texts = (sample.where("place % 2 = 1").select(F.col("label").cast("int").alias("label"), "text")
             .mapInArrow(pieces, "label int, parts array<binary>").toArrow())
    by_label = {0: [], 1: []}
    for label, parts in zip(texts.column("label").to_pylist(), texts.column("parts").to_pylist(), strict=True):
        by_label[label] += parts
    bad, good = (_train_dictionary(sorted(by_label[label])) for label in (0, 1))
    model = CompressionModel(bad, good)
    measured = _differences(sample.where("place % 2 = 0").select("label", "text"), model).toPandas()
    y = measured["label"].to_numpy(float)
    if len(set(y)) < 2:
        share = (labelled[1] + 1) / (labelled[0] + labelled[1] + 2)
        return CompressionModel(bad, good, 0.0, float(np.log(share / (1 - share))))
    counts = np.where(y == 1, *(max(labelled[label] / per_label, 1.0) for label in (1, 0)))
    return CompressionModel(bad, good, *fit_curve(measured["difference"].to_numpy(float), y, counts))


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``score``, from 0 to 1, higher for better text, and drop ``text``.

    Whole texts are scored. Null and empty texts have no size difference and get the score
    at 0 of the curve.
    """
    x = F.col("difference")
    z = F.greatest(F.least(x * model.slope + model.intercept, F.lit(50.0)), F.lit(-50.0))
    return _differences(documents, model).withColumn("score", 1 / (1 + F.exp(-z))).drop("difference")
