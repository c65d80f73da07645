"""Toxicity scores from boosted trees over a few dense features of a text.

A lexicon of toxic words and word beginnings is learned from labelled texts first. The
features are how densely such words stand, how strongly they speak for toxicity, how many
stand near a second-person pronoun, and rates of capitals, exclamation, other punctuation and
disguised words (``st*pid``). Gradient-boosted trees turn them into a margin, and isotonic
regression turns the margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinara.llm.labelled import sample_per_label, with_texts
from opinara.llm.stages import row_type, stored
from opinara.llm.words import ALNUM, U64, Words, find_words, prefix_hashes, slices

#: Bytes of the word beginnings that count as terms beside whole words.
BEGINNINGS = (4, 5, 6)
LEXICON_SIZE = 4096
#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "usted", "ustedes", "vosotros", "os")
NEAR_WORDS = 5
FEATURES = ("n_words", "toxic_density", "toxic_words", "strongest", "near_person", "capitals", "exclamation", "punctuation", "disguised")

_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
_CAPITAL = np.isin(np.arange(256), range(0x41, 0x5B))
_LOUD = np.isin(np.arange(256), list(b"!?"))
_PUNCTUATION = np.isin(np.arange(256), list(b"\"#$%&'()*+,-./:;<=>@[]^_`{|}~"))
_DISGUISE = np.isin(np.arange(256), list(b"0123456789*@$!#"))


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of terms and how strongly each speaks for toxicity (log odds)."""

    terms: np.ndarray
    weights: np.ndarray

    def strength(self, words: Words) -> np.ndarray:
        """The largest weight among each word's terms, 0 for none."""
        out = np.zeros(len(words.hash))
        for keys in (words.hash, *(prefix_hashes(words, n) for n in BEGINNINGS)) if len(self.terms) else ():
            at = np.minimum(np.searchsorted(self.terms, keys), len(self.terms) - 1)
            np.maximum(out, np.where(self.terms[at] == keys, self.weights[at], 0), out=out)
        return out


def learn_lexicon(texts: DataFrame, least_texts: int = 3, least_odds: float = 2.0) -> Lexicon:
    """Terms typical of toxic texts (``text``, ``label`` 1 for toxic)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), ALNUM)
                labels = part.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
                terms = np.stack([words.hash, *(prefix_hashes(words, n) for n in BEGINNINGS)])
                pairs = np.stack([terms.ravel().view(np.int64), np.tile(words.owner(), len(terms))])
                pairs = np.unique(pairs, axis=1)
                keys, which = np.unique(pairs[0], return_inverse=True)
                toxic = np.bincount(which, labels[pairs[1]], len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(toxic.astype(np.int64)),
                                                  pa.array(np.bincount(which, minlength=len(keys)))], ["term", "toxic", "n"])

    sizes = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    toxic, clean = sizes["toxic"] + 1.0, sizes["n"] - sizes["toxic"] + 1.0
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("n") - F.col("toxic") + 0.5) / clean)
    found = (texts.select("text", "label").mapInArrow(count, "term long, toxic long, n long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
             .where(F.col("toxic") >= least_texts).select("term", "toxic", odds.alias("odds")).where(F.col("odds") >= least_odds)
             .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(LEXICON_SIZE).toPandas())
    terms = found["term"].to_numpy(np.int64).view(U64)
    order = np.argsort(terms)
    return Lexicon(terms[order], found["odds"].to_numpy(float)[order])


def _rates(data: np.ndarray, kind: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(kind[data])))[offsets])


def text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """The features of each text, in the order of ``FEATURES``."""
    words = find_words(texts, ALNUM)
    data, offsets, first = words.data, words.offsets, words.first
    persons = find_words(pa.array([" ".join(SECOND_PERSON)]), ALNUM).hash
    n = np.maximum(words.counts(), 1)
    size = np.maximum(np.diff(offsets), 1)
    strength = lexicon.strength(words)
    toxic = strength > 0
    said = np.flatnonzero(np.isin(words.hash, persons))
    hits = np.flatnonzero(toxic)
    near = np.zeros(len(toxic), np.int64)
    if len(said) and len(hits):
        owner = words.owner()
        for side in (np.searchsorted(said, hits) - 1, np.searchsorted(said, hits)):
            other = said[np.clip(side, 0, len(said) - 1)]
            near[hits] |= (np.abs(other - hits) <= NEAR_WORDS) & (owner[other] == owner[hits])
    totals = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[first])
    strongest = np.zeros(len(n))
    np.maximum.at(strongest, words.owner()[hits], strength[hits])
    disguised = np.zeros(len(data), bool)
    if len(data) > 2:
        disguised[1:-1] = _DISGUISE[data[1:-1]] & _LETTER[data[:-2]] & _LETTER[data[2:]]
    inside = np.diff(np.concatenate(([0], np.cumsum(disguised)))[offsets])
    return np.column_stack((
        np.log1p(words.counts()), totals(toxic) / n, np.log1p(totals(toxic)), strongest, totals(near) / n,
        _rates(data, _CAPITAL, offsets) / np.maximum(_rates(data, _LETTER, offsets), 1), _rates(data, _LOUD, offsets) / size,
        _rates(data, _PUNCTUATION, offsets) / size, inside / n))


def with_features(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` by the vector ``features``; null texts count as empty."""
    kept = [f for f in documents.schema.fields if f.name != "text"]
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values = text_features(part.column("text"), shared.value)
                flat = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(FEATURES), pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), flat], [*(f.name for f in kept), "features"])

    return documents.mapInArrow(measure, row_type(kept, "features array<double>")).withColumn("features", array_to_vector("features"))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, and trees with their calibration, or one score where there was too little to learn."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0


def _with_margin(measured: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(measured).withColumn("margin", vector_to_array("rawPrediction")[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 6000, trees: int = 12, depth: int = 3) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``label`` 1 for toxic and 0 for other texts).

    At most ``per_label`` documents of each label are used, each counting for as many labelled
    documents as it stands for. The features of each half come from a lexicon learned on the
    other, so that they look as they do for new texts; half of the documents then fit the trees
    and half the calibration. Without enough labelled text of both kinds every score is the
    share of toxic labels.
    """
    shares = labels.dropna().groupBy(F.col("label").alias("of")).agg(F.greatest(F.count("*") / per_label, F.lit(1.0)).alias("weight"))
    sample = stored(with_texts(documents, sample_per_label(labels, per_label)).join(F.broadcast(shares), F.col("label") == F.col("of"))
                    .select("text", "label", "place", "weight"), "toxicity-sample")
    halves = [sample.where(F.col("place") % 2 == i) for i in (0, 1)]
    apart = [with_features(half, learn_lexicon(other)) for half, other in zip(halves, reversed(halves), strict=True)]
    measured = stored(apart[0].union(apart[1]).withColumn("label", F.col("label").cast("double")).coalesce(1), "toxicity-features")
    lexicon = learn_lexicon(sample)
    parts = {r["part"]: r["kinds"] for r in measured.groupBy((F.floor(F.col("place") / 2) % 2).alias("part")).agg(F.countDistinct("label").alias("kinds")).collect()}
    if parts.get(0) != 2 or parts.get(1) != 2:
        share = sample.agg((F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("share")).first()["share"]
        return ToxicityModel(lexicon, None, None, float(share or 0.0))
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, weightCol="weight", cacheNodeIds=False).fit(measured.where("place % 4 < 2"))
    margins = _with_margin(measured.where("place % 4 >= 2"), boosted)
    calibration = IsotonicRegression(featuresCol="margin", weightCol="weight", predictionCol="score").fit(margins)
    return ToxicityModel(lexicon, boosted, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``score``, from 0 to 1, higher for texts that are more likely toxic.

    Whole texts are scored. Null and empty texts have no toxic words and score as such texts do.
    """
    if model.trees is None:
        return documents.drop("text").withColumn("score", F.lit(model.constant))
    margins = _with_margin(with_features(documents, model.lexicon), model.trees)
    return (model.calibration.transform(margins)
            .select(*(c for c in documents.columns if c != "text"), F.greatest(F.least("score", F.lit(1.0)), F.lit(0.0)).alias("score")))
