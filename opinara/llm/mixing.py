"""Rates at which to repeat documents so that their domains reach target token totals.

A document may belong to several domains in part. A naive Bayes classifier, fitted on
documents whose domain is known, reads its membership from its words; a document that names
its own domain belongs to it with weight ``TRUST`` and as its words say with the rest.

Rates are nonnegative and minimise the squared error of the domains' expected token totals,
each relative to the domain's size, by projected gradient steps with momentum. A step needs
one sum per domain over all documents. Rates are not stored between steps: they follow from a
document's memberships and the errors of earlier steps, a few numbers each, so a lost executor
costs nothing but its own work.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinara.llm.labelled import sample_per_label, with_texts
from opinara.llm.stages import row_type, stored
from opinara.llm.words import ALNUM, U64, find_words, slices

BUCKETS = 1 << 14
TRUST = 0.95


@dataclass(frozen=True)
class DomainModel:
    """Log probabilities of hashed words (rows) in each domain (columns)."""

    domains: tuple[str, ...]
    log_words: np.ndarray

    def memberships(self, texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words of each text, and its share in each domain; shares add up to 1.

        Evidence counts with the square root of the number of words, as words of one text
        depend on each other. Without words all domains are equally likely.
        """
        words = find_words(texts, ALNUM)
        counts = words.counts()
        evidence = np.zeros((len(texts), len(self.domains)))
        filled = counts > 0
        buckets = (words.hash % U64(BUCKETS)).astype(np.int64)
        if filled.any():
            for d, column in enumerate(self.log_words.T):
                evidence[filled, d] = np.add.reduceat(column[buckets], words.first[:-1][filled])
        evidence /= np.sqrt(np.maximum(counts, 1))[:, None]
        shares = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        place = {name: i for i, name in enumerate(self.domains)}
        own = np.array([place.get(name, -1) for name in known.to_pylist()], np.int64)
        shares[own >= 0] *= 1 - TRUST
        shares[np.flatnonzero(own >= 0), own[own >= 0]] += TRUST
        return counts, shares


def fit_domains(documents: DataFrame, labels: DataFrame, per_domain: int = 200) -> DomainModel:
    """Fit the classifier on ``labels`` (``doc_id``, ``label``), ``per_domain`` documents of each at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), ALNUM)
                names, which = np.unique(part.column("label").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                cells = which[words.owner()] * BUCKETS + (words.hash % U64(BUCKETS)).astype(np.int64)
                found, n = np.unique(cells, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names[found // BUCKETS], pa.string()), pa.array(found % BUCKETS), pa.array(n)],
                                                 ["domain", "bucket", "n"])

    sample = with_texts(documents, sample_per_label(labels.withColumn("label", F.col("label").cast("string")), per_domain))
    counts = (sample.select("label", "text").mapInArrow(count, "domain string, bucket long, n long")
              .groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas())
    domains = tuple(sorted(set(counts["domain"])))
    table = np.full((BUCKETS, len(domains)), 0.1)
    np.add.at(table, (counts["bucket"].to_numpy(int), np.searchsorted(domains, counts["domain"].to_numpy(str))), counts["n"].to_numpy(float))
    return DomainModel(domains, np.log(table / table.sum(axis=0)))


def with_memberships(documents: DataFrame, model: DomainModel, domain: str) -> DataFrame:
    """Add ``n_words`` and ``shares``, the document's share in each of the model's domains.

    ``domain`` names the column with a document's own domain, which may be null.
    """
    kept = [f for f in documents.schema.fields if f.name not in ("n_words", "shares")]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(shared.value.domains)
        for batch in batches:
            for part in slices(batch):
                counts, shares = shared.value.memberships(part.column("text"), part.column(domain))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * width, pa.int32()), pa.array(shares.ravel()))
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(counts, pa.int64()), lists],
                                                 [*(f.name for f in kept), "n_words", "shares"])

    return documents.mapInArrow(measure, row_type(kept, "n_words long, shares array<double>"))


@dataclass(frozen=True)
class RatePlan:
    """The errors (rows of one number per domain) from whose gradients each rate follows."""

    errors: np.ndarray
    least: float

    def rates(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rates after all steps, and the point at which the next error is taken."""
        rate = ahead = np.full(len(shares), max(1.0, self.least))
        for k, error in enumerate(self.errors):
            new = np.maximum(self.least, ahead - shares @ error)
            ahead = new + k / (k + 3) * (new - rate)
            rate = new
        return rate, ahead


def _shares(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("shares")
    return column.flatten().to_numpy().reshape(batch.num_rows, -1)


def domain_words(members: DataFrame, domains: int, plan: RatePlan | None = None) -> np.ndarray:
    """Expected words of each domain, as things are or at the point where a plan has arrived."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(domains)
        for batch in batches:
            if batch.num_rows:
                shares = _shares(batch)
                weight = batch.column("n_words").to_numpy() * (plan.rates(shares)[1] if plan else 1.0)
                sums += weight @ shares
        yield pa.RecordBatch.from_arrays([pa.array(range(domains), pa.int32()), pa.array(sums)], ["domain", "words"])

    out = np.zeros(domains)
    for row in members.select("n_words", "shares").mapInArrow(total, "domain int, words double").groupBy("domain").agg(F.sum("words").alias("words")).collect():
        out[row["domain"]] = row["words"]
    return out


def flattened_targets(words: Mapping[str, float], power: float = 0.7) -> dict[str, float]:
    """Word totals that keep the overall total but move shares towards equality."""
    raised = {name: n ** power for name, n in words.items() if n > 0}
    return {name: x / sum(raised.values()) * sum(words.values()) for name, x in raised.items()}


def fit_rates(members: DataFrame, domains: tuple[str, ...], targets: Mapping[str, float], least: float = 0.0,
              steps: int = 40, tolerance: float = 1e-3) -> RatePlan:
    """Fit rates of at least ``least`` so that each domain's expected words match ``targets``.

    ``members`` has ``n_words`` and ``shares``. A domain without a target is to keep its words,
    targets of unknown domains are ignored. Steps end when each total is within ``tolerance``
    of its target, or stops moving because the targets can't all be met.
    """
    present = domain_words(members, len(domains))
    goal = np.array([targets.get(name, n) for name, n in zip(domains, present, strict=True)])
    # Relative to a domain's size, the squared error has a gradient that steps of 1 never overshoot.
    size = np.maximum(present, 1e-9)
    plan = RatePlan(np.zeros((0, len(domains))), least)
    for _ in range(steps):
        error = np.where(present > 0, (domain_words(members, len(domains), plan) - goal) / size, 0.0)
        still = len(plan.errors) and np.abs(error - plan.errors[-1]).max() < tolerance / 10
        plan = RatePlan(np.vstack((plan.errors, error)), least)
        if still or np.all(np.abs(error) * size <= tolerance * goal):
            break
    return plan


def with_rates(members: DataFrame, plan: RatePlan) -> DataFrame:
    """Replace ``shares`` by ``rate`` and ``copies``, a whole number that is ``rate`` on average."""
    kept = [f for f in members.schema.fields if f.name not in ("shares", "rate")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = plan.rates(_shares(batch))[0] if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(rates)], [*(f.name for f in kept), "rate"])

    return members.mapInArrow(rate, row_type(kept, "rate double")).withColumn("copies", _copies())


def _copies() -> Column:
    chance = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 20)) / (1 << 20)
    return F.floor(F.col("rate") + chance).cast("int")


def mixing_rates(documents: DataFrame, domain: str, power: float = 0.7) -> DataFrame:
    """Rates that flatten the mix of domains while keeping the total number of words.

    ``documents`` has ``doc_id``, ``text`` and the column ``domain``; others are ignored.
    Returns one row per input row: ``doc_id``, the domain, ``n_words``, ``rate`` and ``copies``.
    Null and empty texts have no words and keep to the rate of their domain. Where no domain is
    known, every rate is 1.
    """
    chosen = documents.select("doc_id", "text", F.col(domain).cast("string").alias("domain"))
    model = fit_domains(chosen, chosen.select("doc_id", F.col("domain").alias("label")))
    if not model.domains:
        return chosen.select("doc_id", "domain", F.lit(0).cast("long").alias("n_words"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    members = stored(with_memberships(chosen, model, "domain").drop("text"), "memberships")
    present = dict(zip(model.domains, domain_words(members, len(model.domains)), strict=True))
    return with_rates(members, fit_rates(members, model.domains, flattened_targets(present, power)))


def repeat_to_mix(documents: DataFrame, domain: str, power: float = 0.7) -> DataFrame:
    """Repeat documents of small domains so that the mix of domains is flatter.

    Every document stays at least once. Targets are as large as the largest domain needs to
    keep its words. Columns and their order stay; copies of a document are equal rows.

    Only the numbers of copies are stored, by a hash of each row's id, text and domain.
    """
    model = fit_domains(documents, documents.select("doc_id", F.col(domain).alias("label")))
    if not model.domains:
        return documents
    own = F.col(domain).cast("string")
    row = F.xxhash64("doc_id", "text", own).alias("row")
    members = stored(with_memberships(documents.select(row, "doc_id", "text", own.alias("domain")), model, "domain").drop("text"), "memberships")
    present = dict(zip(model.domains, domain_words(members, len(model.domains)), strict=True))
    targets = flattened_targets(present, power)
    room = max((present[name] / n for name, n in targets.items()), default=1.0)
    plan = fit_rates(members, model.domains, {name: n * room for name, n in targets.items()}, least=1.0)
    repeated = stored(with_rates(members, plan).where("copies > 1").groupBy("row").agg(F.max("copies").alias("copies")), "copies")
    return (documents.select(row, F.struct(*documents.columns).alias("document")).join(repeated, "row", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))))
            .select("document.*"))
