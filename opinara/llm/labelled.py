"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id; a null id is in fold -1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def sample_per_label(labelled: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a hash of their id.

    ``labelled`` has ``doc_id`` and ``label``; rows without either are left out and repeated
    ones count once. Adds ``place``, the row's rank within its label from 1.

    Hashes are spread evenly, so of a label's n rows the first k lie below a share of little more
    than k / n of all hashes. Rows above it are left out before the ranking, which then handles a
    bounded number for each label, however large. That k rows remain fails once in e^45 tries.
    """
    rows = (labelled.select(F.col("doc_id").cast("long").alias("doc_id"), "label").dropna().distinct()
            .withColumn("at", F.xxhash64("doc_id", F.lit(7))))
    share = (per_label + 10 * per_label ** 0.5 + 100) / F.col("of_label")
    counts = rows.groupBy("label").agg(F.count("*").alias("of_label"))
    near = rows.join(counts, "label").where(F.col("at") / 2.0 ** 64 + 0.5 <= share)
    order = Window.partitionBy("label").orderBy("at", "doc_id")
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).select("doc_id", "label", "place")


def with_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """The sampled rows with their documents' texts. The sample is bounded, so it is broadcast."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(F.broadcast(sample), "doc_id")
