"""From raw documents to training data: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything that the stage before it
kept. All but the last return documents with the columns they came with. Stages that compare
documents identify a row by a hash of its id and text, so null and repeated ids do no harm.
Stages that send texts through Python store only what they find out about each row, and take the
texts from where they lie: a second copy of them would fill the disk for as long as the session runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinara.llm.contamination import benchmark_overlap, contaminated
from opinara.llm.filters import without_keys
from opinara.llm.jobs import LEAST_SCORE, read, tokenize
from opinara.llm.mixing import repeat_to_mix
from opinara.llm.near_duplicates import near_duplicate_components
from opinara.llm.quality import fit_quality, score_quality
from opinara.llm.stages import stored


def _by_hash(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose hash (``__row``) is not among ``dropped``."""
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    return rows.join(dropped.select(F.col("doc_id").alias("__row")), "__row", "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that resemble text labelled bad. Texts that are null or empty resemble neither."""
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    bad = score_quality(_by_hash(docs), fit_quality(docs, labels)).where(F.col("score") < LEAST_SCORE)
    dropped = stored(bad.select(F.col("doc_id").alias("__row")), "bad-documents")
    return without_keys(docs.withColumn("__row", F.xxhash64("doc_id", "text")), dropped, "__row").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies. Documents without words are no copies of each
    other, but equal rows are one document."""
    copies = near_duplicate_components(_by_hash(docs)).where("doc_id <> component_id")
    # The rows lie by their hash already, so that texts are not dealt out a second time.
    return _without(docs, copies).dropDuplicates(["__row"]).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    return _without(docs, benchmark_overlap(_by_hash(docs), read(spark, tables_dir, "benchmark")).where(contaminated())).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources for a flatter mix; every document stays."""
    return repeat_to_mix(docs, "source")


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token ids and return where each one stands."""
    return tokenize(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of one folder; each stage's result is written and read back."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
