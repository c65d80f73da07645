"""The corpus operators applied to the whole tables of one folder, with production parameters.

Every job is a function of ``(spark, tables_dir)`` and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinara.llm.compression_bands import compression_rules
from opinara.llm.contamination import benchmark_overlap, contaminated
from opinara.llm.labelled import fold
from opinara.llm.language import fit_languages, identify_languages
from opinara.llm.licences import scan_licences
from opinara.llm.mixing import mixing_rates
from opinara.llm.near_duplicates import near_duplicate_components
from opinara.llm.quality import fit_quality, score_quality
from opinara.llm.ranked_search import rank_documents
from opinara.llm.repeated_passages import remove_passages, repeated_passages
from opinara.llm.sharding import contiguous_shards
from opinara.llm.token_files import token_documents, write_tokens
from opinara.llm.toxicity import fit_toxicity, score_toxicity
from opinara.llm.vector_codes import codebooks_digest, compress_vectors
from opinara.session import scratch_path

#: Id written after each document.
END_ID = 2
#: Score from which a document counts as of the labelled kind.
LEAST_SCORE = 0.3
#: Shards that the documents are dealt to.
SHARDS = 16


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their 5-word shingles."""
    return near_duplicate_components(read(spark, tables_dir, "documents"))


def mixing_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to repeat each document for a flatter mix of sources."""
    return mixing_rates(read(spark, tables_dir, "documents"), "source").withColumnRenamed("domain", "source")


def compression_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like prose, by counts of words and by how well they compress."""
    return compression_rules(read(spark, tables_dir, "documents"))


def licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names, notices and texts in each document."""
    found = scan_licences(read(spark, tables_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds already, and where in the original
    text these and the rest stood."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_passages(docs, repeated_passages(docs))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and read back where each one stands."""
    return tokenize(read(spark, tables_dir, "documents"))


def tokenize(documents: DataFrame) -> DataFrame:
    """Write documents as token ids to a new folder and read back where each one stands."""
    write_tokens(documents, path := scratch_path(documents.sparkSession, "tokens"), tokenizer_file(), END_ID)
    return token_documents(documents.sparkSession, path)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; every fourth id is held out of fitting."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    known = labels.where(fold("doc_id", 4) != 2).select("doc_id", F.col("toxic").alias("label"))
    return _predicted(score_toxicity(docs.select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out")), fit_toxicity(docs, known)))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = benchmark_overlap(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles text labelled good; every fifth id is held out of fitting."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    known = labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return _predicted(score_quality(docs.select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out")), fit_quality(docs, known)))


def _predicted(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; every fifth id is held out of fitting."""
    docs = read(spark, tables_dir, "documents")
    labels = docs.where(fold("doc_id", 5) != 0).select("doc_id", F.col("lang").alias("label"))
    return (identify_languages(docs.select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out")), fit_languages(docs, labels))
            .select("doc_id", "held_out", "lang_pred", "score"))


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An 8-byte code for each vector, with its error and that of all vectors of its label."""
    codes, books = compress_vectors(read(spark, tables_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def ranked_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document and its place there, for shards of nearly equal bytes."""
    dealt = contiguous_shards(read(spark, tables_dir, "documents"), SHARDS, keep=["doc_id"])
    return dealt.select("document.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
