"""Structured Streaming jobs over arriving analyses, answers and export files.

Sources are folders where new Parquet files land (``pathGlobFilter`` picks a
table's files). Every sink is a :class:`~opinara.sources.store.Store` table written
from ``foreachBatch`` with the micro-batch id in the segment name, so a batch that is
replayed after a failure commits nothing twice; the checkpoint makes a stopped query
resume where it left off. Aggregate reports run in complete mode and replace their
table after every micro-batch. The hourly label counts run in append mode with a
watermark, emitting each window once it can no longer change.

Streaming de-duplication by id keeps every id seen in the state store, so these jobs
should run with the RocksDB state store provider (the library's session settings
choose it), which keeps that state on local disk instead of the executor heap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinara.functions import mean_from_parts
from opinara.operators.rules import (
    cleared_offense_reason,
    defaulted_analysis_time,
    first_reason,
    flag_orphans,
    parent_references,
    row_rules,
)
from opinara.schemas import ANALYSIS, ANSWER, EXPORTS, SCHEMAS, STORED_TABLES
from opinara.session import scratch_path
from opinara.sources.store import Store, open_store
from opinara.sources.tables import conform, load_tables


def table_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                 files_per_trigger: int = 1000) -> DataFrame:
    """New Parquet files of ``table`` landing in ``folder`` as a stream: files named after the
    table, and all files in folders named so. A micro-batch takes up to ``files_per_trigger``
    files, so that a backlog needs few of them."""
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{folder.rstrip('/')}/{pattern or f'{table}*.parquet'}"))


def run_until_caught_up(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                        mode: str = "append") -> None:
    """Process everything available now through ``sink`` and stop; a later call with
    the same checkpoint continues with what arrived since."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# --- validation ------------------------------------------------------------------------

VALIDATED_QUARANTINE = "frases_analisadas_quarentena"


def validate_stream(analyses: DataFrame, store: Store, checkpoint: str) -> None:
    """Judge each arriving analysis by the row rules; append accepted rows (reason
    cleared when not offensive, missing time filled with the micro-batch time) to the
    analysis table and rejected rows with their reason to the quarantine."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now().replace(microsecond=0)
        judged = batch.withColumn("motivo", first_reason(row_rules(ANALYSIS))).persist()
        try:
            accepted = (judged.where(F.col("motivo").isNull())
                        .withColumn("motivo_ofensivo", cleared_offense_reason())
                        .withColumn("data_analise", defaulted_analysis_time(now)))
            store.append(ANALYSIS, conform(accepted, ANALYSIS), segment=f"b{batch_id}")
            store.append(VALIDATED_QUARANTINE, judged.where(F.col("motivo").isNotNull()), segment=f"b{batch_id}")
        finally:
            judged.unpersist()

    run_until_caught_up(analyses, checkpoint, sink)


# --- live reports --------------------------------------------------------------------

def _replace_each_batch(store: Store, table: str, finish: Callable[[DataFrame], DataFrame]):
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.replace(table, finish(batch))
    return sink


def model_usage_stream(analyses: DataFrame, store: Store, checkpoint: str, table: str = "uso_modelos") -> None:
    """Keep the model usage report current: analyses per model and mean score, ids
    seen before ignored."""
    agg = (analyses.dropDuplicates(["id"]).groupBy("modelo_utilizado")
           .agg(F.count(F.lit(1)).alias("qtd_uso"), F.sum("score").alias("s"), F.count("score").alias("c")))

    def finish(b: DataFrame) -> DataFrame:
        return b.select("modelo_utilizado", "qtd_uso", mean_from_parts("s", "c", 2).alias("media_score"))

    run_until_caught_up(agg, checkpoint, _replace_each_batch(store, table, finish), mode="complete")


def sentiment_summary_stream(analyses: DataFrame, store: Store, checkpoint: str,
                             table: str = "resumo_sentimento") -> None:
    """Keep the per-model, per-label summary current."""
    agg = (analyses.dropDuplicates(["id"]).groupBy("modelo_utilizado", "sentimento_classificado")
           .agg(F.count(F.lit(1)).alias("total_frases"), F.sum("score").alias("s"), F.count("score").alias("c"),
                F.min("data_analise").alias("primeira_analise"), F.max("data_analise").alias("ultima_analise")))

    def finish(b: DataFrame) -> DataFrame:
        return b.select("modelo_utilizado", "sentimento_classificado", "total_frases",
                        mean_from_parts("s", "c", 4).alias("score_medio"), "primeira_analise", "ultima_analise")

    run_until_caught_up(agg, checkpoint, _replace_each_batch(store, table, finish), mode="complete")


def survey_mean_score_stream(analyses: DataFrame, store: Store, checkpoint: str,
                             table: str = "media_avaliacao") -> None:
    """Keep each survey's analysis count and mean score current (0.00 without scores)."""
    agg = (analyses.where(F.col("id_avaliacao").isNotNull()).dropDuplicates(["id"]).groupBy("id_avaliacao")
           .agg(F.count(F.lit(1)).alias("analises"), F.sum("score").alias("s"), F.count("score").alias("c")))

    def finish(b: DataFrame) -> DataFrame:
        mean = F.coalesce(mean_from_parts("s", "c", 2), F.lit(0).cast("decimal(10,2)"))
        return b.select("id_avaliacao", "analises", mean.alias("media_score"))

    run_until_caught_up(agg, checkpoint, _replace_each_batch(store, table, finish), mode="complete")


# --- hourly counts with late data -------------------------------------------------------

HOURLY_TABLE = "contagem_horaria"


def hourly_label_counts_stream(analyses: DataFrame, store: Store, checkpoint: str,
                               lateness: str = "30 days") -> None:
    """Count analyses per clock hour of analysis time and label, accepting rows up to
    ``lateness`` behind the latest time seen. Windows are appended once the watermark
    passes them. Analysis times carry no zone, so the event time is built from their
    wall-clock fields as UTC, which keeps hour boundaries independent of the session
    zone. Copies of an analysis share its time, so de-duplicating on (id, time) is
    exact and lets the watermark evict old ids from the state."""
    ts = F.col("data_analise")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    event = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0), F.lit("UTC"))
    counted = (analyses.where(ts.isNotNull())
               .select("id", "sentimento_classificado", hour.alias("hora"), event.alias("evento"))
               .withWatermark("evento", lateness)
               .dropDuplicates(["id", "evento"])
               .groupBy(F.window("evento", "1 hour"), "hora", "sentimento_classificado")
               .agg(F.count(F.lit(1)).alias("qtd")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.append(HOURLY_TABLE, batch.select("hora", "sentimento_classificado", "qtd"), segment=f"b{batch_id}")

    run_until_caught_up(counted, checkpoint, sink, mode="append")


def open_hourly_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still open in the aggregation state (read with the state store reader)."""
    for operator in range(4):
        try:
            state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
        except Exception:
            continue
        if "window" in state.schema["key"].dataType.fieldNames():
            return state.select(F.col("key.hora").alias("hora"),
                                F.col("key.sentimento_classificado").alias("sentimento_classificado"),
                                F.col("value.count").alias("qtd"))
    raise RuntimeError("no windowed aggregation state found")


def hourly_label_counts(store: Store, spark: SparkSession, checkpoint: str) -> DataFrame:
    """Emitted windows plus the ones still open when the input was exhausted."""
    emitted = store.read(HOURLY_TABLE) if store.has_table(HOURLY_TABLE) else None
    open_windows = open_hourly_windows(spark, checkpoint)
    rows = open_windows if emitted is None else emitted.unionByName(
        open_windows.join(emitted.select("hora", "sentimento_classificado"),
                          ["hora", "sentimento_classificado"], "left_anti"))
    return rows.select(F.col("hora").alias("janela_inicio"),
                       (F.col("hora") + F.expr("INTERVAL 1 HOUR")).alias("janela_fim"),
                       "sentimento_classificado", F.col("qtd").cast("bigint").alias("qtd"))


# --- de-duplication and guarded appends ---------------------------------------------------

DEDUPED_TABLE = "frases_analisadas_unicas"


def dedupe_stream(analyses: DataFrame, store: Store, checkpoint: str) -> None:
    """Append each analysis id once to the sink table."""
    unique = analyses.dropDuplicates(["id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.append(DEDUPED_TABLE, batch, segment=f"b{batch_id}")

    run_until_caught_up(unique, checkpoint, sink)


ANSWER_QUARANTINE = "resposta_quarentena"


def append_answers_stream(answers: DataFrame, store: Store, parents: dict[str, DataFrame], checkpoint: str) -> None:
    """Append arriving answers to the stored answer table, per micro-batch: ORPHAN when
    a survey or question reference has no parent row; DUPLICATE_KEY when the id is
    already stored or repeats an earlier row of the stream (the first copy wins;
    copies of an answer are identical, so any one of them can be that copy)."""
    store.create(ANSWER)
    cols = SCHEMAS[ANSWER].fieldNames()

    def sink(batch: DataFrame, batch_id: int) -> None:
        # What an earlier attempt of this batch wrote is no duplicate of it.
        stored = (store.read(ANSWER, exclude=f"b{batch_id}").select("id_resposta")
                  .join(batch.select("id_resposta"), "id_resposta", "left_semi").distinct().withColumn("_stored", F.lit(True)))
        flagged = flag_orphans(batch, parent_references(ANSWER, parents)).join(stored, "id_resposta", "left")
        copy = F.row_number().over(Window.partitionBy("id_resposta").orderBy(F.lit(1)))
        reason = (F.when(F.col("_orphan"), "ORPHAN")
                  .when(F.col("_stored").isNotNull() | (copy > 1), "DUPLICATE_KEY"))
        judged = flagged.select(*cols, reason.alias("motivo")).persist()
        try:
            store.append(ANSWER, conform(judged.where(F.col("motivo").isNull()), ANSWER), segment=f"b{batch_id}")
            store.append(ANSWER_QUARANTINE, judged.where(F.col("motivo").isNotNull()), segment=f"b{batch_id}")
        finally:
            judged.unpersist()

    run_until_caught_up(answers, checkpoint, sink)


# --- export files as they land ------------------------------------------------------------

def load_exports_stream(files: DataFrame, store: Store, checkpoint: str, now: dt.datetime) -> None:
    """Load export files as they land. The files of a micro-batch take one load, which judges
    each against the store as it would stand after the earlier ones. The load is restartable
    and knows the files it has committed, so a replayed micro-batch writes nothing twice."""
    from opinara.plans.ingest import load_exports

    def sink(batch: DataFrame, batch_id: int) -> None:
        load_exports(store, batch, now, ids="arrival")

    run_until_caught_up(files, checkpoint, sink)


# --- jobs over a folder of tables ------------------------------------------------------------

def _fresh(spark: SparkSession, name: str) -> tuple[Store, str]:
    root = scratch_path(spark, name)
    return open_store(spark, f"{root}/store"), f"{root}/checkpoint"


def stream_validate_analyses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ck = _fresh(spark, "stream-validate")
    validate_stream(table_stream(spark, tables_dir, ANALYSIS), store, ck)
    accepted = store.read(ANALYSIS).select("id", F.lit(None).cast("string").alias("motivo"))
    rejected = (store.read(VALIDATED_QUARANTINE).select("id", "motivo")
                if store.has_table(VALIDATED_QUARANTINE) else None)
    return accepted if rejected is None else accepted.unionByName(rejected)


def stream_model_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ck = _fresh(spark, "stream-model-usage")
    model_usage_stream(table_stream(spark, tables_dir, ANALYSIS), store, ck)
    return store.read("uso_modelos")


def stream_sentiment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ck = _fresh(spark, "stream-sentiment")
    sentiment_summary_stream(table_stream(spark, tables_dir, ANALYSIS), store, ck)
    return store.read("resumo_sentimento")


def stream_survey_mean_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ck = _fresh(spark, "stream-mean")
    survey_mean_score_stream(table_stream(spark, tables_dir, ANALYSIS), store, ck)
    return store.read("media_avaliacao")


def stream_hourly_label_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ck = _fresh(spark, "stream-hourly")
    hourly_label_counts_stream(table_stream(spark, tables_dir, ANALYSIS), store, ck)
    return hourly_label_counts(store, spark, ck)


def stream_dedupe_analyses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ck = _fresh(spark, "stream-dedupe")
    dedupe_stream(table_stream(spark, tables_dir, ANALYSIS), store, ck)
    return store.read(DEDUPED_TABLE).select("id", "id_resposta", "modelo_utilizado", "sentimento_classificado",
                                            "score", "data_analise")


def stream_append_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ck = _fresh(spark, "stream-answers")
    t = load_tables(spark, tables_dir)
    append_answers_stream(table_stream(spark, tables_dir, ANSWER), store,
                          {"avaliacao": t.avaliacao, "pergunta": t.pergunta}, ck)
    return store.read(ANSWER)


def stream_load_exports_job(spark: SparkSession, tables_dir: str,
                            now: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    from opinara.plans.ingest import LOG_TABLE

    root = scratch_path(spark, "stream-exports")
    store = open_store(spark, f"{root}/store", tables_dir, STORED_TABLES)
    load_exports_stream(table_stream(spark, tables_dir, EXPORTS), store, f"{root}/checkpoint", now)
    return store.read(LOG_TABLE).select("caminho", "tabela", "status", "linhas", "aceitas", "rejeitadas")


# --- the final results stated in SQL (DuckDB dialect), for tests -----------------------

STREAM_VALIDATE_ANALYSES_SQL = """
SELECT id, CASE WHEN sentimento_classificado IS NULL
                  OR sentimento_classificado NOT IN ('Positivo', 'Negativo', 'Neutro', 'Indefinido') THEN 'BAD_LABEL'
                WHEN ofensiva AND (motivo_ofensivo IS NULL OR rtrim(motivo_ofensivo) = '') THEN 'MISSING_REASON'
                WHEN score IS NULL OR score < 0 OR score > 1 THEN 'BAD_SCORE' END AS motivo
FROM frases_analisadas
"""

STREAM_HOURLY_LABEL_COUNTS_SQL = """
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas WHERE data_analise IS NOT NULL)
SELECT date_trunc('hour', data_analise) AS janela_inicio,
       date_trunc('hour', data_analise) + INTERVAL 1 HOUR AS janela_fim,
       sentimento_classificado, CAST(count(*) AS BIGINT) AS qtd
FROM fa GROUP BY 1, 2, 3
"""

STREAM_DEDUPE_ANALYSES_SQL = """
SELECT DISTINCT ON (id) id, id_resposta, modelo_utilizado, sentimento_classificado, score, data_analise
FROM frases_analisadas
"""

STREAM_SURVEY_MEAN_SCORE_SQL = """
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas WHERE id_avaliacao IS NOT NULL),
g AS (SELECT id_avaliacao, count(*) AS n, CAST(sum(CAST(score * 10000 AS BIGINT)) AS BIGINT) AS s,
             count(score) AS c FROM fa GROUP BY 1)
SELECT id_avaliacao, CAST(n AS BIGINT) AS analises,
       coalesce(CASE WHEN c > 0 THEN CAST(sign(s) * ((2 * abs(s) + 100 * c) // (200 * c)) / 100.0 AS DECIMAL(10,2))
                END, CAST(0 AS DECIMAL(10,2))) AS media_score
FROM g
"""

STREAM_APPEND_ANSWERS_SQL = """
SELECT DISTINCT ON (id_resposta) id_resposta, conteudo_resposta, data_hr_registro, id_avaliacao, id_pergunta
FROM resposta
WHERE NOT (id_avaliacao IS NOT NULL AND id_avaliacao NOT IN (SELECT id_avaliacao FROM avaliacao))
  AND NOT (id_pergunta IS NOT NULL AND id_pergunta NOT IN (SELECT id_pergunta FROM pergunta))
"""
