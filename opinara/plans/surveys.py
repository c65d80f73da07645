"""Survey families, the SQL surface, the incremental summary and report refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinara.operators.components import shared_key_components
from opinara.operators.relational import once_per_key
from opinara.plans import reports
from opinara.schemas import ANALYSIS, BRIDGE, QUESTION, SURVEY
from opinara.session import materialize, scratch_path
from opinara.sources.store import Store, open_store, segment_name
from opinara.sources.tables import Tables, load_tables

# --- survey families -------------------------------------------------------------------


def question_reuse_components(t: Tables) -> DataFrame:
    """Group surveys into families linked, directly or through other surveys, by
    sharing a question id in the bridge. Each survey gets the smallest survey id of
    its family and the family size; surveys without bridge rows stand alone."""
    surveys = t.avaliacao.select("id_avaliacao").distinct()
    links = t.contem.join(surveys, "id_avaliacao", "left_semi").select("id_avaliacao", "id_pergunta")
    comp = shared_key_components(surveys, links, "id_avaliacao", "id_pergunta")
    sizes = comp.groupBy("componente").agg(F.count(F.lit(1)).alias("tamanho"))
    return comp.join(sizes, "componente").select("id_avaliacao", "componente", "tamanho")


def question_reuse_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_reuse_components(load_tables(spark, tables_dir))


QUESTION_REUSE_COMPONENTS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT id_avaliacao FROM avaliacao),
l AS (SELECT DISTINCT c.id_avaliacao, c.id_pergunta FROM contem c JOIN s USING (id_avaliacao)),
e AS (SELECT a.id_avaliacao AS x, b.id_avaliacao AS y FROM l a JOIN l b USING (id_pergunta)
      UNION SELECT id_avaliacao, id_avaliacao FROM s),
r(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON e.x = r.y),
c AS (SELECT x AS id_avaliacao, min(y) AS componente FROM r GROUP BY x)
SELECT id_avaliacao, componente, count(*) OVER (PARTITION BY componente) AS tamanho FROM c
"""


# --- the SQL surface -------------------------------------------------------------------

VIEWS = {
    "vw_resumo_avaliacao": reports.survey_summary,
    "vw_modelos_mais_usados": reports.model_usage,
    "vw_resumo_analise_sentimento": reports.sentiment_summary,
    "vw_perguntas_sem_analise_ml": reports.unanalyzed_questions,
    # Sorted as a whole, so that a filter on the survey reaches the tables.
    "vw_perguntas_e_respostas_por_avaliacao":
        lambda t: reports.questions_and_answers(t, ordered=False).orderBy(*reports.by_survey_and_texts()),
}

# SQL functions over helper views holding the analyses once per id and every survey's
# questions; each states the same rows as its DataFrame counterpart.
_FUNCTIONS = {
    "resumo_avaliacao": ("table_function", """
        CREATE OR REPLACE TEMPORARY FUNCTION resumo_avaliacao()
        RETURNS TABLE (id_avaliacao BIGINT, media_score DECIMAL(10,2), qtd_respostas INT,
                       sentimento_mais_previsto STRING, modelo_mais_utilizado STRING)
        RETURN SELECT id_avaliacao, media_score, CAST(qtd_respostas AS INT), sentimento_mais_previsto,
                      modelo_mais_utilizado FROM vw_resumo_avaliacao"""),
    "buscar_perguntas_por_avaliacao": ("table_function", """
        CREATE OR REPLACE TEMPORARY FUNCTION buscar_perguntas_por_avaliacao(p_id_avaliacao BIGINT)
        RETURNS TABLE (id_pergunta_retorno BIGINT, texto_pergunta_retorno STRING, tipo_pergunta_retorno STRING,
                       data_registro_retorno TIMESTAMP_NTZ)
        RETURN SELECT id_pergunta, texto_pergunta, tipo_pergunta, data_hr_registro
               FROM vw_perguntas_por_avaliacao WHERE id_avaliacao = p_id_avaliacao ORDER BY id_pergunta"""),
    "buscar_perguntas_por_periodo": ("table_function", """
        CREATE OR REPLACE TEMPORARY FUNCTION buscar_perguntas_por_periodo(p_periodo INT)
        RETURNS TABLE (id_pergunta_retorno BIGINT, texto_pergunta_retorno STRING, tipo_pergunta_retorno STRING,
                       id_avaliacao_retorno BIGINT, periodo_avaliacao_retorno INT)
        RETURN SELECT id_pergunta, texto_pergunta, tipo_pergunta, id_avaliacao, periodo
               FROM vw_perguntas_por_avaliacao WHERE periodo = p_periodo ORDER BY id_avaliacao, id_pergunta"""),
    "buscar_frases_por_sentimento": ("table_function", """
        CREATE OR REPLACE TEMPORARY FUNCTION buscar_frases_por_sentimento(p_sentimento STRING,
                                                                         p_id_pergunta BIGINT DEFAULT NULL)
        RETURNS TABLE (id_resposta_retorno BIGINT, conteudo_resposta_retorno STRING,
                       contexto_pergunta_retorno STRING, sentimento_classificado_retorno STRING,
                       score_retorno DECIMAL(10,4))
        RETURN SELECT id_resposta, conteudo_resposta, contexto_pergunta, sentimento_classificado, score
               FROM vw_frases_unicas
               WHERE sentimento_classificado = p_sentimento
                 AND (p_id_pergunta IS NULL OR id_pergunta = p_id_pergunta)
               ORDER BY data_analise DESC NULLS FIRST, score DESC NULLS FIRST"""),
    "score_medio_avaliacao": ("scalar_function", """
        CREATE OR REPLACE TEMPORARY FUNCTION score_medio_avaliacao(p_id_avaliacao BIGINT)
        RETURNS DECIMAL(10,2)
        RETURN SELECT coalesce(CAST(round(try_divide(sum(score), CAST(count(score) AS DECIMAL(20,0))), 2)
                                    AS DECIMAL(10,2)), 0.00)
               FROM vw_frases_unicas WHERE id_avaliacao = p_id_avaliacao"""),
}


def register_sql_surface(t: Tables) -> DataFrame:
    """Register, for the current session, the reports as views and the searches as SQL
    functions under the source system's names, and list what was registered."""
    spark = t.spark
    for name in (SURVEY, QUESTION, BRIDGE, "resposta", ANALYSIS):
        t[name].createOrReplaceTempView(name)
    once_per_key(t.frases_analisadas, ["id"]).createOrReplaceTempView("vw_frases_unicas")
    (t.contem.select("id_avaliacao", "id_pergunta").distinct().join(t.pergunta, "id_pergunta")
     .join(t.avaliacao.select("id_avaliacao", "periodo"), "id_avaliacao", "left").createOrReplaceTempView("vw_perguntas_por_avaliacao"))
    for view, build in VIEWS.items():
        build(t).createOrReplaceTempView(view)
    for _, ddl in _FUNCTIONS.values():
        spark.sql(ddl)
    views = spark.sql("SHOW VIEWS").select(F.col("viewName").alias("nome")).where(F.col("nome").isin(list(VIEWS)))
    funcs = (spark.sql("SHOW USER FUNCTIONS").select(F.col("function").alias("nome"))
             .where(F.col("nome").isin(list(_FUNCTIONS))))
    kinds = spark.createDataFrame([(n, k) for n, (k, _) in _FUNCTIONS.items()], "nome string, tipo string")
    return views.withColumn("tipo", F.lit("view")).unionByName(funcs.join(kinds, "nome"))


def register_sql_surface_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_sql_surface(load_tables(spark, tables_dir))


# --- refreshing stored reports -----------------------------------------------------------

REPORTS = {
    "survey_summary": reports.survey_summary,
    "model_usage": reports.model_usage,
    "sentiment_summary": reports.sentiment_summary,
    "unanalyzed_questions": reports.unanalyzed_questions,
}


def refresh_reports(store: Store, t: Tables) -> DataFrame:
    """Rebuild the four stored report tables from one snapshot of the inputs. All four
    new versions are written before any is committed, so dashboards keep reading the
    previous, consistent set if a write fails."""
    store.replace_many({name: build(t) for name, build in REPORTS.items()})
    spark = t.spark
    parts = [store.read(name).agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("relatorio"), "linhas")
             for name in REPORTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = open_store(spark, scratch_path(spark, "reports"))
    return refresh_reports(store, load_tables(spark, tables_dir))


# --- incremental survey summary --------------------------------------------------------

CELLS = "resumo_celulas"      # per batch and (survey, label, model): rows, score sum, score count
PAIRS = "resumo_respostas"    # (survey, answer) pairs first counted in each batch
SEEN = "resumo_ids_vistos"    # analysis ids merged by each batch
SUMMARY = "resumo_avaliacao"  # the published summary (replaced)


def _others(store: Store, table: str, batch_key: str) -> DataFrame | None:
    """The table without the segment a previous attempt of this batch committed."""
    if not store.has_table(table):
        return None
    if not [s for s in store.segments(table) if segment_name(s) != batch_key]:
        return None
    return store.read(table, exclude=batch_key)


#: Most rows of a batch whose ids every executor gets, to look them up in larger tables.
SENT_ROWS = 2_000_000


def _named_by(batch: DataFrame, n: int, rows: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose key occurs among the ``n`` rows of the batch. Unless the batch is
    large, its keys go to the rows, so that a small batch does not move a large table."""
    keys = batch.select(key)
    return rows.join(F.broadcast(keys) if n <= SENT_ROWS else keys, key, "left_semi")


def merge_summary_batch(store: Store, t: Tables, batch: DataFrame, batch_key: str) -> None:
    """Merge one batch of analyses into the stored summary state and publish the new
    summary.

    All state is append-only, one segment per batch named by ``batch_key``: the cell
    sums and counts of the batch's new analyses, the (survey, answer) pairs it counted
    first, and its analysis ids, written last. What the batch contributes is computed
    against the other batches' segments only, so a replay, even of a batch that
    stopped half way, writes exactly what a single run would; ids merged by another
    batch are ignored. Each batch writes and moves rows in proportion to the batch, and
    only reads the ids of answers and history; the published summary is summed from the
    small per-batch cells.
    """
    seen = _others(store, SEEN, batch_key)
    new = materialize(once_per_key(batch.select("id", "id_avaliacao", "id_pergunta", "id_resposta", "score",
                                                "sentimento_classificado", "modelo_utilizado"), ["id"]))
    n = new.count()
    if seen is not None:
        new = new.join(_named_by(new, n, seen, "id"), "id", "left_anti")
    answers = _named_by(new, n, t.resposta.select("id_resposta", "id_avaliacao", "id_pergunta"), "id_resposta")
    base = reports.survey_summary_base(t.replace(frases_analisadas=new, resposta=answers))
    per_answer = (base.groupBy("id_avaliacao", "id_resposta", "sentimento_classificado", "modelo_utilizado")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.count("score").alias("c")))
    per_answer = materialize(per_answer)
    cells = (per_answer.groupBy("id_avaliacao", "sentimento_classificado", "modelo_utilizado")
             .agg(F.sum("n").alias("n"), F.sum("s").cast("decimal(20,4)").alias("s"), F.sum("c").alias("c")))
    pairs = per_answer.select("id_avaliacao", "id_resposta").distinct()
    old_pairs = _others(store, PAIRS, batch_key)
    if old_pairs is not None:
        pairs = pairs.join(_named_by(pairs, n, old_pairs, "id_resposta"), ["id_avaliacao", "id_resposta"], "left_anti")
    store.append(CELLS, cells, segment=batch_key)
    store.append(PAIRS, pairs, segment=batch_key)
    store.append(SEEN, new.select("id"), segment=batch_key)
    all_cells = (store.read(CELLS).groupBy("id_avaliacao", "sentimento_classificado", "modelo_utilizado")
                 .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c")))
    counts = store.read(PAIRS).groupBy("id_avaliacao").agg(F.count(F.lit(1)).alias("qtd_respostas"))
    store.replace(SUMMARY, reports.summarize_cells(all_cells, counts))


def _by_month(analyses: DataFrame) -> DataFrame:
    """The analyses with their month as ``_mes``, stored by it: reading one month leaves the others alone."""
    month = (F.year("data_analise") * 100 + F.month("data_analise")).alias("_mes")
    dated = analyses.select("id", "id_avaliacao", "id_pergunta", "id_resposta", "score", "sentimento_classificado",
                            "modelo_utilizado", month)
    path = scratch_path(analyses.sparkSession, "months")
    dated.write.partitionBy("_mes").parquet(path)
    return analyses.sparkSession.read.schema(dated.schema).parquet(path)


def survey_summary_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the analyses month by month of analysis time (NULL times last) and return
    the published summary after the last batch."""
    t = load_tables(spark, tables_dir)
    store = open_store(spark, scratch_path(spark, "summary"))
    batches = _by_month(t.frases_analisadas)
    months = sorted(r[0] for r in batches.where("_mes IS NOT NULL").select("_mes").distinct().collect())
    for m in months:
        merge_summary_batch(store, t, batches.where(F.col("_mes") == m), f"m{m}")
    merge_summary_batch(store, t, batches.where("_mes IS NULL"), "sem-data")
    return store.read(SUMMARY).orderBy("id_avaliacao")
