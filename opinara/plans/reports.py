"""Survey, model and backlog reports, the question searches and the mean score.

Each report is a function of a :class:`~opinara.sources.tables.Tables` bundle that
returns a DataFrame; ``*_job`` functions read a folder of tables and apply the
documented default parameters. Fact tables may hold re-exported copies of a row, so
every report counts an analysis once per ``id`` and an answer once per
``id_resposta``. Means are exact decimal means rounded half away from zero.

The ``*_SQL`` constants state the same results in plain SQL over views named like
the tables; tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinara.functions import exact_mean
from opinara.operators.relational import once_per_key
from opinara.schemas import OPEN_TYPE
from opinara.sources.tables import Tables, load_tables


def analyses_once(analyses: DataFrame) -> DataFrame:
    """Analyses once per id (copies of an analysis share its id and are identical)."""
    return once_per_key(analyses, ["id"])


def answers_once(answers: DataFrame) -> DataFrame:
    """Answers once per id_resposta (re-exported copies are identical)."""
    return once_per_key(answers, ["id_resposta"])


def _duck_mean(total: str, n: str, scale: int) -> str:
    """DuckDB text of an exact mean rounded half away from zero from an integer sum of
    score x 10000 and a count (DuckDB's decimal mean is a double)."""
    unit = 10 ** (4 - scale)
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({total}) * ((2 * abs({total}) + {unit} * {n}) "
            f"// (2 * {unit} * {n})) / {10 ** scale}.0 AS DECIMAL(10,{scale})) END")


_DUCK_SCORE_UNITS = "CAST(sum(CAST(score * 10000 AS BIGINT)) AS BIGINT)"


# --- survey summary ---------------------------------------------------------------

def survey_summary_base(t: Tables) -> DataFrame:
    """Analyses of open answers that sit in their survey's form.

    An analysis qualifies when an answer carries the same answer, survey and question
    ids, the survey exists, the (survey, question) pair is in the bridge and the
    question type is exactly open. Semi-joins keep each analysis once however many
    copies of the answer or bridge pair exist, so nothing needs de-duplicating but
    the analyses themselves.
    """
    keys = ["id_resposta", "id_avaliacao", "id_pergunta"]
    fa = analyses_once(t.frases_analisadas.select(
        "id", *keys, "score", "sentimento_classificado", "modelo_utilizado"))
    answers = t.resposta.select(*keys)
    open_questions = t.pergunta.where(F.col("tipo_pergunta") == OPEN_TYPE).select("id_pergunta")
    bridge = t.contem.select("id_avaliacao", "id_pergunta")
    surveys = t.avaliacao.select("id_avaliacao")
    return (fa.join(surveys, "id_avaliacao", "left_semi")
            .join(open_questions, "id_pergunta", "left_semi")
            .join(bridge, ["id_avaliacao", "id_pergunta"], "left_semi")
            .join(answers, keys, "left_semi"))


def summarize_base(base: DataFrame) -> DataFrame:
    """Per survey: rounded mean score, distinct answers, commonest label and model.

    The base is aggregated once per (survey, answer, label, model); the distinct answer
    count and the per-(survey, label, model) cells both read that one shuffle.
    """
    per_answer = (base.groupBy("id_avaliacao", "id_resposta", "sentimento_classificado", "modelo_utilizado")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.count("score").alias("c")))
    cells = (per_answer.groupBy("id_avaliacao", "sentimento_classificado", "modelo_utilizado")
             .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c")))
    answers = per_answer.groupBy("id_avaliacao").agg(F.count_distinct("id_resposta").alias("qtd_respostas"))
    return summarize_cells(cells, answers)


def summarize_cells(cells: DataFrame, answers: DataFrame) -> DataFrame:
    """Assemble the summary from per-(survey, label, model) counts and sums and the
    per-survey distinct answer count.

    A survey holds at most (labels x models) cells, so the cells are gathered per
    survey once; label and model totals are windows over those few rows, and one
    aggregate picks both winners and sums the scores.
    """
    from pyspark.sql import Window

    from opinara.functions import mean_from_parts

    label, model = F.col("sentimento_classificado"), F.col("modelo_utilizado")
    per_survey = cells.repartition("id_avaliacao")
    label_n = F.sum("n").over(Window.partitionBy("id_avaliacao", "sentimento_classificado"))
    model_n = F.sum("n").over(Window.partitionBy("id_avaliacao", "modelo_utilizado"))
    ranked = per_survey.select("id_avaliacao", label, model, "s", "c",
                               label_n.alias("label_n"), model_n.alias("model_n"))
    winners = ranked.groupBy("id_avaliacao").agg(
        F.sum("s").alias("s"), F.sum("c").alias("c"),
        F.min_by(label, F.struct(-F.col("label_n"), label.isNull(), label)).alias("sentimento_mais_previsto"),
        F.min_by(model, F.struct(-F.col("model_n"), model.isNull(), model)).alias("modelo_mais_utilizado"))
    return (winners.join(answers, "id_avaliacao")
            .select("id_avaliacao",
                    mean_from_parts("s", "c", 2).alias("media_score"),
                    F.col("qtd_respostas").cast("bigint").alias("qtd_respostas"),
                    "sentimento_mais_previsto", "modelo_mais_utilizado"))


def survey_summary(t: Tables) -> DataFrame:
    """Per survey with qualifying analyses: mean score (2 places), distinct answers,
    commonest sentiment label and commonest model, ordered by survey id."""
    return summarize_base(survey_summary_base(t)).orderBy("id_avaliacao")


def survey_summary_typed(t: Tables) -> DataFrame:
    """The survey summary with the answer count as a 32-bit integer; no order."""
    return (summarize_base(survey_summary_base(t))
            .withColumn("qtd_respostas", F.col("qtd_respostas").cast("int")))


SURVEY_SUMMARY_SQL = f"""
WITH counted AS (
  SELECT id_avaliacao, id_resposta, score, sentimento_classificado AS rotulo, modelo_utilizado AS modelo,
         count(*) OVER (PARTITION BY id_avaliacao, sentimento_classificado) AS n_rotulo,
         count(*) OVER (PARTITION BY id_avaliacao, modelo_utilizado) AS n_modelo
  FROM (SELECT DISTINCT ON (id) * FROM frases_analisadas) AS analise
  WHERE (id_resposta, id_avaliacao, id_pergunta) IN (SELECT (id_resposta, id_avaliacao, id_pergunta) FROM resposta)
    AND (id_avaliacao, id_pergunta) IN (SELECT (id_avaliacao, id_pergunta) FROM contem)
    AND id_pergunta IN (SELECT id_pergunta FROM pergunta WHERE tipo_pergunta = 'Aberta')
    AND id_avaliacao IN (SELECT id_avaliacao FROM avaliacao)
),
picked AS (
  SELECT id_avaliacao, {_DUCK_SCORE_UNITS} AS s, count(score) AS c, count(DISTINCT id_resposta) AS respostas,
         first(rotulo ORDER BY n_rotulo DESC, rotulo ASC NULLS LAST) AS rotulo,
         first(modelo ORDER BY n_modelo DESC, modelo ASC NULLS LAST) AS modelo
  FROM counted GROUP BY id_avaliacao
)
SELECT id_avaliacao, {_duck_mean('s', 'c', 2)} AS media_score, CAST(respostas AS BIGINT) AS qtd_respostas,
       rotulo AS sentimento_mais_previsto, modelo AS modelo_mais_utilizado
FROM picked ORDER BY id_avaliacao
"""

SURVEY_SUMMARY_TYPED_SQL = f"""
SELECT id_avaliacao, media_score, CAST(qtd_respostas AS INTEGER) AS qtd_respostas,
       sentimento_mais_previsto, modelo_mais_utilizado
FROM ({SURVEY_SUMMARY_SQL})
"""


# --- model and sentiment reports ---------------------------------------------------

def model_usage(t: Tables) -> DataFrame:
    """Analyses per model (NULL model its own group) with the mean of non-NULL scores,
    most used first."""
    fa = analyses_once(t.frases_analisadas.select("id", "modelo_utilizado", "score"))
    return (fa.groupBy("modelo_utilizado")
            .agg(F.count(F.lit(1)).alias("qtd_uso"), exact_mean("score", 2).alias("media_score"))
            .orderBy(F.desc("qtd_uso"), F.asc_nulls_last("modelo_utilizado")))


MODEL_USAGE_SQL = f"""
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas),
g AS (SELECT modelo_utilizado, count(*) AS n, {_DUCK_SCORE_UNITS} AS s, count(score) AS c
      FROM fa GROUP BY modelo_utilizado)
SELECT modelo_utilizado, CAST(n AS BIGINT) AS qtd_uso, {_duck_mean('s', 'c', 2)} AS media_score
FROM g ORDER BY qtd_uso DESC, modelo_utilizado
"""


def sentiment_summary(t: Tables) -> DataFrame:
    """Per (model, label): analyses, mean score (4 places), first and last analysis time."""
    fa = analyses_once(t.frases_analisadas.select(
        "id", "modelo_utilizado", "sentimento_classificado", "score", "data_analise"))
    return (fa.groupBy("modelo_utilizado", "sentimento_classificado")
            .agg(F.count(F.lit(1)).alias("total_frases"),
                 exact_mean("score", 4).alias("score_medio"),
                 F.min("data_analise").alias("primeira_analise"),
                 F.max("data_analise").alias("ultima_analise"))
            .orderBy(F.asc_nulls_last("modelo_utilizado"), F.desc("total_frases"),
                     F.asc_nulls_last("sentimento_classificado")))


SENTIMENT_SUMMARY_SQL = f"""
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas),
g AS (SELECT modelo_utilizado, sentimento_classificado, count(*) AS n, {_DUCK_SCORE_UNITS} AS s,
             count(score) AS c, min(data_analise) AS p, max(data_analise) AS u
      FROM fa GROUP BY modelo_utilizado, sentimento_classificado)
SELECT modelo_utilizado, sentimento_classificado, CAST(n AS BIGINT) AS total_frases,
       {_duck_mean('s', 'c', 4)} AS score_medio, p AS primeira_analise, u AS ultima_analise
FROM g ORDER BY modelo_utilizado NULLS LAST, total_frases DESC
"""


# --- backlog -----------------------------------------------------------------------

def unanalyzed_questions(t: Tables) -> DataFrame:
    """Per (survey, question): answers that no analysis names by answer id.

    Counting runs on ids only; the survey's form text and the question text are
    attached to the small result afterwards instead of being grouped on.
    """
    answers = answers_once(t.resposta.select("id_resposta", "id_avaliacao", "id_pergunta"))
    analysed = t.frases_analisadas.select("id_resposta")
    surveys = t.avaliacao.select("id_avaliacao", "modelo_avaliacao")
    questions = t.pergunta.select("id_pergunta", "texto_pergunta")
    counts = (answers.join(analysed, "id_resposta", "left_anti")
              .where(F.col("id_avaliacao").isNotNull() & F.col("id_pergunta").isNotNull())
              .groupBy("id_avaliacao", "id_pergunta")
              .agg(F.count(F.lit(1)).alias("total_respostas_sem_analise")))
    return (counts.join(surveys, "id_avaliacao").join(questions, "id_pergunta")
            .select("id_avaliacao", "modelo_avaliacao", "id_pergunta", "texto_pergunta",
                    "total_respostas_sem_analise")
            .orderBy(F.desc("total_respostas_sem_analise"), "id_avaliacao", "id_pergunta"))


UNANALYZED_QUESTIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (id_resposta) * FROM resposta),
c AS (
  SELECT id_avaliacao, id_pergunta, count(*) AS n FROM r
  WHERE NOT EXISTS (SELECT 1 FROM frases_analisadas fa WHERE fa.id_resposta = r.id_resposta)
    AND id_avaliacao IS NOT NULL AND id_pergunta IS NOT NULL
  GROUP BY id_avaliacao, id_pergunta
)
SELECT c.id_avaliacao, a.modelo_avaliacao, c.id_pergunta, p.texto_pergunta,
       CAST(c.n AS BIGINT) AS total_respostas_sem_analise
FROM c JOIN avaliacao a ON a.id_avaliacao = c.id_avaliacao
JOIN pergunta p ON p.id_pergunta = c.id_pergunta
ORDER BY total_respostas_sem_analise DESC, c.id_avaliacao, c.id_pergunta
"""


# --- questions and answers ---------------------------------------------------------

def survey_questions(t: Tables) -> DataFrame:
    """Distinct (survey, question) pairs of the bridge whose survey and question exist."""
    return (t.contem.select("id_avaliacao", "id_pergunta").distinct()
            .join(t.avaliacao.select("id_avaliacao"), "id_avaliacao", "left_semi")
            .join(t.pergunta.select("id_pergunta", "texto_pergunta"), "id_pergunta"))


def by_survey_and_texts() -> list[Column]:
    """The order of the questions and answers: by survey, question text and answer text."""
    return [F.asc_nulls_last(c) for c in ("id_avaliacao", "texto_pergunta", "conteudo_resposta")]


#: Most ranges of surveys that the ordered questions and answers are put together in.
SURVEY_RANGES = 64
#: Copies of a row made in one step.
COPIES_AT_ONCE = 4096


def questions_and_answers(t: Tables, same_survey: bool = False, ordered: bool = True) -> DataFrame:
    """Each survey's questions with the answers to them.

    By default an answer is matched on its question alone, so a question shared by
    several surveys lists all of its answers under each of them (the source's view
    behaves this way). ``same_survey=True`` keeps only answers given in that survey.
    Output can be far larger than the answer table; pass ``ordered=False`` to skip the
    global sort when the order is not needed.
    """
    pairs = survey_questions(t)
    if same_survey:
        answers = answers_once(t.resposta.select("id_resposta", "id_avaliacao", "id_pergunta", "conteudo_resposta"))
        out = pairs.join(answers, ["id_avaliacao", "id_pergunta"])
    else:
        answers = answers_once(t.resposta.select("id_resposta", "id_pergunta", "conteudo_resposta"))
        if ordered:
            return _answers_by_survey_range(pairs, answers)
        out = pairs.join(answers, "id_pergunta")
    out = out.select("id_avaliacao", "texto_pergunta", "conteudo_resposta")
    return out.orderBy(*by_survey_and_texts()) if ordered else out


def _answers_by_survey_range(pairs: DataFrame, answers: DataFrame) -> DataFrame:
    """All answers to the questions of each survey, in order.

    Each partition makes the rows of one range of surveys. A text travels there once for
    all surveys of the range that ask its question, with the number of answers that say
    it, and is repeated only on arrival: sorting the finished rows would move, and keep on
    disk, every text once per survey and answer.
    """
    n = min(SURVEY_RANGES, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = (pairs.repartitionByRange(n, "id_avaliacao").withColumn("_range", F.spark_partition_id())
              .groupBy("_range", "id_pergunta", "texto_pergunta").agg(F.collect_list("id_avaliacao").alias("_surveys")))
    texts = answers.groupBy("id_pergunta", "conteudo_resposta").agg(F.count(F.lit(1)).alias("_n"))
    rows = (ranges.join(texts, "id_pergunta").repartitionById(n, "_range")
            .select(F.explode("_surveys").alias("id_avaliacao"), "texto_pergunta", "conteudo_resposta", "_n")
            .sortWithinPartitions(*by_survey_and_texts()))
    # Two steps, so that no array is as long as a common text has copies.
    rest = F.col("_n") - F.col("_from")
    return (rows.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, F.lit(COPIES_AT_ONCE).cast("bigint"))))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.least(rest, F.lit(COPIES_AT_ONCE)).cast("int"))))
            .select("id_avaliacao", "texto_pergunta", "conteudo_resposta"))


def questions_and_answers_same_survey(t: Tables) -> DataFrame:
    return questions_and_answers(t, same_survey=True)


QUESTIONS_AND_ANSWERS_SQL = """
WITH pairs AS (SELECT DISTINCT id_avaliacao, id_pergunta FROM contem),
r AS (SELECT DISTINCT ON (id_resposta) * FROM resposta)
SELECT a.id_avaliacao, p.texto_pergunta, r.conteudo_resposta
FROM avaliacao a JOIN pairs c ON c.id_avaliacao = a.id_avaliacao
JOIN pergunta p ON p.id_pergunta = c.id_pergunta
JOIN r ON r.id_pergunta = p.id_pergunta
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""

QUESTIONS_AND_ANSWERS_SAME_SURVEY_SQL = """
WITH pairs AS (SELECT DISTINCT id_avaliacao, id_pergunta FROM contem),
r AS (SELECT DISTINCT ON (id_resposta) * FROM resposta)
SELECT a.id_avaliacao, p.texto_pergunta, r.conteudo_resposta
FROM avaliacao a JOIN pairs c ON c.id_avaliacao = a.id_avaliacao
JOIN pergunta p ON p.id_pergunta = c.id_pergunta
JOIN r ON r.id_pergunta = p.id_pergunta AND r.id_avaliacao = a.id_avaliacao
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""


# --- searches ----------------------------------------------------------------------

def questions_by_survey(t: Tables, survey_id: int | None) -> DataFrame:
    """The questions of one survey with type and registration time, by question id.
    An unknown or NULL survey id gives no rows."""
    ids = (t.contem.where(F.col("id_avaliacao") == F.lit(survey_id).cast("bigint"))
           .select("id_pergunta").distinct())
    return (t.pergunta.join(ids, "id_pergunta")
            .select(F.col("id_pergunta").alias("id_pergunta_retorno"),
                    F.col("texto_pergunta").alias("texto_pergunta_retorno"),
                    F.col("tipo_pergunta").alias("tipo_pergunta_retorno"),
                    F.col("data_hr_registro").alias("data_registro_retorno"))
            .orderBy("id_pergunta_retorno"))


QUESTIONS_BY_SURVEY_SQL = """
SELECT p.id_pergunta AS id_pergunta_retorno, p.texto_pergunta AS texto_pergunta_retorno,
       p.tipo_pergunta AS tipo_pergunta_retorno, p.data_hr_registro AS data_registro_retorno
FROM pergunta p WHERE p.id_pergunta IN (SELECT id_pergunta FROM contem WHERE id_avaliacao = 1)
ORDER BY 1
"""


def questions_by_period(t: Tables, period: int | None) -> DataFrame:
    """The questions of every survey of one period, once per survey containing them."""
    surveys = (t.avaliacao.where(F.col("periodo") == F.lit(period).cast("int"))
               .select("id_avaliacao", "periodo"))
    pairs = t.contem.select("id_avaliacao", "id_pergunta").distinct()
    return (surveys.join(pairs, "id_avaliacao").join(t.pergunta, "id_pergunta")
            .select(F.col("id_pergunta").alias("id_pergunta_retorno"),
                    F.col("texto_pergunta").alias("texto_pergunta_retorno"),
                    F.col("tipo_pergunta").alias("tipo_pergunta_retorno"),
                    F.col("id_avaliacao").alias("id_avaliacao_retorno"),
                    F.col("periodo").alias("periodo_avaliacao_retorno"))
            .orderBy("id_avaliacao_retorno", "id_pergunta_retorno"))


QUESTIONS_BY_PERIOD_SQL = """
WITH pairs AS (SELECT DISTINCT id_avaliacao, id_pergunta FROM contem)
SELECT p.id_pergunta AS id_pergunta_retorno, p.texto_pergunta AS texto_pergunta_retorno,
       p.tipo_pergunta AS tipo_pergunta_retorno, a.id_avaliacao AS id_avaliacao_retorno,
       a.periodo AS periodo_avaliacao_retorno
FROM avaliacao a JOIN pairs c ON c.id_avaliacao = a.id_avaliacao
JOIN pergunta p ON p.id_pergunta = c.id_pergunta
WHERE a.periodo = 202402
ORDER BY 4, 1
"""


def phrases_by_sentiment(t: Tables, label: str | None, question_id: int | None = None) -> DataFrame:
    """Analyses with exactly this label (and question, when given), newest first.

    The filter runs before de-duplication, which is safe because copies of an
    analysis are identical, and lets the label predicate reach the Parquet scan.
    """
    fa = t.frases_analisadas.where(F.col("sentimento_classificado") == F.lit(label).cast("string"))
    if question_id is not None:
        fa = fa.where(F.col("id_pergunta") == F.lit(question_id).cast("bigint"))
    fa = once_per_key(fa.select("id", "id_resposta", "conteudo_resposta", "contexto_pergunta",
                                "sentimento_classificado", "score", "data_analise"), ["id"])
    return (fa.orderBy(F.desc_nulls_first("data_analise"), F.desc_nulls_first("score"), F.asc("id"))
            .select(F.col("id_resposta").alias("id_resposta_retorno"),
                    F.col("conteudo_resposta").alias("conteudo_resposta_retorno"),
                    F.col("contexto_pergunta").alias("contexto_pergunta_retorno"),
                    F.col("sentimento_classificado").alias("sentimento_classificado_retorno"),
                    F.col("score").alias("score_retorno")))


PHRASES_BY_SENTIMENT_SQL = """
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas)
SELECT id_resposta AS id_resposta_retorno, conteudo_resposta AS conteudo_resposta_retorno,
       contexto_pergunta AS contexto_pergunta_retorno,
       sentimento_classificado AS sentimento_classificado_retorno, score AS score_retorno
FROM fa WHERE sentimento_classificado = 'Negativo'
ORDER BY data_analise DESC NULLS FIRST, score DESC NULLS FIRST
"""


# --- mean score --------------------------------------------------------------------

def survey_score_parts(t: Tables) -> DataFrame:
    """Per survey id found in analyses: analyses, offensive analyses, score sum and count."""
    fa = analyses_once(t.frases_analisadas.select("id", "id_avaliacao", "score", "ofensiva"))
    return (fa.groupBy("id_avaliacao")
            .agg(F.count(F.lit(1)).alias("analises"),
                 F.count_if(F.coalesce(F.col("ofensiva"), F.lit(False))).alias("ofensivas"),
                 F.sum("score").alias("s"), F.count("score").alias("c")))


def requested_surveys(t: Tables, extra_ids: list[int] | None = None) -> DataFrame:
    """Every survey id of the survey table, plus extra requested ids (such as -1)."""
    ids = t.avaliacao.select("id_avaliacao")
    if extra_ids:
        spark = t.avaliacao.sparkSession
        extra = spark.createDataFrame([(int(i),) for i in extra_ids], "id_avaliacao bigint")
        ids = ids.unionByName(extra)
    return ids


def mean_score(t: Tables, requests: DataFrame) -> DataFrame:
    """Mean of all analysis scores of each requested survey (matched on survey id only),
    or 0.00 when it has no analysis, only NULL scores, or does not exist."""
    from opinara.functions import mean_from_parts

    parts = survey_score_parts(t)
    return (requests.join(parts, "id_avaliacao", "left")
            .select("id_avaliacao",
                    F.coalesce(mean_from_parts("s", "c", 2), F.lit(0).cast("decimal(10,2)")).alias("media_score")))


MEAN_SCORE_SQL = f"""
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas),
req AS (SELECT id_avaliacao FROM avaliacao UNION ALL SELECT -1),
g AS (SELECT id_avaliacao, {_DUCK_SCORE_UNITS} AS s, count(score) AS c FROM fa GROUP BY id_avaliacao)
SELECT req.id_avaliacao, coalesce({_duck_mean('g.s', 'g.c', 2)}, CAST(0 AS DECIMAL(10,2))) AS media_score
FROM req LEFT JOIN g ON g.id_avaliacao = req.id_avaliacao
"""


# --- jobs over a folder of tables ---------------------------------------------------

def survey_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_summary(load_tables(spark, tables_dir))


def survey_summary_typed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_summary_typed(load_tables(spark, tables_dir))


def model_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_usage(load_tables(spark, tables_dir))


def sentiment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_summary(load_tables(spark, tables_dir))


def unanalyzed_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unanalyzed_questions(load_tables(spark, tables_dir))


def questions_and_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions_and_answers(load_tables(spark, tables_dir))


def questions_and_answers_same_survey_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions_and_answers(load_tables(spark, tables_dir), same_survey=True)


def questions_by_survey_job(spark: SparkSession, tables_dir: str, survey_id: int | None = 1) -> DataFrame:
    return questions_by_survey(load_tables(spark, tables_dir), survey_id)


def questions_by_period_job(spark: SparkSession, tables_dir: str, period: int | None = 202402) -> DataFrame:
    return questions_by_period(load_tables(spark, tables_dir), period)


def phrases_by_sentiment_job(spark: SparkSession, tables_dir: str, label: str | None = "Negativo",
                             question_id: int | None = None) -> DataFrame:
    return phrases_by_sentiment(load_tables(spark, tables_dir), label, question_id)


def mean_score_job(spark: SparkSession, tables_dir: str, extra_ids: tuple[int, ...] = (-1,)) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return mean_score(t, requested_surveys(t, list(extra_ids)))
