"""Analytics over answers, analyses and hand labels.

Model agreement and accuracy against hand labels, offensive rates and reasons,
sentiment shares and score trends per period, answer distributions and copying
signs, data integrity and coverage reports, and approximate statistics for large
groups. Everything is built from joins, grouped aggregates and windows over small
aggregated rows; no group of facts is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinara.functions import exact_mean, is_true, percent, ratio, strip_ws
from opinara.operators.relational import once_per_key, top_k_per_group
from opinara.plans.reports import (
    _DUCK_SCORE_UNITS,
    _duck_mean,
    analyses_once,
    answers_once,
    mean_score,
)
from opinara.schemas import AGREEMENT_LEVELS, ANALYSIS_LABELS, SENTIMENT_LABELS, TO_REVIEW
from opinara.sources.tables import Tables, load_tables

# DuckDB's regular expressions know no Unicode white space class; this one lists it.
_DUCK_WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _duck_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')"


# --- current state per answer and model ----------------------------------------------

def latest_per_answer_model(analyses: DataFrame) -> DataFrame:
    """The newest analysis per (answer, model): latest time, a NULL time losing to any
    time, ties to the greater id. Rows without an answer id are skipped. The choice is
    an associative reduction, so it does not depend on how rows were batched."""
    cols = ["id", "id_resposta", "modelo_utilizado", "sentimento_classificado", "score", "data_analise"]
    order = F.struct(F.col("data_analise").isNotNull(), F.col("data_analise"), F.col("id"))
    best = (analyses.where(F.col("id_resposta").isNotNull())
            .groupBy("id_resposta", "modelo_utilizado")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("r")))
    return best.select("r.*")


def model_agreement(t: Tables) -> DataFrame:
    """For every pair of models, answers analysed by both and the share of those where
    both gave the same non-NULL label. Each answer holds at most one current row per
    model, so the self-join on the answer id emits at most (models choose 2) rows per
    answer, bounded by the number of models rather than by the data."""
    state = (latest_per_answer_model(t.frases_analisadas)
             .where(F.col("modelo_utilizado").isNotNull())
             .select("id_resposta", "modelo_utilizado", "sentimento_classificado"))
    a = state.select("id_resposta", F.col("modelo_utilizado").alias("modelo_a"),
                     F.col("sentimento_classificado").alias("la"))
    b = state.select("id_resposta", F.col("modelo_utilizado").alias("modelo_b"),
                     F.col("sentimento_classificado").alias("lb"))
    pairs = a.join(b, "id_resposta").where(F.col("modelo_a") < F.col("modelo_b"))
    return (pairs.groupBy("modelo_a", "modelo_b")
            .agg(F.count(F.lit(1)).alias("respostas_comuns"),
                 F.count_if(F.coalesce(F.col("la") == F.col("lb"), F.lit(False))).alias("_agree"))
            .select("modelo_a", "modelo_b", "respostas_comuns",
                    ratio("_agree", "respostas_comuns").alias("concordancia")))


MODEL_AGREEMENT_SQL = """
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas WHERE id_resposta IS NOT NULL),
s AS (
  SELECT * FROM (
    SELECT id_resposta, modelo_utilizado, sentimento_classificado,
           row_number() OVER (PARTITION BY id_resposta, modelo_utilizado
                              ORDER BY data_analise DESC NULLS LAST, id DESC) AS rn
    FROM fa) WHERE rn = 1 AND modelo_utilizado IS NOT NULL
)
SELECT a.modelo_utilizado AS modelo_a, b.modelo_utilizado AS modelo_b,
       CAST(count(*) AS BIGINT) AS respostas_comuns,
       CAST(count(*) FILTER (WHERE a.sentimento_classificado = b.sentimento_classificado) AS DOUBLE)
         / count(*) AS concordancia
FROM s a JOIN s b ON a.id_resposta = b.id_resposta AND a.modelo_utilizado < b.modelo_utilizado
GROUP BY 1, 2
"""


# --- hand labels ---------------------------------------------------------------------

def hand_labels(t: Tables) -> DataFrame:
    """Trimmed example text -> its single consistent sentiment label. Texts whose
    valid labels disagree, or that carry only review or invalid labels, get none."""
    train = once_per_key(t.treinamento_sentimento.select("id", "conteudo_resposta", "classificada_como_sentimento"),
                         ["id"])
    return (train.where(F.col("classificada_como_sentimento").isin(SENTIMENT_LABELS))
            .select(strip_ws("conteudo_resposta").alias("texto"), "classificada_como_sentimento")
            .where(F.col("texto").isNotNull())
            .groupBy("texto")
            .agg(F.count_distinct("classificada_como_sentimento").alias("_k"),
                 F.min("classificada_como_sentimento").alias("rotulo"))
            .where(F.col("_k") == 1)
            .select("texto", "rotulo"))


def training_label_agreement(t: Tables) -> DataFrame:
    """Per model, analyses whose text matches a hand-labelled example and the share
    whose label equals the hand label."""
    fa = analyses_once(t.frases_analisadas.select(
        "id", "modelo_utilizado", "sentimento_classificado", strip_ws("conteudo_resposta").alias("texto")))
    matched = fa.join(hand_labels(t), "texto")
    return (matched.groupBy("modelo_utilizado")
            .agg(F.count(F.lit(1)).alias("exemplos"),
                 F.count_if(F.col("sentimento_classificado") == F.col("rotulo")).alias("acertos"))
            .withColumn("taxa", ratio("acertos", "exemplos")))


TRAINING_LABEL_AGREEMENT_SQL = f"""
WITH tr AS (SELECT DISTINCT ON (id) * FROM treinamento_sentimento),
h AS (
  SELECT {_duck_strip('conteudo_resposta')} AS texto, min(classificada_como_sentimento) AS rotulo
  FROM tr WHERE classificada_como_sentimento IN ('Positivo', 'Negativo', 'Neutro') AND conteudo_resposta IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT classificada_como_sentimento) = 1
),
fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas)
SELECT fa.modelo_utilizado, CAST(count(*) AS BIGINT) AS exemplos,
       CAST(count(*) FILTER (WHERE fa.sentimento_classificado = h.rotulo) AS BIGINT) AS acertos,
       CAST(count(*) FILTER (WHERE fa.sentimento_classificado = h.rotulo) AS DOUBLE) / count(*) AS taxa
FROM fa JOIN h ON h.texto = {_duck_strip('fa.conteudo_resposta')}
GROUP BY 1
"""


def consensus_labels(t: Tables) -> DataFrame:
    """One label per analysed answer from its models' current labels, each weighing as much
    as the model matches the hand labels. Without weight, or where two labels share the
    greatest one, the label is Indefinido."""
    state = latest_per_answer_model(t.frases_analisadas).select("id_resposta", "modelo_utilizado", "sentimento_classificado")
    trust = training_label_agreement(t).where(F.col("modelo_utilizado").isNotNull()).select("modelo_utilizado", "taxa")
    vote = F.col("modelo_utilizado").isNotNull() & F.col("sentimento_classificado").isin(SENTIMENT_LABELS)
    weight = F.coalesce("taxa", F.lit(0.0))
    weights = [F.coalesce(F.sum(F.when(vote & (F.col("sentimento_classificado") == label), weight)), F.lit(0.0)).alias(label)
               for label in SENTIMENT_LABELS]
    most = F.greatest(*SENTIMENT_LABELS)
    near = [most - F.col(label) < 1e-9 for label in SENTIMENT_LABELS]
    winner = F.coalesce(*[F.when(n, F.lit(label)) for n, label in zip(near, SENTIMENT_LABELS)])
    alone = sum((n.cast("int") for n in near), F.lit(0)) == 1
    total = sum((F.col(label) for label in SENTIMENT_LABELS), F.lit(0.0))
    return (state.join(trust, "modelo_utilizado", "left").groupBy("id_resposta")
            .agg(*weights, F.count_if(vote).alias("votos"))
            .select("id_resposta", F.when((most > 0) & alone, winner).otherwise("Indefinido").alias("sentimento"),
                    F.when(total > 0, most / total).alias("confianca"), "votos"))


def training_label_summary(t: Tables) -> DataFrame:
    """Per label as stored: examples, distinct texts, first and last labelling time."""
    train = once_per_key(t.treinamento_sentimento, ["id"])
    return (train.groupBy("classificada_como_sentimento")
            .agg(F.count(F.lit(1)).alias("exemplos"),
                 F.count_distinct("conteudo_resposta").alias("textos"),
                 F.min("data_classificacao").alias("primeira"),
                 F.max("data_classificacao").alias("ultima")))


TRAINING_LABEL_SUMMARY_SQL = """
WITH tr AS (SELECT DISTINCT ON (id) * FROM treinamento_sentimento)
SELECT classificada_como_sentimento, CAST(count(*) AS BIGINT) AS exemplos,
       CAST(count(DISTINCT conteudo_resposta) AS BIGINT) AS textos,
       min(data_classificacao) AS primeira, max(data_classificacao) AS ultima
FROM tr GROUP BY 1
"""


def training_review_queue(t: Tables) -> DataFrame:
    """Example texts to review: marked for review, or given two or more different
    sentiment labels. Only the distinct labels of a text are gathered, never its rows."""
    train = once_per_key(t.treinamento_sentimento.select(
        "id", strip_ws("conteudo_resposta").alias("texto"), "classificada_como_sentimento"), ["id"])
    label = F.col("classificada_como_sentimento")
    grouped = (train.where(F.col("texto").isNotNull())
               .groupBy("texto")
               .agg(F.array_sort(F.collect_set(label)).alias("rotulos"),
                    F.count(F.lit(1)).alias("exemplos"),
                    F.max(F.coalesce(label == TO_REVIEW, F.lit(False))).alias("_review"),
                    F.count_distinct(F.when(label.isin(SENTIMENT_LABELS), label)).alias("_k")))
    return (grouped.where(F.col("_review") | (F.col("_k") >= 2))
            .select("texto", "rotulos", "exemplos"))


TRAINING_REVIEW_QUEUE_SQL = f"""
WITH tr AS (SELECT DISTINCT ON (id) id, {_duck_strip('conteudo_resposta')} AS texto,
                   classificada_como_sentimento AS l FROM treinamento_sentimento)
SELECT texto, list_sort(list_distinct(list(l) FILTER (WHERE l IS NOT NULL))) AS rotulos,
       CAST(count(*) AS BIGINT) AS exemplos
FROM tr WHERE texto IS NOT NULL GROUP BY texto
HAVING bool_or(coalesce(l = 'A ser revisado', false))
    OR count(DISTINCT l) FILTER (WHERE l IN ('Positivo', 'Negativo', 'Neutro')) >= 2
"""


# --- offensiveness -------------------------------------------------------------------

def offensive_rate_by_question(t: Tables) -> DataFrame:
    """Per question id found in analyses: analyses, offensive ones and their share."""
    fa = analyses_once(t.frases_analisadas.select("id", "id_pergunta", "ofensiva"))
    counts = (fa.where(F.col("id_pergunta").isNotNull())
              .groupBy("id_pergunta")
              .agg(F.count(F.lit(1)).alias("analises"), F.count_if(is_true("ofensiva")).alias("ofensivas")))
    return (counts.join(t.pergunta.select("id_pergunta", "texto_pergunta"), "id_pergunta", "left")
            .select("id_pergunta", "texto_pergunta", "analises", "ofensivas",
                    percent("ofensivas", "analises", 2).alias("perc_ofensivas")))


OFFENSIVE_RATE_BY_QUESTION_SQL = """
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas),
g AS (SELECT id_pergunta, count(*) AS n, count(*) FILTER (WHERE ofensiva) AS o
      FROM fa WHERE id_pergunta IS NOT NULL GROUP BY 1)
SELECT g.id_pergunta, p.texto_pergunta, CAST(g.n AS BIGINT) AS analises, CAST(g.o AS BIGINT) AS ofensivas,
       CAST(((20000 * g.o + g.n) // (2 * g.n)) / 100.0 AS DECIMAL(10,2)) AS perc_ofensivas
FROM g LEFT JOIN pergunta p ON p.id_pergunta = g.id_pergunta
"""


def offensive_reasons_top(t: Tables, k: int = 3) -> DataFrame:
    """The k most frequent offence reasons (trimmed) per model, ties by reason."""
    fa = analyses_once(t.frases_analisadas.where(is_true("ofensiva"))
                       .select("id", "modelo_utilizado", strip_ws("motivo_ofensivo").alias("motivo")))
    counts = (fa.where(F.col("motivo").isNotNull() & (F.col("motivo") != ""))
              .groupBy("modelo_utilizado", "motivo").agg(F.count(F.lit(1)).alias("qtd")))
    return (top_k_per_group(counts, ["modelo_utilizado"], [F.desc("qtd"), F.asc("motivo")], k)
            .select("modelo_utilizado", "posicao", "motivo", "qtd"))


OFFENSIVE_REASONS_TOP_SQL = f"""
WITH fa AS (SELECT DISTINCT ON (id) modelo_utilizado, {_duck_strip('motivo_ofensivo')} AS motivo
            FROM frases_analisadas WHERE ofensiva),
c AS (SELECT modelo_utilizado, motivo, count(*) AS qtd FROM fa WHERE motivo <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY modelo_utilizado ORDER BY qtd DESC, motivo) AS posicao FROM c)
SELECT modelo_utilizado, CAST(posicao AS INTEGER) AS posicao, motivo, CAST(qtd AS BIGINT) AS qtd
FROM r WHERE posicao <= 3
"""


# --- periods and directors ------------------------------------------------------------

def sentiment_share_by_period(t: Tables) -> DataFrame:
    """Per survey period, each label's analyses and share of the period's analyses."""
    fa = analyses_once(t.frases_analisadas.select("id", "id_avaliacao", "sentimento_classificado"))
    counts = (fa.join(t.avaliacao.select("id_avaliacao", "periodo"), "id_avaliacao")
              .groupBy("periodo", "sentimento_classificado").agg(F.count(F.lit(1)).alias("qtd")))
    total = F.sum("qtd").over(Window.partitionBy("periodo"))
    return counts.select("periodo", "sentimento_classificado", "qtd",
                         (F.col("qtd").cast("double") / total).alias("participacao"))


SENTIMENT_SHARE_BY_PERIOD_SQL = """
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas),
c AS (SELECT a.periodo, fa.sentimento_classificado, count(*) AS qtd
      FROM fa JOIN avaliacao a ON a.id_avaliacao = fa.id_avaliacao GROUP BY 1, 2)
SELECT periodo, sentimento_classificado, CAST(qtd AS BIGINT) AS qtd,
       CAST(qtd AS DOUBLE) / sum(qtd) OVER (PARTITION BY periodo) AS participacao
FROM c
"""


def director_period_trend(t: Tables) -> DataFrame:
    """Per director and period: scored analyses, rounded mean score, and the change
    since the director's previous period with a row."""
    fa = analyses_once(t.frases_analisadas.select("id", "id_avaliacao", "score"))
    surveys = t.avaliacao.where(F.col("id_diretor").isNotNull()).select("id_avaliacao", "id_diretor", "periodo")
    g = (fa.where(F.col("score").isNotNull()).join(surveys, "id_avaliacao")
         .groupBy("id_diretor", "periodo")
         .agg(F.count(F.lit(1)).alias("analises"), exact_mean("score", 2).alias("media_score")))
    prev = F.lag("media_score").over(Window.partitionBy("id_diretor").orderBy(F.asc_nulls_first("periodo")))
    return g.select("id_diretor", "periodo", "analises", "media_score",
                    (F.col("media_score") - prev).cast("decimal(11,2)").alias("variacao"))


DIRECTOR_PERIOD_TREND_SQL = f"""
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas),
g AS (SELECT a.id_diretor, a.periodo, count(*) AS n, {_DUCK_SCORE_UNITS} AS s
      FROM fa JOIN avaliacao a ON a.id_avaliacao = fa.id_avaliacao
      WHERE a.id_diretor IS NOT NULL AND fa.score IS NOT NULL GROUP BY 1, 2),
m AS (SELECT id_diretor, periodo, n, {_duck_mean('s', 'n', 2)} AS media_score FROM g)
SELECT id_diretor, periodo, CAST(n AS BIGINT) AS analises, media_score,
       CAST(media_score - lag(media_score) OVER (PARTITION BY id_diretor ORDER BY periodo NULLS FIRST)
            AS DECIMAL(11,2)) AS variacao
FROM m
"""


def survey_rank_in_period(t: Tables) -> DataFrame:
    """Surveys with analyses ranked within their period by mean score, ties sharing a
    position and leaving gaps.

    A period can hold a very large number of surveys, but means are rounded to two
    places, so a period has few distinct means. The position of a mean is 1 plus the
    number of the period's surveys with a higher mean, computed by a window over the
    (period, mean) histogram; the surveys themselves are never sorted in one task.
    """
    with_analyses = (t.frases_analisadas.where(F.col("id_avaliacao").isNotNull())
                     .select("id_avaliacao").distinct())
    surveys = t.avaliacao.select("id_avaliacao", "periodo").join(with_analyses, "id_avaliacao", "left_semi")
    scored = mean_score(t, surveys.select("id_avaliacao")).join(surveys, "id_avaliacao")
    hist = scored.groupBy("periodo", "media_score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("periodo").orderBy(F.desc("media_score")).rowsBetween(Window.unboundedPreceding, -1)
    positions = hist.select(F.col("periodo").alias("_p"), F.col("media_score").alias("_m"),
                            (F.lit(1) + F.coalesce(F.sum("_n").over(higher), F.lit(0))).cast("int").alias("posicao"))
    joined = scored.join(positions, scored["periodo"].eqNullSafe(positions["_p"])
                         & (scored["media_score"] == positions["_m"]))
    return joined.select("periodo", "id_avaliacao", "media_score", "posicao")


SURVEY_RANK_IN_PERIOD_SQL = f"""
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas),
g AS (SELECT id_avaliacao, {_DUCK_SCORE_UNITS} AS s, count(score) AS c FROM fa GROUP BY 1),
m AS (SELECT a.periodo, a.id_avaliacao,
             coalesce({_duck_mean('g.s', 'g.c', 2)}, CAST(0 AS DECIMAL(10,2))) AS media_score
      FROM avaliacao a JOIN g ON g.id_avaliacao = a.id_avaliacao)
SELECT periodo, id_avaliacao, media_score,
       CAST(rank() OVER (PARTITION BY periodo ORDER BY media_score DESC) AS INTEGER) AS posicao
FROM m
"""


# --- answers -------------------------------------------------------------------------

def questions_of_type(t: Tables, kind: str) -> DataFrame:
    """Ids of the questions of one type, compared without case and padding."""
    return t.pergunta.where(F.lower(strip_ws("tipo_pergunta")) == kind).select("id_pergunta")


def agreement_level() -> Column:
    """The agreement level that an answer states, case and padding ignored; OUTRO for any
    other text, NULL included."""
    norm = F.lower(strip_ws("conteudo_resposta"))
    level = F.lit("OUTRO")
    for canonical in reversed(AGREEMENT_LEVELS):
        level = F.when(norm == canonical.lower(), F.lit(canonical)).otherwise(level)
    return level


def closed_answer_distribution(t: Tables) -> DataFrame:
    """Per closed question, answers per agreement level."""
    answers = answers_once(t.resposta.select("id_resposta", "id_pergunta", agreement_level().alias("nivel")))
    return (answers.join(questions_of_type(t, "fechada"), "id_pergunta", "left_semi")
            .groupBy("id_pergunta", "nivel").agg(F.count(F.lit(1)).alias("qtd")))


CLOSED_ANSWER_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id_resposta) id_pergunta, lower({_duck_strip('conteudo_resposta')}) AS t FROM resposta),
q AS (SELECT id_pergunta FROM pergunta WHERE lower({_duck_strip('tipo_pergunta')}) = 'fechada')
SELECT id_pergunta,
       CASE t WHEN 'concordo totalmente' THEN 'Concordo totalmente' WHEN 'concordo' THEN 'Concordo'
              WHEN 'neutro' THEN 'Neutro' WHEN 'discordo' THEN 'Discordo'
              WHEN 'discordo totalmente' THEN 'Discordo totalmente' ELSE 'OUTRO' END AS nivel,
       CAST(count(*) AS BIGINT) AS qtd
FROM r WHERE id_pergunta IN (SELECT id_pergunta FROM q) GROUP BY 1, 2
"""


def duplicate_answer_texts(t: Tables) -> DataFrame:
    """Free-text answers given word for word (trimmed, lower-cased) by two or more
    answers to the same open question, with how many surveys they came from."""
    answers = answers_once(t.resposta.select(
        "id_resposta", "id_pergunta", "id_avaliacao", F.lower(strip_ws("conteudo_resposta")).alias("texto")))
    texts = (answers.where(F.col("texto").isNotNull() & (F.col("texto") != ""))
             .join(questions_of_type(t, "aberta"), "id_pergunta", "left_semi"))
    return (texts.groupBy("id_pergunta", "texto")
            .agg(F.count(F.lit(1)).alias("respostas"), F.count_distinct("id_avaliacao").alias("avaliacoes"))
            .where(F.col("respostas") >= 2))


DUPLICATE_ANSWER_TEXTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id_resposta) id_resposta, id_pergunta, id_avaliacao,
                  lower({_duck_strip('conteudo_resposta')}) AS texto FROM resposta),
q AS (SELECT id_pergunta FROM pergunta WHERE lower({_duck_strip('tipo_pergunta')}) = 'aberta')
SELECT id_pergunta, texto, CAST(count(*) AS BIGINT) AS respostas,
       CAST(count(DISTINCT id_avaliacao) AS BIGINT) AS avaliacoes
FROM r WHERE texto IS NOT NULL AND texto <> '' AND id_pergunta IN (SELECT id_pergunta FROM q)
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def answer_volume_by_day(t: Tables) -> DataFrame:
    """Answers per survey and calendar day, with the running total since the survey's
    first day. The window runs over per-day counts, one row per survey and day."""
    answers = answers_once(t.resposta.select(
        "id_resposta", "id_avaliacao", F.to_date("data_hr_registro").alias("dia")))
    daily = (answers.where(F.col("id_avaliacao").isNotNull() & F.col("dia").isNotNull())
             .groupBy("id_avaliacao", "dia").agg(F.count(F.lit(1)).alias("respostas")))
    running = Window.partitionBy("id_avaliacao").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("acumulado", F.sum("respostas").over(running).cast("bigint"))


ANSWER_VOLUME_BY_DAY_SQL = """
WITH r AS (SELECT DISTINCT ON (id_resposta) * FROM resposta),
d AS (SELECT id_avaliacao, CAST(data_hr_registro AS DATE) AS dia, count(*) AS n
      FROM r WHERE id_avaliacao IS NOT NULL AND data_hr_registro IS NOT NULL GROUP BY 1, 2)
SELECT id_avaliacao, dia, CAST(n AS BIGINT) AS respostas,
       CAST(sum(n) OVER (PARTITION BY id_avaliacao ORDER BY dia) AS BIGINT) AS acumulado
FROM d
"""


def daily_analysis_volume(t: Tables) -> DataFrame:
    """Per calendar day of analysis and model: analyses, offensive ones, mean score."""
    fa = analyses_once(t.frases_analisadas.where(F.col("data_analise").isNotNull())
                       .select("id", F.to_date("data_analise").alias("dia"), "modelo_utilizado", "ofensiva", "score"))
    return (fa.groupBy("dia", "modelo_utilizado")
            .agg(F.count(F.lit(1)).alias("analises"), F.count_if(is_true("ofensiva")).alias("ofensivas"),
                 exact_mean("score", 4).alias("media_score")))


DAILY_ANALYSIS_VOLUME_SQL = f"""
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas WHERE data_analise IS NOT NULL),
g AS (SELECT CAST(data_analise AS DATE) AS dia, modelo_utilizado, count(*) AS n,
             count(*) FILTER (WHERE ofensiva) AS o, {_DUCK_SCORE_UNITS} AS s, count(score) AS c
      FROM fa GROUP BY 1, 2)
SELECT dia, modelo_utilizado, CAST(n AS BIGINT) AS analises, CAST(o AS BIGINT) AS ofensivas,
       {_duck_mean('s', 'c', 4)} AS media_score
FROM g
"""


# --- coverage and integrity ------------------------------------------------------------

def analysis_coverage_by_survey(t: Tables) -> DataFrame:
    """Per survey: answers, answers with at least one analysis naming them, and the share."""
    answers = answers_once(t.resposta.where(F.col("id_avaliacao").isNotNull())
                           .select("id_resposta", "id_avaliacao"))
    analysed = (t.frases_analisadas.where(F.col("id_resposta").isNotNull())
                .select("id_resposta").distinct().withColumn("_a", F.lit(True)))
    per_survey = (answers.join(analysed, "id_resposta", "left")
                  .groupBy("id_avaliacao")
                  .agg(F.count(F.lit(1)).alias("respostas"), F.count("_a").alias("analisadas")))
    out = t.avaliacao.select("id_avaliacao").join(per_survey, "id_avaliacao", "left")
    respostas = F.coalesce(F.col("respostas"), F.lit(0)).cast("bigint")
    analisadas = F.coalesce(F.col("analisadas"), F.lit(0)).cast("bigint")
    return out.select("id_avaliacao", respostas.alias("respostas"), analisadas.alias("analisadas"),
                      ratio(analisadas, respostas).alias("cobertura"))


ANALYSIS_COVERAGE_BY_SURVEY_SQL = """
WITH r AS (SELECT DISTINCT ON (id_resposta) * FROM resposta WHERE id_avaliacao IS NOT NULL),
g AS (SELECT id_avaliacao, count(*) AS n,
             count(*) FILTER (WHERE id_resposta IN (SELECT id_resposta FROM frases_analisadas)) AS a
      FROM r GROUP BY 1)
SELECT s.id_avaliacao, CAST(coalesce(g.n, 0) AS BIGINT) AS respostas, CAST(coalesce(g.a, 0) AS BIGINT) AS analisadas,
       CASE WHEN g.n > 0 THEN CAST(g.a AS DOUBLE) / g.n END AS cobertura
FROM avaliacao s LEFT JOIN g ON g.id_avaliacao = s.id_avaliacao
"""


def question_usage(t: Tables) -> DataFrame:
    """Per question of the bank: surveys naming it in the bridge, answers and analyses."""
    surveys = (t.contem.groupBy("id_pergunta").agg(F.count_distinct("id_avaliacao").alias("avaliacoes")))
    answers = t.resposta.groupBy("id_pergunta").agg(F.count_distinct("id_resposta").alias("respostas"))
    analyses = t.frases_analisadas.groupBy("id_pergunta").agg(F.count_distinct("id").alias("analises"))
    out = (t.pergunta.select("id_pergunta")
           .join(surveys, "id_pergunta", "left").join(answers, "id_pergunta", "left")
           .join(analyses, "id_pergunta", "left"))
    return out.select("id_pergunta", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in ("avaliacoes", "respostas", "analises")])


QUESTION_USAGE_SQL = """
SELECT p.id_pergunta,
  CAST(coalesce((SELECT count(DISTINCT id_avaliacao) FROM contem c WHERE c.id_pergunta = p.id_pergunta), 0) AS BIGINT)
    AS avaliacoes,
  CAST(coalesce((SELECT count(DISTINCT id_resposta) FROM resposta r WHERE r.id_pergunta = p.id_pergunta), 0) AS BIGINT)
    AS respostas,
  CAST(coalesce((SELECT count(DISTINCT id) FROM frases_analisadas f WHERE f.id_pergunta = p.id_pergunta), 0) AS BIGINT)
    AS analises
FROM pergunta p
"""


def analysis_integrity_report(t: Tables) -> DataFrame:
    """Whether each analysis's copied ids agree with the answer it names."""
    fa = analyses_once(t.frases_analisadas.select("id", "id_resposta", "id_avaliacao", "id_pergunta"))
    answers = answers_once(t.resposta.select("id_resposta", F.col("id_avaliacao").alias("r_av"),
                                             F.col("id_pergunta").alias("r_pe"), F.lit(True).alias("_found")))
    joined = fa.join(answers, "id_resposta", "left")
    situacao = (F.when(F.col("id_resposta").isNull(), "NO_ANSWER_ID")
                .when(F.col("_found").isNull(), "UNKNOWN_ANSWER")
                .when(~F.col("id_avaliacao").eqNullSafe(F.col("r_av")), "SURVEY_MISMATCH")
                .when(~F.col("id_pergunta").eqNullSafe(F.col("r_pe")), "QUESTION_MISMATCH")
                .otherwise("OK"))
    return joined.select("id", situacao.alias("situacao"))


ANALYSIS_INTEGRITY_REPORT_SQL = """
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas),
r AS (SELECT DISTINCT ON (id_resposta) * FROM resposta)
SELECT fa.id,
  CASE WHEN fa.id_resposta IS NULL THEN 'NO_ANSWER_ID'
       WHEN r.id_resposta IS NULL THEN 'UNKNOWN_ANSWER'
       WHEN fa.id_avaliacao IS DISTINCT FROM r.id_avaliacao THEN 'SURVEY_MISMATCH'
       WHEN fa.id_pergunta IS DISTINCT FROM r.id_pergunta THEN 'QUESTION_MISMATCH'
       ELSE 'OK' END AS situacao
FROM fa LEFT JOIN r ON r.id_resposta = fa.id_resposta
"""


def listed_questions() -> Column:
    """The question ids that a survey's form definition (JSON text) lists; NULL unless it is
    JSON with an array of integers there."""
    v = F.try_parse_json("modelo_avaliacao")
    integers = F.schema_of_variant(F.try_variant_get(v, "$.ordem_perguntas", "variant")).isin("ARRAY<BIGINT>", "ARRAY<VOID>")
    listed = F.when(integers, F.try_variant_get(v, "$.ordem_perguntas", "array<bigint>"))
    return F.when(F.forall(listed, lambda x: x.isNotNull()), listed)


def form_definition_check(t: Tables) -> DataFrame:
    """Compare each survey's form definition (JSON text) with its bridge rows.

    Listed and bridged question ids are compared per survey with joins; only each survey's
    differing ids are gathered into arrays.
    """
    v = F.try_parse_json("modelo_avaliacao")
    shown = F.schema_of_variant(F.try_variant_get(v, "$.qtd_perguntas_exibir", "variant")) == "BIGINT"
    forms = t.avaliacao.select(
        "id_avaliacao",
        listed_questions().alias("listed"),
        F.when(shown, F.try_variant_get(v, "$.qtd_perguntas_exibir", "int")).alias("qtd_exibir"),
    )
    forms = forms.withColumn("_valid", F.col("listed").isNotNull())
    in_form = (forms.where("_valid").select("id_avaliacao", F.explode("listed").alias("id_pergunta"))
               .distinct().withColumn("_f", F.lit(True)))
    in_bridge = (t.contem.join(forms.where("_valid").select("id_avaliacao"), "id_avaliacao", "left_semi")
                 .select("id_avaliacao", "id_pergunta").distinct().withColumn("_b", F.lit(True)))
    both = in_form.join(in_bridge, ["id_avaliacao", "id_pergunta"], "full")
    diffs = (both.groupBy("id_avaliacao")
             .agg(F.array_sort(F.collect_list(F.when(F.col("_b").isNull(), F.col("id_pergunta")))).alias("only_form"),
                  F.array_sort(F.collect_list(F.when(F.col("_f").isNull(), F.col("id_pergunta")))).alias("only_bridge")))
    out = forms.join(diffs, "id_avaliacao", "left")
    empty = F.array().cast("array<bigint>")
    only_form = F.coalesce(F.col("only_form"), empty)
    only_bridge = F.coalesce(F.col("only_bridge"), empty)
    situacao = (F.when(~F.col("_valid"), "INVALID_JSON")
                .when((F.size(only_form) == 0) & (F.size(only_bridge) == 0), "MATCH")
                .otherwise("MISMATCH"))
    return out.select(
        "id_avaliacao", situacao.alias("situacao"),
        F.when(F.col("_valid"), only_form).alias("so_no_formulario"),
        F.when(F.col("_valid"), only_bridge).alias("so_na_ponte"),
        "qtd_exibir")


# --- approximate statistics -------------------------------------------------------------

def approx_distinct_answer_texts(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Per question: exact count of answers with a text and an estimate (HyperLogLog++)
    of their distinct trimmed, lower-cased texts. The sketch merges map-side, so a
    question with a huge number of answers never gathers its texts in one place. Exact
    counts are taken apart from it, or a sketch per answer would be shuffled."""
    texto = F.lower(strip_ws("conteudo_resposta"))
    answers = (t.resposta.where(F.col("id_pergunta").isNotNull())
               .select("id_resposta", "id_pergunta", texto.alias("texto"))
               .where(F.col("texto").isNotNull() & (F.col("texto") != "")))
    counts = answers.groupBy("id_pergunta").agg(F.count_distinct("id_resposta").alias("respostas"))
    texts = answers.groupBy("id_pergunta").agg(F.approx_count_distinct("texto", rsd).alias("textos_aprox"))
    return counts.join(texts, "id_pergunta")


def approx_score_quantiles_by_model(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Quartiles of each model's non-NULL scores from a mergeable quantile sketch
    (rank error at most 1/accuracy of the count)."""
    fa = analyses_once(t.frases_analisadas.where(F.col("score").isNotNull())
                       .select("id", "modelo_utilizado", F.col("score").cast("double").alias("score")))
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (fa.groupBy("modelo_utilizado").agg(F.count(F.lit(1)).alias("analises"), q.alias("_q"))
            .select("modelo_utilizado", "analises", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"),
                    F.col("_q")[2].alias("q3")))


def analysis_latency_by_model(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per model, seconds from the answer to its analysis: count and p50, p90, p99."""
    fa = analyses_once(t.frases_analisadas.where(F.col("data_analise").isNotNull() & F.col("id_resposta").isNotNull())
                       .select("id", "id_resposta", "modelo_utilizado", "data_analise"))
    answers = answers_once(t.resposta.where(F.col("data_hr_registro").isNotNull())
                           .select("id_resposta", "data_hr_registro"))
    delay = (F.timestamp_diff("MICROSECOND", F.col("data_hr_registro"), F.col("data_analise"))
             .cast("double") / F.lit(1e6))
    delays = fa.join(answers, "id_resposta").select("modelo_utilizado", delay.alias("atraso"))
    q = F.percentile_approx("atraso", [0.5, 0.9, 0.99], accuracy)
    return (delays.groupBy("modelo_utilizado").agg(F.count(F.lit(1)).alias("analises"), q.alias("_q"))
            .select("modelo_utilizado", "analises", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# --- participation -----------------------------------------------------------------

def survey_response_rate(t: Tables) -> DataFrame:
    """Per survey, the people who answered, the people invited and the share of these who
    answered; NULL without invitations, or if no answer has a known person. Needs the tables
    ``autoria`` (who gave an answer) and ``convite`` (invitations)."""
    key = ["id_avaliacao", "id_respondente"]
    answers = t.resposta.select("id_resposta", "id_avaliacao").dropna().distinct()
    authors = t.autoria.select("id_resposta", "id_respondente").dropna().distinct()
    given = answers.join(authors, "id_resposta", "left")
    unknown = (given.where(F.col("id_respondente").isNull()).groupBy("id_avaliacao")
               .agg(F.count(F.lit(1)).alias("_unknown")))
    seen = (given.dropna().select(*key, F.lit(1).alias("_answered"), F.lit(0).alias("_invited"))
            .union(t.convite.dropna(subset=key).select(*key, F.lit(0), F.lit(1))))
    people = (seen.groupBy(key).agg(F.max("_answered").alias("_answered"), F.max("_invited").alias("_invited"))
              .groupBy("id_avaliacao")
              .agg(F.sum("_answered").alias("_a"), F.sum("_invited").alias("_i"), F.sum(F.col("_answered") * F.col("_invited")).alias("_b")))
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    counted = (t.avaliacao.select("id_avaliacao").dropna().distinct()
               .join(people, "id_avaliacao", "left").join(unknown, "id_avaliacao", "left")
               .select("id_avaliacao", count("_a", "respondentes"), count("_i", "convidados"),
                       count("_b", "convidados_respondentes"), count("_unknown", "respostas_sem_pessoa")))
    known = (F.col("respondentes") > 0) | (F.col("respostas_sem_pessoa") == 0)
    return counted.withColumn("taxa", F.when((F.col("convidados") > 0) & known,
                                             F.col("convidados_respondentes") / F.col("convidados")))


# --- words -------------------------------------------------------------------------

def _terms(text: Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased, of at least three letters."""
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    return F.transform(F.filter(runs, lambda w: F.length(w) >= 3), lambda w: F.lower(w))


def top_answer_terms(t: Tables, k: int = 20) -> DataFrame:
    """The k most frequent words of analysed answers per valid label. Word counts are
    summed map-side and only each partition's top k per label crosses the shuffle."""
    fa = analyses_once(t.frases_analisadas.where(F.col("sentimento_classificado").isin(ANALYSIS_LABELS))
                       .select("id", "sentimento_classificado", "conteudo_resposta"))
    words = fa.select("sentimento_classificado", F.explode(_terms(F.col("conteudo_resposta"))).alias("termo"))
    counts = words.groupBy("sentimento_classificado", "termo").agg(F.count(F.lit(1)).alias("ocorrencias"))
    return (top_k_per_group(counts, ["sentimento_classificado"], [F.desc("ocorrencias"), F.asc("termo")], k)
            .select("sentimento_classificado", "posicao", "termo", "ocorrencias"))


TOP_ANSWER_TERMS_SQL = """
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas
            WHERE sentimento_classificado IN ('Positivo', 'Negativo', 'Neutro', 'Indefinido')),
w AS (SELECT sentimento_classificado, unnest(regexp_extract_all(conteudo_resposta, '\\p{L}+')) AS run FROM fa),
c AS (SELECT sentimento_classificado, lower(run) AS termo, count(*) AS n FROM w
      WHERE length(run) >= 3 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY sentimento_classificado ORDER BY n DESC, termo) AS posicao FROM c)
SELECT sentimento_classificado, CAST(posicao AS INTEGER) AS posicao, termo, CAST(n AS BIGINT) AS ocorrencias
FROM r WHERE posicao <= 20
"""


# --- jobs ----------------------------------------------------------------------------

def _job(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(load_tables(spark, tables_dir))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the tables in ``tables_dir``."
    return run


model_agreement_job = _job(model_agreement)
training_label_agreement_job = _job(training_label_agreement)
consensus_labels_job = _job(consensus_labels)


def survey_response_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = {name: spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet") for name in ("autoria", "convite")}
    return survey_response_rate(load_tables(spark, tables_dir).replace(**people))


training_label_summary_job = _job(training_label_summary)
training_review_queue_job = _job(training_review_queue)
offensive_rate_by_question_job = _job(offensive_rate_by_question)
offensive_reasons_top_job = _job(offensive_reasons_top)
sentiment_share_by_period_job = _job(sentiment_share_by_period)
director_period_trend_job = _job(director_period_trend)
survey_rank_in_period_job = _job(survey_rank_in_period)
closed_answer_distribution_job = _job(closed_answer_distribution)
duplicate_answer_texts_job = _job(duplicate_answer_texts)
answer_volume_by_day_job = _job(answer_volume_by_day)
daily_analysis_volume_job = _job(daily_analysis_volume)
analysis_coverage_by_survey_job = _job(analysis_coverage_by_survey)
question_usage_job = _job(question_usage)
analysis_integrity_report_job = _job(analysis_integrity_report)
form_definition_check_job = _job(form_definition_check)
approx_distinct_answer_texts_job = _job(approx_distinct_answer_texts)
approx_score_quantiles_by_model_job = _job(approx_score_quantiles_by_model)
analysis_latency_by_model_job = _job(analysis_latency_by_model)
top_answer_terms_job = _job(top_answer_terms)


FORM_DEFINITION_CHECK_SQL = """
WITH f AS (
  SELECT id_avaliacao,
         CASE WHEN json_valid(modelo_avaliacao)
              THEN TRY_CAST(json_extract(modelo_avaliacao, '$.ordem_perguntas') AS BIGINT[]) END AS listed,
         CASE WHEN json_valid(modelo_avaliacao)
              THEN TRY_CAST(json_extract(modelo_avaliacao, '$.qtd_perguntas_exibir') AS INTEGER) END AS qtd_exibir
  FROM avaliacao
),
v AS (SELECT *, listed IS NOT NULL AND len(list_filter(listed, lambda x: x IS NULL)) = 0 AS ok FROM f),
b AS (SELECT id_avaliacao, list(DISTINCT id_pergunta) AS bridged FROM contem GROUP BY 1),
d AS (
  SELECT v.id_avaliacao, v.ok, v.qtd_exibir,
         list_sort(list_distinct(list_filter(v.listed, lambda x: NOT list_contains(coalesce(b.bridged, []), x))))
           AS only_form,
         list_sort(list_filter(coalesce(b.bridged, []), lambda x: NOT list_contains(v.listed, x))) AS only_bridge
  FROM v LEFT JOIN b ON b.id_avaliacao = v.id_avaliacao
)
SELECT id_avaliacao,
       CASE WHEN NOT ok THEN 'INVALID_JSON' WHEN len(only_form) = 0 AND len(only_bridge) = 0 THEN 'MATCH'
            ELSE 'MISMATCH' END AS situacao,
       CASE WHEN ok THEN only_form END AS so_no_formulario,
       CASE WHEN ok THEN only_bridge END AS so_na_ponte,
       qtd_exibir
FROM d
"""


# --- model drift -----------------------------------------------------------------------

def model_drift_by_month(t: Tables) -> DataFrame:
    """Per model, calendar month of analysis time and label: analyses, their share of
    the model's analyses that month, and their mean score (2 places), to see a model's
    output shift over time. Analyses without a time are left out; a NULL model or
    label is a group of its own."""
    fa = analyses_once(t.frases_analisadas.where(F.col("data_analise").isNotNull())
                       .select("id", "modelo_utilizado", "sentimento_classificado", "score",
                               F.trunc(F.to_date("data_analise"), "month").alias("mes")))
    cells = (fa.groupBy("modelo_utilizado", "mes", "sentimento_classificado")
             .agg(F.count(F.lit(1)).alias("qtd"), exact_mean("score", 2).alias("media_score")))
    month_total = F.sum("qtd").over(Window.partitionBy("modelo_utilizado", "mes"))
    return cells.select("modelo_utilizado", "mes", "sentimento_classificado", "qtd",
                        (F.col("qtd").cast("double") / month_total).alias("participacao"), "media_score")


MODEL_DRIFT_BY_MONTH_SQL = f"""
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas WHERE data_analise IS NOT NULL),
c AS (SELECT modelo_utilizado, CAST(date_trunc('month', data_analise) AS DATE) AS mes, sentimento_classificado,
             count(*) AS n, {_DUCK_SCORE_UNITS} AS s, count(score) AS k
      FROM fa GROUP BY 1, 2, 3)
SELECT modelo_utilizado, mes, sentimento_classificado, CAST(n AS BIGINT) AS qtd,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY modelo_utilizado, mes) AS participacao,
       {_duck_mean('s', 'k', 2)} AS media_score
FROM c
"""

model_drift_by_month_job = _job(model_drift_by_month)


# --- form coverage -----------------------------------------------------------------------

def form_answer_coverage(t: Tables) -> DataFrame:
    """Per survey: questions in its bridge, the display count its form asks for, bridge
    questions answered at least once in the survey, answers to bridge questions, and
    answers given in the survey to questions outside its bridge (a data-quality sign).
    Answers count once per id; the counting runs on (survey, question) pairs."""
    pairs = t.contem.select("id_avaliacao", "id_pergunta").distinct().withColumn("_in_form", F.lit(True))
    answers = answers_once(t.resposta.where(F.col("id_avaliacao").isNotNull())
                           .select("id_resposta", "id_avaliacao", "id_pergunta"))
    per_question = answers.groupBy("id_avaliacao", "id_pergunta").agg(F.count(F.lit(1)).alias("_n"))
    both = per_question.join(pairs, ["id_avaliacao", "id_pergunta"], "full")
    in_form = F.col("_in_form").isNotNull()
    stats = both.groupBy("id_avaliacao").agg(
        F.count_if(in_form).alias("perguntas"),
        F.count_if(in_form & F.col("_n").isNotNull()).alias("perguntas_respondidas"),
        F.sum(F.when(in_form, F.col("_n"))).alias("respostas"),
        F.sum(F.when(~in_form, F.col("_n"))).alias("respostas_fora"))
    shown = F.try_variant_get(F.try_parse_json("modelo_avaliacao"), "$.qtd_perguntas_exibir", "int")
    out = t.avaliacao.select("id_avaliacao", shown.alias("exibidas")).join(stats, "id_avaliacao", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("id_avaliacao", F.coalesce("perguntas", zero).alias("perguntas"), "exibidas",
                      F.coalesce("perguntas_respondidas", zero).alias("perguntas_respondidas"),
                      F.coalesce(F.col("respostas").cast("bigint"), zero).alias("respostas"),
                      F.coalesce(F.col("respostas_fora").cast("bigint"), zero).alias("respostas_fora"))


FORM_ANSWER_COVERAGE_SQL = """
WITH pairs AS (SELECT DISTINCT id_avaliacao, id_pergunta FROM contem),
r AS (SELECT DISTINCT ON (id_resposta) * FROM resposta WHERE id_avaliacao IS NOT NULL),
q AS (SELECT id_avaliacao, id_pergunta, count(*) AS n FROM r GROUP BY 1, 2),
b AS (SELECT coalesce(q.id_avaliacao, p.id_avaliacao) AS id_avaliacao, q.n, p.id_pergunta IS NOT NULL AS in_form
      FROM q FULL JOIN pairs p ON p.id_avaliacao = q.id_avaliacao AND p.id_pergunta = q.id_pergunta),
s AS (SELECT id_avaliacao, count(*) FILTER (WHERE in_form) AS perguntas,
             count(*) FILTER (WHERE in_form AND n IS NOT NULL) AS respondidas,
             sum(n) FILTER (WHERE in_form) AS respostas, sum(n) FILTER (WHERE NOT in_form) AS fora
      FROM b GROUP BY 1)
SELECT a.id_avaliacao, CAST(coalesce(s.perguntas, 0) AS BIGINT) AS perguntas,
       CASE WHEN json_valid(a.modelo_avaliacao)
            THEN TRY_CAST(json_extract(a.modelo_avaliacao, '$.qtd_perguntas_exibir') AS INTEGER) END AS exibidas,
       CAST(coalesce(s.respondidas, 0) AS BIGINT) AS perguntas_respondidas,
       CAST(coalesce(s.respostas, 0) AS BIGINT) AS respostas,
       CAST(coalesce(s.fora, 0) AS BIGINT) AS respostas_fora
FROM avaliacao a LEFT JOIN s ON s.id_avaliacao = a.id_avaliacao
"""

form_answer_coverage_job = _job(form_answer_coverage)
