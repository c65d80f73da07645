"""Who takes part: where people leave a form, and what each director's surveys reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinara.functions import ratio
from opinara.plans.analytics import agreement_level, listed_questions, questions_of_type
from opinara.plans.reports import analyses_once, answers_once
from opinara.schemas import ANALYSIS_LABELS
from opinara.sources.tables import Tables, load_tables


def _with(spark: SparkSession, tables_dir: str, name: str) -> Tables:
    return load_tables(spark, tables_dir).replace(**{name: spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")})


def form_dropoff(t: Tables) -> DataFrame:
    """Per survey and question of its form: its place, the people who answered it
    (``responderam``), those whose last answer stands there or later (``chegaram``) and those
    whose last answer it is (``pararam``).

    Surveys without a valid form definition give no rows. A question listed twice keeps its
    first place. Answers count whatever their text, if ``autoria`` tells who gave them. The
    running sum goes over one row per question of a form, never over answers.
    """
    form = (t.avaliacao.select("id_avaliacao", F.posexplode(listed_questions()).alias("place", "id_pergunta"))
            .groupBy("id_avaliacao", "id_pergunta").agg((F.min("place") + 1).alias("posicao")))
    people = t.autoria.select("id_resposta", "id_respondente").dropna()
    answered = (t.resposta.select("id_resposta", "id_avaliacao", "id_pergunta").dropna()
                .join(form, ["id_avaliacao", "id_pergunta"]).join(people, "id_resposta")
                .select("id_avaliacao", "posicao", "id_respondente").distinct())
    # A person's last place counts there, and every place that they answered counts as answered.
    last = answered.groupBy("id_avaliacao", "id_respondente").agg(F.max("posicao").alias("posicao"))
    counts = (answered.select("id_avaliacao", "posicao", F.lit(1).alias("r"), F.lit(0).alias("p"))
              .union(last.select("id_avaliacao", "posicao", F.lit(0), F.lit(1)))
              .groupBy("id_avaliacao", "posicao").agg(F.sum("r").alias("responderam"), F.sum("p").alias("pararam")))
    whole = form.join(counts, ["id_avaliacao", "posicao"], "left").fillna(0, ["responderam", "pararam"])
    onward = Window.partitionBy("id_avaliacao").orderBy(F.desc("posicao"))
    return whole.select("id_avaliacao", "id_pergunta", "posicao", "responderam",
                        F.sum("pararam").over(onward).alias("chegaram"), "pararam")


def form_dropoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where people stop answering the forms of the given tables."""
    return form_dropoff(_with(spark, tables_dir, "autoria"))


FORM_DROPOFF_SQL = """
WITH f AS (SELECT id_avaliacao, CASE WHEN json_valid(modelo_avaliacao)
             THEN TRY_CAST(json_extract(modelo_avaliacao, '$.ordem_perguntas') AS BIGINT[]) END AS l FROM avaliacao),
places AS (SELECT id_avaliacao, unnest(l) AS id_pergunta, generate_subscripts(l, 1) AS place
           FROM f WHERE l IS NOT NULL AND len(list_filter(l, lambda x: x IS NULL)) = 0),
form AS (SELECT id_avaliacao, id_pergunta, CAST(min(place) AS INTEGER) AS posicao FROM places GROUP BY ALL),
given AS (SELECT DISTINCT r.id_avaliacao, r.id_pergunta, posicao, id_respondente
          FROM resposta r JOIN autoria USING (id_resposta) JOIN form USING (id_avaliacao, id_pergunta)
          WHERE id_respondente IS NOT NULL),
ends AS (SELECT id_avaliacao, id_respondente, max(posicao) AS last FROM given GROUP BY ALL)
SELECT id_avaliacao, id_pergunta, posicao,
       (SELECT count(*) FROM given g WHERE g.id_avaliacao = form.id_avaliacao AND g.id_pergunta = form.id_pergunta) AS responderam,
       (SELECT count(*) FROM ends e WHERE e.id_avaliacao = form.id_avaliacao AND e.last >= form.posicao) AS chegaram,
       (SELECT count(*) FROM ends e WHERE e.id_avaliacao = form.id_avaliacao AND e.last = form.posicao) AS pararam
FROM form
"""


def director_report(t: Tables) -> DataFrame:
    """One row per director, registered in ``diretor`` or only named by a survey: surveys,
    answers, the share of closed answers that agree and the share of analyses that are
    positive. Answers and analyses are counted per survey first, so a director's many
    surveys add few rows."""
    level = agreement_level()
    closed = questions_of_type(t, "fechada").withColumn("_closed", F.lit(True))
    answers = (answers_once(t.resposta.where("id_avaliacao IS NOT NULL").select(
        "id_resposta", "id_avaliacao", "id_pergunta", level.alias("nivel"))).join(closed, "id_pergunta", "left"))
    stated = F.col("_closed").isNotNull() & (F.col("nivel") != "OUTRO")
    by_answers = answers.groupBy("id_avaliacao").agg(
        F.count(F.lit(1)).alias("respostas"), F.count_if(stated).alias("_stated"),
        F.count_if(stated & F.col("nivel").isin("Concordo", "Concordo totalmente")).alias("_agree"))
    analyses = analyses_once(t.frases_analisadas.where(F.col("sentimento_classificado").isin(ANALYSIS_LABELS))
                             .select("id", "id_avaliacao", "sentimento_classificado"))
    by_analyses = analyses.groupBy("id_avaliacao").agg(
        F.count(F.lit(1)).alias("_labels"), F.count_if(F.col("sentimento_classificado") == "Positivo").alias("_positive"))
    sums = ["respostas", "_stated", "_agree", "_labels", "_positive"]
    surveys = (t.avaliacao.where("id_diretor IS NOT NULL").select("id_diretor", "id_avaliacao")
               .join(by_answers, "id_avaliacao", "left").join(by_analyses, "id_avaliacao", "left")
               .groupBy("id_diretor").agg(F.count(F.lit(1)).alias("avaliacoes"), *[F.sum(c).alias(c) for c in sums]))
    registered = t.diretor.select("id_diretor", "nome", F.lit(True).alias("cadastrado"))
    return (registered.join(surveys, "id_diretor", "full").fillna(0, ["avaliacoes", *sums]).fillna(False, ["cadastrado"])
            .select("id_diretor", "nome", "cadastrado", "avaliacoes", "respostas",
                    ratio("_agree", "_stated").alias("concordancia"), ratio("_positive", "_labels").alias("positivas")))


def director_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach, agreement and sentiment of each director's surveys in the given tables."""
    return director_report(_with(spark, tables_dir, "diretor"))


DIRECTOR_REPORT_SQL = r"""
WITH r AS (SELECT DISTINCT ON (id_resposta) id_avaliacao, id_pergunta,
             lower(regexp_replace(conteudo_resposta, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS nivel FROM resposta),
fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas),
ids AS (SELECT id_diretor FROM diretor UNION SELECT id_diretor FROM avaliacao WHERE id_diretor IS NOT NULL),
a AS (SELECT s.id_diretor, count(*) AS n,
        count(*) FILTER (WHERE closed AND nivel IN ('concordo', 'concordo totalmente', 'neutro', 'discordo', 'discordo totalmente')) AS stated,
        count(*) FILTER (WHERE closed AND nivel IN ('concordo', 'concordo totalmente')) AS agree
      FROM r JOIN avaliacao s USING (id_avaliacao)
      LEFT JOIN (SELECT id_pergunta, true AS closed FROM pergunta WHERE lower(trim(tipo_pergunta)) = 'fechada') q USING (id_pergunta)
      GROUP BY 1),
l AS (SELECT s.id_diretor, count(*) AS n, count(*) FILTER (WHERE sentimento_classificado = 'Positivo') AS positive
      FROM fa JOIN avaliacao s USING (id_avaliacao)
      WHERE sentimento_classificado IN ('Positivo', 'Negativo', 'Neutro', 'Indefinido') GROUP BY 1)
SELECT ids.id_diretor, d.nome, d.id_diretor IS NOT NULL AS cadastrado,
       (SELECT count(*) FROM avaliacao s WHERE s.id_diretor = ids.id_diretor) AS avaliacoes, coalesce(a.n, 0) AS respostas,
       CASE WHEN a.stated > 0 THEN CAST(a.agree AS DOUBLE) / a.stated END AS concordancia,
       CASE WHEN l.n > 0 THEN CAST(l.positive AS DOUBLE) / l.n END AS positivas
FROM ids LEFT JOIN diretor d USING (id_diretor) LEFT JOIN a USING (id_diretor) LEFT JOIN l USING (id_diretor)
"""
