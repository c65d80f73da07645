"""The publication gate and publishing of surveys.

A survey may be published when it exists, is not already closed or published, has
answers and analyses, its mean analysis score reaches the minimum and its share of
offensive analyses stays under the maximum. Every requested survey is checked in one
pass: each fact table is aggregated once per survey id, and the small per-survey
results are joined to the request list.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinara.functions import mean_from_parts, percent, wall_clock
from opinara.plans.reports import _DUCK_SCORE_UNITS, _duck_mean, requested_surveys, survey_score_parts
from opinara.schemas import FINAL_STATUSES, PUBLISHED, SURVEY
from opinara.session import scratch_path
from opinara.sources.store import Store, open_store
from opinara.sources.tables import Tables, load_tables

VERDICTS = ["NOT_FOUND", "ALREADY_FINAL", "NO_ANSWERS", "NO_ANALYSES", "LOW_SCORE", "TOO_OFFENSIVE", "OK"]


def publication_check(t: Tables, requests: DataFrame, min_score: Decimal | float | None = Decimal("0.50"),
                      max_offensive: Decimal | float | None = Decimal("30.00")) -> DataFrame:
    """One row per requested survey id with the first failing gate and its metrics.

    A NULL threshold skips its gate. The mean is the rounded mean of all the survey's
    analysis scores (0.00 without scores); the offensive share is 100 x offensive /
    all analyses, rounded to 2 places.
    """
    surveys = t.avaliacao.select("id_avaliacao", F.lit(True).alias("existe"), "status_avaliacao")
    answers = (t.resposta.where(F.col("id_avaliacao").isNotNull())
               .groupBy("id_avaliacao").agg(F.count_distinct("id_resposta").alias("total_respostas")))
    analyses = survey_score_parts(t)
    joined = (requests.join(surveys, "id_avaliacao", "left")
              .join(answers, "id_avaliacao", "left")
              .join(analyses, "id_avaliacao", "left"))
    media = F.coalesce(mean_from_parts("s", "c", 2), F.lit(0).cast("decimal(10,2)"))
    perc = percent("ofensivas", "analises", 2)
    status = F.lower(F.coalesce(F.col("status_avaliacao"), F.lit("")))
    low = F.lit(False) if min_score is None else (media < F.lit(Decimal(str(min_score))))
    high = F.lit(False) if max_offensive is None else F.coalesce(perc > F.lit(Decimal(str(max_offensive))),
                                                                  F.lit(False))
    verdict = (F.when(F.col("existe").isNull(), "NOT_FOUND")
               .when(status.isin(FINAL_STATUSES), "ALREADY_FINAL")
               .when(F.coalesce(F.col("total_respostas"), F.lit(0)) == 0, "NO_ANSWERS")
               .when(F.coalesce(F.col("analises"), F.lit(0)) == 0, "NO_ANALYSES")
               .when(low, "LOW_SCORE")
               .when(high, "TOO_OFFENSIVE")
               .otherwise("OK"))
    return joined.select(
        "id_avaliacao",
        verdict.alias("verdict"),
        media.alias("media_score"),
        perc.alias("perc_ofensivas"),
        F.coalesce(F.col("total_respostas"), F.lit(0)).cast("bigint").alias("total_respostas"),
    )


PUBLICATION_CHECK_SQL = f"""
WITH fa AS (SELECT DISTINCT ON (id) * FROM frases_analisadas),
req AS (SELECT id_avaliacao FROM avaliacao UNION ALL SELECT -1),
g AS (SELECT id_avaliacao, {_DUCK_SCORE_UNITS} AS s, count(score) AS c, count(*) AS n,
             count(*) FILTER (WHERE ofensiva) AS o FROM fa GROUP BY id_avaliacao),
r AS (SELECT id_avaliacao, count(DISTINCT id_resposta) AS nr FROM resposta GROUP BY id_avaliacao),
m AS (
  SELECT req.id_avaliacao, a.id_avaliacao IS NOT NULL AS existe, a.status_avaliacao,
         coalesce({_duck_mean('g.s', 'g.c', 2)}, CAST(0 AS DECIMAL(10,2))) AS media_score,
         CASE WHEN g.n > 0 THEN CAST(((20000 * g.o + g.n) // (2 * g.n)) / 100.0 AS DECIMAL(10,2)) END
           AS perc_ofensivas,
         coalesce(r.nr, 0) AS total_respostas, coalesce(g.n, 0) AS n
  FROM req LEFT JOIN avaliacao a ON a.id_avaliacao = req.id_avaliacao
  LEFT JOIN g ON g.id_avaliacao = req.id_avaliacao
  LEFT JOIN r ON r.id_avaliacao = req.id_avaliacao
)
SELECT id_avaliacao,
  CASE WHEN NOT existe THEN 'NOT_FOUND'
       WHEN lower(coalesce(status_avaliacao, '')) IN ('fechada', 'publicada') THEN 'ALREADY_FINAL'
       WHEN total_respostas = 0 THEN 'NO_ANSWERS'
       WHEN n = 0 THEN 'NO_ANALYSES'
       WHEN media_score < 0.50 THEN 'LOW_SCORE'
       WHEN perc_ofensivas > 30.00 THEN 'TOO_OFFENSIVE'
       ELSE 'OK' END AS verdict,
  media_score, perc_ofensivas, CAST(total_respostas AS BIGINT) AS total_respostas
FROM m
"""


class PublicationRefused(RuntimeError):
    """Strict publishing found a survey that fails the check; nothing was changed."""


def published_surveys(surveys: DataFrame, verdicts: DataFrame, now: dt.datetime) -> DataFrame:
    """The survey table after publishing the surveys whose verdict is OK."""
    ok = verdicts.where(F.col("verdict") == "OK").select("id_avaliacao", F.lit(True).alias("_ok")).distinct()
    now_lit = wall_clock(now)
    out = surveys.join(ok, "id_avaliacao", "left")
    passed = F.col("_ok").isNotNull()
    return out.select(
        *[F.when(passed, F.lit(PUBLISHED)).otherwise(F.col(c)).alias(c) if c == "status_avaliacao"
          else F.when(passed, F.coalesce(F.col(c), now_lit)).otherwise(F.col(c)).alias(c) if c == "data_lancamento"
          else F.col(c)
          for c in surveys.columns])


def publish_surveys(store: Store, t: Tables, requests: DataFrame, now: dt.datetime,
                    min_score=Decimal("0.50"), max_offensive=Decimal("30.00"),
                    strict: bool = False) -> DataFrame:
    """Publish every requested survey that passes the check and commit the new survey
    table version to ``store``. Returns the verdicts with their metrics.

    The verdicts are written first (that also pins the snapshot they were computed
    from); in strict mode any verdict other than OK raises before anything changes.
    """
    verdicts_path = scratch_path(t.spark, "verdicts")
    publication_check(t, requests, min_score, max_offensive).write.parquet(verdicts_path)
    verdicts = t.spark.read.parquet(verdicts_path)
    if strict:
        failing = verdicts.where(F.col("verdict") != "OK").limit(1).collect()
        if failing:
            raise PublicationRefused(f"survey {failing[0]['id_avaliacao']} fails: {failing[0]['verdict']}")
    store.replace(SURVEY, published_surveys(t.avaliacao, verdicts, now))
    return verdicts


PUBLISH_NOW = dt.datetime(2027, 1, 1, 0, 0, 0)


def publication_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return publication_check(t, requested_surveys(t, [-1]))


def publish_surveys_job(spark: SparkSession, tables_dir: str, now: dt.datetime = PUBLISH_NOW) -> DataFrame:
    """Publish every passing survey into a new store seeded with the given survey table
    and return the survey table afterwards."""
    t = load_tables(spark, tables_dir)
    store = open_store(spark, scratch_path(spark, "store"), tables_dir, [SURVEY])
    publish_surveys(store, t, requested_surveys(t), now)
    return store.read(SURVEY).select("id_avaliacao", "status_avaliacao", "data_lancamento")


PUBLISH_SURVEYS_SQL = f"""
WITH v AS ({PUBLICATION_CHECK_SQL})
SELECT a.id_avaliacao,
       CASE WHEN v.verdict = 'OK' THEN 'publicada' ELSE a.status_avaliacao END AS status_avaliacao,
       CASE WHEN v.verdict = 'OK' THEN coalesce(a.data_lancamento, TIMESTAMP '2027-01-01 00:00:00')
            ELSE a.data_lancamento END AS data_lancamento
FROM avaliacao a LEFT JOIN v ON v.id_avaliacao = a.id_avaliacao
"""
