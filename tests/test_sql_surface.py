"""The registered SQL views and functions return the rows of their DataFrame jobs."""

from __future__ import annotations

from oracle import normalized
from opinara.plans import reports, surveys
from opinara.sources.tables import load_tables


def _same(a, b):
    assert sorted(normalized(a.collect()), key=repr) == sorted(normalized(b.collect()), key=repr)


def test_sql_surface_matches_dataframes(spark, sf_small):
    t = load_tables(spark, sf_small)
    listed = {r["nome"]: r["tipo"] for r in surveys.register_sql_surface(t).collect()}
    assert listed == {**{v: "view" for v in surveys.VIEWS},
                      "resumo_avaliacao": "table_function", "buscar_perguntas_por_avaliacao": "table_function",
                      "buscar_perguntas_por_periodo": "table_function",
                      "buscar_frases_por_sentimento": "table_function", "score_medio_avaliacao": "scalar_function"}
    _same(spark.sql("SELECT * FROM vw_modelos_mais_usados"), reports.model_usage(t))
    _same(spark.sql("SELECT * FROM resumo_avaliacao()"), reports.survey_summary_typed(t))
    _same(spark.sql("SELECT * FROM buscar_perguntas_por_avaliacao(1)"), reports.questions_by_survey(t, 1))
    _same(spark.sql("SELECT * FROM buscar_perguntas_por_periodo(202402)"), reports.questions_by_period(t, 202402))
    _same(spark.sql("SELECT * FROM buscar_frases_por_sentimento('Negativo')"),
          reports.phrases_by_sentiment(t, "Negativo"))
    q = t.frases_analisadas.where("id_pergunta IS NOT NULL").first()["id_pergunta"]
    _same(spark.sql(f"SELECT * FROM buscar_frases_por_sentimento('Negativo', {q})"),
          reports.phrases_by_sentiment(t, "Negativo", q))
    means = {r[0]: r[1] for r in reports.mean_score(t, reports.requested_surveys(t, [-1])).collect()}
    for survey_id, mean in means.items():
        assert spark.sql(f"SELECT score_medio_avaliacao({survey_id})").first()[0] == mean
