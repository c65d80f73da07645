"""Report semantics on rows built by hand: winners and ties, the publication gates,
searches, and the plans Spark chooses for them."""

from __future__ import annotations

from decimal import Decimal

from helpers import analysis, answer, tables
from opinara.plans import analytics, publish, reports


def _summary_tables(spark, analyses, answers=None, qtype="Aberta"):
    return tables(
        spark,
        avaliacao=[{"id_avaliacao": 1, "status_avaliacao": "Ativo"}],
        pergunta=[{"id_pergunta": 1, "tipo_pergunta": qtype}, {"id_pergunta": 2, "tipo_pergunta": "Fechada"}],
        contem=[{"id_avaliacao": 1, "id_pergunta": 1}, {"id_avaliacao": 1, "id_pergunta": 1},
                {"id_avaliacao": 1, "id_pergunta": 2}],
        resposta=answers if answers is not None else [answer(i) for i in range(1, 10)] + [answer(1)],
        frases_analisadas=analyses,
    )


def test_summary_ties_go_to_smallest_value_and_null_loses_ties(spark):
    rows = [analysis(1, answer=1, model="b", label="Negativo"), analysis(2, answer=2, model="a", label="Positivo"),
            analysis(3, answer=3, model=None, label=None), analysis(4, answer=4, model=None, label=None)]
    out = reports.survey_summary(_summary_tables(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    # NULL has 2 rows against 1 each: NULL wins outright on both.
    assert (r["sentimento_mais_previsto"], r["modelo_mais_utilizado"]) == (None, None)
    rows.append(analysis(5, answer=5, model="b", label="Negativo"))
    r = reports.survey_summary(_summary_tables(spark, rows)).first()
    # b ties NULL at 2: the non-NULL value wins the tie; labels likewise.
    assert (r["sentimento_mais_previsto"], r["modelo_mais_utilizado"]) == ("Negativo", "b")


def test_summary_counts_answers_once_and_averages_analyses(spark):
    rows = [analysis(1, answer=1, score="0.1000"), analysis(2, answer=1, score="0.2000"),
            analysis(2, answer=1, score="0.2000"),                       # copy of analysis 2
            analysis(3, answer=2, score="0.9000", question=2),          # closed question: excluded
            analysis(4, answer=3, score="0.9000", survey=2),            # answer is in survey 1: excluded
            analysis(5, answer=4, score=None)]
    r = reports.survey_summary(_summary_tables(spark, rows)).first()
    assert r["qtd_respostas"] == 2 and r["media_score"] == Decimal("0.15")


def test_summary_requires_exact_open_type(spark):
    rows = [analysis(1)]
    assert reports.survey_summary(_summary_tables(spark, rows, qtype="aberta")).count() == 0


def test_publication_gates(spark):
    t = tables(
        spark,
        avaliacao=[{"id_avaliacao": i, "status_avaliacao": s} for i, s in
                   [(1, "Ativo"), (2, "FECHADA"), (3, None), (4, "Ativo"), (5, "Ativo"), (6, "Ativo"),
                    (7, " publicada")]],
        resposta=[answer(10 + i, survey=i) for i in (1, 2, 3, 5, 6, 7)],
        frases_analisadas=[analysis(1, survey=1, score="0.7675"), analysis(2, survey=3, score="0.2000"),
                           analysis(3, survey=6, score=None)]
        + [analysis(100 + k, survey=5, score="0.9000", offensive=k < 4, reason="x") for k in range(10)],
    )
    requests = reports.requested_surveys(t, [-1])
    got = {r["id_avaliacao"]: r for r in publish.publication_check(t, requests).collect()}
    assert {k: v["verdict"] for k, v in got.items()} == {
        1: "OK", 2: "ALREADY_FINAL", 3: "LOW_SCORE", 4: "NO_ANSWERS", 5: "TOO_OFFENSIVE", 6: "LOW_SCORE",
        7: "NO_ANALYSES", -1: "NOT_FOUND"}
    assert got[1]["media_score"] == Decimal("0.77") and got[5]["perc_ofensivas"] == Decimal("40.00")
    assert got[6]["media_score"] == Decimal("0.00") and got[4]["perc_ofensivas"] is None
    strict = {r["id_avaliacao"]: r["verdict"] for r in
              publish.publication_check(t, requests, Decimal("0.78"), None).collect()}
    assert strict[1] == "LOW_SCORE" and strict[5] == "OK"
    relaxed = {r["id_avaliacao"]: r["verdict"] for r in publish.publication_check(t, requests, None, None).collect()}
    assert relaxed[3] == "OK" and relaxed[6] == "OK"


def test_publish_is_idempotent(spark, tmp_path):
    import datetime as dt

    import pytest

    from opinara.sources.store import open_store

    t = tables(spark, avaliacao=[{"id_avaliacao": 1, "status_avaliacao": "Ativo"},
                                 {"id_avaliacao": 2, "status_avaliacao": "Ativo"}],
               resposta=[answer(1, survey=1), answer(2, survey=2)],
               frases_analisadas=[analysis(1, survey=1, score="0.9000"), analysis(2, survey=2, score="0.1000")])
    store = open_store(spark, str(tmp_path / "s"), None, [])
    store.replace("avaliacao", t.avaliacao)
    now = dt.datetime(2027, 1, 1)
    with pytest.raises(publish.PublicationRefused):
        publish.publish_surveys(store, t, reports.requested_surveys(t), now, strict=True)
    assert store.read("avaliacao").where("status_avaliacao = 'publicada'").count() == 0
    publish.publish_surveys(store, t, reports.requested_surveys(t), now)
    after = {r["id_avaliacao"]: (r["status_avaliacao"], r["data_lancamento"]) for r in store.read("avaliacao").collect()}
    assert after == {1: ("publicada", now), 2: ("Ativo", None)}
    again = publish.publication_check(t.replace(avaliacao=store.read("avaliacao")), reports.requested_surveys(t))
    assert {r[0]: r[1] for r in again.select("id_avaliacao", "verdict").collect()}[1] == "ALREADY_FINAL"


def test_searches(spark):
    t = tables(spark, contem=[{"id_avaliacao": 1, "id_pergunta": 2}, {"id_avaliacao": 1, "id_pergunta": 2},
                              {"id_avaliacao": 1, "id_pergunta": 9}],
               pergunta=[{"id_pergunta": 2, "texto_pergunta": "q2"}],
               frases_analisadas=[analysis(1, label="Negativo", at=None), analysis(2, label="Negativo"),
                                  analysis(3, label="negativo"), analysis(4, label="Negativo", score=None)])
    assert [r[0] for r in reports.questions_by_survey(t, 1).collect()] == [2]
    assert reports.questions_by_survey(t, None).count() == 0
    ids = [r["score_retorno"] for r in reports.phrases_by_sentiment(t, "Negativo").collect()]
    assert len(ids) == 3 and reports.phrases_by_sentiment(t, None).count() == 0


def test_top_terms_keep_accents_and_length(spark):
    t = tables(spark, frases_analisadas=[analysis(1, text="Ótimo ótimo otimo é boa aula!! aula"),
                                         analysis(2, label="bad", text="ótimo")])
    got = {(r["termo"], r["ocorrencias"]) for r in analytics.top_answer_terms(t).collect()}
    assert got == {("ótimo", 2), ("otimo", 1), ("boa", 1), ("aula", 2)}


def test_report_plans_stay_in_the_jvm(spark, sf_small):
    """No Python UDF and no cartesian product in the report plans."""
    for job in (reports.survey_summary_job, reports.questions_and_answers_job, analytics.model_agreement_job,
                analytics.top_answer_terms_job, publish.publication_check_job):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, sf_small):
    df = reports.phrases_by_sentiment_job(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sentimento_classificado), EqualTo(sentimento_classificado,Negativo)]" in plan


def test_no_report_gathers_all_rows_in_one_partition(spark, sf_small):
    """No report needs a single-partition exchange (an unpartitioned window or a
    global aggregate over facts feeding a join)."""
    jobs = [reports.survey_summary_job, reports.unanalyzed_questions_job, reports.mean_score_job,
            publish.publication_check_job, analytics.survey_rank_in_period_job, analytics.answer_volume_by_day_job,
            analytics.director_period_trend_job, analytics.sentiment_share_by_period_job,
            analytics.offensive_reasons_top_job, analytics.top_answer_terms_job, analytics.model_drift_by_month_job,
            analytics.duplicate_answer_texts_job, analytics.training_review_queue_job]
    for job in jobs:
        df = job(spark, sf_small)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan, job.__name__


def test_form_lists_only_whole_numbers(spark):
    forms = ['{"ordem_perguntas": [1, 2], "qtd_perguntas_exibir": 3}', '{"ordem_perguntas": ["1", 2]}', '{"ordem_perguntas": [1, 2.7]}',
             '{"ordem_perguntas": [1, true]}', '{"ordem_perguntas": []}', '{"ordem_perguntas": [1, 2], "qtd_perguntas_exibir": "3"}', "{", None]
    t = tables(spark, avaliacao=[{"id_avaliacao": i, "modelo_avaliacao": f} for i, f in enumerate(forms)],
               contem=[{"id_avaliacao": i, "id_pergunta": q} for i in range(len(forms)) for q in (1, 2)])
    got = {r["id_avaliacao"]: (r["situacao"], r["qtd_exibir"]) for r in analytics.form_definition_check(t).collect()}
    bad = ("INVALID_JSON", None)
    assert got == {0: ("MATCH", 3), 1: bad, 2: bad, 3: bad, 4: ("MISMATCH", None), 5: ("MATCH", None), 6: bad, 7: bad}


def test_consensus_weighs_models_by_their_hit_rate(spark):
    label = lambda i, text, name: {"id": i, "conteudo_resposta": text, "classificada_como_sentimento": name}
    rows = [analysis(1, answer=1, model="good", label="Positivo", text="a"), analysis(2, answer=1, model="bad", label="Negativo", text="a"),
            analysis(3, answer=2, model="bad", label="Negativo", text="b"), analysis(4, answer=3, model="new", label="Neutro", text="c"),
            analysis(5, answer=4, model=None, label="Neutro", text="c"), analysis(6, answer=5, model="good", label="Positivo", text="d"),
            analysis(7, answer=5, model="twin", label="Negativo", text="e")]
    t = tables(spark, frases_analisadas=[*rows, rows[0]],
               treinamento_sentimento=[label(1, "a", "Positivo"), label(2, "b", "Negativo"), label(3, "e", "Negativo")])
    got = {r["id_resposta"]: tuple(r)[1:] for r in analytics.consensus_labels(t).collect()}
    assert got == {1: ("Positivo", 1 / 1.5, 2), 2: ("Negativo", 1.0, 1), 3: ("Indefinido", None, 1), 4: ("Indefinido", None, 0),
                   5: ("Indefinido", 0.5, 2)}


def test_response_rate_counts_people_once(spark):
    t = tables(spark, avaliacao=[{"id_avaliacao": i} for i in (1, 1, 2, 3, 4)],
               resposta=[answer(1), answer(1), answer(2), answer(3), answer(4), answer(5, survey=2)])
    t = t.replace(autoria=spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 8), (4, None), (99, 9)], "id_resposta long, id_respondente long"),
                  convite=spark.createDataFrame([(1, 7), (1, 7), (1, 9), (2, 7), (3, 7), (3, None), (None, 7)], "id_avaliacao long, id_respondente long"))
    got = sorted(map(tuple, analytics.survey_response_rate(t).collect()))
    assert got == [(1, 2, 2, 1, 1, 0.5), (2, 0, 1, 0, 1, None), (3, 0, 1, 0, 0, 0.0), (4, 0, 0, 0, 0, None)]


def test_shared_questions_list_every_answer_in_order(spark, monkeypatch):
    """Texts are repeated per survey and answer only after the last exchange."""
    monkeypatch.setattr(reports, "COPIES_AT_ONCE", 2)
    texts = {1: ["b", "a", "a", "a", "a", "a", None], 2: ["c", "a"], 3: ["z"]}
    answers = [(q, text) for q, given in texts.items() for text in given]
    t = tables(spark, avaliacao=[{"id_avaliacao": s} for s in range(1, 30)],
               contem=[{"id_avaliacao": s, "id_pergunta": q} for s in range(1, 30) for q in (1, 2, 2)],
               pergunta=[{"id_pergunta": q, "texto_pergunta": "same"} for q in texts],
               resposta=[answer(i, survey=99, question=q, text=text) for i, (q, text) in enumerate(answers)])
    t = t.replace(resposta=t.resposta.unionByName(t.resposta))
    got = reports.questions_and_answers(t)
    assert [tuple(r) for r in got.collect()] == [
        (s, "same", text) for s in range(1, 30) for text in ["a"] * 6 + ["b", "c", None]]
    assert "conteudo_resposta" not in "".join(
        line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "rangepartitioning" in line)
