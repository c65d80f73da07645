"""Merging questions that say the same."""

from __future__ import annotations

import json

import pytest

from helpers import analysis, answer, frame
from oracle import assert_same_rows
from opinara.plans import questions
from opinara.sources.store import open_store


def test_everything_follows_the_kept_question(spark, tmp_path):
    store = open_store(spark, str(tmp_path / "s"))
    bank = [(1, "Gostou do  curso?", "Aberta"), (2, " gostou do\tcurso? ", "ABERTA"), (3, "Gostou do curso?", "Fechada"),
            (4, "Gostou do curso?", None), (5, "gostou do curso?", None), (6, None, "Aberta"), (7, None, "Aberta"), (8, " ", "Aberta")]
    store.replace("pergunta", frame(spark, "pergunta", [dict(zip(("id_pergunta", "texto_pergunta", "tipo_pergunta"), q)) for q in bank]))
    forms = ['{"ordem_perguntas": [5, 3, 2, 99], "qtd_perguntas_exibir": 2, "titulo": "É"}', '{"ordem_perguntas":[3]}', '{"ordem_perguntas": [2, ', None]
    store.replace("avaliacao", frame(spark, "avaliacao", [{"id_avaliacao": i, "modelo_avaliacao": f} for i, f in enumerate(forms)]))
    store.replace("contem", frame(spark, "contem", [{"id_avaliacao": 0, "id_pergunta": q} for q in (1, 2, 2, 99)]))
    store.replace("resposta", frame(spark, "resposta", [answer(1, 0, 2), answer(1, 0, 2), answer(2, 0, 2), answer(3, 0, 1), answer(4, 0, 99), answer(5, 0, None)]))
    store.replace("frases_analisadas", frame(spark, "frases_analisadas", [analysis(1, question=5), analysis(2, question=None)]))

    report = {r[0]: tuple(r)[1:] for r in questions.merge_duplicate_questions(store).collect()}
    assert report == {1: (1, 0), 2: (1, 2), 3: (3, 0), 4: (4, 0), 5: (4, 0), 6: (6, 0), 7: (7, 0), 8: (8, 0)}
    assert sorted(r[0] for r in store.read("pergunta").select("id_pergunta").collect()) == [1, 3, 4, 6, 7, 8]
    assert sorted(map(tuple, store.read("contem").collect())) == [(0, 1), (0, 99)]
    answers = sorted(map(tuple, store.read("resposta").select("id_resposta", "id_pergunta").collect()))
    assert answers == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 99), (5, None)]
    assert {r[0]: r[1] for r in store.read("frases_analisadas").select("id", "id_pergunta").collect()} == {1: 4, 2: None}
    stored = {r[0]: r[1] for r in store.read("avaliacao").select("id_avaliacao", "modelo_avaliacao").collect()}
    assert json.loads(stored[0]) == {"ordem_perguntas": [4, 3, 1, 99], "qtd_perguntas_exibir": 2, "titulo": "É"}
    assert [stored[i] for i in (1, 2, 3)] == forms[1:]

    assert all(r[0] == r[1] and r[2] == 0 for r in questions.merge_duplicate_questions(store).collect())


@pytest.mark.parametrize("tables_dir", ["sf_small", "odd_dir"])
def test_same_result_as_sql(spark, request, tables_dir):
    path = request.getfixturevalue(tables_dir)
    assert_same_rows(questions.merge_duplicate_questions_job(spark, path), path, questions.MERGE_DUPLICATE_QUESTIONS_SQL)
