"""Where people leave forms, and the directors' report."""

from __future__ import annotations

import pytest

from helpers import analysis, answer, tables
from oracle import assert_same_rows
from opinara.plans import participation


@pytest.mark.parametrize("tables_dir", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", ["form_dropoff", "director_report"])
def test_same_result_as_sql(spark, request, tables_dir, name):
    path = request.getfixturevalue(tables_dir)
    assert_same_rows(getattr(participation, f"{name}_job")(spark, path), path, getattr(participation, f"{name.upper()}_SQL"))


def test_people_stop_at_their_last_place(spark):
    forms = ['{"ordem_perguntas": [30, 10, 30, 20], "qtd_perguntas_exibir": 1}', '{"ordem_perguntas": [10, "x"]}', '{"ordem_perguntas": [10]}']
    t = tables(spark, avaliacao=[{"id_avaliacao": i, "modelo_avaliacao": f} for i, f in enumerate(forms)],
               resposta=[answer(1, 0, 30), answer(2, 0, 20), answer(3, 0, 30), answer(4, 0, 10), answer(4, 0, 10), answer(5, 0, 99), answer(6, 1, 10), answer(7, 0, 20)])
    authors = [(1, 1), (2, 1), (3, 2), (4, 3), (4, 3), (5, 4), (6, 1), (7, None)]
    rows = participation.form_dropoff(t.replace(autoria=spark.createDataFrame(authors, "id_resposta long, id_respondente long"))).collect()
    assert sorted(map(tuple, rows)) == [(0, 10, 2, 1, 2, 1), (0, 20, 4, 1, 1, 1), (0, 30, 1, 2, 3, 1), (2, 10, 1, 0, 0, 0)]


def test_directors_without_surveys_or_registration(spark):
    t = tables(spark, avaliacao=[{"id_avaliacao": 1, "id_diretor": 7}, {"id_avaliacao": 2, "id_diretor": 7}, {"id_avaliacao": 3}],
               pergunta=[{"id_pergunta": 1, "tipo_pergunta": "Fechada"}, {"id_pergunta": 2, "tipo_pergunta": "Aberta"}],
               resposta=[answer(1, 1, 1, " concordo"), answer(2, 2, 1, "Neutro"), answer(3, 2, 1, "?"), answer(4, 2, 2, "Concordo"), answer(5, 3, 1, "Concordo")],
               frases_analisadas=[analysis(1, survey=1), analysis(2, survey=2, label="Negativo"), analysis(3, survey=2, label="positivo")])
    directors = spark.createDataFrame([(8, "Ana"), (9, None)], "id_diretor long, nome string")
    rows = {r[0]: tuple(r)[1:] for r in participation.director_report(t.replace(diretor=directors)).collect()}
    assert rows == {7: (None, False, 2, 4, 0.5, 0.5), 8: ("Ana", True, 0, 0, None, None), 9: (None, True, 0, 0, None, None)}
