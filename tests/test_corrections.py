"""Corrections by later exports, and the rules that updated rows must keep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import analysis, answer, frame
from opinara.plans import corrections
from opinara.plans.writes import quarantine_table, update_rows
from opinara.schemas import SCHEMAS, STORED_TABLES
from opinara.sources.store import open_store

NOW = dt.datetime(2027, 1, 1)


def test_newest_record_of_an_id_replaces_the_row(spark, tmp_path):
    store = open_store(spark, str(tmp_path / "s"), None, STORED_TABLES)
    store.replace("pergunta", frame(spark, "pergunta", [{"id_pergunta": i, "texto_pergunta": f"p{i}", "tipo_pergunta": "Aberta"} for i in (1, 2)]))
    store.replace("resposta", frame(spark, "resposta", [answer(1, None, 1), answer(1, None, 1), answer(2, None, 1), answer(3, None, 2)]))
    store.replace("frases_analisadas", frame(spark, "frases_analisadas", [analysis(1, offensive=True, reason="x")]))
    # Made-up export files for the test.
    files = [("a", "resposta", 2, "id_resposta,conteudo_resposta,data_hr_registro,id_avaliacao,id_pergunta\n"
                                  "1,antiga,,,1\n1,nova,,,2\n2,x,,,77\n9,sem linha guardada,,,1\n"),
             ("b", "resposta", 1, "id_resposta,conteudo_resposta,data_hr_registro,id_avaliacao,id_pergunta\n1,velha,,,1\n2,boa,,,1\n3,x,ontem,,1\n"),
             ("c", "frases_analisadas", 1, "id,id_avaliacao,contexto_pergunta,conteudo_resposta,modelo_utilizado,sentimento_classificado,"
                                           "ofensiva,motivo_ofensivo,score,data_analise,id_pergunta,id_resposta\n1,1,q,t,m,Neutro,0,x,\"0,7\",,1,1\n"),
             ("d", "pergunta", 1, "<html></html>")]
    exports = spark.createDataFrame([(p, t, dt.datetime(2024, 1, day), bytearray(text.encode())) for p, t, day, text in files],
                                    SCHEMAS["arquivos_exportados"])
    expected = {("resposta", 1, "a", 2, None), ("resposta", 2, "a", 3, "ORPHAN"), ("resposta", 3, "b", 3, "BAD_TYPE"),
                ("frases_analisadas", 1, "c", 1, None)}
    assert set(map(tuple, corrections.apply_export_corrections(store, exports, NOW).collect())) == expected
    rows = sorted(map(tuple, store.read("resposta").select("id_resposta", "conteudo_resposta", "id_pergunta").collect()))
    assert rows == [(1, "nova", 2), (1, "nova", 2), (2, "texto", 1), (3, "texto", 2)]
    assert store.read("resposta").where("id_resposta = 1 AND data_hr_registro IS NULL").count() == 2
    fixed = store.read("frases_analisadas").first()
    assert (fixed["sentimento_classificado"], fixed["motivo_ofensivo"], fixed["data_analise"]) == ("Neutro", None, NOW)
    log = {(r["id"], r["coluna"]): (r["antes"], r["depois"]) for r in store.read("correcoes_resposta").collect()}
    assert log == {(1, "conteudo_resposta"): ("texto", "nova"), (1, "id_pergunta"): ("1", "2"),
                   (1, "data_hr_registro"): ("2024-03-01 10:00:00", None)}
    assert store.read("correcoes_quarentena_resposta").count() == 2

    versions = {t: store.version(t) for t in [*STORED_TABLES, "correcoes_resposta", "correcoes_quarentena_resposta"]}
    assert set(map(tuple, corrections.apply_export_corrections(store, exports, NOW).collect())) == expected
    assert {t: store.version(t) for t in versions} == versions


def test_updates_keep_limits_and_references(spark, tmp_path):
    store = open_store(spark, str(tmp_path / "s"), None, STORED_TABLES)
    store.replace("pergunta", frame(spark, "pergunta", [{"id_pergunta": 1, "tipo_pergunta": "Aberta"}, {"id_pergunta": 2, "tipo_pergunta": "x" * 60}]))
    store.replace("resposta", frame(spark, "resposta", [answer(1, 50, 1), answer(2, 50, 1)]))
    failed, _ = update_rows(store, "resposta", F.lit(True), {"id_pergunta": F.col("id_resposta") + 1}, NOW)
    assert [tuple(r) for r in failed.collect()] == [(2, "ORPHAN")]
    assert sorted(map(tuple, store.read("resposta").select("id_resposta", "id_pergunta").collect())) == [(1, 2), (2, 1)]
    _, result = update_rows(store, "pergunta", F.lit(True), {"texto_pergunta": F.repeat(F.lit("y"), F.col("id_pergunta").cast("int") * 200)}, NOW)
    assert (result.accepted, result.reasons) == (1, {"TOO_LONG": 1})
    assert store.read(quarantine_table("pergunta")).select("id_pergunta").first()[0] == 2
