"""Edge cases of the write rules and of the exact means, on rows built by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import analysis, frame, tables
from opinara.functions import exact_mean, mean_from_parts
from opinara.operators.ids import assign_ids
from opinara.operators.rules import column_limit_findings, judge_batch
from opinara.plans import writes
from opinara.schemas import ANALYSIS, ANSWER, BRIDGE, SURVEY, TRAINING

NOW = dt.datetime(2027, 1, 1)


def reasons(df):
    return {r["id"]: r["motivo"] for r in df.select("id", "motivo").collect()}


def test_analysis_rules_in_order(spark):
    rows = [
        analysis(1),
        analysis(2, label="positivo"),                     # wrong case
        analysis(3, label=" Neutro"),                      # padded
        analysis(4, label=None),
        analysis(5, offensive=True, reason=None),
        analysis(6, offensive=True, reason="   "),         # spaces only
        analysis(7, offensive=True, reason="\t"),          # a tab is a reason
        analysis(8, offensive=None, reason="x"),           # NULL flag is not offensive
        analysis(9, score=None),
        analysis(10, score="-0.0001"),
        analysis(11, score="1.0001"),
        analysis(12, score="1.0000"),
        analysis(13, score="0.0000"),
        analysis(14, label="Misto", offensive=True, reason=None, score=None),  # first rule wins
        analysis(15, label="Indefinido"),
    ]
    got = reasons(writes.validate_analyses(frame(spark, ANALYSIS, rows), NOW))
    assert got == {1: None, 2: "BAD_LABEL", 3: "BAD_LABEL", 4: "BAD_LABEL", 5: "MISSING_REASON",
                   6: "MISSING_REASON", 7: None, 8: None, 9: "BAD_SCORE", 10: "BAD_SCORE", 11: "BAD_SCORE",
                   12: None, 13: None, 14: "BAD_LABEL", 15: None}


def test_fixes_clear_reason_and_fill_time(spark):
    rows = [analysis(1, offensive=False, reason="x", at=None), analysis(2, offensive=True, reason="x"),
            analysis(3, offensive=None, reason="x")]
    out = {r["id"]: r for r in writes.validate_analyses(frame(spark, ANALYSIS, rows), NOW).collect()}
    assert out[1]["motivo_ofensivo"] is None and out[1]["data_analise"] == NOW
    assert out[2]["motivo_ofensivo"] == "x" and out[2]["data_analise"] != NOW
    assert out[3]["motivo_ofensivo"] is None


def test_column_limits_truncate_only_spaces(spark):
    rows = [{"id_avaliacao": 1, "status_avaliacao": "Ativo"},
            {"id_avaliacao": 2, "status_avaliacao": "abcdefghij   "},   # over by spaces: cut
            {"id_avaliacao": 3, "status_avaliacao": "abcdefghijk"},     # 11 characters
            {"id_avaliacao": 4, "status_avaliacao": "abcdefghij \t"},   # a tab is not a space
            {"id_avaliacao": 5, "status_avaliacao": "ãbcdefghíj"}]      # 10 code points
    found = {r["id"]: (r["acao"], r["valor"])
             for r in column_limit_findings(frame(spark, SURVEY, rows), SURVEY, "id_avaliacao").collect()}
    assert found == {2: ("TRUNCATED", "abcdefghij"), 3: ("TOO_LONG", None), 4: ("TOO_LONG", None)}


def test_keys_and_references(spark):
    parents = {"avaliacao": frame(spark, SURVEY, [{"id_avaliacao": 1}]),
               "pergunta": frame(spark, "pergunta", [{"id_pergunta": 1}])}
    batch = frame(spark, ANSWER, [
        {"id_resposta": 1, "id_avaliacao": 1, "id_pergunta": 1},
        {"id_resposta": 2, "id_avaliacao": 1, "id_pergunta": 1},
        {"id_resposta": 2, "id_avaliacao": 1, "id_pergunta": 1},     # repeated key: both copies fail
        {"id_resposta": None, "id_avaliacao": 1, "id_pergunta": 1},
        {"id_resposta": 3, "id_avaliacao": 9, "id_pergunta": 1},     # orphan survey
        {"id_resposta": 4, "id_avaliacao": None, "id_pergunta": None},  # NULL references pass
        {"id_resposta": 5, "id_avaliacao": 1, "id_pergunta": 1},     # already stored
    ])
    stored = frame(spark, ANSWER, [{"id_resposta": 5}]).select("id_resposta")
    judged = judge_batch(ANSWER, batch, NOW, stored, parents).select("id_resposta", "motivo").collect()
    got = sorted((r[0] if r[0] is not None else -1, r[1] or "") for r in judged)
    assert got == [(-1, "NULL_KEY"), (1, ""), (2, "DUPLICATE_KEY"), (2, "DUPLICATE_KEY"), (3, "ORPHAN"),
                   (4, ""), (5, "DUPLICATE_KEY")]


def test_bridge_composite_key(spark):
    parents = {"avaliacao": frame(spark, SURVEY, [{"id_avaliacao": 1}]),
               "pergunta": frame(spark, "pergunta", [{"id_pergunta": 1}, {"id_pergunta": 2}])}
    batch = frame(spark, BRIDGE, [{"id_avaliacao": 1, "id_pergunta": 1}, {"id_avaliacao": 1, "id_pergunta": 2},
                                  {"id_avaliacao": 1, "id_pergunta": 2}, {"id_avaliacao": 1, "id_pergunta": 3}])
    got = sorted((r[0], r[1], r[2] or "") for r in
                 judge_batch(BRIDGE, batch, NOW, None, parents).select("id_avaliacao", "id_pergunta", "motivo")
                 .collect())
    assert got == [(1, 1, ""), (1, 2, "DUPLICATE_KEY"), (1, 2, "DUPLICATE_KEY"), (1, 3, "ORPHAN")]


def test_exact_mean_is_not_double_rounded(spark):
    # One 0.4949 among many 0.4950: the exact mean is 0.49499..., which rounds to 0.49.
    rows = [(Decimal("0.4949"),)] + [(Decimal("0.4950"),)] * 9999
    df = spark.createDataFrame(rows, "score decimal(10,4)")
    assert df.agg(exact_mean("score", 2)).first()[0] == Decimal("0.49")
    parts = df.repartition(4).groupBy(F.spark_partition_id().alias("p")).agg(F.sum("score").alias("s"), F.count("score").alias("n"))
    merged = parts.groupBy((F.col("p") % 2).alias("p")).agg(F.sum("s").alias("s"), F.sum("n").alias("n")).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    assert merged.select(mean_from_parts("s", "n", 2)).first()[0] == Decimal("0.49")
    halves = spark.createDataFrame([(Decimal("0.1200"),), (Decimal("0.1300"),)], "score decimal(10,4)")
    assert halves.agg(exact_mean("score", 2)).first()[0] == Decimal("0.13")
    empty = spark.createDataFrame([(None,)], "score decimal(10,4)")
    assert empty.agg(exact_mean("score", 2)).first()[0] is None


def test_training_label_domain(spark):
    rows = [{"id": i, "classificada_como_sentimento": lab} for i, lab in
            enumerate(["Positivo", "A ser revisado", "Indefinido", "positivo", None], start=1)]
    judged = judge_batch(TRAINING, frame(spark, TRAINING, rows), NOW)
    assert reasons(judged) == {1: None, 2: None, 3: "BAD_LABEL", 4: "BAD_LABEL", 5: "BAD_LABEL"}


def test_assign_ids_dense_and_partition_independent(spark):
    rows = [(i, None if i % 7 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=i % 13)) for i in range(300)]
    rows += rows[:20]  # re-exported copies
    df = spark.createDataFrame(rows, "id_resposta bigint, data_hr_registro timestamp_ntz")
    order = [F.asc_nulls_first("data_hr_registro"), F.asc("id_resposta")]
    one = assign_ids(df.coalesce(1), "novo", 100, order).select("id_resposta", "novo").collect()
    many = assign_ids(df.repartition(7), "novo", 100, order).select("id_resposta", "novo").collect()
    assert sorted(r[1] for r in one) == list(range(101, 101 + len(rows)))
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or dt.datetime.min, r[0]))
    by_new = sorted(one, key=lambda r: r[1])
    assert [r[0] for r in by_new] == [r[0] for r in expected]


def test_strict_append_writes_nothing(spark, tmp_path):
    from opinara.sources.store import open_store

    store = open_store(spark, str(tmp_path / "store"), None, [ANALYSIS])
    batch = frame(spark, ANALYSIS, [analysis(1), analysis(2, label="bad")])
    with pytest.raises(writes.WriteRejected) as err:
        writes.append_rows(store, ANALYSIS, batch, NOW, on_error="raise")
    assert err.value.reasons == {"BAD_LABEL": 1}
    assert store.read(ANALYSIS).count() == 0
    result = writes.append_rows(store, ANALYSIS, batch, NOW, on_error="quarantine")
    assert (result.accepted, result.rejected) == (1, 1)
    again = writes.append_rows(store, ANALYSIS, frame(spark, ANALYSIS, [analysis(1)]), NOW, on_error="quarantine")
    assert again.reasons == {"DUPLICATE_KEY": 1}
    assert store.read(ANALYSIS).count() == 1


def test_update_keeps_failing_rows(spark, tmp_path):
    from opinara.sources.store import open_store

    store = open_store(spark, str(tmp_path / "store"), None, [ANALYSIS])
    rows = [analysis(1, label="positivo", offensive=False, reason="x"),
            analysis(2, label="NEGATIVO", score=None),            # relabel would still fail: kept as stored
            analysis(3, label="Misto")]                           # not matched: kept even though invalid
    writes.append_rows(store, ANALYSIS, frame(spark, ANALYSIS, rows), NOW, on_error="quarantine")
    store.replace(ANALYSIS, frame(spark, ANALYSIS, rows))
    label = F.col("sentimento_classificado")
    failures, result = writes.update_rows(
        store, ANALYSIS, writes.relabel_condition(label, ["Positivo", "Negativo", "Neutro", "Indefinido"]),
        {"sentimento_classificado": writes.canonical_label(label, ["Positivo", "Negativo", "Neutro", "Indefinido"])},
        NOW)
    after = {r["id"]: r for r in store.read(ANALYSIS).collect()}
    assert after[1]["sentimento_classificado"] == "Positivo" and after[1]["motivo_ofensivo"] is None
    assert after[2]["sentimento_classificado"] == "NEGATIVO"
    assert after[3]["sentimento_classificado"] == "Misto"
    assert [(r["id"], r["motivo"]) for r in failures.collect()] == [(2, "BAD_SCORE")]
    with pytest.raises(writes.WriteRejected):
        writes.update_rows(store, ANALYSIS, F.col("id") == 3, {"sentimento_classificado": F.lit("x")}, NOW,
                           on_error="raise")
    assert store.read(ANALYSIS).where("id = 3").first()["sentimento_classificado"] == "Misto"


def test_delete_rules(spark, tmp_path):
    from opinara.sources.store import open_store

    t = tables(spark, avaliacao=[{"id_avaliacao": 1, "periodo": 202301}, {"id_avaliacao": 2, "periodo": 202301}],
               resposta=[{"id_resposta": 1, "id_avaliacao": 1}], frases_analisadas=[analysis(1)])
    store = open_store(spark, str(tmp_path / "store"), None, [])
    for name in ("avaliacao", "resposta", "contem", "frases_analisadas"):
        store.replace(name, t[name])
    assert writes.delete_rows(store, ANALYSIS, F.col("id") == 1) == ("REFUSED", 0)
    assert writes.delete_rows(store, ANALYSIS, F.col("id") == 9) == ("NOTHING", 0)
    assert writes.delete_rows(store, SURVEY, F.col("periodo") < 202302) == ("REFUSED", 0)
    assert store.read(SURVEY).count() == 2
    assert writes.delete_rows(store, SURVEY, F.col("id_avaliacao") == 2) == ("DELETED", 1)
    assert [r[0] for r in store.read(SURVEY).select("id_avaliacao").collect()] == [1]
