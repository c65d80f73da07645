"""The export load: per-file statuses, the write rules across files, and restarts
that neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt

import pytest
from opinara.sources.store import open_store
from opinara.sources.tables import read_table

NOW = dt.datetime(2027, 1, 1)


def _snapshot(store, names):
    return {n: sorted(map(tuple, store.read(n).collect()), key=repr) for n in names if store.has_table(n)}


@pytest.fixture(scope="module")
def exports(spark, sf_small):
    return read_table(spark, sf_small, "arquivos_exportados")


def test_incremental_summary_replays_and_half_merged_batches(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from oracle import normalized
    from opinara.plans import reports, surveys
    from opinara.sources.tables import load_tables

    t = load_tables(spark, sf_small)
    fa = t.frases_analisadas
    year = F.year("data_analise")
    store = open_store(spark, str(tmp_path / "s"))
    years = sorted(r[0] for r in fa.where(F.col("data_analise").isNotNull()).select(year).distinct().collect())
    first = fa.where(year == years[0])
    surveys.merge_summary_batch(store, t, first, "a")
    # A stop part way through the next batch: its cells are committed, then it fails.
    second = fa.where(year == years[1])
    real_append = store.append

    def failing_append(table, df, segment=None):
        if table == surveys.PAIRS:
            raise RuntimeError("stopped")
        return real_append(table, df, segment)

    store.append = failing_append
    with pytest.raises(RuntimeError):
        surveys.merge_summary_batch(store, t, second, "b")
    store.append = real_append
    from opinara.sources.store import segment_name

    assert segment_name(store.segments(surveys.CELLS)[-1]) == "b"
    surveys.merge_summary_batch(store, t, second, "b")
    surveys.merge_summary_batch(store, t, first, "a")          # replay of a finished batch
    for k, y in enumerate(years[2:]):
        surveys.merge_summary_batch(store, t, fa.where(year == y), f"c{k}")
    surveys.merge_summary_batch(store, t, fa.where(F.col("data_analise").isNull()), "null")
    got = sorted(normalized(store.read(surveys.SUMMARY).collect()), key=repr)
    assert got == sorted(normalized(reports.survey_summary(t).collect()), key=repr)


def _exports(spark, files):
    """Made-up export files, received one day after another."""
    from opinara.schemas import SCHEMAS

    return spark.createDataFrame([(path, table, dt.datetime(2024, 1, 1 + day), bytearray(text.encode()))
                                  for day, (path, table, text) in enumerate(files)], SCHEMAS["arquivos_exportados"])


QUESTIONS = "id_pergunta,texto_pergunta,tipo_pergunta,data_hr_registro\n"
ANSWERS = "id_resposta,conteudo_resposta,data_hr_registro,id_avaliacao,id_pergunta\n"


def test_small_batch_does_not_move_the_rows_it_names(spark):
    from opinara.plans import surveys

    rows, batch = spark.range(1000).withColumnRenamed("id", "k"), spark.createDataFrame([(3,), (3,), (7,), (5000,), (None,)], "k long")
    few, many = surveys._named_by(batch, 5, rows, "k"), surveys._named_by(batch, surveys.SENT_ROWS + 1, rows, "k")
    assert sorted(r[0] for r in few.collect()) == sorted(r[0] for r in many.collect()) == [3, 7]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = surveys._named_by(batch, 5, rows, "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
