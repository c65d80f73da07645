"""Streaming jobs over a landing folder that receives files in several rounds: the
results after a restart equal the batch reports over everything that arrived, and
nothing is lost or written twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import normalized
from opinara.plans import reports
from opinara.sources.store import open_store
from opinara.sources.tables import Tables, read_table
from opinara.streaming import analyses as streams


def _land(df, folder, name, parts):
    """Write ``df`` into ``folder`` as ``parts`` files named ``<name>-<k>.parquet``,
    consecutive slices of the stored row order (so arrival follows that order)."""
    n = max(df.count(), 1)
    ordered = df.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    staged = ordered.withColumn("_k", (F.col("_pos") * parts / n).cast("int")).drop("_pos")
    for k in range(parts):
        (staged.where(F.col("_k") == k).drop("_k").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/_tmp{k}"))
    import glob
    import os
    import shutil
    for k in range(parts):
        src = glob.glob(f"{folder}/_tmp{k}/part-*.parquet")[0]
        shutil.copy(src, f"{folder}/{name}-{k}.parquet")


@pytest.fixture()
def landing(spark, sf_small, tmp_path):
    fa = read_table(spark, sf_small, "frases_analisadas")
    folder = str(tmp_path / "landing")
    _land(fa, folder, "frases_analisadas", 3)
    return fa, folder


def _rows(df):
    return sorted(normalized(df.collect()), key=repr)


def test_model_usage_survives_restart(spark, landing, tmp_path):
    fa, folder = landing
    store = open_store(spark, str(tmp_path / "store"))
    ck = str(tmp_path / "ck")
    streams.model_usage_stream(streams.table_stream(spark, folder, "frases_analisadas", files_per_trigger=1), store, ck)
    first = store.read("uso_modelos")
    assert _rows(first) == _rows(reports.model_usage(Tables(spark, frames={"frases_analisadas": fa})))
    # More files arrive, one of them re-sending analyses already seen.
    extra = fa.limit(50)
    _land(extra, folder, "frases_analisadas-late", 1)
    streams.model_usage_stream(streams.table_stream(spark, folder, "frases_analisadas", files_per_trigger=1), store, ck)
    assert _rows(store.read("uso_modelos")) == _rows(first)


def test_validation_neither_loses_nor_repeats(spark, landing, tmp_path):
    fa, folder = landing
    store = open_store(spark, str(tmp_path / "store"))
    ck = str(tmp_path / "ck")
    streams.validate_stream(streams.table_stream(spark, folder, "frases_analisadas", files_per_trigger=1), store, ck)
    streams.validate_stream(streams.table_stream(spark, folder, "frases_analisadas", files_per_trigger=1), store, ck)
    accepted = store.read("frases_analisadas").count()
    rejected = store.read(streams.VALIDATED_QUARANTINE).count() if store.has_table(streams.VALIDATED_QUARANTINE) else 0
    assert accepted + rejected == fa.count()


def test_hourly_counts_include_open_windows(spark, landing, tmp_path):
    fa, folder = landing
    store = open_store(spark, str(tmp_path / "store"))
    ck = str(tmp_path / "ck")
    streams.hourly_label_counts_stream(streams.table_stream(spark, folder, "frases_analisadas", files_per_trigger=1), store, ck)
    got = streams.hourly_label_counts(store, spark, ck)
    unique = fa.dropDuplicates(["id"]).where(F.col("data_analise").isNotNull())
    expected = (unique.groupBy(F.date_trunc("hour", "data_analise").alias("janela_inicio"),
                               "sentimento_classificado").count())
    assert dict(got.dtypes)["janela_inicio"] == "timestamp_ntz"
    assert got.count() == expected.count()
    assert got.agg(F.sum("qtd")).first()[0] == unique.count()


def test_answer_stream_accepts_first_copy_once(spark, sf_small, tmp_path):
    answers = read_table(spark, sf_small, "resposta")
    folder = str(tmp_path / "landing")
    answers.coalesce(1).write.parquet(f"{folder}/_a")
    import glob
    import shutil
    shutil.copy(glob.glob(f"{folder}/_a/part-*.parquet")[0], f"{folder}/resposta-0.parquet")
    shutil.copy(glob.glob(f"{folder}/_a/part-*.parquet")[0], f"{folder}/resposta-1.parquet")  # sent twice
    store = open_store(spark, str(tmp_path / "store"))
    parents = {"avaliacao": read_table(spark, sf_small, "avaliacao"), "pergunta": read_table(spark, sf_small, "pergunta")}
    streams.append_answers_stream(streams.table_stream(spark, folder, "resposta", files_per_trigger=1), store, parents, str(tmp_path / "ck"))
    stored = store.read("resposta")
    assert stored.count() == stored.select("id_resposta").distinct().count()
    quarantined = store.read(streams.ANSWER_QUARANTINE).count()
    assert stored.count() + quarantined == 2 * answers.count()


def test_table_stored_as_folder_streams_whole(spark, landing, tmp_path):
    fa, _ = landing
    fa.repartition(3).write.parquet(str(tmp_path / "tables" / "frases_analisadas.parquet"))
    store = open_store(spark, str(tmp_path / "store"))
    streams.model_usage_stream(streams.table_stream(spark, str(tmp_path / "tables"), "frases_analisadas"), store, str(tmp_path / "ck"))
    assert _rows(store.read("uso_modelos")) == _rows(reports.model_usage(Tables(spark, frames={"frases_analisadas": fa})))
