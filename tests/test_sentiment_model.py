"""The retrained classifier reaches the quality bar on the fixed held-out fifth, and
the backlog labelling writes valid analyses under the model's name."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from opinara.plans import analytics, sentiment_model
from opinara.sources.store import open_store
from opinara.sources.tables import load_tables


@pytest.fixture(scope="module")
def sf_large():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if not os.path.isdir(path):
        pytest.skip("no sf0.1 tables")
    return path


def test_held_out_quality_and_backlog(spark, sf_large, tmp_path):
    t = load_tables(spark, sf_large)
    metrics = sentiment_model.train_sentiment_model(t, str(tmp_path / "model"))
    rows = metrics.collect()
    support = sum(r["suporte"] for r in rows)
    assert support >= 200
    accuracy = sum(r["revocacao"] * r["suporte"] for r in rows) / support
    assert accuracy >= 0.70
    assert all(0.0 <= r["precisao"] <= 1.0 and 0.0 <= r["revocacao"] <= 1.0 for r in rows)
    meta = spark.read.parquet(str(tmp_path / "model" / "metadata")).first()
    assert meta["exemplos"] > 0

    model = PipelineModel.load(str(tmp_path / "model" / "pipeline"))
    store = open_store(spark, str(tmp_path / "store"), sf_large, ["frases_analisadas"])
    before = store.read("frases_analisadas").count()
    labelled = sentiment_model.classify_unanalyzed_answers(store, t, model, dt.datetime(2027, 1, 1))
    n = labelled.count()
    assert n == labelled.select("id_resposta").distinct().count()
    assert labelled.where(~F.col("sentimento_classificado").isin("Positivo", "Negativo", "Neutro")).count() == 0
    assert labelled.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    added = store.read("frases_analisadas").where(F.col("modelo_utilizado") == sentiment_model.MODEL_NAME)
    assert added.count() == n and store.read("frases_analisadas").count() == before + n
    texts = sentiment_model.backlog_targets(t).select("id_resposta", analytics.strip_ws("conteudo_resposta")
                                                       .alias("texto"))
    judged = labelled.join(texts, "id_resposta").join(analytics.hand_labels(t), "texto")
    if judged.count() >= 200:
        hits = judged.where(F.col("sentimento_classificado") == F.col("rotulo")).count()
        assert hits / judged.count() >= 0.70
