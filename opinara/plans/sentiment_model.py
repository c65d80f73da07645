"""Retraining the sentiment classifier and labelling the analysis backlog.

The classifier is a Spark ML pipeline: letter-run tokens, a term-count vocabulary
and multinomial logistic regression. Training, scoring and evaluation run as
distributed Spark jobs; nothing is collected but the fitted coefficients, whose size
is bounded by the vocabulary, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinara.functions import strip_ws, wall_clock
from opinara.operators.ids import assign_ids
from opinara.operators.relational import once_per_key
from opinara.plans.writes import append_rows
from opinara.schemas import ANALYSIS, SENTIMENT_LABELS
from opinara.session import materialize, scratch_path
from opinara.sources.store import Store, open_store
from opinara.sources.tables import Tables, load_tables

MODEL_NAME = "opinara_bow_logreg_v1"
TRAIN_NOW = dt.datetime(2027, 1, 1, 0, 0, 0)


def training_examples(t: Tables) -> DataFrame:
    """Hand-labelled examples usable for training: once per id, a sentiment label
    spelled exactly, a text that is not blank."""
    tr = once_per_key(t.treinamento_sentimento, ["id"])
    return (tr.where(F.col("classificada_como_sentimento").isin(SENTIMENT_LABELS))
            .where(F.length(strip_ws("conteudo_resposta")) > 0)
            .select("id", F.col("conteudo_resposta").alias("texto"),
                    F.col("classificada_como_sentimento").alias("rotulo")))


def held_out(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fixed split: ids divisible by 5 are held out."""
    return examples.where(F.col("id") % 5 != 0), examples.where(F.col("id") % 5 == 0)


def sentiment_pipeline(reg_param: float = 0.001, max_iter: int = 200) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="rotulo", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="texto", outputCol="tokens", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=reg_param, maxIter=max_iter),
    ])


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Adds ``previsto`` (the label) and ``confianca`` (its probability, decimal(10,4))
    to rows with a ``texto`` column."""
    labels = model.stages[0].labels
    scored = model.transform(texts)
    to_label = IndexToString(inputCol="prediction", outputCol="previsto", labels=labels)
    return (to_label.transform(scored)
            .withColumn("confianca", F.array_max(vector_to_array("probability")).cast("decimal(10,4)"))
            .drop("tokens", "features", "rawPrediction", "probability", "prediction", "label"))


def class_metrics(predicted: DataFrame) -> DataFrame:
    """Per class of the evaluated rows: support, precision and recall."""
    truth = predicted.groupBy(F.col("rotulo").alias("classe")).agg(
        F.count(F.lit(1)).alias("suporte"),
        F.count_if(F.col("previsto") == F.col("rotulo")).alias("acertos"))
    guessed = predicted.groupBy(F.col("previsto").alias("classe")).agg(F.count(F.lit(1)).alias("previstos"))
    joined = truth.join(guessed, "classe", "left")
    return joined.select(
        "classe", "suporte",
        F.coalesce(F.col("acertos") / F.col("previstos"), F.lit(0.0)).cast("double").alias("precisao"),
        (F.col("acertos") / F.col("suporte")).cast("double").alias("revocacao"))


def train_sentiment_model(t: Tables, model_dir: str, now: dt.datetime = TRAIN_NOW) -> DataFrame:
    """Fit on the examples that are not held out, save the model with its training
    date and example count, and return the held-out metrics (also saved)."""
    spark = t.spark
    train, test = held_out(training_examples(t))
    train = materialize(train)
    model = sentiment_pipeline().fit(train)
    model.write().save(f"{model_dir}/pipeline")
    (train.agg(F.count(F.lit(1)).alias("exemplos"))
     .select(wall_clock(now).alias("treinado_em"), "exemplos", F.lit(MODEL_NAME).alias("modelo"))
     .write.parquet(f"{model_dir}/metadata"))
    metrics = class_metrics(predict(model, test))
    metrics.write.parquet(f"{model_dir}/metrics")
    return spark.read.parquet(f"{model_dir}/metrics")


def backlog_targets(t: Tables) -> DataFrame:
    """Open answers (once per id) with a non-blank text that no analysis names."""
    open_q = t.pergunta.where(F.lower(strip_ws("tipo_pergunta")) == "aberta").select("id_pergunta", "texto_pergunta")
    answers = once_per_key(t.resposta, ["id_resposta"])
    return (answers.where(F.length(strip_ws("conteudo_resposta")) > 0)
            .join(t.frases_analisadas.select("id_resposta"), "id_resposta", "left_anti")
            .join(open_q, "id_pergunta"))


def classify_unanalyzed_answers(store: Store, t: Tables, model: PipelineModel, now: dt.datetime) -> DataFrame:
    """Label the backlog with the model and append the results as analyses (under the
    model's name, through the analysis write rules, with the question and answer texts
    copied in). New analysis ids follow the stored maximum in answer id order.
    Returns id_resposta, sentimento_classificado, score for every target."""
    targets = backlog_targets(t).withColumn("texto", F.col("conteudo_resposta"))
    predicted = materialize(predict(model, targets))
    start = store.read(ANALYSIS).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    ranked = assign_ids(predicted, "id", start, [F.asc("id_resposta")])
    batch = ranked.select(
        "id", "id_avaliacao", F.substring("texto_pergunta", 1, 255).alias("contexto_pergunta"), "conteudo_resposta",
        F.lit(MODEL_NAME).alias("modelo_utilizado"), F.col("previsto").alias("sentimento_classificado"),
        F.lit(False).alias("ofensiva"), F.lit(None).cast("string").alias("motivo_ofensivo"),
        F.col("confianca").alias("score"), wall_clock(now).alias("data_analise"),
        "id_pergunta", "id_resposta")
    append_rows(store, ANALYSIS, batch, now, on_error="quarantine")
    return predicted.select("id_resposta", F.col("previsto").alias("sentimento_classificado"),
                            F.col("confianca").alias("score"))


def train_sentiment_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_sentiment_model(load_tables(spark, tables_dir), scratch_path(spark, "model"))


def classify_unanalyzed_answers_job(spark: SparkSession, tables_dir: str, now: dt.datetime = TRAIN_NOW) -> DataFrame:
    t = load_tables(spark, tables_dir)
    model_dir = scratch_path(spark, "model")
    train_sentiment_model(t, model_dir, now)
    model = PipelineModel.load(f"{model_dir}/pipeline")
    store = open_store(spark, scratch_path(spark, "store"), tables_dir, [ANALYSIS])
    return classify_unanalyzed_answers(store, t, model, now)
