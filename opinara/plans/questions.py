"""Care of the question bank: questions that say the same become one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinara.functions import strip_ws
from opinara.plans.analytics import listed_questions
from opinara.schemas import ANALYSIS, ANSWER, BRIDGE, QUESTION, SURVEY
from opinara.session import materialize, scratch_path
from opinara.sources.store import Store, open_store


def _squeezed(column: str) -> Column:
    """Text without white space at its ends, with single spaces inside, in lower case."""
    return F.lower(F.regexp_replace(strip_ws(column), r"(?U)\s+", " "))


def kept_questions(questions: DataFrame) -> DataFrame:
    """For each question the smallest id among those with the same text and type (``id_mantido``).
    White space and case make no difference; questions without text are like no other."""
    named = questions.select("id_pergunta", _squeezed("texto_pergunta").alias("texto"), _squeezed("tipo_pergunta").alias("tipo"))
    first = (named.where("texto <> ''").groupBy("texto", F.col("tipo").alias("_tipo"))
             .agg(F.min("id_pergunta").alias("_first")))
    return (named.join(first, (named["texto"] == first["texto"]) & F.col("tipo").eqNullSafe(F.col("_tipo")), "left")
            .select("id_pergunta", F.coalesce("_first", "id_pergunta").alias("id_mantido")))


def _renamed(rows: DataFrame, moved: DataFrame) -> DataFrame:
    return (rows.join(moved, "id_pergunta", "left")
            .withColumn("id_pergunta", F.coalesce("id_mantido", "id_pergunta")).select(rows.columns))


def _renamed_forms(surveys: DataFrame, moved: DataFrame) -> DataFrame:
    """Surveys whose form definitions list the kept questions. Definitions that are not valid,
    or name no merged question, stay as they were written."""
    listed = surveys.select("id_avaliacao", F.posexplode(listed_questions()).alias("place", "id_pergunta"))
    touched = listed.join(moved, "id_pergunta", "left_semi").select("id_avaliacao").distinct()
    lists = (listed.join(touched, "id_avaliacao", "left_semi").join(moved, "id_pergunta", "left")
             .groupBy("id_avaliacao")
             .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("id_mantido", "id_pergunta").alias("id")))).alias("_list")))
    form = F.try_variant_get(F.try_parse_json("modelo_avaliacao"), "$", "map<string,variant>")
    changed = F.transform_values(form, lambda name, value: F.when(
        name == "ordem_perguntas", F.to_variant_object(F.col("_list.id"))).otherwise(value))
    return (surveys.join(lists, "id_avaliacao", "left")
            .withColumn("modelo_avaliacao", F.when(F.col("_list").isNull(), F.col("modelo_avaliacao")).otherwise(F.to_json(changed)))
            .select(surveys.columns))


def merge_duplicate_questions(store: Store) -> DataFrame:
    """Merge questions that say the same into the one with the smallest id, in the question
    bank, the bridge, form definitions, answers and analyses.

    Returns a row per question as it was before: id_pergunta, id_mantido and
    respostas_movidas, the answers that changed their question. References to questions that
    the bank lacks stay. The new versions are written before any is committed, and a second
    run finds nothing to merge.
    """
    kept = materialize(kept_questions(store.read(QUESTION)))
    moved = kept.where("id_pergunta <> id_mantido")
    answers = store.read(ANSWER)
    counts = (answers.join(moved, "id_pergunta", "left_semi").groupBy("id_pergunta")
              .agg(F.count_distinct("id_resposta").alias("respostas_movidas")))
    report = materialize(kept.join(counts, "id_pergunta", "left").fillna(0, ["respostas_movidas"]))
    frames = {BRIDGE: _renamed(store.read(BRIDGE), moved).distinct()}
    if not moved.isEmpty():
        questions = store.read(QUESTION)
        frames |= {ANSWER: _renamed(answers, moved), ANALYSIS: _renamed(store.read(ANALYSIS), moved),
                   SURVEY: _renamed_forms(store.read(SURVEY), moved), QUESTION: questions.join(moved, "id_pergunta", "left_anti")}
    store.replace_many(frames)
    return report


def merge_duplicate_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the question bank of a store that starts from the given tables."""
    store = open_store(spark, scratch_path(spark, "store"), tables_dir, [QUESTION, SURVEY, BRIDGE, ANSWER, ANALYSIS])
    return merge_duplicate_questions(store)


#: The kept question of each one, and the answers that move to it.
MERGE_DUPLICATE_QUESTIONS_SQL = r"""
WITH squeezed AS (
  SELECT id_pergunta, trim(regexp_replace(lower(texto_pergunta), '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS texto,
         trim(regexp_replace(lower(tipo_pergunta), '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS tipo
  FROM pergunta),
kept AS (SELECT id_pergunta, CASE WHEN texto <> '' THEN min(id_pergunta) OVER (PARTITION BY texto, tipo) ELSE id_pergunta END AS id_mantido
         FROM squeezed)
SELECT id_pergunta, id_mantido,
       CAST(CASE WHEN id_pergunta = id_mantido THEN 0
                 ELSE (SELECT count(DISTINCT id_resposta) FROM resposta r WHERE r.id_pergunta = kept.id_pergunta) END AS BIGINT) AS respostas_movidas
FROM kept
"""
