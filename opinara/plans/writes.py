"""Guarded writes: appends, updates, deletes and merges under the write rules.

Every write judges its batch as a whole (see :mod:`opinara.operators.rules`),
materialises the judged batch once so counting failures and writing see the same
rows, and then either refuses the whole write (``on_error="raise"``, the source's
behaviour) or writes accepted rows to the table and rejected rows, with their
reason code, to the table's quarantine (``on_error="quarantine"``). Tables live in a
:class:`~opinara.sources.store.Store`; rewrites commit a new version and never
overwrite the files being read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinara.functions import strip_ws, wall_clock
from opinara.operators.ids import assign_ids
from opinara.operators.rules import (
    bad_label,
    bad_score,
    cleared_offense_reason,
    column_limit_findings,
    cut_to_limits,
    defaulted_analysis_time,
    first_reason,
    flag_duplicate_keys,
    flag_orphans,
    judge_batch,
    missing_offense_reason,
    null_key,
    parent_references,
    row_rules,
    stamp_accepted,
    too_long,
)
from opinara.plans.analytics import latest_per_answer_model
from opinara.schemas import (
    ANALYSIS,
    ANALYSIS_LABELS,
    ANSWER,
    BRIDGE,
    FOREIGN_KEYS,
    KEYS,
    LIMITS,
    QUESTION,
    SCHEMAS,
    STORED_TABLES,
    SURVEY,
    TRAINING,
    TRAINING_LABELS,
)
from opinara.session import materialize, scratch_path
from opinara.sources.store import Store, open_store
from opinara.sources.tables import Tables, conform, load_tables

WRITE_NOW = dt.datetime(2027, 1, 1, 0, 0, 0)


class WriteRejected(RuntimeError):
    """A strict write found failing rows and wrote nothing."""

    def __init__(self, table: str, reasons: Mapping[str, int]):
        self.table = table
        self.reasons = dict(reasons)
        super().__init__(f"write to {table} refused: {self.reasons}")


def quarantine_table(table: str) -> str:
    return f"{table}_quarentena"


@dataclass
class WriteResult:
    table: str
    accepted: int
    rejected: int
    reasons: dict[str, int]


def stored_parents(store: Store, table: str) -> dict[str, DataFrame]:
    return {parent: store.read(parent) for parent in set(FOREIGN_KEYS.get(table, {}).values())}


def append_rows(store: Store, table: str, batch: DataFrame, now: dt.datetime, on_error: str = "raise",
                parents: Mapping[str, DataFrame] | None = None) -> WriteResult:
    """Append ``batch`` to ``table`` after all of its write rules.

    Keys already stored count as duplicates; parents default to the stored parent
    tables. With ``on_error="raise"`` any failing row refuses the whole batch.
    """
    if on_error not in ("raise", "quarantine"):
        raise ValueError("on_error must be 'raise' or 'quarantine'")
    batch = conform(batch, table)
    stored_keys = store.read(table).select(*KEYS[table]) if store.has_table(table) else None
    if FOREIGN_KEYS.get(table) and parents is None:
        parents = stored_parents(store, table)
    judged = materialize(judge_batch(table, batch, now, stored_keys, parents))
    by_reason = {r["motivo"]: r["count"] for r in judged.groupBy("motivo").count().collect()}
    total = sum(by_reason.values())
    reasons = {k: v for k, v in by_reason.items() if k is not None}
    rejected = sum(reasons.values())
    if rejected and on_error == "raise":
        raise WriteRejected(table, reasons)
    accepted_rows = stamp_accepted(judged.where(F.col("motivo").isNull()).drop("motivo"), table, now)
    store.append(table, conform(accepted_rows, table))
    if rejected:
        store.append(quarantine_table(table),
                     judged.where(F.col("motivo").isNotNull()).withColumn("tabela", F.lit(table)))
    return WriteResult(table, total - rejected, rejected, reasons)


def update_rows(store: Store, table: str, where: Column, assignments: Mapping[str, Column], now: dt.datetime,
                on_error: str = "quarantine") -> tuple[DataFrame, WriteResult]:
    """Update the rows matching ``where`` and commit the new table version.

    The new version of each matching row goes through the table's row rules, and through
    the limits and references of the columns assigned; passing rows get the automatic
    fixes; failing rows keep their stored version, and their new values go to the
    quarantine with the reason. Rows not matching are kept exactly, even when invalid. The
    rewrite is one projection over the table (with a join only where a reference is
    assigned), and it is written as a new version, so the version being read is never
    overwritten.
    Returns the failing rows (key columns and ``motivo``) and the counts.
    """
    for c in assignments:
        if c in KEYS[table]:
            raise ValueError("key columns cannot be updated")
    current = store.read(table)
    hit = F.coalesce(where, F.lit(False))
    new_values = current.select(*[assignments[c].alias(c) if c in assignments else F.col(c)
                                  for c in current.columns], hit.alias("_hit"),
                                *[F.col(c).alias(f"_old_{c}") for c in current.columns])
    references = {c: keys for c, keys in parent_references(table, stored_parents(store, table)).items() if c in assignments}
    rules = [("TOO_LONG", too_long(table, assignments)), *row_rules(table), ("ORPHAN", F.col("_orphan"))]
    judged = flag_orphans(new_values, references).withColumn("motivo", F.when(F.col("_hit"), first_reason(rules)))
    fixed = _fix_updated(cut_to_limits(judged, table), table, now)
    passed = F.col("_hit") & F.col("motivo").isNull()
    final = fixed.select(*[F.when(passed, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c)
                           for c in current.columns])
    failures = judged.where(F.col("motivo").isNotNull()).select(*KEYS[table], "motivo")
    by_reason = {r["motivo"]: r["count"] for r in judged.where(F.col("_hit")).groupBy("motivo").count().collect()}
    changed = sum(by_reason.values())
    reasons = {k: v for k, v in by_reason.items() if k is not None}
    if reasons and on_error == "raise":
        raise WriteRejected(table, reasons)
    if reasons:
        store.append(quarantine_table(table), judged.where(F.col("motivo").isNotNull())
                     .select(*current.columns, "motivo", F.lit(table).alias("tabela")))
    store.replace(table, final)
    rejected = sum(reasons.values())
    return failures, WriteResult(table, changed - rejected, rejected, reasons)


def _fix_updated(df: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    if table == ANALYSIS:
        return (df.withColumn("motivo_ofensivo", cleared_offense_reason())
                .withColumn("data_analise", defaulted_analysis_time(now)))
    if table == TRAINING:
        return df.withColumn("data_classificacao", wall_clock(now))
    return df


# Children whose rows keep a survey or question alive (a referenced parent cannot go).
_CHILDREN = {SURVEY: [(ANSWER, "id_avaliacao"), (BRIDGE, "id_avaliacao")],
             QUESTION: [(ANSWER, "id_pergunta"), (BRIDGE, "id_pergunta")]}


def delete_rows(store: Store, table: str, where: Column | Callable[[DataFrame], DataFrame]) -> tuple[str, int]:
    """Delete rows matching ``where`` (a condition, or a function returning the rows to
    delete). Analyses can never be deleted: a request matching any analysis is
    REFUSED, one matching none is NOTHING. Surveys and questions still referenced by
    an answer or bridge row are REFUSED. Returns (DELETED|REFUSED|NOTHING, rows removed).
    """
    current = store.read(table)
    if callable(where):
        matched = where(current)
        remaining = current.join(matched.select(*KEYS[table]).distinct(), KEYS[table], "left_anti")
    else:
        cond = F.coalesce(where, F.lit(False))
        matched = current.where(cond)
        remaining = current.where(~cond)
    if table == ANALYSIS:
        return ("NOTHING", 0) if matched.isEmpty() else ("REFUSED", 0)
    for child, column in _CHILDREN.get(table, []):
        key = KEYS[table][0]
        refs = store.read(child).where(F.col(column).isNotNull()).select(F.col(column).alias(key))
        if not matched.join(refs, key, "left_semi").isEmpty():
            return "REFUSED", 0
    n = matched.count()
    if n == 0:
        return "NOTHING", 0
    store.replace(table, remaining)
    return "DELETED", n


def merge_latest(store: Store, state_table: str, batch: DataFrame) -> None:
    """Merge a batch of analyses into the current-state table (newest per answer and
    model) and commit the new state version."""
    cols = ["id", "id_resposta", "modelo_utilizado", "sentimento_classificado", "score", "data_analise"]
    state = store.read(state_table).select(*cols) if store.has_table(state_table) and store.segments(state_table) \
        else None
    rows = batch.select(*cols) if state is None else state.unionByName(batch.select(*cols))
    store.replace(state_table, latest_per_answer_model(rows))


# --- checks as reports ---------------------------------------------------------------

def _key_report(df: DataFrame, table: str, motivo: Column) -> DataFrame:
    keys = KEYS[table]
    id_b = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("bigint")
    return df.select(F.lit(table).alias("tabela"), F.col(keys[0]).alias("id_a"), id_b.alias("id_b"),
                     motivo.alias("motivo"))


def check_primary_key(batch: DataFrame, table: str, stored_keys: DataFrame | None = None) -> DataFrame:
    """NULL_KEY, DUPLICATE_KEY (every copy of a repeated or stored key) or NULL per row."""
    flagged = flag_duplicate_keys(batch, KEYS[table], stored_keys)
    motivo = (F.when(null_key(KEYS[table]), "NULL_KEY").when(F.col("_dup").isNotNull(), "DUPLICATE_KEY"))
    return _key_report(flagged, table, motivo)


def check_foreign_keys(batch: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """ORPHAN when a non-NULL reference has no parent row, else NULL."""
    flagged = flag_orphans(batch, parent_references(table, parents))
    return _key_report(flagged, table, F.when(F.col("_orphan"), "ORPHAN"))


def check_column_limits(t: Tables) -> DataFrame:
    parts = [column_limit_findings(t[table], table, SCHEMAS[table].fieldNames()[0]) for table in LIMITS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_analyses(analyses: DataFrame, now: dt.datetime) -> DataFrame:
    """Each analysis's first failing row rule and its values after the automatic fixes."""
    return analyses.select("id", first_reason(row_rules(ANALYSIS)).alias("motivo"),
                           cleared_offense_reason().alias("motivo_ofensivo"),
                           defaulted_analysis_time(now).alias("data_analise"))


def rejection_summary(t: Tables, now: dt.datetime = WRITE_NOW) -> DataFrame:
    """Stored rows per table and reason code that the write rules would reject, each
    table judged as one batch against its stored parents."""
    parts = []
    for table in STORED_TABLES:
        judged = judge_batch(table, t[table], now, None, {p: t[p] for p in (SURVEY, QUESTION)})
        parts.append(judged.where(F.col("motivo").isNotNull())
                     .groupBy(F.lit(table).alias("tabela"), "motivo").agg(F.count(F.lit(1)).alias("linhas")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- jobs ----------------------------------------------------------------------------

def check_primary_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return check_primary_key(t.resposta, ANSWER).unionByName(check_primary_key(t.contem, BRIDGE))


def check_foreign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    parents = {SURVEY: t.avaliacao, QUESTION: t.pergunta}
    return check_foreign_keys(t.resposta, ANSWER, parents).unionByName(check_foreign_keys(t.contem, BRIDGE, parents))


def check_column_limits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_column_limits(load_tables(spark, tables_dir))


def check_analysis_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fa = load_tables(spark, tables_dir).frases_analisadas
    return fa.select("id", F.when(bad_label("sentimento_classificado", ANALYSIS_LABELS), "BAD_LABEL").alias("motivo"))


def check_offense_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fa = load_tables(spark, tables_dir).frases_analisadas
    return fa.select("id", F.when(missing_offense_reason(), "MISSING_REASON").alias("motivo"))


def clear_offense_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fa = load_tables(spark, tables_dir).frases_analisadas
    return fa.select("id", "ofensiva", cleared_offense_reason().alias("motivo_ofensivo"))


def check_score_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fa = load_tables(spark, tables_dir).frases_analisadas
    return fa.select("id", F.when(bad_score(), "BAD_SCORE").alias("motivo"))


def default_analysis_time_job(spark: SparkSession, tables_dir: str, now: dt.datetime = WRITE_NOW) -> DataFrame:
    fa = load_tables(spark, tables_dir).frases_analisadas
    return fa.select("id", defaulted_analysis_time(now).alias("data_analise"))


def check_training_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tr = load_tables(spark, tables_dir).treinamento_sentimento
    return tr.select("id", F.when(bad_label("classificada_como_sentimento", TRAINING_LABELS), "BAD_LABEL")
                     .alias("motivo"))


def stamp_training_time_job(spark: SparkSession, tables_dir: str, now: dt.datetime = WRITE_NOW) -> DataFrame:
    tr = load_tables(spark, tables_dir).treinamento_sentimento
    return tr.select("id", wall_clock(now).alias("data_classificacao"))


def validate_analyses_job(spark: SparkSession, tables_dir: str, now: dt.datetime = WRITE_NOW) -> DataFrame:
    return validate_analyses(load_tables(spark, tables_dir).frases_analisadas, now)


def assign_ids_job(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """Treat every answer row as new and number them by answer time (NULL first),
    then original id."""
    r = load_tables(spark, tables_dir).resposta.select(F.col("id_resposta").alias("id_resposta_original"),
                                                       "data_hr_registro")
    numbered = assign_ids(r, "novo_id", start,
                          [F.asc_nulls_first("data_hr_registro"), F.asc("id_resposta_original")])
    return numbered.select("id_resposta_original", "novo_id")


def _append_job(spark: SparkSession, tables_dir: str, table: str, now: dt.datetime) -> DataFrame:
    t = load_tables(spark, tables_dir)
    store = open_store(spark, scratch_path(spark, "store"), None, [table])
    parents = {SURVEY: t.avaliacao, QUESTION: t.pergunta} if FOREIGN_KEYS.get(table) else None
    append_rows(store, table, t[table], now, on_error="quarantine", parents=parents)
    return store.read(table)


def append_analyses_job(spark: SparkSession, tables_dir: str, now: dt.datetime = WRITE_NOW) -> DataFrame:
    return _append_job(spark, tables_dir, ANALYSIS, now)


def append_answers_job(spark: SparkSession, tables_dir: str, now: dt.datetime = WRITE_NOW) -> DataFrame:
    return _append_job(spark, tables_dir, ANSWER, now)


def append_surveys_job(spark: SparkSession, tables_dir: str, now: dt.datetime = WRITE_NOW) -> DataFrame:
    return _append_job(spark, tables_dir, SURVEY, now)


def append_questions_job(spark: SparkSession, tables_dir: str, now: dt.datetime = WRITE_NOW) -> DataFrame:
    return _append_job(spark, tables_dir, QUESTION, now)


def append_bridge_job(spark: SparkSession, tables_dir: str, now: dt.datetime = WRITE_NOW) -> DataFrame:
    return _append_job(spark, tables_dir, BRIDGE, now)


def append_training_labels_job(spark: SparkSession, tables_dir: str, now: dt.datetime = WRITE_NOW) -> DataFrame:
    return _append_job(spark, tables_dir, TRAINING, now)


def canonical_label(c: Column, labels: list[str]) -> Column:
    """The canonical spelling of a label written in another case or with padding."""
    norm = F.lower(strip_ws(c))
    out = F.lit(None).cast("string")
    for label in reversed(labels):
        out = F.when(norm == label.lower(), F.lit(label)).otherwise(out)
    return out


def relabel_condition(c: Column, labels: list[str]) -> Column:
    canon = canonical_label(c, labels)
    return canon.isNotNull() & (c != canon)


def update_analyses_job(spark: SparkSession, tables_dir: str, now: dt.datetime = WRITE_NOW) -> DataFrame:
    """Fix the spelling of analysis labels, re-checking the changed rows."""
    store = open_store(spark, scratch_path(spark, "store"), tables_dir, [ANALYSIS])
    label = F.col("sentimento_classificado")
    update_rows(store, ANALYSIS, relabel_condition(label, ANALYSIS_LABELS),
                {"sentimento_classificado": canonical_label(label, ANALYSIS_LABELS)}, now)
    return store.read(ANALYSIS).select("id", "sentimento_classificado", "motivo_ofensivo", "data_analise")


def update_training_labels_job(spark: SparkSession, tables_dir: str, now: dt.datetime = WRITE_NOW) -> DataFrame:
    """Fix the spelling of hand labels and restamp the changed examples."""
    store = open_store(spark, scratch_path(spark, "store"), tables_dir, [TRAINING])
    label = F.col("classificada_como_sentimento")
    update_rows(store, TRAINING, relabel_condition(label, TRAINING_LABELS),
                {"classificada_como_sentimento": canonical_label(label, TRAINING_LABELS)}, now)
    return store.read(TRAINING).select("id", "classificada_como_sentimento", "data_classificacao")


def delete_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four delete requests, each on the tables as given: analyses scoring above 1,
    analysis -1, surveys before period 202302, and questions nothing references."""
    def unreferenced(store: Store) -> Callable[[DataFrame], DataFrame]:
        return lambda questions: questions.join(_referenced_questions(store), "id_pergunta", "left_anti")

    requests = [
        ("a", ANALYSIS, lambda store: F.col("score") > F.lit(1)),
        ("b", ANALYSIS, lambda store: F.col("id") == F.lit(-1)),
        ("c", SURVEY, lambda store: F.col("periodo") < F.lit(202302)),
        ("d", QUESTION, unreferenced),
    ]
    results = []
    for name, table, condition in requests:
        store = open_store(spark, scratch_path(spark, "store"), tables_dir, STORED_TABLES)
        outcome, n = delete_rows(store, table, condition(store))
        results.append((name, outcome, n))
    return spark.createDataFrame(results, "pedido string, resultado string, linhas bigint")


def _referenced_questions(store: Store) -> DataFrame:
    return (store.read(BRIDGE).select("id_pergunta")
            .unionByName(store.read(ANSWER).where(F.col("id_pergunta").isNotNull()).select("id_pergunta")))


def upsert_analyses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the analyses into the newest-per-answer-and-model state, batch by batch.

    Analyses arrive in batches by calendar day of analysis time (NULL times last). The
    merge is associative and commutative, so the day batches of a year are merged in
    one commit; the state is committed after each year and after the NULL batch.
    """
    fa = load_tables(spark, tables_dir).frases_analisadas
    store = open_store(spark, scratch_path(spark, "store"), None, [])
    years = sorted(r[0] for r in fa.where(F.col("data_analise").isNotNull())
                   .select(F.year("data_analise")).distinct().collect())
    for year in years:
        merge_latest(store, "estado_analises", fa.where(F.year("data_analise") == year))
    merge_latest(store, "estado_analises", fa.where(F.col("data_analise").isNull()))
    return store.read("estado_analises").select("id_resposta", "modelo_utilizado", "id",
                                                "sentimento_classificado", "score", "data_analise")


def deduplicate_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one copy of every distinct row of the fact and bridge tables."""
    store = open_store(spark, scratch_path(spark, "store"), tables_dir, [])
    rows = []
    for table in (ANSWER, ANALYSIS, TRAINING, BRIDGE):
        df = load_tables(spark, tables_dir)[table]
        store.replace(table, df.distinct())
        rows.append((table, df.count(), store.read(table).count()))
    return spark.createDataFrame(rows, "tabela string, linhas_antes bigint, linhas_depois bigint")


def rejection_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejection_summary(load_tables(spark, tables_dir))
