"""The write rules stated as plain SQL (DuckDB dialect) over views named like the tables.

Tests run these statements in DuckDB and compare them with the Spark jobs of
:mod:`opinara.plans.writes`. The statements are generated from the same schema
registry (limits, keys, label domains), with the rule logic written out per rule.
"""

from __future__ import annotations

from opinara.operators.rules import RULE_ORDER
from opinara.plans.analytics import _duck_strip
from opinara.schemas import (
    ANALYSIS,
    ANALYSIS_LABELS,
    ANSWER,
    BRIDGE,
    FOREIGN_KEYS,
    KEYS,
    LIMITS,
    QUESTION,
    STORED_TABLES,
    SURVEY,
    TRAINING,
    TRAINING_LABELS,
    columns,
)

NOW = "TIMESTAMP '2027-01-01 00:00:00'"


def _in_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _too_long(table: str) -> str:
    return " OR ".join(f"(length({c}) > {n} AND rtrim(substr({c}, {n + 1})) <> '')"
                       for c, n in LIMITS[table].items())


def _rule(table: str, code: str) -> str:
    keys = KEYS[table]
    if code == "TOO_LONG":
        return _too_long(table)
    if code == "BAD_LABEL":
        col, allowed = (("sentimento_classificado", ANALYSIS_LABELS) if table == ANALYSIS
                        else ("classificada_como_sentimento", TRAINING_LABELS))
        return f"{col} IS NULL OR {col} NOT IN ({_in_list(allowed)})"
    if code == "MISSING_REASON":
        return "ofensiva AND (motivo_ofensivo IS NULL OR rtrim(motivo_ofensivo) = '')"
    if code == "BAD_SCORE":
        return "score IS NULL OR score < 0 OR score > 1"
    if code == "NULL_KEY":
        return " OR ".join(f"{k} IS NULL" for k in keys)
    if code == "DUPLICATE_KEY":
        return "_n > 1"
    if code == "ORPHAN":
        parts = []
        for c, parent in FOREIGN_KEYS[table].items():
            pk = KEYS[parent][0]
            parts.append(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {parent}))")
        return " OR ".join(parts)
    raise ValueError(code)


def judged_sql(table: str) -> str:
    """Every row of ``table`` with its first failing rule in ``motivo``."""
    whens = " ".join(f"WHEN {_rule(table, code)} THEN '{code}'" for code in RULE_ORDER[table])
    keys = ", ".join(KEYS[table])
    return (f"SELECT *, CASE {whens} END AS motivo "
            f"FROM (SELECT *, count(*) OVER (PARTITION BY {keys}) AS _n FROM {table})")


def _fixed(table: str, c: str) -> str:
    n = LIMITS.get(table, {}).get(c)
    expr = f"CASE WHEN length({c}) > {n} THEN substr({c}, 1, {n}) ELSE {c} END" if n else c
    if table == ANALYSIS and c == "motivo_ofensivo":
        expr = f"CASE WHEN ofensiva THEN {expr} END"
    if table == ANALYSIS and c == "data_analise":
        expr = f"coalesce(data_analise, {NOW})"
    if table == TRAINING and c == "data_classificacao":
        expr = NOW
    return f"{expr} AS {c}"


def accepted_sql(table: str) -> str:
    cols = ", ".join(_fixed(table, c) for c in columns(table))
    return f"SELECT {cols} FROM ({judged_sql(table)}) WHERE motivo IS NULL"


APPEND_SURVEYS_SQL = accepted_sql(SURVEY)
APPEND_QUESTIONS_SQL = accepted_sql(QUESTION)
APPEND_BRIDGE_SQL = accepted_sql(BRIDGE)
APPEND_ANSWERS_SQL = accepted_sql(ANSWER)
APPEND_ANALYSES_SQL = accepted_sql(ANALYSIS)
APPEND_TRAINING_LABELS_SQL = accepted_sql(TRAINING)

REJECTION_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, motivo, CAST(count(*) AS BIGINT) AS linhas FROM ({judged_sql(t)}) "
    f"WHERE motivo IS NOT NULL GROUP BY motivo" for t in STORED_TABLES)

CHECK_PRIMARY_KEY_SQL = f"""
SELECT 'resposta' AS tabela, id_resposta AS id_a, CAST(NULL AS BIGINT) AS id_b,
       CASE WHEN {_rule(ANSWER, 'NULL_KEY')} THEN 'NULL_KEY' WHEN _n > 1 THEN 'DUPLICATE_KEY' END AS motivo
FROM (SELECT *, count(*) OVER (PARTITION BY id_resposta) AS _n FROM resposta)
UNION ALL
SELECT 'contem', id_avaliacao, id_pergunta,
       CASE WHEN {_rule(BRIDGE, 'NULL_KEY')} THEN 'NULL_KEY' WHEN _n > 1 THEN 'DUPLICATE_KEY' END
FROM (SELECT *, count(*) OVER (PARTITION BY id_avaliacao, id_pergunta) AS _n FROM contem)
"""

CHECK_FOREIGN_KEYS_SQL = f"""
SELECT 'resposta' AS tabela, id_resposta AS id_a, CAST(NULL AS BIGINT) AS id_b,
       CASE WHEN {_rule(ANSWER, 'ORPHAN')} THEN 'ORPHAN' END AS motivo FROM resposta
UNION ALL
SELECT 'contem', id_avaliacao, id_pergunta, CASE WHEN {_rule(BRIDGE, 'ORPHAN')} THEN 'ORPHAN' END FROM contem
"""


def _limit_cells() -> str:
    parts = []
    for table, limits in LIMITS.items():
        first = columns(table)[0]
        for c, n in limits.items():
            parts.append(f"SELECT '{table}' AS tabela, {first} AS id, '{c}' AS coluna, {c} AS v, {n} AS n FROM {table}")
    return " UNION ALL ".join(parts)


CHECK_COLUMN_LIMITS_SQL = f"""
WITH cells AS ({_limit_cells()})
SELECT tabela, id, coluna,
       CASE WHEN rtrim(substr(v, n + 1)) = '' THEN 'TRUNCATED' ELSE 'TOO_LONG' END AS acao,
       CASE WHEN rtrim(substr(v, n + 1)) = '' THEN substr(v, 1, n) END AS valor
FROM cells WHERE v IS NOT NULL AND length(v) > n
"""

CHECK_ANALYSIS_LABEL_SQL = (f"SELECT id, CASE WHEN {_rule(ANALYSIS, 'BAD_LABEL')} THEN 'BAD_LABEL' END AS motivo "
                            f"FROM frases_analisadas")
CHECK_OFFENSE_REASON_SQL = (f"SELECT id, CASE WHEN {_rule(ANALYSIS, 'MISSING_REASON')} THEN 'MISSING_REASON' END "
                            f"AS motivo FROM frases_analisadas")
CLEAR_OFFENSE_REASON_SQL = ("SELECT id, ofensiva, CASE WHEN ofensiva THEN motivo_ofensivo END AS motivo_ofensivo "
                            "FROM frases_analisadas")
CHECK_SCORE_RANGE_SQL = (f"SELECT id, CASE WHEN {_rule(ANALYSIS, 'BAD_SCORE')} THEN 'BAD_SCORE' END AS motivo "
                         f"FROM frases_analisadas")
DEFAULT_ANALYSIS_TIME_SQL = f"SELECT id, coalesce(data_analise, {NOW}) AS data_analise FROM frases_analisadas"
CHECK_TRAINING_LABEL_SQL = (f"SELECT id, CASE WHEN {_rule(TRAINING, 'BAD_LABEL')} THEN 'BAD_LABEL' END AS motivo "
                            f"FROM treinamento_sentimento")
STAMP_TRAINING_TIME_SQL = f"SELECT id, {NOW} AS data_classificacao FROM treinamento_sentimento"

VALIDATE_ANALYSES_SQL = f"""
SELECT id,
       CASE WHEN {_rule(ANALYSIS, 'BAD_LABEL')} THEN 'BAD_LABEL'
            WHEN {_rule(ANALYSIS, 'MISSING_REASON')} THEN 'MISSING_REASON'
            WHEN {_rule(ANALYSIS, 'BAD_SCORE')} THEN 'BAD_SCORE' END AS motivo,
       CASE WHEN ofensiva THEN motivo_ofensivo END AS motivo_ofensivo,
       coalesce(data_analise, {NOW}) AS data_analise
FROM frases_analisadas
"""

ASSIGN_IDS_SQL = """
SELECT id_resposta AS id_resposta_original,
       CAST(row_number() OVER (ORDER BY data_hr_registro ASC NULLS FIRST, id_resposta) AS BIGINT) AS novo_id
FROM resposta
"""


def _canonical(col: str, labels: list[str]) -> str:
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in labels)
    return f"CASE lower({_duck_strip(col)}) {whens} END"


UPDATE_ANALYSES_SQL = f"""
WITH x AS (SELECT *, {_canonical('sentimento_classificado', ANALYSIS_LABELS)} AS canon FROM frases_analisadas),
y AS (SELECT *, coalesce(canon IS NOT NULL AND sentimento_classificado <> canon, false) AS hit FROM x),
z AS (SELECT *, CASE WHEN hit THEN CASE WHEN {_rule(ANALYSIS, 'MISSING_REASON')} THEN 'MISSING_REASON'
                                         WHEN {_rule(ANALYSIS, 'BAD_SCORE')} THEN 'BAD_SCORE' END END AS motivo FROM y)
SELECT id,
       CASE WHEN hit AND motivo IS NULL THEN canon ELSE sentimento_classificado END AS sentimento_classificado,
       CASE WHEN hit AND motivo IS NULL THEN CASE WHEN ofensiva THEN motivo_ofensivo END
            ELSE motivo_ofensivo END AS motivo_ofensivo,
       CASE WHEN hit AND motivo IS NULL THEN coalesce(data_analise, {NOW}) ELSE data_analise END AS data_analise
FROM z
"""

UPDATE_TRAINING_LABELS_SQL = f"""
WITH x AS (SELECT *, {_canonical('classificada_como_sentimento', TRAINING_LABELS)} AS canon
           FROM treinamento_sentimento),
y AS (SELECT *, coalesce(canon IS NOT NULL AND classificada_como_sentimento <> canon, false) AS hit FROM x)
SELECT id, CASE WHEN hit THEN canon ELSE classificada_como_sentimento END AS classificada_como_sentimento,
       CASE WHEN hit THEN {NOW} ELSE data_classificacao END AS data_classificacao
FROM y
"""

DELETE_ROWS_SQL = """
WITH refs_a AS (SELECT id_avaliacao AS id FROM resposta WHERE id_avaliacao IS NOT NULL
                UNION ALL SELECT id_avaliacao FROM contem),
refs_p AS (SELECT id_pergunta AS id FROM resposta WHERE id_pergunta IS NOT NULL
           UNION ALL SELECT id_pergunta FROM contem),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE id_avaliacao IN (SELECT id FROM refs_a)) AS r
      FROM avaliacao WHERE periodo < 202302),
d AS (SELECT count(*) AS n FROM pergunta WHERE id_pergunta NOT IN (SELECT id FROM refs_p))
SELECT 'a' AS pedido,
       CASE WHEN EXISTS (SELECT 1 FROM frases_analisadas WHERE score > 1) THEN 'REFUSED' ELSE 'NOTHING' END
         AS resultado, CAST(0 AS BIGINT) AS linhas
UNION ALL
SELECT 'b', CASE WHEN EXISTS (SELECT 1 FROM frases_analisadas WHERE id = -1) THEN 'REFUSED' ELSE 'NOTHING' END, 0
UNION ALL
SELECT 'c', CASE WHEN r > 0 THEN 'REFUSED' WHEN n = 0 THEN 'NOTHING' ELSE 'DELETED' END,
       CASE WHEN r > 0 THEN 0 ELSE n END FROM c
UNION ALL
SELECT 'd', CASE WHEN n = 0 THEN 'NOTHING' ELSE 'DELETED' END, n FROM d
"""

UPSERT_ANALYSES_SQL = """
SELECT id_resposta, modelo_utilizado, id, sentimento_classificado, score, data_analise FROM (
  SELECT *, row_number() OVER (PARTITION BY id_resposta, modelo_utilizado
                               ORDER BY data_analise DESC NULLS LAST, id DESC) AS rn
  FROM frases_analisadas WHERE id_resposta IS NOT NULL) WHERE rn = 1
"""

DEDUPLICATE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, (SELECT CAST(count(*) AS BIGINT) FROM {t}) AS linhas_antes, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t})) AS linhas_depois"
    for t in (ANSWER, ANALYSIS, TRAINING, BRIDGE))
