"""Schema registry: column types, keys, length limits, value domains and legacy aliases.

One place describes the six stored tables, so readers, casts, write rules and
reports all agree on the same declared types. Column and label names are the
Portuguese names used by the exports, which are the contract with existing data.
"""

from __future__ import annotations

from pyspark.sql import types as T

SURVEY = "avaliacao"
QUESTION = "pergunta"
BRIDGE = "contem"
ANSWER = "resposta"
ANALYSIS = "frases_analisadas"
TRAINING = "treinamento_sentimento"
EXPORTS = "arquivos_exportados"

ID = T.LongType()
TS = T.TimestampNTZType()
SCORE = T.DecimalType(10, 4)

SCHEMAS: dict[str, T.StructType] = {
    SURVEY: T.StructType([
        T.StructField("id_avaliacao", ID),
        T.StructField("periodo", T.IntegerType()),
        T.StructField("data_hr_registro", TS),
        T.StructField("id_diretor", ID),
        T.StructField("modelo_avaliacao", T.StringType()),
        T.StructField("status_avaliacao", T.StringType()),
        T.StructField("data_lancamento", TS),
    ]),
    QUESTION: T.StructType([
        T.StructField("id_pergunta", ID),
        T.StructField("texto_pergunta", T.StringType()),
        T.StructField("tipo_pergunta", T.StringType()),
        T.StructField("data_hr_registro", TS),
    ]),
    BRIDGE: T.StructType([
        T.StructField("id_avaliacao", ID),
        T.StructField("id_pergunta", ID),
    ]),
    ANSWER: T.StructType([
        T.StructField("id_resposta", ID),
        T.StructField("conteudo_resposta", T.StringType()),
        T.StructField("data_hr_registro", TS),
        T.StructField("id_avaliacao", ID),
        T.StructField("id_pergunta", ID),
    ]),
    ANALYSIS: T.StructType([
        T.StructField("id", ID),
        T.StructField("id_avaliacao", ID),
        T.StructField("contexto_pergunta", T.StringType()),
        T.StructField("conteudo_resposta", T.StringType()),
        T.StructField("modelo_utilizado", T.StringType()),
        T.StructField("sentimento_classificado", T.StringType()),
        T.StructField("ofensiva", T.BooleanType()),
        T.StructField("motivo_ofensivo", T.StringType()),
        T.StructField("score", SCORE),
        T.StructField("data_analise", TS),
        T.StructField("id_pergunta", ID),
        T.StructField("id_resposta", ID),
    ]),
    TRAINING: T.StructType([
        T.StructField("id", ID),
        T.StructField("contexto_pergunta", T.StringType()),
        T.StructField("conteudo_resposta", T.StringType()),
        T.StructField("classificada_como_sentimento", T.StringType()),
        T.StructField("observacao", T.StringType()),
        T.StructField("data_classificacao", TS),
    ]),
    EXPORTS: T.StructType([
        T.StructField("caminho", T.StringType()),
        T.StructField("tabela", T.StringType()),
        T.StructField("recebido_em", TS),
        T.StructField("conteudo", T.BinaryType()),
    ]),
}

# The six stored tables, parents before children (the order loads must follow).
STORED_TABLES = [SURVEY, QUESTION, BRIDGE, ANSWER, ANALYSIS, TRAINING]

# Primary key columns of each stored table.
KEYS: dict[str, list[str]] = {
    SURVEY: ["id_avaliacao"],
    QUESTION: ["id_pergunta"],
    BRIDGE: ["id_avaliacao", "id_pergunta"],
    ANSWER: ["id_resposta"],
    ANALYSIS: ["id"],
    TRAINING: ["id"],
}

# Enforced references: child column -> parent table. Answers and bridge rows only.
FOREIGN_KEYS: dict[str, dict[str, str]] = {
    BRIDGE: {"id_avaliacao": SURVEY, "id_pergunta": QUESTION},
    ANSWER: {"id_avaliacao": SURVEY, "id_pergunta": QUESTION},
}

# Declared character limits of text columns (VARCHAR(n) in the source DDL).
LIMITS: dict[str, dict[str, int]] = {
    SURVEY: {"status_avaliacao": 10},
    QUESTION: {"texto_pergunta": 255, "tipo_pergunta": 50},
    ANALYSIS: {
        "contexto_pergunta": 255,
        "modelo_utilizado": 100,
        "sentimento_classificado": 20,
        "motivo_ofensivo": 200,
    },
    TRAINING: {"classificada_como_sentimento": 20, "observacao": 255},
}

# Allowed sentiment labels of model analyses (case-sensitive).
ANALYSIS_LABELS = ["Positivo", "Negativo", "Neutro", "Indefinido"]
# Allowed labels of hand-labelled training examples (case-sensitive).
TRAINING_LABELS = ["Positivo", "Negativo", "Neutro", "A ser revisado"]
# The three labels that carry a sentiment (no "undefined", no "to review").
SENTIMENT_LABELS = ["Positivo", "Negativo", "Neutro"]
TO_REVIEW = "A ser revisado"

# Survey statuses after which a survey can no longer be published (compared ignoring case).
FINAL_STATUSES = ["fechada", "publicada"]
PUBLISHED = "publicada"

# Question types: open (free text) and closed (agreement scale).
OPEN_TYPE = "Aberta"
CLOSED_TYPE = "Fechada"

# The five agreement levels of closed answers, strongest agreement first.
AGREEMENT_LEVELS = ["Concordo totalmente", "Concordo", "Neutro", "Discordo", "Discordo totalmente"]

# Spellings that mean "no value" in exports, compared trimmed and ignoring case.
NULL_TOKENS = ["", "null", "none", "na", "n/a"]

# Legacy header names: table -> (target column, alias key). A header matches the key
# when, trimmed, lower-cased and stripped of underscores, it equals the key.
ALIASES: dict[str, tuple[str, str]] = {
    SURVEY: ("id_diretor", "iddiretor"),
    ANSWER: ("id_avaliacao", "idavaliacao"),
}


def columns(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()


def required_columns(table: str) -> list[str]:
    """Columns an export file must carry: all but a single-column id key."""
    key = KEYS[table]
    cols = columns(table)
    if len(key) == 1:
        return [c for c in cols if c != key[0]]
    return cols


def column_type(table: str, column: str) -> T.DataType:
    return SCHEMAS[table][column].dataType
