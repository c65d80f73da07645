"""Building small tables by hand for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from opinara.schemas import SCHEMAS, STORED_TABLES
from opinara.sources.tables import Tables

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def frame(spark, table, rows):
    """A DataFrame of ``table`` from dicts; missing columns are NULL."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[table])


def tables(spark, **rows) -> Tables:
    frames = {name: frame(spark, name, rows.get(name, [])) for name in STORED_TABLES}
    return Tables(spark, frames=frames)


def analysis(id, survey=1, question=1, answer=1, model="m1", label="Positivo", score="0.5000",
             offensive=False, reason=None, at=T0, text="texto", context="pergunta"):
    return {"id": id, "id_avaliacao": survey, "id_pergunta": question, "id_resposta": answer,
            "modelo_utilizado": model, "sentimento_classificado": label,
            "score": None if score is None else Decimal(score), "ofensiva": offensive,
            "motivo_ofensivo": reason, "data_analise": at, "conteudo_resposta": text,
            "contexto_pergunta": context}


def answer(id, survey=1, question=1, text="texto", at=T0):
    return {"id_resposta": id, "id_avaliacao": survey, "id_pergunta": question, "conteudo_resposta": text,
            "data_hr_registro": at}
