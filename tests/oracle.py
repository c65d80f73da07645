"""Compare a Spark DataFrame with the rows DuckDB returns for an SQL statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["avaliacao", "pergunta", "contem", "resposta", "frases_analisadas",
          "treinamento_sentimento", "arquivos_exportados", "diretor", "autoria", "convite"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized(df.collect())
    exp = normalized(expected)
    if not ordered:
        got = sorted(got, key=repr)
        exp = sorted(exp, key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert a == b, (a, b)
