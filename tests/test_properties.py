"""Property tests: the analysis row rules against a plain-Python statement on
generated rows, idempotence of the automatic fixes, and independence from how the
rows are partitioned."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import frame
from opinara.plans import writes
from opinara.schemas import ANALYSIS

NOW = dt.datetime(2027, 1, 1)
LABELS = ["Positivo", "Negativo", "Neutro", "Indefinido", "positivo", " Neutro", "Misto", "", None]
REASONS = [None, "", "   ", "\t", "insulto", " x "]
SCORES = [None, Decimal("-0.0001"), Decimal("0.0000"), Decimal("0.5000"), Decimal("1.0000"), Decimal("1.0001")]

rows = st.lists(st.fixed_dictionaries({
    "sentimento_classificado": st.sampled_from(LABELS),
    "ofensiva": st.sampled_from([True, False, None]),
    "motivo_ofensivo": st.sampled_from(REASONS),
    "score": st.sampled_from(SCORES),
    "data_analise": st.sampled_from([None, dt.datetime(2024, 5, 1, 12, 0)]),
}), min_size=1, max_size=40)


def expected_reason(r):
    if r["sentimento_classificado"] not in ("Positivo", "Negativo", "Neutro", "Indefinido"):
        return "BAD_LABEL"
    if r["ofensiva"] is True and (r["motivo_ofensivo"] is None or r["motivo_ofensivo"].strip(" ") == ""):
        return "MISSING_REASON"
    if r["score"] is None or r["score"] < 0 or r["score"] > 1:
        return "BAD_SCORE"
    return None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_row_rules_match_plain_statement(spark, generated):
    data = [dict(r, id=i) for i, r in enumerate(generated)]
    df = frame(spark, ANALYSIS, data)
    out = {r["id"]: r for r in writes.validate_analyses(df.repartition(3), NOW).collect()}
    assert len(out) == len(data)
    for r in data:
        got = out[r["id"]]
        assert got["motivo"] == expected_reason(r)
        assert got["motivo_ofensivo"] == (r["motivo_ofensivo"] if r["ofensiva"] is True else None)
        assert got["data_analise"] == (r["data_analise"] or NOW)
    # Applying the fixes again changes nothing.
    fixed = df.drop("motivo_ofensivo", "data_analise").join(
        writes.validate_analyses(df, NOW).select("id", "motivo_ofensivo", "data_analise"), "id")
    again = {r["id"]: (r["motivo_ofensivo"], r["data_analise"])
             for r in writes.validate_analyses(fixed, NOW).collect()}
    assert again == {k: (v["motivo_ofensivo"], v["data_analise"]) for k, v in out.items()}
