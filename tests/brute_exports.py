"""A plain-Python statement of the export parsing rules, written independently of the
Spark code, used as the expected result in tests."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from opinara.schemas import ALIASES, SCHEMAS, columns, required_columns

NULLS = {"", "null", "none", "na", "n/a"}


def text_of(raw: bytes) -> str:
    t = raw.decode("utf-8", "replace")
    if t.startswith("\ufeff"):
        t = t[1:]
    return t.replace("\r\n", "\n").replace("\r", "\n")


def is_html(raw: bytes) -> bool:
    t = raw.decode("utf-8", "replace")
    return "<!DOCTYPE html>" in t or "<html" in t.lower()


def delimiter(raw: bytes) -> str:
    first = re.split(r"[\n\r]", text_of(raw), maxsplit=1)[0]
    counts = {";": 0, ",": 0, "\t": 0}
    quoted = False
    for ch in first:
        if ch == '"':
            quoted = not quoted
        elif not quoted and ch in counts:
            counts[ch] += 1
    best = max(counts.values())
    if best == 0:
        return ","
    return next(d for d in (";", ",", "\t") if counts[d] == best)


def records(text: str, sep: str) -> list[list[str]]:
    out, rec, field = [], [], []
    quoted, was_quoted, i = False, False, 0
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                field.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                field.append(ch)
        elif ch == '"' and not field and not was_quoted:
            quoted = was_quoted = True
        elif ch == sep:
            rec.append("".join(field))
            field, was_quoted = [], False
        elif ch == "\n":
            rec.append("".join(field))
            out.append(rec)
            rec, field, was_quoted = [], [], False
        else:
            field.append(ch)
        i += 1
    if field or rec or was_quoted:
        rec.append("".join(field))
        out.append(rec)
    return [[] if r == [""] else r for r in out[:1]] + [r for r in out[1:] if r != [""]]


def is_header_only(raw: bytes) -> bool:
    return len(records(text_of(raw), delimiter(raw))) == 1


def cells(raw: bytes) -> tuple[list[str], list[tuple[int, str, str | None, int]]]:
    recs = records(text_of(raw), delimiter(raw))
    if not recs:
        return [], []
    header, rows = recs[0], recs[1:]
    out = []
    for n, rec in enumerate(rows, start=1):
        for pos, name in enumerate(header):
            out.append((n, name, rec[pos] if pos < len(rec) else None, pos + 1))
    return header, out


def strip(v: str) -> str:
    return v.strip()


def normalized(v: str | None) -> str | None:
    if v is None:
        return None
    s = strip(v)
    return None if s.lower() in NULLS else s


def alias_value(table: str, header: list[str], rec: dict[int, str | None]) -> str | None:
    target, key = ALIASES[table]
    matches = [p for p, h in enumerate(header, start=1) if strip(h).lower().replace("_", "") == key]
    exact = [p for p in matches if header[p - 1] == target]
    for p in exact + [p for p in matches if p not in exact]:
        v = normalized(rec.get(p))
        if v is not None:
            return v
    return None


def missing_columns(table: str, header: list[str]) -> list[str]:
    names = {strip(h) for h in header}
    out = []
    for c in required_columns(table):
        if c in names:
            continue
        if table in ALIASES and ALIASES[table][0] == c and any(
                strip(h).lower().replace("_", "") == ALIASES[table][1] for h in header):
            continue
        out.append(c)
    return out


def typed(column: str, v: str | None) -> tuple[str | None, bool]:
    if v is None:
        return None, False
    kind = None
    for schema in SCHEMAS.values():
        if column in schema.fieldNames():
            kind = schema[column].dataType.simpleString()
    if kind in ("bigint", "int"):
        if re.fullmatch(r"[+-]?[0-9]+", v):
            n = int(v)
            limit = 2 ** 63 if kind == "bigint" else 2 ** 31
            if -limit <= n < limit:
                return str(n), False
        return None, True
    if kind == "boolean":
        low = v.lower()
        if low in ("true", "1"):
            return "true", False
        if low in ("false", "0"):
            return "false", False
        return None, True
    if kind == "decimal(10,4)":
        if re.fullmatch(r"[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)", v):
            try:
                d = Decimal(v.replace(",", ".")).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
            except InvalidOperation:
                return None, True
            if abs(d) < Decimal("1000000"):
                return f"{d:.4f}", False
        return None, True
    if kind == "timestamp_ntz":
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?", v)
        if m:
            try:
                base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return None, True
            micros = int((m.group(2) or ".0")[1:].ljust(6, "0"))
            return (base + dt.timedelta(microseconds=micros)).strftime("%Y-%m-%d %H:%M:%S.%f"), False
        return None, True
    return v, False


def coerced(table: str, raw: bytes) -> list[tuple[int, str, str | None, bool]]:
    header, flat = cells(raw)
    by_record: dict[int, dict[int, str | None]] = {}
    for n, _, v, pos in flat:
        by_record.setdefault(n, {})[pos] = v
    target = ALIASES.get(table, (None, None))[0]
    out = []
    for n, rec in by_record.items():
        for pos, h in enumerate(header, start=1):
            name = strip(h)
            if name in columns(table) and name != target:
                out.append((n, name) + typed(name, normalized(rec.get(pos))))
        has_header = target and any(strip(h).lower().replace("_", "") == ALIASES[table][1] for h in header)
        if has_header:
            out.append((n, target) + typed(target, alias_value(table, header, rec)))
    return out

