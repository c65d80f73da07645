"""Write rules as set-based checks over a batch DataFrame.

The source system enforced keys, references, length limits and row triggers one row
at a time, aborting the statement on the first failure. Here every rule is a column
expression or a join against key sets, a batch gets one reason code per row (the
first rule it breaks, in the source's order), and the caller decides whether any
failure aborts the write or only quarantines the failing rows.

Reason codes: BAD_TYPE, TOO_LONG, BAD_LABEL, MISSING_REASON, BAD_SCORE, NULL_KEY,
DUPLICATE_KEY, ORPHAN.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinara.functions import is_blank_spaces, is_true, wall_clock
from opinara.schemas import (
    ANALYSIS,
    ANALYSIS_LABELS,
    FOREIGN_KEYS,
    KEYS,
    LIMITS,
    SURVEY,
    QUESTION,
    ANSWER,
    BRIDGE,
    TRAINING,
    TRAINING_LABELS,
)

# --- length limits -------------------------------------------------------------------

def over_limit(c: str, n: int) -> Column:
    return F.col(c).isNotNull() & (F.length(c) > n)


def excess_is_spaces(c: str, n: int) -> Column:
    """Every character beyond the limit is a U+0020 space."""
    return F.rtrim(F.expr(f"substring({c}, {n + 1})")) == F.lit("")


def too_long(table: str, written: Iterable[str] | None = None) -> Column:
    """True when a limited column (of those ``written``, by default all) exceeds its limit
    with something other than spaces."""
    cond = F.lit(False)
    for c, n in LIMITS.get(table, {}).items():
        if written is None or c in written:
            cond = cond | (over_limit(c, n) & ~excess_is_spaces(c, n))
    return cond


def cut_to_limits(df: DataFrame, table: str) -> DataFrame:
    """Cut values that exceed their limit only by spaces (values over by anything else
    stay as they are; their rows fail TOO_LONG)."""
    limits = LIMITS.get(table, {})
    return df.select([
        F.when(over_limit(c, limits[c]) & excess_is_spaces(c, limits[c]), F.substring(c, 1, limits[c]))
        .otherwise(F.col(c)).alias(c) if c in limits else F.col(c)
        for c in df.columns])


def column_limit_findings(df: DataFrame, table: str, id_col: str) -> DataFrame:
    """One row per over-limit value: tabela, id, coluna, acao (TRUNCATED or TOO_LONG),
    valor (the cut value for TRUNCATED)."""
    limits = LIMITS.get(table, {})
    if not limits:
        return None
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(c).alias("v"), F.lit(n).alias("n"))
        for c, n in limits.items()]))
    exploded = df.select(F.col(id_col).cast("bigint").alias("id"), cells.alias("cell"))
    v, n = F.col("cell.v"), F.col("cell.n")
    fixable = F.rtrim(F.expr("substring(cell.v, cell.n + 1)")) == F.lit("")
    return (exploded.where(v.isNotNull() & (F.length(v) > n))
            .select(F.lit(table).alias("tabela"), "id", F.col("cell.coluna").alias("coluna"),
                    F.when(fixable, "TRUNCATED").otherwise("TOO_LONG").alias("acao"),
                    F.when(fixable, F.expr("substring(cell.v, 1, cell.n)")).alias("valor")))


# --- row rules -----------------------------------------------------------------------

def bad_label(c: str, allowed: Sequence[str]) -> Column:
    """Missing label, or not exactly one of the allowed values (case and spaces matter)."""
    return F.col(c).isNull() | ~F.col(c).isin(list(allowed))


def missing_offense_reason() -> Column:
    """Marked offensive (NULL is not) with no reason, or a reason of spaces only."""
    return is_true("ofensiva") & is_blank_spaces("motivo_ofensivo")


def bad_score() -> Column:
    return F.col("score").isNull() | (F.col("score") < F.lit(0)) | (F.col("score") > F.lit(1))


def cleared_offense_reason() -> Column:
    """The reason kept only for offensive analyses."""
    return F.when(is_true("ofensiva"), F.col("motivo_ofensivo"))


def defaulted_analysis_time(now: dt.datetime) -> Column:
    return F.coalesce(F.col("data_analise"), wall_clock(now))


def row_rules(table: str) -> list[tuple[str, Column]]:
    """The row-level rules of a table, in the order the source applied them."""
    if table == ANALYSIS:
        return [("BAD_LABEL", bad_label("sentimento_classificado", ANALYSIS_LABELS)),
                ("MISSING_REASON", missing_offense_reason()),
                ("BAD_SCORE", bad_score())]
    if table == TRAINING:
        return [("BAD_LABEL", bad_label("classificada_como_sentimento", TRAINING_LABELS))]
    return []


def apply_row_fixes(df: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """The automatic changes the source made to every written row."""
    if table == ANALYSIS:
        return (df.withColumn("motivo_ofensivo", cleared_offense_reason())
                .withColumn("data_analise", defaulted_analysis_time(now)))
    if table == TRAINING:
        return df.withColumn("data_classificacao", wall_clock(now))
    return df


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The code of the first rule that holds, else NULL."""
    out = F.lit(None).cast("string")
    for code, cond in reversed(list(rules)):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(out)
    return out


# --- keys and references --------------------------------------------------------------

def null_key(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def flag_duplicate_keys(batch: DataFrame, keys: Sequence[str], stored_keys: DataFrame | None,
                        flag: str = "_dup") -> DataFrame:
    """Mark rows whose key occurs in more than one batch row (every copy) or among the
    stored keys. Counting is a grouped aggregate, which combines map-side, so a key
    repeated a huge number of times is never gathered in one task. Stored keys are
    first cut down to those present in the batch (a semi-join), so the work follows
    the batch's size, not the table's."""
    keys = list(keys)
    non_null = batch
    for k in keys:
        non_null = non_null.where(F.col(k).isNotNull())
    counts = non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    dups = counts.where(F.col("_n") > 1).select(*keys)
    if stored_keys is not None:
        hits = stored_keys.select(*keys).join(counts.select(*keys), keys, "left_semi")
        dups = dups.unionByName(hits).distinct()
    return batch.join(dups.withColumn(flag, F.lit(True)), keys, "left")


def flag_orphans(batch: DataFrame, references: Mapping[str, DataFrame], flag: str = "_orphan") -> DataFrame:
    """Mark rows with a non-NULL reference that no parent row carries (NULL passes)."""
    out = batch
    conds = []
    for i, (col_name, parent_keys) in enumerate(references.items()):
        marker = f"_has_parent_{i}"
        parents = parent_keys.select(F.col(parent_keys.columns[0]).alias(col_name)).distinct()
        out = out.join(parents.withColumn(marker, F.lit(True)), col_name, "left")
        conds.append(F.col(col_name).isNotNull() & F.col(marker).isNull())
    cond = F.lit(False)
    for c in conds:
        cond = cond | c
    return out.withColumn(flag, cond)


def parent_references(table: str, parents: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """For each enforced reference of ``table``: child column -> parent key column."""
    refs = {}
    for child_col, parent_table in FOREIGN_KEYS.get(table, {}).items():
        parent_key = KEYS[parent_table][0]
        refs[child_col] = parents[parent_table].select(parent_key)
    return refs


# The order in which a table's rules are applied: limits, row rules, keys, references.
RULE_ORDER = {
    SURVEY: ["TOO_LONG", "NULL_KEY", "DUPLICATE_KEY"],
    QUESTION: ["TOO_LONG", "NULL_KEY", "DUPLICATE_KEY"],
    BRIDGE: ["NULL_KEY", "DUPLICATE_KEY", "ORPHAN"],
    ANSWER: ["NULL_KEY", "DUPLICATE_KEY", "ORPHAN"],
    ANALYSIS: ["TOO_LONG", "BAD_LABEL", "MISSING_REASON", "BAD_SCORE", "NULL_KEY", "DUPLICATE_KEY"],
    TRAINING: ["TOO_LONG", "BAD_LABEL", "NULL_KEY", "DUPLICATE_KEY"],
}


def judge_batch(table: str, batch: DataFrame, now: dt.datetime, stored_keys: DataFrame | None = None,
                parents: Mapping[str, DataFrame] | None = None,
                leading: Sequence[tuple[str, Column]] = (), keyed: bool = True) -> DataFrame:
    """Give every batch row the first rule it breaks (``motivo``, NULL when none) and
    apply the automatic fixes (space-only excess cut, reason cleared, times filled).

    ``stored_keys`` are the keys already in the table; ``parents`` maps parent table
    names to their rows (stored parents plus any accepted in the same run).
    ``leading`` rules run before all others (the loader's BAD_TYPE). Without ``keyed``
    the rows' keys are not judged: they replace stored rows, or get their keys later.
    """
    if keyed:
        flagged = flag_duplicate_keys(batch, KEYS[table], stored_keys)
    else:
        flagged = batch.withColumn("_dup", F.lit(None).cast("boolean"))
    if FOREIGN_KEYS.get(table):
        if parents is None:
            raise ValueError(f"checking {table} needs its parent tables")
        flagged = flag_orphans(flagged, parent_references(table, parents))
    else:
        flagged = flagged.withColumn("_orphan", F.lit(False))
    judged = flagged.withColumn("motivo", _table_reason(table, F.col("_dup").isNotNull(), F.col("_orphan"), leading, keyed))
    return _fixed(judged.drop("_dup", "_orphan"), table, now)


def _table_reason(table: str, duplicate: Column, orphan: Column, leading: Sequence[tuple[str, Column]],
                  keyed: bool = True) -> Column:
    """The first reason that applies, in the table's order of rules."""
    rules = {"TOO_LONG": too_long(table), "NULL_KEY": null_key(KEYS[table]) if keyed else F.lit(False),
             "DUPLICATE_KEY": duplicate, "ORPHAN": orphan, **dict(row_rules(table))}
    return first_reason([*leading, *((code, rules[code]) for code in RULE_ORDER[table])])


def _fixed(judged: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    cut = cut_to_limits(judged, table)
    return cut if table == TRAINING else apply_row_fixes(cut, table, now)


# --- files judged one after another ----------------------------------------------------

def arrival() -> Column:
    """When a record's file came: files are ordered by time received, then by path."""
    return F.struct(F.col("recebido_em").alias("em"), F.col("caminho").alias("de"))


def always() -> Column:
    """An arrival before that of any file (NULL sorts first), for rows already stored."""
    return F.struct(F.lit(None).cast("timestamp_ntz").alias("em"), F.lit(None).cast("string").alias("de"))


def judge_in_order_of_arrival(table: str, batch: DataFrame, now: dt.datetime, stored_keys: DataFrame,
                              parents: Mapping[str, DataFrame],
                              leading: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Judge the records of many files as if each file had been written before the next came.

    ``batch`` has ``caminho`` and ``recebido_em``; ``parents`` have their key and
    ``chegada``, the arrival of the file that brought them. A key repeated within a file
    fails in every copy; of copies in different files, the first that breaks no rule is
    accepted. References hold if the parent was there before the file. All files take
    the same few joins, however many there are.
    """
    keys = KEYS[table]
    flagged = flag_duplicate_keys(batch, [*keys, "caminho"], None, "_copy")
    orphan = F.lit(False)
    for i, (column, parent) in enumerate(FOREIGN_KEYS.get(table, {}).items()):
        since = f"_since_{i}"
        known = parents[parent].groupBy(F.col(KEYS[parent][0]).alias(column)).agg(F.min("chegada").alias(since))
        flagged = flagged.join(known, column, "left")
        orphan = orphan | (F.col(column).isNotNull() & ~F.coalesce(F.col(since) < arrival(), F.lit(False)))
    flagged = flagged.withColumn("_orphan", orphan)
    copied = F.col("_copy").isNotNull()
    sound = flagged.where(_table_reason(table, copied, F.col("_orphan"), leading).isNull())
    in_batch = batch.select(*keys).distinct()
    first = (sound.select(*keys, arrival().alias("_first"))
             .unionByName(stored_keys.join(in_batch, keys, "left_semi").select(*keys, always().alias("_first")))
             .groupBy(*keys).agg(F.min("_first").alias("_first")))
    duplicate = copied | F.coalesce(F.col("_first") < arrival(), F.lit(False))
    judged = flagged.join(first, keys, "left").withColumn("motivo", _table_reason(table, duplicate, F.col("_orphan"), leading))
    return _fixed(judged.select(*batch.columns, "motivo"), table, now)


def stamp_accepted(df: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Fixes applied only to rows that are written (the training time stamp)."""
    if table == TRAINING:
        return apply_row_fixes(df, table, now)
    return df
