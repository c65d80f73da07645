"""Small relational building blocks used by many reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def once_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key.

    The fact tables promise that rows sharing a key are copies, so de-duplicating
    whole rows is exact; it is also a hash aggregate with map-side combining, where
    keeping the first row per key would fall back to a sort-based aggregate for text
    columns. Filters and derived columns computed before this call stay correct, and
    narrowing the columns first keeps the shuffle small. The key must be among the
    columns."""
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the frame")
    return df.distinct()


def pick_commonest(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                   count_col: str = "n", alias: str | None = None) -> DataFrame:
    """Per group, the value with the highest count; ties go to the smallest value in
    binary order, and a NULL value wins only with a strictly greatest count.

    ``counts`` holds one row per (group, value) with its count, so each group holds
    few rows and the choice is one ordinary aggregate, not a window over facts.
    """
    value = F.col(value_col)
    order = F.struct((-F.col(count_col)).alias("neg_n"), value.isNull().alias("is_null"), value.alias("v"))
    return counts.groupBy(*group_cols).agg(F.min_by(value, order).alias(alias or value_col))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "posicao") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a top-k report, so the limit is
    the feature). Spark pushes the limit below the shuffle as a per-partition group limit."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))
