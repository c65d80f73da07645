"""Dense id assignment for rows that arrive without ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinara.session import materialize


def assign_ids(df: DataFrame, id_col: str, start: int, order_by: Sequence[Column]) -> DataFrame:
    """Number rows start+1 .. start+n in the given order, with no gaps or repeats.

    The rows are range-partitioned and sorted by ``order_by`` and checkpointed, so
    every retry sees the same partitions in the same order. Each row's number is its
    position inside its partition plus the number of rows in all earlier partitions;
    only one count per partition reaches the offsets step, whose size is bounded by
    the number of partitions, never by the data. No window runs over all rows.
    """
    ordered = materialize(df.orderBy(*order_by))
    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("_pos"),
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna({"_before": 0})
    out = positioned.join(F.broadcast(offsets), "_part")
    return out.withColumn(id_col, (F.lit(start) + F.col("_before") + F.col("_pos") + F.lit(1)).cast("bigint")) \
        .drop("_part", "_pos", "_before")
