"""Contiguous shards of nearly equal size.

Documents are put in order of their ids and cut wherever the bytes so far pass a multiple of
the wanted shard size. Where a document stands follows from two sums: the bytes before it in
its own partition, and the bytes of all earlier partitions. No task ever sees more than one
partition of documents, and all of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinara.llm.stages import stored


def contiguous_shards(documents: DataFrame, shards: int, keep: list[str] | None = None) -> DataFrame:
    """Deal ``documents`` (``doc_id``, ``text`` and any others) to shards 0 to ``shards - 1``.

    Returns ``document`` (the columns to ``keep``, by default all, as a struct), ``size`` (bytes
    of the text as UTF-8 and 1 more), ``text_crc32``, ``shard`` and ``slot`` (place within the
    shard, from 0). A document belongs where its middle byte falls, so a shard differs from the
    ideal size by at most half a document at each end; a document larger than a shard leaves
    others empty. Null texts count as empty, rows without an id come first, and rows with equal
    ids are told apart by their texts, so the shards do not depend on how the input is stored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.struct(*(documents.columns if keep is None else keep)).alias("document"), F.col("doc_id").alias("id"),
        (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"))
    # The row number spreads a document that is repeated without end over several partitions.
    order = ["id", "text_crc32", "size", "row"]
    ordered = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered-documents")

    # One row for each partition, so this window stays small whatever the number of documents.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("part").orderBy(*order)
    end = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    counted = ordered.withColumns({"end": end, "nth": F.row_number().over(inside)}).join(F.broadcast(parts), "part")
    dealt = counted.select(
        "document", "size", "text_crc32", (F.col("rows_before") + F.col("nth")).alias("nth"),
        F.expr(f"int(((2 * (bytes_before + end) - size) * {int(shards)}) div (2 * total))").alias("shard"))
    firsts = dealt.groupBy("shard").agg(F.min("nth").alias("first"))
    return dealt.join(F.broadcast(firsts), "shard").select(
        "document", "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot"))
