"""A filter of fixed size that tells which keys may be in a set of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: 4 MB, whatever the number of keys. A fuller filter passes more rows,
#: which costs time, never results.
FILTER_BITS = 1 << 25
_BLOCK_BITS = 1 << 15


def _blocks(keys: DataFrame, key: str) -> DataFrame:
    """The parts of a filter that have keys: ``block``, from 1, and its ``bits``."""
    place = F.col(key).bitwiseAND(FILTER_BITS - 1)
    return (keys.where(F.col(key).isNotNull()).select((place + 1).alias("p"))
            .groupBy(F.expr("bitmap_bucket_number(p)").alias("block"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(p))").alias("bits")))


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """Bytes of a filter over a column of 64-bit hashes."""
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in _blocks(keys, key).collect():
        begin = (row["block"] - 1) * _BLOCK_BITS // 8
        out[begin:begin + _BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each 64-bit hash, False if it is surely not in the filter."""
    at = keys.view(np.int64) & (FILTER_BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def without_keys(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose 64-bit hash ``key`` is not among those of ``dropped``.

    Most rows are told apart by a filter where they lie. Only those that it passes are compared
    with the keys themselves, so that wide rows are not all shuffled to drop a few.
    """
    place = F.col(key).bitwiseAND(FILTER_BITS - 1)
    blocks = F.broadcast(_blocks(dropped, key).toDF("__block", "__bits"))
    marked = (rows.withColumns({"__block": F.floor(place / _BLOCK_BITS) + 1, "__bit": (place % _BLOCK_BITS).cast("int")})
              .join(blocks, "__block", "left"))
    byte = "cast(conv(hex(substring(__bits, shiftright(__bit, 3) + 1, 1)), 16, 10) AS int)"
    maybe = F.expr(f"coalesce(shiftright({byte}, __bit & 7) & 1 = 1, false)")
    sure, unsure = (marked.where(which).select(rows.columns) for which in (~maybe, maybe))
    return sure.union(unsure.join(dropped.select(key), key, "left_anti").select(rows.columns))
