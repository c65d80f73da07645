"""Steps that operators share: intermediate results in the shared folder, and row types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from opinara.session import scratch_path, small_batches


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that no step runs twice and
    later steps survive the loss of the executors that made it."""
    with small_batches(df.sparkSession):
        df.write.parquet(path := scratch_path(df.sparkSession, name))
    return df.sparkSession.read.parquet(path)


def row_type(kept: list[StructField], added: str) -> StructType:
    """The columns ``kept`` of a table, whatever their names, and those ``added`` as SQL declares them."""
    return StructType([*kept, *StructType.fromDDL(added).fields])
