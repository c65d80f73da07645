"""Reading the stored tables as typed DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinara.schemas import SCHEMAS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns, in order, cast to their declared types."""
    schema = SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read ``<tables_dir>/<table>.parquet`` with the declared schema."""
    return conform(spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet"), table)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


class Tables(Mapping):
    """A lazily read bundle of tables from one folder (``t["resposta"]`` or ``t.resposta``).

    DataFrames can be swapped in with :meth:`replace`, which is how callers run the
    reports over a batch held in memory or over a new store version.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.tables_dir is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "tables_dir"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def replace(self, **frames: DataFrame) -> Tables:
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.tables_dir, merged)


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)
