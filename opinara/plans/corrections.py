"""Corrections that arrive as exports: later files whose records carry ids of stored rows.

The newest record of an id replaces the stored row if it keeps all rules of its table. What
it changed is logged value by value, and records that break a rule go to a quarantine.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinara.operators.rules import judge_batch, stamp_accepted
from opinara.plans.ingest import LOAD_NOW, file_checks, file_statuses, parsed_once, typed_rows
from opinara.schemas import BRIDGE, EXPORTS, FOREIGN_KEYS, KEYS, QUESTION, STORED_TABLES, SURVEY, columns
from opinara.session import materialize, scratch_path
from opinara.sources.store import Store, open_store
from opinara.sources.tables import load_tables

#: Old and new value, as text, of every column that a correction changed.
CHANGES_TABLE = "correcoes"
FAILED_TABLE = "correcoes_quarentena"

CORRECTED_TABLES = [table for table in STORED_TABLES if table != BRIDGE]


def _newest(records: DataFrame, key: str) -> DataFrame:
    """One record per id: that of the last file received, by path and line where several came
    at once. Only ids and places are compared, and the chosen records fetched after that."""
    place = F.struct("recebido_em", "caminho", "linha")
    last = records.groupBy(key).agg(F.max(place).alias("last")).select(key, "last.caminho", "last.linha")
    return records.join(last, [key, "caminho", "linha"], "left_semi")


def apply_export_corrections(store: Store, exports: DataFrame, now: dt.datetime, sep: str | None = None) -> DataFrame:
    """Replace stored rows by the newest exported record of the same id.

    Records whose id is not stored are left for a load. The newest record counts even when
    it fails, and then the stored row stays. Otherwise all copies of the stored row take all
    its values, empty ones included. Returns a row per corrected id: tabela, id, caminho,
    linha and motivo (NULL when the new version was stored).

    Tables are committed one by one, each after its log and quarantine. A run that stopped
    can be repeated: what it logged and committed is not written again.
    """
    work = f"{store.root}/_corrections/{uuid.uuid4().hex}"
    parsed = parsed_once(exports, f"{work}/_parsed", sep)
    statuses = file_statuses(exports, file_checks(parsed))
    loaded = materialize(statuses.where("status = 'LOADED'").select("caminho", "recebido_em"))
    files = exports.agg(F.hex(F.bit_xor(F.xxhash64("caminho", "recebido_em")))).first()[0]
    parents = {parent: store.read(parent) for parent in (SURVEY, QUESTION)}

    def correct(table: str) -> DataFrame:
        key, names = KEYS[table][0], columns(table)
        version = store.version(table)
        stored = store.read(table, version)
        records = typed_rows(parsed, table).join(loaded, "caminho").join(stored.select(key), key, "left_semi")
        judged = judge_batch(table, _newest(records, key), now, parents=parents if FOREIGN_KEYS.get(table) else None,
                             leading=[("BAD_TYPE", F.col("_bad"))], keyed=False).drop("_bad")
        judged.write.parquet(f"{work}/{table}")
        judged = store.spark.read.parquet(f"{work}/{table}")

        accepted = stamp_accepted(judged.where("motivo IS NULL"), table, now)
        news = accepted.select(key, F.struct("caminho", "linha", *[c for c in names if c != key]).alias("_new"))
        cells = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).cast("string").alias("antes"),
                                   F.col(f"_new.{c}").cast("string").alias("depois")) for c in names if c != key])
        changes = materialize(stored.join(news, key).select(F.lit(table).alias("tabela"), F.col(key).alias("id"), "_new.caminho",
                                                            "_new.linha", F.explode(cells).alias("cell"))
                              .select("tabela", "id", "caminho", "linha", "cell.*")
                              .where("NOT antes <=> depois").distinct())
        if not changes.isEmpty():
            store.append(f"{CHANGES_TABLE}_{table}", changes, segment=f"{files}-{version}")
        failed = judged.where("motivo IS NOT NULL")
        if not failed.isEmpty():
            store.append(f"{FAILED_TABLE}_{table}", failed, segment=files)
        if not changes.isEmpty():
            store.replace(table, stored.join(news, key, "left").select(
                *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c != key else F.col(c)
                  for c in names]))
        return judged.select(F.lit(table).alias("tabela"), F.col(key).alias("id"), "caminho", "linha", "motivo")

    # Surveys and questions keep their ids, so the tables can be corrected at the same time.
    with ThreadPoolExecutor(max_workers=len(CORRECTED_TABLES)) as pool:
        return reduce(DataFrame.unionByName, pool.map(correct, CORRECTED_TABLES))


def apply_export_corrections_job(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_NOW) -> DataFrame:
    """Apply the received exports as corrections to a store that starts from the given tables."""
    store = open_store(spark, scratch_path(spark, "store"), tables_dir, STORED_TABLES)
    return apply_export_corrections(store, load_tables(spark, tables_dir)[EXPORTS], now)
