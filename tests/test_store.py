"""The versioned table store: versions, attached tables, idempotent named appends,
never-overwritten segments, and multi-table replacement."""

from __future__ import annotations

import os

import pytest

from opinara.sources.store import Store, open_store, segment_name


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_versions_and_replays(spark, tmp_path):
    store = Store(spark, str(tmp_path / "s"))
    assert store.version("t") == -1 and not store.has_table("t")
    store.create("t")
    assert store.version("t") == 0 and store.segments("t") == []
    one = spark.createDataFrame([(1,), (2,)], "id bigint")
    first = store.append("t", one, segment="batch-1")
    assert segment_name(first) == "batch-1"
    assert store.append("t", one, segment="batch-1") is None          # replay: nothing written
    store.append("t", spark.createDataFrame([(3,)], "id bigint"))
    assert _ids(store.read("t")) == [1, 2, 3]
    assert _ids(store.read("t", exclude="batch-1")) == [3]
    assert _ids(store.read("t", version=1)) == [1, 2]                  # old versions stay readable
    assert store.committed_names("t") == {"batch-1"}


def test_replace_keeps_old_files(spark, tmp_path):
    store = Store(spark, str(tmp_path / "s"))
    store.append("t", spark.createDataFrame([(1,)], "id bigint"))
    old = store.segments("t")
    store.replace("t", spark.createDataFrame([(9,)], "id bigint"))
    assert _ids(store.read("t")) == [9]
    assert all(os.path.isdir(p) for p in old)


def test_attach_reads_existing_tables_without_copying(spark, sf_small, tmp_path):
    store = open_store(spark, str(tmp_path / "s"), sf_small, ["avaliacao"])
    assert store.segments("avaliacao") == [os.path.join(sf_small, "avaliacao.parquet")]
    assert store.read("avaliacao").count() == spark.read.parquet(store.segments("avaliacao")[0]).count()


def test_replace_many_commits_nothing_when_a_write_fails(spark, tmp_path):
    store = Store(spark, str(tmp_path / "s"))
    store.append("a", spark.createDataFrame([(1,)], "id bigint"))
    store.append("b", spark.createDataFrame([(1,)], "id bigint"))
    versions = (store.version("a"), store.version("b"))
    bad = spark.createDataFrame([(0,)], "id int").selectExpr("1 / (id - id) AS x")   # fails when written
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        store.replace_many({"a": spark.createDataFrame([(2,)], "id bigint"), "b": bad})
    assert (store.version("a"), store.version("b")) == versions
