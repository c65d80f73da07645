"""Every stage of the corpus pipeline on small tables, and the stages in a row."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words, n=80):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented texts: good and bad ones of different words, copies, and one that quotes a test item."""
    rng = random.Random(8)
    good, bad = ([f"{kind}{i:x}" for i in range(300)] for kind in ("wel", "zq#"))
    item = prose(rng, good, 40)
    rows = [(i, prose(rng, good if i % 4 else bad), "en", f"s{i % 3}", 0) for i in range(200)]
    rows += [(300 + i, rows[1][1], "en", "s1", 0) for i in range(5)]
    rows += [(400, prose(rng, good, 30) + " " + item, "en", "s2", 0), (500, None, None, None, None), (501, "", "en", "s1", 0)]
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {i for i in ids(kept) if i < 200} == {i for i in range(200) if i % 4}
    single = pipeline.keep_one_of_each_group(spark, docs, folder)
    assert single.columns == docs.columns
    assert len({1, *range(300, 305)} & set(ids(single))) == 1 and len(ids(single)) == docs.count() - 5
    clean = pipeline.drop_benchmark_text(spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) == [i for i in ids(docs) if i != 400]
    mixed = pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) == set(ids(docs))
    files = pipeline.write_token_files(spark, docs, folder)
    assert ids(files) == ids(docs)


def test_all_stages_in_a_row(spark, folder):
    out = pipeline.run(spark, folder)
    kept = set(ids(out))
    assert {i for i in kept if i < 200} | {1} == {i for i in range(200) if i % 4}
    assert 400 not in kept and len({1, *range(300, 305)} & kept) == 1


def test_texts_go_through_python_in_small_batches_only(spark, folder, monkeypatch):
    from opinara.llm.near_duplicates import frequent_shingles
    from opinara.session import BATCH_BYTES

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    name, used = "spark.sql.execution.arrow.maxBytesPerBatch", []
    before, collect = spark.conf.get(name), type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda df: used.append(spark.conf.get(name)) or collect(df))
    frequent_shingles(docs, 5)
    assert used == [str(BATCH_BYTES)] and spark.conf.get(name) == before
    # What a stage returns is planned again by its caller, who may use batches of any size.
    for stage in (pipeline.keep_good_quality, pipeline.mix_sources, pipeline.write_token_files):
        plan = stage(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" not in plan


def test_stages_store_no_second_copy_of_the_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (pipeline.keep_good_quality, pipeline.keep_one_of_each_group, pipeline.drop_benchmark_text, pipeline.mix_sources):
        found = stage(spark, docs, folder).inputFiles()
        assert set(docs.inputFiles()) <= set(found)
        assert all("text" not in spark.read.parquet(file).columns for file in set(found) - set(docs.inputFiles()))


def test_rows_are_dropped_by_their_exact_key(spark):
    from opinara.llm.filters import FILTER_BITS, without_keys

    keys = [k * 7919 - 40_000 for k in range(50)] + [None, 5, 5]
    near = [k + FILTER_BITS for k in keys[:20]]  # these look the same to the filter
    rows = spark.createDataFrame([(k, str(k)) for k in keys + near], "key long, text string")
    dropped = spark.createDataFrame([(k,) for k in [*keys[:30], keys[0]]], "key long")
    found = sorted(r["text"] for r in without_keys(rows, dropped, "key").collect())
    assert found == sorted(map(str, keys[30:] + near))
