"""The corpus pipeline's stages on small tables made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component_id string, key string"


def prose(rng, n):
    return " ".join(f"w{rng.randrange(900)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad texts, near copies and benchmark items with and without ids, and an address."""
    rng, path = random.Random(6), tmp_path_factory.mktemp("corpus")
    texts = {i: prose(rng, 80) for i in range(40)}
    item = prose(rng, 20)
    rows = [
        *texts.items(),
        (50, texts[3] + " end"),
        (None, texts[4] + " end"),
        (None, texts[5]),
        (60, prose(rng, 40) + " " + item + " " + prose(rng, 40)),
        (None, prose(rng, 40) + " " + item),
        (61, prose(rng, 30) + " write to someone@mail.example now"),
        (None, "alone " + prose(rng, 30)),
        (None, "alone too " + texts[39][::-1]),
        (None, "alone too " + texts[39][::-1] + " end"),
        (7, item),
        *((100 + i, "### " * 30 + f"b{i} $$$") for i in range(40)),
    ]
    docs = [(i, t, "en", "ab"[n % 2], len(t), "clash", "clash") for n, (i, t) in enumerate(rows)]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in [*range(40), *range(100, 140)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_bad_documents_go(spark, docs, folder):
    kept = corpus_pipeline.good_documents(spark, docs, folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert set(range(40)) <= ids and not ids & set(range(100, 140))


def test_one_near_copy_stays_whether_it_has_an_id_or_not(spark, docs, folder):
    good = docs.where("doc_id is null or doc_id < 100")
    kept = corpus_pipeline.one_of_each(spark, good, folder)
    found = kept.collect()
    assert kept.columns == docs.columns
    assert {r.doc_id for r in found if r.doc_id is not None} == {*range(40), 60, 61}
    without = [r.text for r in found if r.doc_id is None]
    assert len(without) == 3 and sum(t.startswith("alone too") for t in without) == 1
    assert corpus_pipeline.one_of_each(spark, docs.limit(0), folder).count() == 0


def test_benchmark_items_go_whether_they_have_an_id_or_not(spark, docs, folder):
    kept = corpus_pipeline.without_benchmarks(spark, docs, folder)
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first().text
    want = sorted(r.text for r in docs.collect() if item not in r.text)
    assert sorted(r.text for r in kept.collect()) == want and len(want) == docs.count() - 3
    assert kept.where("doc_id = 7").count() == 1  # the other text under this id
    assert corpus_pipeline.without_benchmarks(spark, docs.limit(0), folder).count() == 0


def test_all_stages_together(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    texts = [r.text for r in got]
    assert len(texts) > 20 and all(r.copies > 0 for r in got)
    assert not any("###" in t or "someone@mail" in t for t in texts)
    assert all(r.n_chars == len(r.text) for r in got)
    assert len(set(texts)) == len(texts)
