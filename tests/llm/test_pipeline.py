"""Every stage of the corpus pipeline on null, empty, repeated and no rows, with labels and benchmark of the small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, base):
    """Some documents of the corpus, one of them twice, and odd ones made up for the test."""
    table = spark.read.parquet(f"{base}/documents.parquet")
    some = table.where("doc_id < 120")
    benchmark = spark.read.parquet(f"{base}/benchmark.parquet").first().text
    odd = [(9001, None), (9002, ""), (9003, " \n\n"), (9004, f"Before it. {benchmark}"), (9005, "mine alone, seen nowhere else"), (9006, "mine alone, seen nowhere else")]
    rows = [(i, t, None, None, len(t or "")) for i, t in odd]
    return some.union(table.where("doc_id = 3")).union(spark.createDataFrame(rows, table.schema))


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_on_odd_rows(spark, base, docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    out = stage(spark, docs, base)
    ids = [r.doc_id for r in out.collect()]
    assert {9001, 9002, 9003, 9005} <= set(ids) <= {r.doc_id for r in docs.collect()}
    assert (9004 in ids) == (name != "decontamination")
    assert (9006 in ids) == (name != "near_dedup")
    if name == "tokens":
        assert out.where("NOT intact").count() == 0 and len(ids) == docs.count()
    else:
        assert out.columns == docs.columns
    assert stage(spark, docs.limit(0), base).count() == 0
