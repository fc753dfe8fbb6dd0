"""Jobs that are stopped, repeated or given extreme rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankline.plans import ctr, reviews
from rankline.sources.readers import explode_candidates, split_candidate_lines


def test_candidate_line_of_any_length(spark):
    line = "(3,5)" + "".join(f"\t{i}" for i in range(100_000))
    good, bad = split_candidate_lines(spark.createDataFrame([(1, line), (2, line + "\tx")], "list_id long, line string"))
    assert explode_candidates(good).count() == 100_001
    assert [r.list_id for r in bad.collect()] == [2]


def test_ingest_twice_into_one_folder(spark, data_root, tmp_out):
    first = reviews.ingest(spark, f"{data_root}/sf0.001", f"{tmp_out}/staged").collect()
    again = reviews.ingest(spark, f"{data_root}/sf0.001", f"{tmp_out}/staged").collect()
    assert sorted(first) == sorted(again)


def test_values_unseen_in_training_get_the_extra_id(spark, data_root):
    base = f"{data_root}/sf0.001"
    prepared, encoding = ctr.prepared_clicks(spark, base, with_test=False)
    assert prepared.where("split = 'test'").count() == 0
    size = {r.field: r.n for r in encoding.vocab.groupBy("field").agg(F.count("*").alias("n")).collect()}["C3"]
    row = spark.read.parquet(f"{base}/ctr_test.parquet").limit(1).withColumn("C3", F.lit("only here"))
    assert ctr.encode(row, encoding).first()["C3"] == size
