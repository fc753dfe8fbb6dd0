"""Click-log jobs against their reference SQL, and the laws of the approximate ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rankline.plans import ctr, interactions
from rankline.plans.sql import reference_sql
from tests.compare import duck

DENSE = [f"I{i}" for i in range(1, 14)]
SPARSE = [f"C{i}" for i in range(1, 27)]

JOBS = [
    ("fit_scaler", ctr.fit_scaler, ["field", "min", "max"]),
    ("fit_encoders", ctr.fit_encoders, ["field", "value", "id"]),
    ("transform_test", ctr.transform_test, ["Id", *DENSE, *SPARSE]),
    ("prepare_splits", ctr.prepare_splits, ["Id", "split", "Label", *DENSE, *SPARSE]),
    ("assemble_features", ctr.assemble_features, ["Id", "split", "dense", "sparse", "label"]),
    ("feature_spec", ctr.feature_spec, ["field", "kind", "cardinality", "dim"]),
    ("dense_auc", ctr.dense_auc, ["field", "auc", "n_pos", "n_neg"]),
    ("grouped_auc", ctr.grouped_feature_auc, ["gauc", "n_groups", "n_skipped"]),
    ("scaled_feature_log_loss", ctr.scaled_feature_log_loss, ["log_loss", "n", "n_floored"]),
    ("split_approx", ctr.split_approx, ["Id", "split"]),
    ("standardize_dense", ctr.standardize_dense, ["Id", *DENSE]),
    ("feature_report", ctr.feature_report, ["field", "null_share", "n_distinct", "min", "max", "auc"]),
    ("shuffle_batches", ctr.shuffle_batches, ["Id", "shard", "batch", "pos"]),
    ("field_embeddings", interactions.field_embeddings, ["Id", "fields", "flat"]),
    ("inner_product_features", interactions.inner_product_features, ["Id", "inner"]),
    ("outer_product_features", interactions.outer_product_features, ["Id", "outer"]),
    ("bi_interaction_features", interactions.bi_interaction_features, ["Id", "bi"]),
    ("pairwise_product_features", interactions.pairwise_product_features, ["Id", "pairs"]),
    ("attention_pool_features", interactions.attention_pool_features, ["Id", "pooled"]),
    ("fm_score_features", interactions.fm_score_features, ["Id", "fm"]),
    ("cross_features", interactions.cross_features, ["Id", "x1", "x2"]),
]


def test_cardinality_estimate_within_bounds(spark, base):
    got = {r.field: r.approx_distinct for r in ctr.cardinality_approx(spark, base).collect()}
    exact = {r[0]: r[2] for r in duck(base).execute(reference_sql("feature_spec")).fetchall() if r[1] == "sparse"}
    assert set(got) == set(SPARSE)
    for field, n in exact.items():
        if n <= 100:
            assert got[field] == n, field
        else:
            assert abs(got[field] - n) <= 0.05 * n, field


def test_binned_auc_close_to_exact(spark, base):
    exact = {r.field: r.auc for r in ctr.dense_auc(spark, base).collect()}
    approx = {r.field: r.auc for r in ctr.dense_auc_approx(spark, base, bins=20).collect()}
    assert set(exact) == set(approx) == set(DENSE)
    for f in DENSE:
        assert abs(exact[f] - approx[f]) <= 0.01, f


def test_split_approx_fraction(spark, base):
    df = ctr.split_approx(spark, base).join(spark.read.parquet(f"{base}/ctr_train.parquet").select("Id", "Label"), "Id")
    n = df.count()
    val = df.filter(F.col("split") == "validation").count()
    assert abs(val - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_shuffle_batches_laws(spark, base):
    a = ctr.shuffle_batches(spark, base, epoch=0)
    b = ctr.shuffle_batches(spark, base, epoch=1)
    n = spark.read.parquet(f"{base}/ctr_train.parquet").count()
    sizes = [r["count"] for r in a.groupBy("shard").count().collect()]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    assert a.select("Id").distinct().count() == n
    full = a.groupBy("shard", "batch").count().filter(F.col("count") != 16)
    last = a.groupBy("shard").agg(F.max("batch").alias("batch"))
    assert full.join(last, ["shard", "batch"], "left_anti").count() == 0
    moved = a.alias("a").join(b.alias("b"), "Id").filter(
        (F.col("a.shard") != F.col("b.shard")) | (F.col("a.batch") != F.col("b.batch"))
    )
    assert moved.count() > n // 2


def test_standardized_columns_have_mean_zero(spark, base):
    row = ctr.standardize_dense(spark, base).agg(*[F.avg(c).alias(c) for c in DENSE]).first()
    for c in DENSE:
        assert abs(row[c]) < 1e-9


def test_prepare_writes_splits_and_state(spark, base, tmp_out):
    df = ctr.prepare_splits(spark, base, tmp_out)
    n_train = spark.read.parquet(f"{base}/ctr_train.parquet").count()
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    assert counts["validation"] == math.ceil(0.2 * n_train)
    written = spark.read.option("header", "true").csv(f"{tmp_out}/splits")
    assert written.count() == df.count()
    assert spark.read.parquet(f"{tmp_out}/encoding/vocabulary").count() > 0
    assert spark.read.parquet(f"{tmp_out}/encoding/bounds").count() == 13
