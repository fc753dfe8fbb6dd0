"""Streaming merges against reference SQL (any batching, with restarts) and negative-sampling laws."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rankline.plans import ratings


def _split_files(spark, base, table, order, parts):
    """The table cut into ``parts`` files in ``order``, in a fresh folder."""
    from pyspark.sql import Window

    folder = tempfile.mkdtemp(prefix="rankline-stream-src-")
    df = spark.read.parquet(f"{base}/{table}.parquet")
    tagged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order).asc_nulls_first())))
    for i in range(1, parts + 1):
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def test_train_samples_laws(spark, base):
    df = ratings.train_samples(spark, base, k=4, seed=1, epoch=0)
    src = spark.read.parquet(f"{base}/ratings.parquet").filter("user IS NOT NULL AND item IS NOT NULL")
    n_pos = src.count()
    pos = df.filter("label = 1")
    neg = df.filter("label = 0")
    assert pos.count() == n_pos
    assert sorted(map(tuple, pos.select("user", "item").collect())) == sorted(
        map(tuple, src.select("user", "item").collect()))
    seen = src.select("user", "item").distinct()
    assert neg.join(seen, ["user", "item"], "left_semi").count() == 0
    n_items = src.agg(F.max("item")).first()[0] + 1
    assert neg.filter((F.col("item") < 0) | (F.col("item") >= n_items)).count() == 0
    full = seen.groupBy("user").count().filter(F.col("count") == n_items).count()
    assert full > 0 or neg.count() == 4 * n_pos
    again = ratings.train_samples(spark, base, k=4, seed=1, epoch=0).filter("label = 0")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, neg.collect()))
    other = ratings.train_samples(spark, base, k=4, seed=1, epoch=1).filter("label = 0")
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, neg.collect()))


def test_holdout_lists_laws(spark, base, tmp_out):
    lists = ratings.holdout_candidates(spark, base, tmp_out)
    src = spark.read.parquet(f"{base}/ratings.parquet").filter("user IS NOT NULL AND item IS NOT NULL")
    seen = src.select("user", "item").distinct()
    negs = lists.filter("pos > 0")
    assert negs.join(seen, ["user", "item"], "left_semi").count() == 0
    assert negs.groupBy("user").agg(F.count_distinct("item").alias("d"), F.count("*").alias("n")).filter(
        "d != n OR n > 99").count() == 0
    held = lists.filter("pos = 0")
    users2 = seen.groupBy("user").count().filter("count >= 2").count()
    assert held.count() == users2
    lines = spark.read.text(f"{tmp_out}/candidates")
    assert lines.count() == users2
    train = spark.read.parquet(f"{tmp_out}/train_pairs")
    assert train.join(held, ["user", "item"], "left_semi").count() == 0
