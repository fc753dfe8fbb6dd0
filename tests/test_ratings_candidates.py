"""Rating-log and candidate-list jobs against their reference SQL."""

from __future__ import annotations

import pytest

from rankline.plans import ratings
from rankline.plans.sql import reference_sql
from tests.compare import assert_same, duck


def test_interactions_and_quarantine(spark, base, tmp_out):
    df = ratings.ratings_to_interactions(spark, base, tmp_out)
    assert_same(df, duck(base), reference_sql("ratings_to_interactions"), ["user", "item", "ts"])
    total = spark.read.parquet(f"{base}/ratings.parquet").count()
    assert df.count() + spark.read.parquet(f"{tmp_out}/quarantine").count() == total
