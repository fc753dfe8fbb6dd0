"""Review, behaviour and movie-sample jobs against reference SQL, and the laws of sampled ones."""

from __future__ import annotations

import math

import pytest

from rankline.plans import  reviews
from tests.compare import  rows_of_spark

REVIEW_COLS = ["reviewerID", "asin", "reviewerName", "helpful", "reviewText", "overall", "summary",
               "unixReviewTime", "reviewTime", "arrived_at"]


def test_sample_reviewers_exact_count(spark, base):
    all_reviewers = spark.read.parquet(f"{base}/reviews.parquet").select("reviewerID").distinct().count()
    n = all_reviewers // 3
    a = reviews.sample_reviewers(spark, base, n=n, seed=7)
    b = reviews.sample_reviewers(spark, base, n=n, seed=7)
    assert a.select("reviewerID").distinct().count() == n
    assert rows_of_spark(a) == rows_of_spark(b)
    chosen = a.select("reviewerID").distinct()
    full = spark.read.parquet(f"{base}/reviews.parquet").join(chosen, "reviewerID", "left_semi")
    assert full.count() == a.count()


def test_sample_reviewers_approx_fraction(spark, base):
    kept = reviews.sample_reviewers_approx(spark, base, fraction=0.3).select("reviewerID").distinct().count()
    r = spark.read.parquet(f"{base}/reviews.parquet").select("reviewerID").distinct().count()
    assert abs(kept - 0.3 * r) <= 4 * math.sqrt(0.3 * 0.7 * r)
