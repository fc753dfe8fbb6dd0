"""Explicit schemas of the raw inputs. Readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

DENSE = [f"I{i}" for i in range(1, 14)]
SPARSE = [f"C{i}" for i in range(1, 27)]

RATINGS = T.StructType([
    T.StructField("user", T.LongType()),
    T.StructField("item", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("ts", T.LongType()),
])

CANDIDATES = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

CTR_TEST = T.StructType(
    [T.StructField("Id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in DENSE]
    + [T.StructField(c, T.StringType()) for c in SPARSE]
)

CTR_TRAIN = T.StructType(
    [T.StructField("Id", T.LongType()), T.StructField("Label", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in DENSE]
    + [T.StructField(c, T.StringType()) for c in SPARSE]
)

REVIEWS = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

PRODUCT_META = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("category", T.ArrayType(T.StringType())),
])

MOVIE_SAMPLES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.LongType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("hist_movie_id", T.StringType()),
    T.StructField("hist_len", T.IntegerType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("movie_type_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

TABLES = {
    "ratings": RATINGS,
    "candidates": CANDIDATES,
    "ctr_train": CTR_TRAIN,
    "ctr_test": CTR_TEST,
    "reviews": REVIEWS,
    "product_meta": PRODUCT_META,
    "movie_samples": MOVIE_SAMPLES,
}
