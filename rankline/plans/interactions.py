"""Feature-interaction jobs over click rows: the building blocks of the tabular models.

Each job adds an interaction column to every labelled click row: field
embedding lookup, inner and outer products, bi-interaction pooling, pairwise
products with attention pooling, a factorisation machine score and explicit
crossing layers. All arithmetic is built from Spark's higher-order array
functions, so it runs inside whole-stage code generation on the executors.

The stand-in embeddings are a fixed formula of the category value, so each
job can be recomputed independently: field f (column Cf) with hex value v
(-1 when missing) has ``e_f[k] = sin(v + 8 f + k)`` for k = 0..width-1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.functions.arrays import (
    bi_interaction,
    cross_layer,
    fm_score,
    inner_products,
    outer_product,
    pairwise_products,
    vector_total,
    with_linear_attention_pool,
)
from rankline.functions.hashing import hex_value
from rankline.operators.embeddings import lookup_field_embeddings
from rankline.operators.features import unpivot_fields
from rankline.sources.readers import read_table

N_FIELDS = 8
WIDTH = 4
FIELDS = [f"C{f}" for f in range(1, N_FIELDS + 1)]


def category_code(col: Column) -> Column:
    """The hex category read as a number, -1 when missing."""
    return F.coalesce(hex_value(col), F.lit(-1)).cast("double")


def standin_vector(code: Column, field_no, width: int = WIDTH) -> Column:
    """``sin(code + 8 f + k)`` for k = 0..width-1; ``field_no`` is 1-based."""
    f = field_no if isinstance(field_no, Column) else F.lit(int(field_no))
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.sin(code + F.lit(N_FIELDS) * f + k))


def row_fields(width: int = WIDTH) -> Column:
    """A row's eight stand-in field vectors, computed from its own values."""
    return F.array(*[standin_vector(category_code(F.col(c)), i + 1, width) for i, c in enumerate(FIELDS)])


def standin_table(df: DataFrame, width: int = WIDTH) -> DataFrame:
    """Embedding table (field, value, vec): one vector per (field, value) seen in ``df``."""
    long = unpivot_fields(df.select(*FIELDS), FIELDS).distinct()
    field_no = F.substring("field", 2, 3).cast("int")
    return long.select("field", "value", standin_vector(category_code(F.col("value")), field_no, width).alias("vec"))


def field_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every click row with its eight field vectors looked up from the embedding table.

    NULL categories are looked up under the value '-1'.
    """
    df = read_table(spark, base, "ctr_train").select("Id", *FIELDS)
    filled = df.withColumns({c: F.coalesce(F.col(c), F.lit("-1")) for c in FIELDS})
    table = standin_table(filled)
    return lookup_field_embeddings(filled, table, "Id", FIELDS).select("Id", "fields", "flat")


def _with_fields(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ctr_train").select("Id", row_fields().alias("fields"))


def inner_product_features(spark: SparkSession, base: str) -> DataFrame:
    """All 64 inner products e_i . e_j of a row's field vectors, row-major."""
    return _with_fields(spark, base).select("Id", inner_products(F.col("fields")).alias("inner"))


def outer_product_features(spark: SparkSession, base: str) -> DataFrame:
    """The outer product s s^T of the summed field vectors, row-major."""
    summed = _with_fields(spark, base).select("Id", vector_total(F.col("fields")).alias("s"))
    return summed.select("Id", outer_product(F.col("s")).alias("outer"))


def bi_interaction_features(spark: SparkSession, base: str) -> DataFrame:
    """Bi-interaction pooling: the sum of e_i * e_j over pairs, in linear time."""
    return _with_fields(spark, base).select("Id", bi_interaction(F.col("fields")).alias("bi"))


def pairwise_product_features(spark: SparkSession, base: str) -> DataFrame:
    """The 28 element-wise products e_i * e_j, i < j, in lexicographic order."""
    return _with_fields(spark, base).select("Id", pairwise_products(F.col("fields")).alias("pairs"))


# Attention logit weights over one pair vector: the composite linear form (k + 1).
ATTENTION_LOGIT_WEIGHTS = [k + 1.0 for k in range(WIDTH)]


def attention_pool_features(spark: SparkSession, base: str) -> DataFrame:
    """Softmax-attention pooling of the pairwise products, logit sum_k (k + 1) p[k]."""
    pairs = _with_fields(spark, base).select("Id", pairwise_products(F.col("fields")).alias("pairs"))
    return with_linear_attention_pool(pairs, "pairs", ATTENTION_LOGIT_WEIGHTS, "pooled").select("Id", "pooled")


def scaled_codes() -> Column:
    """x_j = hex value of Cj / 2^32 (0 when missing), for j = 1..8."""
    return F.array(*[F.coalesce(hex_value(F.col(c)).cast("double") / F.lit(2.0**32), F.lit(0.0)) for c in FIELDS])


# Factorisation machine given weights: w0 = 0.5, w_j = 1/j, V[j][k] = sin(j + k).
FM_W0 = 0.5
FM_W = [1.0 / j for j in range(1, N_FIELDS + 1)]
FM_FACTORS = [[math.sin(j + k) for k in range(WIDTH)] for j in range(1, N_FIELDS + 1)]


def fm_score_features(spark: SparkSession, base: str) -> DataFrame:
    """Factorisation machine score of every row with the given weights and factors."""
    x = read_table(spark, base, "ctr_train").select("Id", scaled_codes().alias("x"))
    return x.select("Id", fm_score(F.col("x"), FM_W0, FM_W, FM_FACTORS).alias("fm"))


# Two crossing layers: w_l[j] = cos(l + j), scalar bias 0.1, vector bias 0.01 j.
CROSS_LAYERS = [
    ([math.cos(layer + j) for j in range(1, N_FIELDS + 1)], 0.1, [0.01 * j for j in range(1, N_FIELDS + 1)])
    for layer in (1, 2)
]


def cross_features(spark: SparkSession, base: str) -> DataFrame:
    """Two explicit crossing layers x_l = x0 (x_{l-1} . w_l) + c_l + b_l + x_{l-1}."""
    df = read_table(spark, base, "ctr_train").select("Id", scaled_codes().alias("x0"))
    (w1, c1, b1), (w2, c2, b2) = CROSS_LAYERS
    x1 = df.select("Id", "x0", cross_layer(F.col("x0"), F.col("x0"), w1, c1, b1).alias("x1"))
    return x1.select("Id", "x1", cross_layer(F.col("x0"), F.col("x1"), w2, c2, b2).alias("x2"))

