"""Array expressions: id lists, padding, masks and field-vector interactions.

Every function returns a Column built from Spark's higher-order functions, so
the work stays in the JVM. Vectors are ``array<double>``; a row's field
vectors are ``array<array<double>>`` with one inner array per field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_array(values: Sequence[float]) -> Column:
    """A literal ``array<double>``."""
    return F.array(*[F.lit(float(v)) for v in values])


def double_matrix(rows: Sequence[Sequence[float]]) -> Column:
    """A literal ``array<array<double>>``."""
    return F.array(*[double_array(r) for r in rows])


# ---------------------------------------------------------------- id lists

def parse_id_list(col: Column, drop_zeros: bool = False) -> Column:
    """Comma-joined ids to ``array<bigint>``; elements that are not integers become NULL."""
    ids = F.transform(F.split(col, ","), lambda x: F.trim(x).try_cast("bigint"))
    if drop_zeros:
        ids = F.filter(ids, lambda x: x.isNull() | (x != 0))
    return ids


def format_id_list(col: Column) -> Column:
    """``array<bigint>`` to a comma-joined string without spaces."""
    return F.array_join(F.transform(col, lambda x: x.cast("string")), ",")


def pad_sequence(col: Column, length, keep: str = "last") -> Column:
    """Right-pad with 0 to ``length``; a longer list keeps its last (or first) ids."""
    n = length if isinstance(length, Column) else F.lit(int(length))
    size = F.size(col)
    if keep == "last":
        cut = F.when(size > n, F.slice(col, size - n + 1, n)).otherwise(col)
    elif keep == "first":
        cut = F.when(size > n, F.slice(col, F.lit(1), n)).otherwise(col)
    else:
        raise ValueError("keep must be 'last' or 'first'")
    pad = F.array_repeat(F.lit(0).cast("bigint"), F.greatest(n - F.size(cut), F.lit(0)))
    return F.concat(cut, pad)


def padding_mask(col: Column) -> Column:
    """One boolean per position, true where the id is a real (non-zero) id."""
    return F.transform(col, lambda x: x != 0)


def true_length(col: Column) -> Column:
    """Number of non-zero ids, wherever they stand."""
    return F.size(F.filter(col, lambda x: x != 0))


# ---------------------------------------------------------------- vectors

def hadamard(a: Column, b: Column) -> Column:
    """Element-wise product of two vectors."""
    return F.zip_with(a, b, lambda x, y: x * y)


def vector_add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def dot(a: Column, b: Column) -> Column:
    """Inner product of two vectors."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def vector_total(vectors: Column) -> Column:
    """Element-wise sum of a row's vectors."""
    zeros = F.array_repeat(F.lit(0.0), F.size(F.element_at(vectors, 1)))
    return F.aggregate(vectors, zeros, lambda acc, v: vector_add(acc, v))


def squared(v: Column) -> Column:
    return F.transform(v, lambda x: x * x)


def inner_products(fields: Column) -> Column:
    """All F*F dot products e_i . e_j, row-major, diagonal included."""
    return F.flatten(F.transform(fields, lambda ei: F.transform(fields, lambda ej: dot(ei, ej))))


def outer_product(s: Column) -> Column:
    """The d*d entries of s s^T, row-major."""
    return F.flatten(F.transform(s, lambda a: F.transform(s, lambda b: a * b)))


def bi_interaction(fields: Column) -> Column:
    """0.5 * ((sum e_i)^2 - sum e_i^2), element-wise: the sum of e_i * e_j over i < j."""
    total = vector_total(fields)
    total_sq = vector_total(F.transform(fields, squared))
    return F.zip_with(total, total_sq, lambda s, q: F.lit(0.5) * (s * s - q))


def pairwise_products(fields: Column) -> Column:
    """e_i * e_j for every i < j, in lexicographic order of (i, j)."""
    n = F.size(fields)
    return F.flatten(
        F.transform(
            fields,
            lambda ei, i: F.transform(
                F.slice(fields, i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda ej: hadamard(ei, ej),
            ),
        )
    )


def weighted_vector_sum(vectors: Column, weights: Column, width) -> Column:
    """sum_p weights[p] * vectors[p], element-wise; ``width`` is the vector width."""
    n = width if isinstance(width, Column) else F.lit(int(width))
    zeros = F.array_repeat(F.lit(0.0), n)
    pairs = F.arrays_zip(vectors.alias("v"), weights.alias("a"))
    return F.aggregate(pairs, zeros, lambda acc, s: F.zip_with(acc, s["v"], lambda x, y: x + y * s["a"]))


def with_softmax_pool(df: DataFrame, vectors: str, logits: Column, out: str) -> DataFrame:
    """Add ``out`` = sum_p a_p v_p with a = softmax(logits) over the row's vectors.

    Higher-order functions are interpreted per element, so each shared value
    (the logits, their maximum, the normaliser) is projected once as its own
    column instead of being recomputed inside a lambda.
    """
    staged = df.withColumn("_z", logits)
    staged = staged.withColumn("_zmax", F.array_max("_z"))
    staged = staged.withColumn("_e", F.transform("_z", lambda z: F.exp(z - F.col("_zmax"))))
    staged = staged.withColumn("_esum", F.aggregate("_e", F.lit(0.0), lambda acc, x: acc + x))
    staged = staged.withColumn("_a", F.transform("_e", lambda x: x / F.col("_esum")))
    width = F.size(F.element_at(F.col(vectors), 1))
    pooled = F.when(F.size(vectors) > 0, weighted_vector_sum(F.col(vectors), F.col("_a"), width))
    return staged.withColumn(out, pooled).drop("_z", "_zmax", "_e", "_esum", "_a")


def with_linear_attention_pool(df: DataFrame, vectors: str, logit_weights: Sequence[float], out: str) -> DataFrame:
    """Attention pooling whose logit is a linear form of each vector.

    Two stacked affine maps without activation (the attention of an
    attentional factorisation machine) compose into one linear form plus a
    constant, and the constant cancels in the softmax.
    """
    w = double_array(logit_weights)
    return with_softmax_pool(df, vectors, F.transform(vectors, lambda v: dot(v, w)), out)


def composed_attention_weights(hidden: Sequence[Sequence[float]], out: Sequence[float]) -> list[float]:
    """Effective logit weights of ``out . (hidden @ v + b1) + b2``: hidden^T out."""
    d = len(hidden[0])
    return [sum(out[h] * hidden[h][k] for h in range(len(hidden))) for k in range(d)]


def fm_score(x: Column, w0: float, w: Sequence[float], factors: Sequence[Sequence[float]]) -> Column:
    """Factorisation machine: w0 + x.w + 0.5 sum_k ((xV)_k^2 - (x^2 V^2)_k).

    ``factors[j][k]`` is the k-th factor of input j; the pairwise term is
    computed in linear time through the square-of-sums identity.
    """
    k_dim = len(factors[0])
    by_k = [[factors[j][k] for j in range(len(factors))] for k in range(k_dim)]
    vt = double_matrix(by_k)
    vt_sq = double_matrix([[v * v for v in row] for row in by_k])
    x_sq = squared(x)
    xv = F.transform(vt, lambda col: dot(x, col))
    x2v2 = F.transform(vt_sq, lambda col: dot(x_sq, col))
    pair = F.aggregate(F.zip_with(xv, x2v2, lambda a, b: a * a - b), F.lit(0.0), lambda acc, z: acc + z)
    return F.lit(float(w0)) + dot(x, double_array(w)) + F.lit(0.5) * pair


def cross_layer(x0: Column, xl: Column, w: Sequence[float], c: float, b: Sequence[float]) -> Column:
    """One explicit crossing layer: x0 (xl . w) + c + b + xl, dot product first."""
    s = dot(xl, double_array(w))
    crossed = F.zip_with(x0, xl, lambda a, z: a * s + F.lit(float(c)) + z)
    return vector_add(crossed, double_array(b))
