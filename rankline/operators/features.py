"""Feature preparation for tabular click logs: fill, encode, scale, standardise, pack.

Fitted state is kept as tables: a vocabulary ``(field, value, id)`` and a
bounds table ``(field, min, max)``. Applying a vocabulary is a lookup join per
field; a field's vocabulary is broadcast only after its row count is checked,
and larger ones are applied together through one unpivoted shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.operators.ordering import dense_ids
from rankline.session import BROADCAST_ROW_LIMIT

MISSING_CATEGORY = "-1"


def fill_missing(df: DataFrame, dense: Sequence[str], sparse: Sequence[str]) -> DataFrame:
    """NULL or NaN numerics become 0; NULL categoricals become the string ``-1``."""
    filled = {c: F.when(F.col(c).isNull() | F.isnan(c), F.lit(0.0)).otherwise(F.col(c)) for c in dense}
    filled.update({c: F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)) for c in sparse})
    return df.withColumns(filled)


def unpivot_fields(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Long form ``(keep..., field, value)`` with one row per (row, column)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias(value)) for c in cols])
    return df.select(*keep, F.inline(pairs))


# ------------------------------------------------------------------ vocabularies

def fit_vocabulary(df: DataFrame, cols: Sequence[str], start: int = 0) -> DataFrame:
    """Vocabulary ``(field, value, id)``: each column's distinct values numbered from ``start``.

    Numbering follows ascending order of the value (code points for strings),
    with no gaps. NULLs are not numbered; fill them first.
    """
    long = unpivot_fields(df, cols)
    return dense_ids(long, "field", "value", start=start, few_groups=True).select("field", "value", "id")


def vocabulary_sizes(vocab: DataFrame) -> dict[str, int]:
    """Number of values per field (one row per field, so bounded by the column count)."""
    return {r["field"]: r["n"] for r in vocab.groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}


def apply_vocabulary(df: DataFrame, vocab: DataFrame, cols: Sequence[str], key: str,
                     sizes: dict[str, int] | None = None) -> DataFrame:
    """Replace each column's value by its id; values absent from the vocabulary get the field's size.

    ``key`` must identify rows uniquely; it is used to regroup fields applied
    through the shuffle path.
    """
    sizes = sizes if sizes is not None else vocabulary_sizes(vocab)
    small = [c for c in cols if sizes.get(c, 0) <= BROADCAST_ROW_LIMIT]
    large = [c for c in cols if c not in small]
    out = df
    for c in small:
        table = vocab.filter(F.col("field") == c).select(F.col("value").alias(c), F.col("id").alias(f"_id_{c}"))
        out = out.join(F.broadcast(table), c, "left").withColumn(
            c, F.coalesce(F.col(f"_id_{c}"), F.lit(sizes.get(c, 0)).cast("bigint"))
        ).drop(f"_id_{c}")
    if large:
        long = unpivot_fields(out, large, keep=[key])
        joined = long.join(vocab.filter(F.col("field").isin(large)), ["field", "value"], "left")
        size_map = F.create_map(*[x for c in large for x in (F.lit(c), F.lit(sizes.get(c, 0)).cast("bigint"))])
        joined = joined.withColumn("id", F.coalesce(F.col("id"), size_map[F.col("field")]))
        ids = joined.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("field", "id"))).alias("_ids"))
        out = out.drop(*large).join(ids, key).withColumns({c: F.col("_ids")[c] for c in large}).drop("_ids")
    return out


# ---------------------------------------------------------------------- scaling

def fit_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bounds table ``(field, min, max)`` from one aggregation over all columns."""
    return unpivot_fields(df, cols).groupBy("field").agg(
        F.min("value").cast("double").alias("min"), F.max("value").cast("double").alias("max")
    )


def bounds_dict(bounds: DataFrame) -> dict[str, tuple[float, float]]:
    """Bounds as a dict (one entry per column, so bounded by the schema)."""
    return {r["field"]: (r["min"], r["max"]) for r in bounds.collect()}


def minmax_expr(c: str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min), or 0 when the column is constant."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (F.col(c) - F.lit(lo)) / F.lit(hi - lo)


def apply_bounds(df: DataFrame, bounds: dict[str, tuple[float, float]], cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: minmax_expr(c, *bounds.get(c, (None, None))) for c in cols})


# --------------------------------------------------------------- standardising

def fit_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column ``(field, n, sum, sumsq)``: statistics that merge across parts by addition."""
    return unpivot_fields(df, cols).groupBy("field").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("sum"),
        F.sum(F.col("value") * F.col("value")).alias("sumsq"),
    )


def standardize(df: DataFrame, moments: DataFrame, cols: Sequence[str], eps: float = 1e-5,
                scale: float = 1.0, shift: float = 0.0) -> DataFrame:
    """Batch normalisation at inference: scale (x - mean) / sqrt(var_pop + eps) + shift; NULL for a column without values."""
    stats = {r["field"]: (r["n"], r["sum"], r["sumsq"]) for r in moments.collect()}
    exprs = {}
    for c in cols:
        n, s, ss = stats.get(c, (0, None, None))
        if s is None:
            exprs[c] = F.lit(None).cast("double")
            continue
        mean = s / n
        var = max(ss / n - mean * mean, 0.0)
        exprs[c] = F.lit(scale) * (F.col(c) - F.lit(mean)) / F.lit(math.sqrt(var + eps)) + F.lit(shift)
    return df.withColumns(exprs)


# --------------------------------------------------------------------- packing

def assemble(df: DataFrame, dense: Sequence[str], sparse: Sequence[str]) -> tuple[Column, Column]:
    """Model input arrays: doubles of ``dense`` and ids of ``sparse``, in the given order."""
    return (
        F.array(*[F.col(c).cast("double") for c in dense]),
        F.array(*[F.col(c).cast("bigint") for c in sparse]),
    )


def leaf_category(col: Column) -> Column:
    """Last element of a category path; NULL for a NULL or empty path."""
    return F.when(F.size(col) > 0, F.element_at(col, -1))


@dataclass
class ClickEncoding:
    """Fitted vocabularies and min-max bounds of a click log."""

    vocab: DataFrame
    bounds: DataFrame

    def save(self, path: str) -> None:
        self.vocab.write.parquet(f"{path}/vocabulary")
        self.bounds.write.parquet(f"{path}/bounds")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ClickEncoding":
        return ClickEncoding(spark.read.parquet(f"{path}/vocabulary"), spark.read.parquet(f"{path}/bounds"))

    def transform(self, df: DataFrame, dense: Sequence[str], sparse: Sequence[str], key: str) -> DataFrame:
        filled = fill_missing(df, dense, sparse)
        scaled = apply_bounds(filled, bounds_dict(self.bounds), dense)
        return apply_vocabulary(scaled, self.vocab, sparse, key)


def select_features(df: DataFrame, dense: Sequence[str] | str, sparse: Sequence[str] | str,
                    label: str | None = None, key: str | None = None) -> DataFrame:
    """Pick the key, numeric, categorical and label columns, by list or by name prefix.

    A prefix such as ``"I"`` matches ``I1``, ``I2``... but never the key column,
    which may share the letter (``Id``).
    """
    def pick(spec):
        if isinstance(spec, str):
            return [c for c in df.columns if c.startswith(spec) and c[len(spec):].isdigit() and c != key]
        return list(spec)

    cols = ([key] if key else []) + pick(dense) + pick(sparse) + ([label] if label else [])
    return df.select(*cols)
