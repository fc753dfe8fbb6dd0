"""Aggregations that size, count and collapse interaction data.

Distinct counts are written as an explicit two-step aggregation (distinct
pairs, then counts with map-side combine) so that one very popular key never
gathers all of its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.operators.ordering import with_global_position


def id_space(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``<c>_num = max(c) + 1`` (id range size, gaps counted) and ``n_<c>s`` distinct counts."""
    return df.agg(
        *[(F.max(c) + 1).cast("bigint").alias(f"{c}_num") for c in cols],
        *[F.count_distinct(c).alias(f"n_{c}s") for c in cols],
    )


def interaction_matrix(df: DataFrame, user: str, item: str) -> DataFrame:
    """One row per distinct (user, item): ``value = 1.0`` and ``n_rows``, the rows of the pair."""
    return df.groupBy(user, item).agg(
        F.lit(1.0).alias("value"), F.count(F.lit(1)).alias("n_rows")
    )


def item_popularity(df: DataFrame, user: str, item: str) -> DataFrame:
    """Per item: distinct users, rows, and ``pop_rank`` (1 = most users, ties by smaller id)."""
    per_pair = df.groupBy(item, user).agg(F.count(F.lit(1)).alias("_rows"))
    per_item = per_pair.groupBy(item).agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("_rows").alias("n_rows")
    )
    ranked = with_global_position(per_item, [F.col("n_users").desc(), F.col(item).asc()], "_pos", split_ties=False)
    return ranked.select(item, "n_users", "n_rows", (F.col("_pos") + 1).alias("pop_rank"))


def distinct_raters(df: DataFrame, user: str, item: str, out: str = "score") -> DataFrame:
    """Per item, the number of distinct users: the popularity score of ranking baselines."""
    return df.select(item, user).distinct().groupBy(item).agg(F.count(F.lit(1)).alias(out))


def user_sequences(df: DataFrame, user: str, item: str, order: Sequence[str]) -> DataFrame:
    """Each user's items ordered by ``order`` (repeats kept), with the first and last order value.

    The list of one user is one row; its size is that user's row count.
    """
    packed = F.struct(*[F.col(c) for c in order], F.col(item).alias("_item"))
    grouped = df.groupBy(user).agg(F.array_sort(F.collect_list(packed)).alias("_seq"))
    return grouped.select(user, F.transform("_seq", lambda s: s["_item"]).alias("items"))


def feature_spec(df: DataFrame, dense: Sequence[str], sparse: Sequence[str], dim: int = 10) -> DataFrame:
    """One row per feature: field, kind ('dense' or 'sparse'), exact cardinality and embedding width.

    Categorical columns are unpivoted to (field, value) so that one
    distinct-count job (map-side de-duplicated) covers every field; dense
    fields have NULL cardinality and width. Fill missing values first.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in sparse])
    long = df.select(F.inline(pairs))
    card = long.distinct().groupBy("field").agg(F.count(F.lit(1)).alias("cardinality"))
    kinds = df.sparkSession.createDataFrame(
        [(c, "dense") for c in dense] + [(c, "sparse") for c in sparse], "field string, kind string"
    )
    return kinds.join(F.broadcast(card), "field", "left").select(
        "field",
        "kind",
        F.col("cardinality").cast("bigint").alias("cardinality"),
        F.when(F.col("kind") == "sparse", F.lit(dim)).cast("int").alias("dim"),
    )
