"""Evaluation metrics as aggregations: log loss, exact and binned AUC, hit rate, NDCG.

Exact AUC is computed from per-score label counts: scores are pre-aggregated
(map-side), ordered globally by range partitioning, and each score's positives
are credited with the negatives ranked below it plus half of its tied ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankline.operators.ordering import with_running_sums


def bce_terms(p: Column, y: Column, floor: float = -100.0) -> tuple[Column, Column]:
    """Per-row binary cross-entropy on a probability, each log floored at ``floor``.

    ``ln 0`` counts as minus infinity, so it is floored too. Returns the loss and
    a flag telling whether the floor changed the log that the label selects.
    """
    ln_p = F.when(p > 0, F.ln(p))
    ln_q = F.when(p < 1, F.ln(F.lit(1.0) - p))
    lp = F.greatest(F.coalesce(ln_p, F.lit(float("-inf"))), F.lit(floor))
    lq = F.greatest(F.coalesce(ln_q, F.lit(float("-inf"))), F.lit(floor))
    y = y.cast("double")
    loss = -(y * lp + (F.lit(1.0) - y) * lq)
    chosen = F.when(y == 1, F.coalesce(ln_p, F.lit(float("-inf")))).otherwise(F.coalesce(ln_q, F.lit(float("-inf"))))
    return loss, chosen < floor


def logit_loss(z: Column, y: Column) -> Column:
    """Binary cross-entropy on a logit: max(z, 0) - z y + log1p(exp(-|z|))."""
    return F.greatest(z, F.lit(0.0)) - z * y.cast("double") + F.log1p(F.exp(-F.abs(z)))


def log_loss(df: DataFrame, score: str, label: str, from_logits: bool = False) -> DataFrame:
    """One row: mean loss ``log_loss``, rows ``n`` and floored rows ``n_floored``.

    NULL scores are rejected rather than hidden by the floor.
    """
    bad = df.filter(F.col(score).isNull() | F.isnan(score)).limit(1).count()
    if bad:
        raise ValueError(f"column {score} has NULL or NaN scores")
    if from_logits:
        return df.agg(
            F.avg(logit_loss(F.col(score), F.col(label))).alias("log_loss"),
            F.count(F.lit(1)).alias("n"),
            F.lit(0).cast("bigint").alias("n_floored"),
        )
    loss, floored = bce_terms(F.col(score), F.col(label))
    return df.agg(
        F.avg(loss).alias("log_loss"),
        F.count(F.lit(1)).alias("n"),
        F.sum(floored.cast("bigint")).alias("n_floored"),
    )


def score_label_counts(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per (group, score): the pre-aggregation every AUC starts from."""
    return df.groupBy(*group, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def auc_from_counts(counts: DataFrame, group: Sequence[str], score: str) -> DataFrame:
    """Exact AUC per group from a (group, score, pos, neg) table with unique keys.

    Returns group columns, ``auc`` (NULL with one class), ``n_pos`` and ``n_neg``.
    The running negative count is global over (group, score); a group's own
    count is that minus the count where the group starts, which is the
    smallest running value inside the group, so one aggregation finishes it.
    """
    ordered = with_running_sums(counts, [*group, score], ["neg"])
    credit = F.col("pos").cast("double") * F.col("before_neg").cast("double")
    ties = F.col("pos").cast("double") * F.col("neg").cast("double")
    agg = ordered.groupBy(*group).agg(
        F.sum(credit).alias("_credit"),
        F.sum(ties).alias("_ties"),
        F.min("before_neg").cast("double").alias("_start"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    wins = F.col("_credit") - F.col("n_pos").cast("double") * F.col("_start") + F.lit(0.5) * F.col("_ties")
    return agg.select(
        *group,
        F.when(pairs > 0, wins / pairs).alias("auc"),
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
    )


def roc_auc(df: DataFrame, score: str, label: str, group: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half, per group (or overall)."""
    counts = score_label_counts(df, group, score, label)
    return auc_from_counts(counts, list(group), score)


def grouped_auc(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Unweighted mean of per-group AUC over groups with both classes.

    One row: ``gauc``, ``n_groups`` (groups used) and ``n_skipped``.
    """
    per_group = roc_auc(df, score, label, group)
    return per_group.agg(
        F.avg("auc").alias("gauc"),
        F.count("auc").alias("n_groups"),
        F.sum(F.when(F.col("auc").isNull(), 1).otherwise(0)).cast("bigint").alias("n_skipped"),
    )


def binned_auc(
    df: DataFrame, group: str, score: str, label: str, bins: int = 1000, exact_below: int = 1000
) -> DataFrame:
    """AUC per group from at most about ``bins`` score bins, for very large logs.

    Groups whose score has no more than ``exact_below`` distinct values (by a
    conservative HyperLogLog estimate) keep their exact scores. The others are
    cut at approximate quantiles; distinct scores sharing a bin count as ties,
    which bounds the error by half the largest bin's share of pairs.
    """
    stats = df.groupBy(group).agg(
        F.approx_count_distinct(score, 0.01).alias("_nd"),
        F.percentile_approx(score, [i / bins for i in range(1, bins)], 10 * bins).alias("_cuts"),
    )
    threshold = int(math.ceil(exact_below * 1.1))
    keyed = df.join(F.broadcast(stats), group)
    # bin index = number of cut points strictly below the score
    bin_of = F.size(F.filter(F.array_distinct("_cuts"), lambda c: c < F.col(score))).cast("double")
    key = F.when(F.col("_nd") <= threshold, F.col(score)).otherwise(bin_of)
    binned = keyed.select(group, key.alias("_key"), label)
    counts = score_label_counts(binned, [group], "_key", label)
    return auc_from_counts(counts, [group], "_key")


def heldout_rank(items: DataFrame, list_key: Sequence[str], score: str, item: str = "item",
                 n_out: str | None = None) -> DataFrame:
    """Rank (from 1) of the held-out item (``pos == 0``) of each list.

    Items are ordered by score descending, then item ascending. Each list's
    (score, item) pairs are gathered in one grouped shuffle; a list is one
    candidate line, so its size is bounded by the line, and the rank is one
    plus the number of entries ordered before the held-out one. ``n_out``
    names an optional column with the list's size.
    """
    entries = F.collect_list(F.struct(F.col(score).alias("s"), F.col(item).alias("i"), F.col("pos").alias("p")))
    grouped = items.groupBy(*list_key).agg(entries.alias("_e"))
    held = F.element_at(F.filter("_e", lambda e: e["p"] == 0), 1)
    with_held = grouped.select(*list_key, "_e", held.alias("_h")).filter(F.col("_h").isNotNull())
    before = F.filter(
        "_e",
        lambda e: (e["s"] > F.col("_h")["s"]) | ((e["s"] == F.col("_h")["s"]) & (e["i"] < F.col("_h")["i"])),
    )
    return with_held.select(
        *list_key,
        F.col("_h")["i"].alias(item),
        F.col("_h")["s"].alias(score),
        (F.size(before) + 1).cast("int").alias("rank"),
        *([F.size("_e").cast("int").alias(n_out)] if n_out else []),
    )


def hit_and_ndcg(ranked: DataFrame, k: int = 10) -> DataFrame:
    """Add ``hit`` (rank <= k) and ``ndcg`` (1 / log2(rank + 1) on a hit, else 0)."""
    hit = (F.col("rank") <= k).cast("int")
    return ranked.withColumn("hit", hit).withColumn(
        "ndcg", F.when(F.col("hit") == 1, F.lit(1.0) / F.log2(F.col("rank") + 1.0)).otherwise(F.lit(0.0))
    )


def mean_hit_ndcg(per_list: DataFrame) -> DataFrame:
    """One row: ``hr`` and ``ndcg`` averaged over lists."""
    return per_list.agg(F.avg("hit").alias("hr"), F.avg("ndcg").alias("ndcg"))
