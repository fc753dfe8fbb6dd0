"""Jobs over the click logs: preparation, fitted encoders, profiling and metrics.

The labelled log ``ctr_train`` and the unlabelled ``ctr_test`` share 13 numeric
columns ``I1..I13`` and 26 categorical columns ``C1..C26`` (hashes as hex
strings). Preparation fills missing values, replaces categories by their rank
in sorted order, min-max scales numerics and splits the labelled rows into
train and validation. Fitted state (vocabularies, bounds) is kept as tables so
that scoring jobs apply exactly what training saw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.functions.hashing import seeded_hash, unit_interval
from rankline.operators.features import (
    ClickEncoding,
    apply_bounds,
    apply_vocabulary,
    assemble,
    bounds_dict,
    fill_missing,
    fit_bounds,
    fit_moments,
    fit_vocabulary,
    standardize,
    unpivot_fields,
    vocabulary_sizes,
)
from rankline.operators.aggregates import feature_spec as spec_of_features
from rankline.operators.metrics import binned_auc, grouped_auc, log_loss, roc_auc
from rankline.operators.ordering import before_or_at, kth_row, with_global_position
from rankline.plans.outputs import output_dir, write_table
from rankline.session import materialize, spread
from rankline.sources.readers import read_table
from rankline.sources.schemas import DENSE, SPARSE

SPLIT_SEED = 3
VALIDATION_FRACTION = 0.2


def clicks(spark: SparkSession, base: str) -> DataFrame:
    """The labelled click log with its fixed schema."""
    return read_table(spark, base, "ctr_train")


def stacked_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Labelled and unlabelled rows in one frame; ``source`` tells them apart, Label is NULL on test rows."""
    train = clicks(spark, base).withColumn("source", F.lit("train"))
    test = read_table(spark, base, "ctr_test").withColumn("Label", F.lit(None).cast("int")).withColumn(
        "source", F.lit("test")
    )
    return train.unionByName(test)


def fit_encoding(df: DataFrame) -> ClickEncoding:
    """Vocabularies of C1..C26 and bounds of I1..I13 over ``df`` after filling, both materialised."""
    filled = fill_missing(df, DENSE, SPARSE)
    vocab = materialize(fit_vocabulary(filled, SPARSE))
    bounds = materialize(fit_bounds(filled, DENSE))
    return ClickEncoding(vocab, bounds)


def encode(df: DataFrame, encoding: ClickEncoding, key: str = "Id") -> DataFrame:
    """Fill, scale and encode ``df`` with a fitted encoding; unseen categories get the field's size."""
    filled = fill_missing(df, DENSE, SPARSE)
    scaled = apply_bounds(filled, bounds_dict(encoding.bounds), DENSE)
    return apply_vocabulary(scaled, encoding.vocab, SPARSE, key, vocabulary_sizes(encoding.vocab))


def split_order(seed: int, key: str = "Id") -> Column:
    """The seeded draw that orders labelled rows for the train/validation split."""
    return seeded_hash(seed, "split", F.col(key))


def prepared_clicks(
    spark: SparkSession, base: str, seed: int = SPLIT_SEED, fraction: float = VALIDATION_FRACTION, with_test: bool = True
) -> tuple[DataFrame, ClickEncoding]:
    """Encoded rows of both logs with a ``split`` column, and the encoding fitted over both.

    Without ``with_test`` only the labelled log is read, encoded and used for the encoding, as model fits
    need it: a value that only unlabelled rows have then gets its field's extra id when they are scored.

    Exactly ``ceil(fraction * n)`` of the n labelled rows are validation: the
    rows with the smallest seeded draws (Id breaks ties). Only the narrow
    (draw, Id) pairs are ranked, by range partitioning, to find the cut-off;
    the full rows are then split by a plain comparison, with no join.
    """
    train = clicks(spark, base)
    stacked = stacked_clicks(spark, base) if with_test else train.withColumn("source", F.lit("train"))
    encoding = fit_encoding(stacked)
    encoded = encode(spread(stacked, "Id"), encoding)
    n_val = math.ceil(fraction * train.count())
    order = ["_draw", "Id"]
    cut = kth_row(train.select("Id", split_order(seed).alias("_draw")), order, n_val - 1) if n_val > 0 else None
    is_val = before_or_at(cut, order) if cut else F.lit(False)
    split = (
        F.when(F.col("source") == "test", F.lit("test"))
        .when(is_val, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    out = encoded.withColumn("_draw", split_order(seed)).select("Id", split.alias("split"), "Label", *DENSE, *SPARSE)
    return out, encoding


PREPARED_CSV = "Id bigint, Label int, " + ", ".join([f"{c} double" for c in DENSE] + [f"{c} bigint" for c in SPARSE])


def prepare_splits(spark: SparkSession, base: str, out: str | None = None, seed: int = SPLIT_SEED) -> DataFrame:
    """Clean, encode and scale both logs together and write train, validation and test tables.

    Writes CSV with a header in one pass (one folder per split, no index
    column) and keeps the fitted vocabularies and bounds as Parquet beside
    them. Returns the written rows: Id, split, Label, I1..I13 scaled, C1..C26 as ids.
    """
    prepared, encoding = prepared_clicks(spark, base, seed)
    folder = output_dir(spark, out, "ctr-prepared")
    prepared.write.partitionBy("split").option("header", "true").csv(f"{folder}/splits")
    encoding.save(f"{folder}/encoding")
    written = spark.read.schema(PREPARED_CSV).option("header", "true").csv(f"{folder}/splits")
    return written.select("Id", "split", "Label", *DENSE, *SPARSE)


def assemble_features(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Prepared rows packed as model input: Id, split, dense (I1..I13), sparse (C1..C26), label."""
    prepared, _ = prepared_clicks(spark, base, seed)
    dense, sparse = assemble(prepared, DENSE, SPARSE)
    return prepared.select("Id", "split", dense.alias("dense"), sparse.alias("sparse"), F.col("Label").alias("label"))


def fit_encoders(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Vocabularies of C1..C26 fitted on the labelled log only: (field, value, id), saved for scoring."""
    filled = fill_missing(clicks(spark, base), DENSE, SPARSE)
    vocab = materialize(fit_vocabulary(filled, SPARSE))
    write_table(vocab, f"{output_dir(spark, out, 'ctr-encoders')}/vocabulary")
    return vocab


def fit_scaler(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Min-max bounds of I1..I13 on the labelled log only: (field, min, max), saved for scoring."""
    filled = fill_missing(clicks(spark, base), DENSE, SPARSE)
    bounds = fit_bounds(filled, DENSE)
    path = write_table(bounds, f"{output_dir(spark, out, 'ctr-scaler')}/bounds")
    return spark.read.parquet(path)


def transform_test(spark: SparkSession, base: str) -> DataFrame:
    """Unlabelled rows encoded and scaled with state fitted on the labelled rows only."""
    encoding = fit_encoding(clicks(spark, base))
    test = read_table(spark, base, "ctr_test")
    return encode(test, encoding).select("Id", *DENSE, *SPARSE)


def feature_spec(spark: SparkSession, base: str, dim: int = 10) -> DataFrame:
    """Kind, exact cardinality (categorical fields, '-1' counted) and embedding width of every feature."""
    filled = fill_missing(stacked_clicks(spark, base), DENSE, SPARSE)
    return spec_of_features(filled, DENSE, SPARSE, dim)


# HyperLogLog sketch size: 2^14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14
# Estimates at or below this are replaced by exact counts.
EXACT_CARDINALITY_BELOW = 200


def cardinality_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct values per categorical field over both logs (NULL as '-1').

    One pass builds a HyperLogLog sketch per field (mergeable, so sketches of
    daily partitions can be kept and unioned later); fields whose estimate is
    small are then counted exactly, reading only those columns, so small
    vocabularies are never misjudged.
    """
    filled = fill_missing(stacked_clicks(spark, base).select(*SPARSE), [], SPARSE)
    est = filled.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)).alias(c) for c in SPARSE]).first()
    small = [c for c in SPARSE if est[c] <= EXACT_CARDINALITY_BELOW]
    exact = {}
    if small:
        counts = unpivot_fields(filled.select(*small), small).distinct().groupBy("field").count().collect()
        exact = {r["field"]: r["count"] for r in counts}
    rows = [(c, int(exact.get(c, est[c]))) for c in SPARSE]
    return spark.createDataFrame(rows, "field string, approx_distinct bigint")


def _dense_scores(df: DataFrame) -> DataFrame:
    """Long form (field, score, label) of the numeric columns, NULL or NaN as 0."""
    filled = fill_missing(df.select("Label", *DENSE), DENSE, [])
    return unpivot_fields(filled, DENSE, keep=["Label"], value="score")


def dense_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC of each numeric column used alone as the click score."""
    return roc_auc(_dense_scores(clicks(spark, base)), "score", "Label", ["field"]).select(
        "field", "auc", "n_pos", "n_neg"
    )


def dense_auc_approx(spark: SparkSession, base: str, bins: int = 1000) -> DataFrame:
    """AUC of each numeric column from at most about ``bins`` score bins (exact for few distinct scores)."""
    return binned_auc(_dense_scores(clicks(spark, base)), "field", "score", "Label", bins=bins).select(
        "field", "auc"
    )


def grouped_feature_auc(spark: SparkSession, base: str, score: str = "I5", group: str = "C9") -> DataFrame:
    """Mean per-group AUC of a numeric column, groups by a categorical column, one-class groups skipped."""
    filled = fill_missing(clicks(spark, base).select("Label", score, group), [score], [group])
    return grouped_auc(filled, [group], score, "Label")


def scaled_feature_log_loss(spark: SparkSession, base: str, feature: str = "I5") -> DataFrame:
    """Mean binary cross-entropy of a min-max scaled column used as a probability, logs floored at -100."""
    filled = fill_missing(clicks(spark, base).select("Label", feature), [feature], [])
    bounds = bounds_dict(fit_bounds(filled, [feature]))
    scaled = apply_bounds(filled, bounds, [feature])
    return log_loss(scaled, feature, "Label")


def split_approx(spark: SparkSession, base: str, fraction: float = VALIDATION_FRACTION,
                 seed: int = SPLIT_SEED) -> DataFrame:
    """Train/validation split by an independent seeded draw per row: no ranking, no shuffle."""
    draw = unit_interval(seeded_hash(seed, "split-draw", F.col("Id")))
    return clicks(spark, base).select(
        "Id", F.when(draw < F.lit(fraction), "validation").otherwise("train").alias("split")
    )


def standardize_dense(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Numeric columns standardised with population moments, as batch normalisation at inference.

    The moments table (count, sum, sum of squares per column) merges across
    parts by addition and is saved beside the result.
    """
    filled = fill_missing(clicks(spark, base).select("Id", *DENSE), DENSE, [])
    moments = materialize(fit_moments(filled, DENSE))
    write_table(moments, f"{output_dir(spark, out, 'ctr-moments')}/moments")
    return standardize(filled, moments, DENSE).select("Id", *DENSE)


def feature_report(spark: SparkSession, base: str) -> DataFrame:
    """One-pass profile of every feature: missing share, distinct values, range and single-feature AUC."""
    df = clicks(spark, base)
    n = F.count(F.lit(1))
    dense_long = unpivot_fields(df.select("Label", *DENSE), DENSE, keep=["Label"], value="x")
    missing = F.col("x").isNull() | F.isnan("x")
    dense_long = dense_long.withColumn("x", F.when(missing, F.lit(None)).otherwise(F.col("x")))
    dense_stats = dense_long.groupBy("field").agg(
        (F.sum(F.col("x").isNull().cast("double")) / n).alias("null_share"),
        F.count_distinct("x").alias("n_distinct"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    aucs = roc_auc(dense_long.withColumn("x", F.coalesce("x", F.lit(0.0))), "x", "Label", ["field"])
    dense_part = dense_stats.join(aucs.select("field", "auc"), "field")
    sparse_long = unpivot_fields(df.select(*SPARSE), SPARSE, value="v")
    sparse_part = sparse_long.groupBy("field").agg(
        (F.sum(F.col("v").isNull().cast("double")) / n).alias("null_share"),
        F.count_distinct("v").alias("n_distinct"),
        F.lit(None).cast("double").alias("min"),
        F.lit(None).cast("double").alias("max"),
        F.lit(None).cast("double").alias("auc"),
    )
    cols = ["field", "null_share", "n_distinct", "min", "max", "auc"]
    return dense_part.select(*cols).unionByName(sparse_part.select(*cols))


def shuffle_batches(spark: SparkSession, base: str, shards: int = 8, batch_size: int = 16,
                    seed: int = 42, epoch: int = 0) -> DataFrame:
    """Assign every labelled row to a shard, a mini-batch and a position for one epoch.

    Rows are ordered by a seeded draw of (seed, epoch, Id) with a global
    position computed by range partitioning; position p goes to shard
    p mod S, so shard sizes differ by at most one row, and to batch
    (p div S) div B at offset (p div S) mod B. Another epoch draws again.
    """
    df = clicks(spark, base).select("Id", seeded_hash(seed, f"batches-{epoch}", F.col("Id")).alias("_draw"))
    ranked = with_global_position(df, ["_draw", "Id"], "_pos", split_ties=False)
    within = F.floor(F.col("_pos") / shards)
    return ranked.select(
        "Id",
        F.pmod(F.col("_pos"), F.lit(shards)).cast("int").alias("shard"),
        F.floor(within / batch_size).cast("bigint").alias("batch"),
        F.pmod(within, F.lit(batch_size)).cast("int").alias("pos"),
    )
