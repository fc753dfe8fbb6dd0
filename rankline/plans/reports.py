"""Summary figures that teams watch before and during training: baselines, per-batch AUC, values never met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.operators.metrics import roc_auc
from rankline.operators.ordering import with_global_position
from rankline.plans.candidates import popularity_ranking
from rankline.sources.readers import read_table, split_candidate_lines
from rankline.sources.schemas import DENSE, SPARSE


def overall_ranking_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Hit rate and NDCG at 10 of the popularity ranking over all lists, and how many lines were malformed."""
    _, bad = split_candidate_lines(read_table(spark, base, "candidates"))
    means = popularity_ranking(spark, base).agg(
        F.count(F.lit(1)).alias("n_lists"), F.avg("hit").cast("double").alias("hit_rate"), F.avg("ndcg").cast("double").alias("ndcg")
    )
    counted = means.join(F.broadcast(bad.agg(F.count(F.lit(1)).alias("n_malformed"))))  # one row each
    return counted.select("n_lists", "n_malformed", "hit_rate", "ndcg")


def _present(name: str):
    return F.when(F.isnan(name), None).otherwise(F.col(name)) if name in DENSE else F.col(name)


def batch_auc(spark: SparkSession, base: str, batch_size: int = 16) -> DataFrame:
    """Mean AUC of each numeric feature over batches of consecutive rows; batches of one class are skipped."""
    rows = read_table(spark, base, "ctr_train").select("Id", "Label", *[F.coalesce(_present(c), F.lit(0.0)).alias(c) for c in DENSE])
    placed = with_global_position(rows, ["Id"], "_pos", split_ties=False)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("score")) for c in DENSE])).alias("v")
    long = placed.select(F.floor(F.col("_pos") / batch_size).alias("batch"), "Label", values).select("batch", "Label", "v.*")
    return (
        roc_auc(long, "score", "Label", ["field", "batch"]).groupBy("field")
        .agg(F.avg("auc").alias("batch_auc"), F.count("auc").alias("n_batches"), F.count_if(F.col("auc").isNull()).alias("n_skipped"))
    )


def unseen_report(spark: SparkSession, base: str) -> DataFrame:
    """Per feature: missing shares of both click logs, and how much of the unlabelled log the labelled one never had."""
    train, test = (read_table(spark, base, name) for name in ("ctr_train", "ctr_test"))
    fields = [*DENSE, *SPARSE]
    bounds = train.agg(*[f(_present(c)).alias(f"{c}_{n}") for c in DENSE for f, n in ((F.min, "low"), (F.max, "high"))])

    def shares(df: DataFrame, name: str) -> DataFrame:
        one = df.agg(*[F.avg(_present(c).isNull().cast("int")).alias(c) for c in fields])
        return one.unpivot([], fields, "field", name)

    new = [F.coalesce(~_present(c).between(F.col(f"{c}_low"), F.col(f"{c}_high")), _present(c).isNotNull()) for c in DENSE]
    outside = test.join(F.broadcast(bounds)).agg(*[F.avg(x.cast("int")).alias(c) for c, x in zip(DENSE, new)])  # bounds are one row
    dense = outside.unpivot([], DENSE, "field", "outside_share").withColumn("n_unseen", F.lit(None).cast("bigint"))

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.select(*SPARSE).unpivot([], SPARSE, "field", "value").where("value IS NOT NULL").groupBy("field", "value").agg(F.count(F.lit(1)).alias(name))

    unseen = counted(test, "n").join(counted(train, "m"), ["field", "value"], "left_anti").groupBy("field").agg(F.count(F.lit(1)).alias("n_unseen"), F.sum("n").alias("rows"))
    total = F.broadcast(test.agg(F.count(F.lit(1)).alias("total")))
    names = spark.createDataFrame([(c,) for c in SPARSE], "field string")
    sparse = names.join(unseen, "field", "left").join(total).select(
        "field", (F.coalesce("rows", F.lit(0)) / F.nullif(F.col("total"), F.lit(0))).alias("outside_share"), F.coalesce("n_unseen", F.lit(0)).alias("n_unseen")
    )
    return (
        shares(train, "null_share_train").join(shares(test, "null_share_test"), "field").join(dense.unionByName(sparse), "field")
        .select("field", "null_share_train", "null_share_test", "n_unseen", "outside_share")
    )
