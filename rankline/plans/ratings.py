"""Jobs over the explicit rating log read as implicit feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.functions.arrays import hadamard
from rankline.functions.hashing import seeded_hash, uniform_below
from rankline.operators.aggregates import id_space, interaction_matrix, item_popularity
from rankline.operators.embeddings import formula_vectors
from rankline.operators.sampling import seen_counts, unseen_by_rank, with_distinct_ranks
from rankline.plans.outputs import output_dir, write_table
from rankline.session import materialize
from rankline.sources.readers import read_table, split_interactions


def known_pairs(ratings: DataFrame) -> DataFrame:
    """Rating rows with non-null user and item."""
    return ratings.filter(F.col("user").isNotNull() & F.col("item").isNotNull())


def catalog_size(pairs: DataFrame) -> int:
    """How many items the id range from 0 to the largest item holds; 0 without rows."""
    top = pairs.agg(F.max("item")).first()[0]
    return 0 if top is None else int(top) + 1


def rating_id_space(spark: SparkSession, base: str) -> DataFrame:
    """Sizes of the user and item id ranges (max + 1) and their distinct counts."""
    return id_space(known_pairs(read_table(spark, base, "ratings")), ["user", "item"])


def interaction_set(spark: SparkSession, base: str) -> DataFrame:
    """Binary user-item interaction set with the number of rating rows per pair."""
    return interaction_matrix(known_pairs(read_table(spark, base, "ratings")), "user", "item")


def rating_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raters and rating rows per item, with the popularity rank."""
    return item_popularity(known_pairs(read_table(spark, base, "ratings")), "user", "item")


def ratings_to_interactions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Implicit positives from the rating log; unusable rows are written to a quarantine.

    Writes ``interactions`` and ``quarantine`` tables under ``out`` and returns
    the interactions as read back from storage.
    """
    good, bad = split_interactions(read_table(spark, base, "ratings"))
    folder = output_dir(spark, out, "interactions")
    write_table(bad, f"{folder}/quarantine")
    path = write_table(good, f"{folder}/interactions")
    return spark.read.parquet(path)


def pair_hadamard(spark: SparkSession, base: str, width: int = 8) -> DataFrame:
    """Element-wise product of user and item vectors for every observed pair.

    The vectors are fixed formulas of the ids (sin for users, cos for items),
    held as embedding tables built from the ids seen and joined to the pairs.
    """
    pairs = known_pairs(read_table(spark, base, "ratings")).select("user", "item").distinct()
    users = formula_vectors(pairs.select("user").distinct(), "user", width, "sin")
    items = formula_vectors(pairs.select("item").distinct(), "item", width, "cos")
    joined = pairs.join(users, "user").join(items, "item")
    return joined.select("user", "item", hadamard(F.col("user_vec"), F.col("item_vec")).alias("prod"))


def _occurrences(ratings: DataFrame) -> DataFrame:
    """Rating rows with ``_occ``, the copy number among identical rows.

    Identical rows are counted by a grouped aggregate (map-side combined) and
    expanded again, so every copy of a repeated row gets its own draws.
    """
    counted = ratings.groupBy("user", "item", "rating", "ts").agg(F.count(F.lit(1)).alias("_copies"))
    return counted.select("user", "item", "rating", "ts",
                          F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_occ"))


def _row_key(*cols: str):
    """A string key of row content with NULLs spelled out, for seeded draws."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def train_samples(spark: SparkSession, base: str, k: int = 4, seed: int = 42, epoch: int = 0) -> DataFrame:
    """One epoch of implicit-feedback training rows: every positive plus ``k`` unseen negatives each.

    Items range over 0..max(item). Each negative is drawn uniformly, with
    replacement, from the items the user never rated, through the
    complement-rank mapping (no retries, no user x item cross join). Draws are
    seeded by (seed, epoch, row content, copy number, draw number).
    """
    ratings = known_pairs(read_table(spark, base, "ratings"))
    n_items = catalog_size(ratings)
    seen = ratings.select("user", "item").distinct()
    positives = _occurrences(ratings)
    counts = seen_counts(seen, "user")
    pos_rows = positives.select("user", "item", F.lit(1).alias("label"))
    draws = (
        positives.join(counts, "user")
        .filter(F.lit(n_items) - F.col("_m") > 0)
        .select("user", "_m", _row_key("user", "item", "rating", "ts", "_occ").alias("_rowkey"),
                F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_j"))
    )
    h = seeded_hash(seed, f"ncf-neg-{epoch}", F.col("_rowkey"), F.col("_j"))
    draws = draws.withColumn("_r", uniform_below(h, F.lit(n_items) - F.col("_m")))
    negs = unseen_by_rank(draws, seen, "user", "item", "_r", "_neg")
    neg_rows = negs.select("user", F.col("_neg").alias("item"), F.lit(0).alias("label"))
    return pos_rows.unionByName(neg_rows).select("user", "item", F.col("label").cast("int"))


TEST_LIST_NEGATIVES = 99


def holdout_candidates(spark: SparkSession, base: str, out: str | None = None, seed: int = 42,
                       n_neg: int = TEST_LIST_NEGATIVES) -> DataFrame:
    """Leave-one-out test lists: each user's latest distinct item plus up to 99 never-rated items.

    Pairs are reduced to their earliest non-null ts; the held-out item has the
    latest ts (NULL earliest, ties by larger item). Negatives are distinct
    uniform draws without replacement from 0..max(item) minus all of the
    user's items. Writes the remaining training pairs and the lists as
    candidate text lines; returns one row per list item.
    """
    ratings = known_pairs(read_table(spark, base, "ratings"))
    n_items = catalog_size(ratings)
    pairs = ratings.groupBy("user", "item").agg(F.min("ts").alias("ts"))
    latest = F.max(F.struct(F.col("ts").isNotNull().alias("_has"), F.col("ts"), F.col("item")))
    per_user = pairs.groupBy("user").agg(latest.alias("_last"), F.count(F.lit(1)).alias("_m"))
    held = materialize(
        per_user.filter(F.col("_m") >= 2).select("user", F.col("_last.item").alias("item"), "_m")
    )
    seen = pairs.select("user", "item")
    drawn = with_distinct_ranks(held.select("user", "_m"), F.lit(n_items) - F.col("_m"), n_neg,
                                seeded_hash(seed, "holdout", F.col("user")), "_ranks")
    ranks = materialize(drawn).select("user", "_m", F.posexplode("_ranks").alias("_p", "_r"))
    negs = unseen_by_rank(ranks, seen, "user", "item", "_r", "_neg")
    lists = held.select("user", "item", F.lit(0).alias("pos")).unionByName(
        negs.select("user", F.col("_neg").alias("item"), (F.col("_p") + 1).alias("pos"))
    ).select("user", "item", F.col("pos").cast("int"), (F.col("pos") == 0).cast("int").alias("label"))
    lists = materialize(lists)
    folder = output_dir(spark, out, "holdout")
    train = pairs.join(held.select("user", "item"), ["user", "item"], "left_anti")
    write_table(train.select("user", "item", "ts"), f"{folder}/train_pairs")
    line_items = F.array_sort(F.collect_list(F.struct("pos", "item")))
    text = lists.groupBy("user").agg(line_items.alias("_items")).select(
        F.concat(
            F.lit("("), F.col("user").cast("string"), F.lit(","), F.col("_items")[0]["item"].cast("string"), F.lit(")"),
            F.concat_ws("", F.transform(F.slice("_items", 2, n_neg), lambda s: F.concat(F.lit("\t"), s["item"].cast("string")))),
        ).alias("value")
    )
    text.write.text(f"{folder}/candidates")
    return lists
