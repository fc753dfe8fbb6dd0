"""Jobs over product reviews and product metadata: staging, vocabularies and behaviour sequences.

Sequence models learn from each reviewer's products in time order. These jobs
validate and stage the raw review log, reduce product metadata to one leaf
category per product, number reviewers, products and categories without
gaps, sample reviewers repeatably, and cut every reviewer's sequence into
history/target examples split leave-last-out.

A reviewer's rows are ordered by review day, then product, then arrival time.
Per-reviewer work is a window or a grouped aggregate partitioned by reviewer;
global numbering uses range partitioning, never a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.functions.hashing import seeded_hash, unit_interval
from rankline.operators.aggregates import user_sequences
from rankline.operators.features import leaf_category
from rankline.operators.joins import spread_join
from rankline.operators.ordering import dense_ids, number_within_groups, with_global_position
from rankline.operators.sequences import recent_history
from rankline.plans.outputs import output_dir, write_table
from rankline.streaming.tables import committed_folders, write_once
from rankline.session import join_side, materialize, stage_table
from rankline.sources.readers import read_table, split_reviews, valid_reviews

SEQUENCE_ORDER = ["unixReviewTime", "asin", "arrived_at"]
MAX_HISTORY = 40
SAMPLE_SEED = 1234
DEFAULT_REVIEWERS = 100_000


def reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reviews")


def product_meta(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_meta")


# --------------------------------------------------------------------- staging

def ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate, quarantine and de-duplicate the review log into a staged table.

    Rows equal in (reviewerID, asin, unixReviewTime) are one review; the copy
    that arrived first (then the smaller text) is kept whole and ``n_copies``
    counts the valid rows merged into it. Every run writes a new numbered version
    below ``out``; a re-run on the same input gives the same table.
    """
    good, bad = split_reviews(reviews(spark, base))
    key = ["reviewerID", "asin", "unixReviewTime"]
    rest = [c for c in good.columns if c not in key and c not in ("arrived_at", "reviewText", "overall")]
    first = F.min(F.struct("arrived_at", "reviewText", "overall", *rest)).alias("_first")
    staged = good.groupBy(*key).agg(first, F.count(F.lit(1)).alias("n_copies"))
    staged = staged.select(*key, "_first.*", "n_copies")
    folder = output_dir(spark, out, "reviews-staged")
    version = max([v for v, _ in committed_folders(spark, f"{folder}/reviews", "v=")], default=0) + 1
    write_once(spark, f"{folder}/quarantine/v={version}", bad)
    path = write_once(spark, f"{folder}/reviews/v={version}", staged)
    return spark.read.parquet(path).select(*key, "overall", "arrived_at", "n_copies")


def reviewed_asins(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null products of the review log (partially aggregated before any shuffle)."""
    return reviews(spark, base).select("asin").filter(F.col("asin").isNotNull()).distinct()


def meta_of_reviewed_items(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Metadata rows of products that have at least one review, all columns, repeats kept."""
    kept = join_side(product_meta(spark, base), reviewed_asins(spark, base), "asin", "left_semi")
    path = write_table(kept, f"{output_dir(spark, out, 'meta-reviewed')}/product_meta")
    return spark.read.parquet(path)


def common_items(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Products present in both tables with their review and metadata row counts.

    Also writes both tables restricted to those products.
    """
    revs = reviews(spark, base).filter(F.col("asin").isNotNull())
    meta = product_meta(spark, base)
    n_rev = revs.groupBy("asin").agg(F.count(F.lit(1)).alias("n_reviews"))
    n_meta = meta.groupBy("asin").agg(F.count(F.lit(1)).alias("n_meta_rows"))
    shared = materialize(n_rev.join(n_meta, "asin"))
    keys = shared.select("asin")
    folder = output_dir(spark, out, "common-items")
    write_table(join_side(revs, keys, "asin", "left_semi"), f"{folder}/reviews")
    write_table(join_side(meta, keys, "asin", "left_semi"), f"{folder}/product_meta")
    return shared.select("asin", "n_reviews", "n_meta_rows")


# ------------------------------------------------------------------ categories

def item_leaf_category(spark: SparkSession, base: str) -> DataFrame:
    """Leaf (last element) of every metadata row's category path; NULL for a missing or empty path."""
    return product_meta(spark, base).select("asin", leaf_category(F.col("category")).alias("leaf"))


def product_categories(meta: DataFrame) -> DataFrame:
    """One row per product with a non-empty path: its smallest leaf and its number of distinct paths."""
    with_path = meta.filter(F.size("category") > 0)
    return with_path.groupBy("asin").agg(
        F.min(leaf_category(F.col("category"))).alias("category"),
        F.count_distinct("category").cast("int").alias("n_paths"),
    )


def item_category_table(spark: SparkSession, base: str) -> DataFrame:
    """Product -> category id, where the id numbers the distinct chosen leaves from 0."""
    cats = materialize(product_categories(product_meta(spark, base)))
    ids = dense_ids(cats, None, "category", start=0, out="cate_id")
    return join_side(cats, ids, "category").select("asin", "category", "cate_id", "n_paths")


def categorised_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Valid reviews of products that have a category, with that category."""
    cats = product_categories(product_meta(spark, base)).select("asin", "category")
    return join_side(valid_reviews(reviews(spark, base)), cats, "asin")


def dataset_counts(spark: SparkSession, base: str) -> DataFrame:
    """Users, items, categories and examples among valid reviews of categorised products."""
    df = categorised_reviews(spark, base)
    return df.agg(
        F.count_distinct("reviewerID").alias("user_count"),
        F.count_distinct("asin").alias("item_count"),
        F.count_distinct("category").alias("cate_count"),
        F.count(F.lit(1)).alias("example_count"),
    )


def vocabularies(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free numbering of reviewers (from 0), products (from 1, 0 is padding) and leaf categories (from 0).

    Reviewers and products come from reviews with reviewer, product and day
    present. All three are numbered in one range-partitioned ranking job.
    """
    present = reviews(spark, base).filter(
        F.col("reviewerID").isNotNull() & F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull()
    )
    users = present.select(F.lit("reviewerID").alias("field"), F.col("reviewerID").alias("value"))
    items = present.select(F.lit("asin").alias("field"), F.col("asin").alias("value"))
    leaves = product_meta(spark, base).filter(F.size("category") > 0).select(
        F.lit("category").alias("field"), leaf_category(F.col("category")).alias("value")
    )
    long = users.unionByName(items).unionByName(leaves)
    numbered = dense_ids(long, "field", "value", start=0, few_groups=True)
    return numbered.select("field", "value", (F.col("id") + F.when(F.col("field") == "asin", 1).otherwise(0)).alias("id"))


# ------------------------------------------------------------------- sequences

def reviewer_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each reviewer's products in time order (repeats kept), its length and first and last day."""
    valid = valid_reviews(reviews(spark, base))
    seqs = user_sequences(valid, "reviewerID", "asin", SEQUENCE_ORDER)
    span = valid.groupBy("reviewerID").agg(
        F.min("unixReviewTime").alias("first_time"), F.max("unixReviewTime").alias("last_time")
    )
    return seqs.join(span, "reviewerID").select(
        "reviewerID", "items", F.size("items").cast("int").alias("n"), "first_time", "last_time"
    )


def history_prefixes(spark: SparkSession, base: str, max_len: int = MAX_HISTORY) -> DataFrame:
    """For every valid review but a reviewer's first: the latest ``max_len`` earlier products and the target."""
    valid = valid_reviews(reviews(spark, base)).select("reviewerID", *SEQUENCE_ORDER)
    rows = recent_history(valid, "reviewerID", SEQUENCE_ORDER, "asin", max_len)
    return rows.filter(F.col("t") >= 2).select("reviewerID", "t", "hist", F.col("asin").alias("target"))


def split_of(t: Column, m: Column) -> Column:
    """Leave-last-out split of position t in a sequence of length m (t >= 2)."""
    return F.when(t == m, "test").when((t == m - 1) & (m >= 3), "validation").otherwise("train")


def leave_last_out(spark: SparkSession, base: str) -> DataFrame:
    """Positions 2..m of every reviewer's sequence labelled train, validation (t = m - 1) or test (t = m).

    Positions come from a global range-partitioned numbering, so a reviewer
    with a very large share of the log is split over many tasks.
    """
    valid = valid_reviews(reviews(spark, base)).select("reviewerID", *SEQUENCE_ORDER)
    numbered = number_within_groups(valid, "reviewerID", SEQUENCE_ORDER)
    return numbered.filter(F.col("t") >= 2).select(
        "reviewerID", "t", "m", "asin", split_of(F.col("t"), F.col("m")).alias("split")
    )


def sorted_numbered(spark: SparkSession, base: str) -> DataFrame:
    """Valid rows in (reviewer, day, product, arrival, text) order with their global 0-based position."""
    valid = valid_reviews(reviews(spark, base)).select(
        "reviewerID", "asin", "unixReviewTime", "arrived_at", "reviewText"
    )
    order = ["reviewerID", "unixReviewTime", "asin", "arrived_at", "reviewText"]
    ranked = with_global_position(valid, order, "row_no")
    return ranked.select("row_no", "reviewerID", "asin", "unixReviewTime", "arrived_at")


# -------------------------------------------------------------------- sampling

def chosen_reviewers(df: DataFrame, n: int, seed: int, user: str = "reviewerID") -> DataFrame:
    """Exactly min(n, R) distinct users: those with the n smallest seeded draws.

    Every set of n users is equally likely over seeds, and the choice depends
    only on the ids and the seed. The ranking is a range-partitioned global
    position, so no task ever holds all users.
    """
    users = materialize(df.select(user).filter(F.col(user).isNotNull()).distinct())
    if users.count() <= n:
        return users
    keyed = users.withColumn("_draw", seeded_hash(seed, "reviewers", F.col(user)))
    ranked = with_global_position(keyed, ["_draw", user], "_pos", split_ties=False)
    return ranked.filter(F.col("_pos") < n).select(user)


def sample_reviewers(spark: SparkSession, base: str, n: int = DEFAULT_REVIEWERS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Every review row of min(n, R) reviewers chosen uniformly at random for the seed."""
    df = reviews(spark, base)
    return join_side(df, chosen_reviewers(df, n, seed), "reviewerID", "left_semi")


def sample_reviewers_approx(spark: SparkSession, base: str, fraction: float = 0.1,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """Rows of reviewers kept by an independent seeded draw each, with probability ``fraction``.

    Needs no shuffle: the draw is a function of the reviewer id and the seed.
    """
    draw = unit_interval(seeded_hash(seed, "reviewer-draw", F.col("reviewerID")))
    return reviews(spark, base).filter(draw < F.lit(fraction))


# ------------------------------------------------------------------------ core

def dense_core(pairs: DataFrame, left: str, right: str, k: int) -> DataFrame:
    """The largest part of distinct (left, right) pairs in which every value of both columns has ``k`` partners.

    Values with fewer partners are removed in turns until none is left; every turn stores only the pairs.
    """
    pairs, before = stage_table(pairs, "core-0"), -1
    turn, left_over = 0, pairs.count()
    while left_over != before:
        turn, before = turn + 1, left_over
        for key, other in ((left, right), (right, left)):
            few = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") < k).select(key)
            pairs = stage_table(spread_join(pairs, few, key, other, "left_anti"), f"core-{turn}")
        left_over = pairs.count()
    return pairs


def five_core(spark: SparkSession, base: str, out: str | None = None, k: int = 5) -> DataFrame:
    """Reviewer-product pairs of the review log's ``k``-core, with their reviews and both partner counts.

    Also writes the valid review rows of these pairs, with all columns.
    """
    valid = valid_reviews(reviews(spark, base))
    pairs = valid.groupBy("reviewerID", "asin").agg(F.count(F.lit(1)).alias("n_reviews"))
    core = dense_core(pairs, "reviewerID", "asin", k)
    kept = join_side(valid, core.select("reviewerID", "asin"), ["reviewerID", "asin"], "left_semi")
    write_table(kept, f"{output_dir(spark, out, 'five-core')}/reviews")
    products = core.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("n_products"))
    reviewers = core.groupBy("asin").agg(F.count(F.lit(1)).alias("n_reviewers"))
    counted = spread_join(spread_join(core, products, "reviewerID", "asin"), reviewers, "asin", "reviewerID")
    return counted.select("reviewerID", "asin", "n_reviews", "n_products", "n_reviewers")
