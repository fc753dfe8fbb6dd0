"""Loading raw deliveries: text files in, typed tables out, unreadable lines set aside with their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankline.plans.outputs import output_dir, write_table
from rankline.session import stage_table
from rankline.sources.readers import (
    explode_candidates,
    file_lines,
    read_candidates_text,
    read_ctr_csv,
    read_literal_records,
    split_candidate_lines,
    split_rating_lines,
)
from rankline.sources.schemas import DENSE, REVIEWS, SPARSE

UNREADABLE = "_corrupt_record"
REVIEW_RECORD = T.StructType([f for f in REVIEWS.fields if f.name != "arrived_at"])


def load_feedback(spark: SparkSession, ratings_path: str, lists_path: str, out: str | None = None) -> DataFrame:
    """Positives of a TAB-separated rating file and the items of a test-list file, in one table.

    Columns: source ('train' or 'test'), line_no and pos (test only), user, item, label. ``line_no`` counts
    all lines of the test file from 0. Malformed lines of both files go to ``quarantine``.
    """
    positives, bad_ratings = split_rating_lines(file_lines(spark, ratings_path))
    lists, bad_lists = split_candidate_lines(read_candidates_text(spark, lists_path))
    bad = bad_ratings.select(F.lit("train").alias("source"), F.lit(None).cast("bigint").alias("line_no"), "line", "reason").unionByName(
        bad_lists.select(F.lit("test").alias("source"), F.col("list_id").alias("line_no"), "line", "reason")
    )
    write_table(bad, f"{output_dir(spark, out, 'feedback-files')}/quarantine")
    train = positives.select(
        F.lit("train").alias("source"), F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("int").alias("pos"), "user", "item", F.lit(1).alias("label")
    )
    test = explode_candidates(lists).select(F.lit("test").alias("source"), F.col("list_id").alias("line_no"), "pos", "user", "item", "label")
    return train.unionByName(test)


def load_review_records(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Reviews from a file with one dictionary literal per line; lines without a readable record go to ``quarantine``."""
    records = stage_table(read_literal_records(spark, path, REVIEW_RECORD), "review-records")
    bad = records.filter(F.col(UNREADABLE).isNotNull()).select(F.col(UNREADABLE).alias("line"))
    write_table(bad, f"{output_dir(spark, out, 'review-records')}/quarantine")
    return records.filter(F.col(UNREADABLE).isNull()).drop(UNREADABLE)


def load_click_logs(spark: SparkSession, train_path: str, test_path: str, out: str | None = None) -> DataFrame:
    """Labelled and unlabelled click logs from CSV files with headers; Label is NULL for unlabelled rows.

    Empty fields and NaN are NULL. Lines that don't fit the column types go to ``quarantine``.
    """
    train = read_ctr_csv(spark, train_path, corrupt=UNREADABLE)
    test = read_ctr_csv(spark, test_path, labelled=False, corrupt=UNREADABLE).withColumn("Label", F.lit(None).cast("int"))
    rows = stage_table(train.unionByName(test), "click-logs")
    bad = rows.filter(F.col(UNREADABLE).isNotNull()).select(F.col(UNREADABLE).alias("line"))
    write_table(bad, f"{output_dir(spark, out, 'click-logs')}/quarantine")
    dense = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in DENSE]
    return rows.filter(F.col(UNREADABLE).isNull()).select("Id", "Label", *dense, *SPARSE)


SAMPLE_FIELDS = {"user_id": "bigint", "gender": "bigint", "age": "double", "hist": None, "hist_len": "int", "movie_id": "bigint", "movie_type_id": "bigint", "label": "int"}


def load_movie_samples(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Behaviour samples from a file of eight TAB-separated fields a line; lines that don't fit go to ``quarantine``.

    ``hist`` keeps the non-zero ids of the comma-joined history. Empty fields and NaN are NULL, an empty history is empty.
    """
    parts = F.split("line", "\t", -1)
    values, fits = [], F.size(parts) == len(SAMPLE_FIELDS)
    for place, (name, kind) in enumerate(SAMPLE_FIELDS.items()):
        text = F.trim(F.get(parts, F.lit(place)))
        if kind is None:
            ids = F.when(text == "", F.array().cast("array<bigint>")).otherwise(F.transform(F.split(text, ","), lambda x: F.trim(x).try_cast("bigint")))
            fits = fits & ~F.exists(ids, lambda x: x.isNull())
            value = F.filter(ids, lambda x: x != 0)
        else:
            number = text.try_cast(kind)
            fits = fits & ((text == "") | number.isNotNull())
            value = F.when(~F.isnan(number), number) if kind == "double" else number
        values.append(value.alias(name))
    lines = file_lines(spark, path).withColumnRenamed("value", "line").withColumn("fits", F.coalesce(fits, F.lit(False)))
    write_table(lines.filter(~F.col("fits")).select("line"), f"{output_dir(spark, out, 'movie-samples')}/quarantine")
    return lines.filter("fits").select(*values)
