"""Readers for the raw tables and the text formats recommendation data comes in.

Each reader applies an explicit schema. Readers that validate return the good
rows and a quarantine frame of the rest with a ``reason`` column, so that bad
input is set aside rather than silently dropped.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankline.operators.ordering import with_global_position
from rankline.session import ship_package, table_path
from rankline.sources import schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``<base>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


# ------------------------------------------------------------ interactions

def split_interactions(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rating rows as implicit positives ``(user, item, ts)``, plus a quarantine.

    A row is usable when user and item are non-null and non-negative; the
    rating value is ignored. Repeats are kept.
    """
    reason = (
        F.when(F.col("user").isNull(), "user is null")
        .when(F.col("item").isNull(), "item is null")
        .when(F.col("user") < 0, "user is negative")
        .when(F.col("item") < 0, "item is negative")
    )
    tagged = ratings.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).select("user", "item", "ts")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


# Order of lines in their files, however the files are divided for reading.
LINE_PLACE = ["_file", "_start", "_nth"]


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text as ``value``, with their place in ``LINE_PLACE``. Only a newline ends a line."""
    return spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_nth"),
    )


def split_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """TAB-separated rating lines as ``(user, item)``, and the lines whose first two fields are no whole numbers."""
    fields = F.split("value", "\t")
    parsed = lines.select("value", *[F.try_element_at(fields, F.lit(k + 1)).try_cast("bigint").alias(c) for k, c in enumerate(("user", "item"))])
    good = F.col("user").isNotNull() & F.col("item").isNotNull()
    bad = parsed.filter(~good).select(F.col("value").alias("line"), F.lit("user or item is not a whole number").alias("reason"))
    return parsed.filter(good).select("user", "item"), bad


def read_interactions_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless TSV whose first two fields are user and item; later fields ignored."""
    raw = spark.read.option("sep", "\t").option("header", "false").csv(path)
    return raw.select(F.col("_c0").cast("bigint").alias("user"), F.col("_c1").cast("bigint").alias("item"))


# ------------------------------------------------------------- candidates

# A candidate line: "(" user "," item ")" then TAB-separated non-negative
# integers. Spaces may stand around the two numbers of the pair. The possessive
# groups keep a list of any length off the matcher's stack.
CANDIDATE_LINE = r"^\( *([0-9]+) *, *([0-9]+) *\)((?:\t[0-9]++)++)$"
TRAILING_JUNK = r"[ \t\r]+$"


def clean_candidate_line(line: Column) -> Column:
    """The line without trailing spaces, TABs and carriage returns."""
    return F.regexp_replace(line, TRAILING_JUNK, "")


def split_candidate_lines(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed lines as ``(list_id, user, item, rest)`` and malformed ones.

    ``rest`` is the TAB-separated tail after the pair, without its leading TAB.
    """
    cleaned = candidates.withColumn("_clean", clean_candidate_line(F.col("line")))
    ok = F.col("_clean").rlike(CANDIDATE_LINE)
    good = cleaned.filter(ok).select(
        "list_id",
        F.regexp_extract("_clean", CANDIDATE_LINE, 1).cast("bigint").alias("user"),
        F.regexp_extract("_clean", CANDIDATE_LINE, 2).cast("bigint").alias("item"),
        F.substring(F.regexp_extract("_clean", CANDIDATE_LINE, 3), 2, 1 << 30).alias("rest"),
    )
    bad = cleaned.filter(~ok | F.col("_clean").isNull()).select(
        "list_id", "line", F.lit("malformed candidate line").alias("reason")
    )
    return good, bad


def explode_candidates(lines: DataFrame) -> DataFrame:
    """One row per list item: the held-out item at pos 0 (label 1), then the rest."""
    items = F.concat(F.array(F.col("item")), F.transform(F.split("rest", "\t"), lambda x: x.cast("bigint")))
    return lines.select("list_id", "user", F.posexplode(items).alias("pos", "cand")).select(
        "list_id",
        "user",
        F.col("cand").alias("item"),
        F.col("pos").cast("int").alias("pos"),
        F.when(F.col("pos") == 0, 1).otherwise(0).cast("int").alias("label"),
    )


def read_candidates_text(spark: SparkSession, path: str) -> DataFrame:
    """Candidate lines from a text file or a folder of part files, numbered from 0 in file order."""
    return with_global_position(file_lines(spark, path), LINE_PLACE, "list_id", split_ties=False).select(
        "list_id", F.col("value").alias("line")
    )


# -------------------------------------------------------------- click logs

def read_ctr_csv(spark: SparkSession, path: str, labelled: bool = True, corrupt: str | None = None) -> DataFrame:
    """Raw click CSV with a header: Id, Label (labelled files only), I1..I13, C1..C26.

    Columns are found by their names in the header; a missing one raises ``ValueError``, further ones are
    left out. A quote inside a quoted value is doubled. ``corrupt`` names a column for the text of lines
    that don't fit the types.
    """
    schema = schemas.CTR_TRAIN if labelled else schemas.CTR_TEST
    reader = spark.read.option("header", "true").option("escape", '"')
    header = reader.csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    found = T.StructType([schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in header])
    names = list(schema.names)
    if corrupt:
        found = found.add(corrupt, "string")
        reader = reader.option("columnNameOfCorruptRecord", corrupt)
        names.append(corrupt)
    return reader.option("enforceSchema", "false").schema(found).csv(path).select(*names)


# ----------------------------------------------------------------- reviews

def review_problem() -> Column:
    """Why a review row cannot be used, or NULL when it is valid."""
    return (
        F.when(F.col("reviewerID").isNull(), "reviewerID is null")
        .when(F.col("asin").isNull(), "asin is null")
        .when(F.col("unixReviewTime").isNull(), "unixReviewTime is null")
        .when(F.col("overall").isNull() | ~F.col("overall").between(1.0, 5.0), "overall outside 1..5")
    )


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows with reviewer, product and time present and a 1..5 rating."""
    return reviews.filter(review_problem().isNull())


def split_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid review rows and a quarantine of the others with a reason."""
    tagged = reviews.withColumn("reason", review_problem())
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


class _MissingNames(ast.NodeTransformer):
    """Bare ``nan`` and ``null`` stand for missing values; ``true`` and ``false`` for truth values."""

    VALUES = {"nan": None, "NaN": None, "null": None, "true": True, "false": False}

    def visit_Name(self, node: ast.Name) -> ast.AST:
        return ast.copy_location(ast.Constant(self.VALUES[node.id]), node) if node.id in self.VALUES else node


def _literal_to_json(lines: pd.Series) -> pd.Series:
    """Dictionary literals (single quotes, True, None) re-encoded as JSON; other lines become NULL.

    The text is parsed as a literal, never evaluated as code.
    """
    out = []
    for line in lines:
        try:
            value = ast.literal_eval(_MissingNames().visit(ast.parse(line.strip(), mode="eval"))) if line is not None else None
            out.append(json.dumps(value) if isinstance(value, dict) else None)
        except (TypeError, ValueError, SyntaxError, MemoryError, RecursionError):
            out.append(None)
    return pd.Series(out, dtype=object)


def read_literal_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One dictionary literal per line, as Python prints it; unreadable lines keep ``_corrupt_record``."""
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path)
    as_json = F.pandas_udf(_literal_to_json, "string")(F.col("value"))
    parsed = lines.select("value", F.from_json(as_json, schema).alias("_r"))
    return parsed.select(
        *[F.col("_r")[f.name].alias(f.name) for f in schema.fields], F.when(F.col("_r").isNull(), F.col("value")).alias("_corrupt_record")
    )


def read_records(spark: SparkSession, path: str, schema: T.StructType, limit: int | None = None) -> DataFrame:
    """One record per line with an explicit schema; lines that parse neither way keep ``_corrupt_record``.

    Lines are read as JSON first; lines JSON cannot read (Python literals
    with ``True`` or ``None``) are parsed as literals on the executors and
    read with the same schema. ``limit`` reads only the first lines of the
    file, as review dumps are often cut. Input is parsed as data and never evaluated.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "true"}
    lines = file_lines(spark, path).filter(F.trim("value") != "")
    if limit is not None:
        lines = lines.orderBy(*LINE_PLACE).limit(limit)
    parsed = lines.select(F.from_json("value", with_corrupt, options).alias("_r"), "value")
    ship_package(spark)
    good = parsed.filter(F.col("_r._corrupt_record").isNull()).select(
        *[F.col("_r")[f.name].alias(f.name) for f in schema.fields], F.lit(None).cast("string").alias("_corrupt_record")
    )
    bad = parsed.filter(F.col("_r._corrupt_record").isNotNull()).select("value")
    as_json = F.pandas_udf(_literal_to_json, "string")(F.col("value"))
    reparsed = bad.select(F.from_json(as_json, schema).alias("_r"), "value")
    fixed = reparsed.select(
        *[F.col("_r")[f.name].alias(f.name) for f in schema.fields],
        F.when(F.col("_r").isNull(), F.col("value")).alias("_corrupt_record"),
    )
    return good.unionByName(fixed)


# ------------------------------------------------------------ movie samples

def parse_movie_samples(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the comma-joined history; flag and quarantine rows whose length disagrees.

    ``hist`` keeps the non-zero ids in order; ``valid`` is false when an element is
    not an integer or the stated ``hist_len`` differs from the true length.
    """
    raw_ids = F.transform(F.split("hist_movie_id", ","), lambda x: F.trim(x).try_cast("bigint"))
    parsed = samples.withColumn("_ids", raw_ids)
    hist = F.filter("_ids", lambda x: x.isNull() | (x != 0))
    parsed = parsed.withColumn("hist", F.filter(hist, lambda x: x.isNotNull()))
    all_ints = F.size(F.filter("_ids", lambda x: x.isNull())) == 0
    parsed = parsed.withColumn("true_len", F.size("hist").cast("int")).withColumn(
        "valid", F.coalesce(all_ints & (F.col("hist_len") == F.col("true_len")), F.lit(False))
    )
    out = parsed.select(
        "user_id", "gender", "age", "hist", "hist_len", "true_len",
        "movie_id", "movie_type_id", "label", "valid",
    )
    quarantine = parsed.filter(~F.col("valid")).select(
        *samples.columns,
        F.when(~all_ints, "history element is not an integer")
        .otherwise("hist_len disagrees with the history").alias("reason"),
    )
    return out, quarantine


def read_sequence_samples_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless eight-column TSV of prepared behaviour samples."""
    return spark.read.option("sep", "\t").schema(schemas.MOVIE_SAMPLES).csv(path)
