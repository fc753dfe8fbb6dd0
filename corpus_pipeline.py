"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept. All but the last return the columns of
``documents``; the last returns token ids.

Null and empty texts pass all stages, as documents without tokens. Rows that repeat a document id stay or go
together. Without documents every stage returns no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm.byte_bpe import encode_texts, read_ranks
from rankline.llm.decontaminate import benchmark_overlaps
from rankline.llm.frames import read_table, staged
from rankline.llm.line_dedup import drop_repeated_lines
from rankline.llm.near_dedup import near_duplicate_classes
from rankline.llm.toxicity import fit_toxicity, score_toxicity, training_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    model = fit_toxicity(*training_rows(docs, read_table(spark, base, "labels")))
    return score_toxicity(docs, model).where("score < 0.5").select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that later documents repeat; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs).select("row.*", "text")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate class."""
    copies = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_overlaps(docs, read_table(spark, base, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids (little-endian 32-bit integers) of every document, and whether they decode to its text."""
    hashed = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    encoded = encode_texts(hashed, read_ranks(os.environ["TOKENIZER_DIR"]), decode=True)
    return encoded.select(
        "row.doc_id", "row.source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", (F.xxhash64("text") == F.col("row.digest")).alias("intact")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared checkpoint folder and read back."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base), name)
    return docs
