"""Scoring behaviour samples with the sequence models, on executors, batch by batch.

Histories are parsed to id arrays by Spark. Rows with histories of similar
length are padded to the longest of them and run through NumPy, ``CHUNK`` rows
at a time. Results never depend on which rows share a batch. The weights here are fixed formulas
(:func:`rankline.models.sequence.formula_weights`), so every result can be
recomputed independently; fitted weights plug into the same functions.

Embeddings are the stand-in ``sin(id + k)`` (history items) and
``sin(id + 0.5 + k)`` (interest-evolution targets), width 8.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankline.models import sequence as seq
from rankline.plans.behaviour import build_samples, encode_bundle
from rankline.plans.movies import history, movie_samples
from rankline.session import ship_package

DIM = 8
CHUNK = 256  # bounds the memory of a task, whatever the rows of an Arrow batch
TARGET_SHIFT = 0.5
VEC = T.ArrayType(T.DoubleType())


def _samples(spark: SparkSession, base: str) -> DataFrame:
    return movie_samples(spark, base).select(
        "user_id", "movie_id", "label", F.coalesce(history(), F.array().cast("array<bigint>")).alias("hist")
    )


def _map(df: DataFrame, fn, out_fields: list[T.StructField]) -> DataFrame:
    ship_package(df.sparkSession)
    weights = seq.formula_weights(DIM)
    keep = [f for f in df.schema.fields if f.name != "hist"]
    schema = T.StructType(keep + out_fields)
    names = [f.name for f in keep]

    def run(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            hists = [np.asarray([x for x in h if x is not None], dtype=np.int64) for h in pdf["hist"]]
            order = np.argsort([len(h) for h in hists], kind="stable")
            for at in range(0, len(order), CHUNK):
                places = order[at : at + CHUNK]
                ids, mask = seq.pad_batch([hists[k] for k in places])
                rows = pdf.iloc[places]
                out = rows[names].copy()
                for name, values in fn(weights, rows, ids, mask).items():
                    out[name] = values
                yield out

    return df.mapInPandas(run, schema)


def _rows(a: np.ndarray) -> list:
    return [r.tolist() for r in a]


def target_attention_pool(spark: SparkSession, base: str) -> DataFrame:
    """Each movie sample with its history pooled by attention to the target movie (``pooled``)."""
    def fn(w, pdf, ids, mask):
        q = seq.formula_embedding(pdf["movie_id"].to_numpy(dtype=np.int64), DIM)
        keys = seq.formula_embedding(ids, DIM)
        return {"pooled": _rows(seq.target_attention(w, q, keys, mask))}

    return _map(_samples(spark, base), fn, [T.StructField("pooled", VEC)])


def interest_states(spark: SparkSession, base: str) -> DataFrame:
    """Each movie sample with one GRU state per real history step (``states``)."""
    def fn(w, pdf, ids, mask):
        states = seq.gru_states(w, seq.formula_embedding(ids, DIM), mask)
        return {"states": [s[m].tolist() for s, m in zip(states, mask)]}

    return _map(_samples(spark, base), fn, [T.StructField("states", T.ArrayType(VEC))])


def interest_evolution(spark: SparkSession, base: str) -> DataFrame:
    """Each movie sample with the final state of the attention-gated second GRU (``final``)."""
    def fn(w, pdf, ids, mask):
        states = seq.gru_states(w, seq.formula_embedding(ids, DIM), mask)
        q = seq.formula_embedding(pdf["movie_id"].to_numpy(dtype=np.int64), DIM, TARGET_SHIFT)
        return {"final": _rows(seq.interest_evolution(w, states, q, mask))}

    return _map(_samples(spark, base), fn, [T.StructField("final", VEC)])


SCORE_FIELDS = [T.StructField("logit", T.DoubleType()), T.StructField("prob", T.DoubleType())]


def _dien_scores(w, pdf, ids, mask):
    states = seq.gru_states(w, seq.formula_embedding(ids, DIM), mask)
    q = seq.formula_embedding(pdf["target"].to_numpy(dtype=np.int64), DIM, TARGET_SHIFT)
    z = seq.dien_logit(w, seq.interest_evolution(w, states, q, mask), q)
    return {"logit": z, "prob": seq.sigmoid(z)}


def _din_scores(w, pdf, ids, mask):
    q = seq.formula_embedding(pdf["target"].to_numpy(dtype=np.int64), DIM)
    pooled = seq.target_attention(w, q, seq.formula_embedding(ids, DIM), mask)
    z = seq.din_logit(w, np.zeros((len(pdf), 1)), pooled)
    return {"logit": z, "prob": seq.sigmoid(z)}


def sequence_model_scoring(spark: SparkSession, base: str) -> DataFrame:
    """DIEN logits for the movie samples and DIN logits for the review behaviour samples.

    One row per sample: dataset ('movies' or 'reviews'), model, user_id, t
    (NULL for movies), target, label, logit, prob.
    """
    movies = _samples(spark, base).select(
        F.lit("movies").alias("dataset"), F.lit("dien").alias("model"), "user_id",
        F.lit(None).cast("int").alias("t"), F.col("movie_id").alias("target"), "label", "hist",
    )
    bundle = encode_bundle(spark, base, n=1 << 62)
    n_items = bundle.counts.first()["item_count"]
    reviews = build_samples(bundle.log, n_items).select(
        F.lit("reviews").alias("dataset"), F.lit("din").alias("model"), "user_id", "t", "target", "label", "hist",
    )
    scored_movies = _map(movies, _dien_scores, SCORE_FIELDS)
    scored_reviews = _map(reviews, _din_scores, SCORE_FIELDS)
    return scored_movies.unionByName(scored_reviews)

