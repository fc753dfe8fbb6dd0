"""Matrix factorisation fitted by full-batch gradient steps computed entirely as Spark jobs.

The model is GMF: ``logit = b + sum_k w_k p_uk q_ik``. The user and item
embedding tables are DataFrames ``(id, vec, m, v)`` that never leave the
executors; only ``w`` and ``b`` (a few numbers) pass through the driver. Each
round joins the samples to both tables, computes every row's loss gradient,
sums the gradients per user, per item and overall with grouped aggregations
(map-side combined, so a popular item is never gathered in one task), and
applies one Adam step to every parameter. The tables are checkpointed every
round to cut lineage.

Initial values are seeded hashes of (seed, table, id, k), so the whole fit can
be recomputed independently.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.functions.hashing import seeded_hash, unit_interval
from rankline.operators.metrics import logit_loss
from rankline.operators.sampling import seen_counts
from rankline.plans.ncf_models import epoch_samples
from rankline.plans.outputs import output_dir, write_table
from rankline.plans.ratings import catalog_size, known_pairs
from rankline.session import stage_table
from rankline.sources.readers import read_table

SYNC_DIM = 8
SYNC_ROUNDS = 5
SYNC_LR = 0.05
INIT_SCALE = 0.1
B1, B2, EPS = 0.9, 0.999, 1e-8  # Adam


def adam_rows(table: DataFrame, grads: DataFrame, key: str, lr: float, t: int, dim: int) -> DataFrame:
    """Adam step number ``t`` on every row that has a gradient; other rows keep their values."""
    c1, c2 = 1 - B1**t, 1 - B2**t
    grad = [F.col("grad")[k] for k in range(dim)]
    m = [F.col("m")[k] * B1 + g * (1 - B1) for k, g in enumerate(grad)]
    v = [F.col("v")[k] * B2 + g * g * (1 - B2) for k, g in enumerate(grad)]
    vec = [F.col("vec")[k] - lr * (m[k] / c1) / (F.sqrt(v[k] / c2) + EPS) for k in range(dim)]
    new = [F.when(F.col("grad").isNotNull(), F.array(*x)).otherwise(F.col(name)).alias(name) for name, x in (("vec", vec), ("m", m), ("v", v))]
    return table.join(grads, key, "left").select(key, *new)


def init_vector(seed: int, table: str, key: Column, dim: int) -> Column:
    """Uniform values on [-scale, scale) from seeded hashes of (seed, table, id, k)."""
    return F.array(*[(unit_interval(seeded_hash(seed, table, key, k)) * 2.0 - 1.0) * INIT_SCALE
                     for k in range(dim)])


def init_scalars(dim: int) -> tuple[list[float], float]:
    """Output weights 1/sqrt(dim) and bias 0."""
    return [1.0 / math.sqrt(dim)] * dim, 0.0


def _table(ids: DataFrame, key: str, seed: int, name: str, dim: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0.0), dim)
    return ids.select(key, init_vector(seed, name, F.col(key), dim).alias("vec"), zeros.alias("m"), zeros.alias("v"))


def _sum_vectors(df: DataFrame, key: str, vec: Column, dim: int) -> DataFrame:
    """Element-wise sum of ``vec`` per ``key`` through one exploded, map-side combined aggregation."""
    long = df.select(key, F.posexplode(vec).alias("_k", "_g"))
    summed = long.groupBy(key, "_k").agg(F.sum("_g").alias("_g"))
    return summed.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_k", "_g"))).alias("_gs")).select(
        key, F.transform("_gs", lambda s: s["_g"]).alias("grad")
    )


def _adam_list(params: list[float], grads: list[float], m: list[float], v: list[float], lr: float, t: int):
    c1, c2 = 1 - B1 ** t, 1 - B2 ** t
    m = [B1 * a + (1 - B1) * g for a, g in zip(m, grads)]
    v = [B2 * a + (1 - B2) * g * g for a, g in zip(v, grads)]
    params = [p - lr * (a / c1) / (math.sqrt(b / c2) + EPS) for p, a, b in zip(params, m, v)]
    return params, m, v


def fit_sync(spark: SparkSession, base: str, out: str | None = None, dim: int = SYNC_DIM,
             rounds: int = SYNC_ROUNDS, lr: float = SYNC_LR, seed: int = 42) -> DataFrame:
    """Full-batch GMF: one Adam step per round on gradients summed over all samples.

    Samples are the distinct rating pairs plus four unseen negatives each,
    drawn once. Returns one row per round: the mean loss before the step and
    the norm of the output-weight gradient. The final tables are written under ``out``.
    """
    folder = output_dir(spark, out, "gmf-sync")
    ratings = known_pairs(read_table(spark, base, "ratings"))
    positives = stage_table(ratings.select("user", "item").distinct(), "sync-positives")
    n_items = catalog_size(ratings)
    counts = seen_counts(positives, "user")
    samples = stage_table(epoch_samples(positives, positives, counts, n_items, 4, seed, 0).select("user", "item", "label"),
                          "sync-samples")
    n = samples.count()
    users = stage_table(_table(samples.select("user").distinct(), "user", seed, "sync-user", dim), "sync-users")
    items = stage_table(_table(samples.select("item").distinct(), "item", seed, "sync-item", dim), "sync-items")
    w, b = init_scalars(dim)
    mw, vw, mb, vb = [0.0] * dim, [0.0] * dim, [0.0], [0.0]
    history = []
    for t in range(1, rounds + 1):
        j = samples.join(users.select("user", F.col("vec").alias("p")), "user").join(
            items.select("item", F.col("vec").alias("q")), "item"
        )
        wlit = F.array(*[F.lit(x) for x in w])
        pq = F.zip_with("p", "q", lambda a, c: a * c)
        z = F.aggregate(F.zip_with(pq, wlit, lambda a, c: a * c), F.lit(b), lambda acc, x: acc + x)
        rows = stage_table(j.select("user", "item", "p", "q", "label", z.alias("z")).withColumn(
            "dz", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z"))) - F.col("label")) / F.lit(float(n))
        ), f"sync-rows-{t}")
        overall = _sum_vectors(
            rows.select(F.lit(0).alias("_all"), "dz", F.zip_with("p", "q", lambda a, c: a * c).alias("pq")),
            "_all", F.transform("pq", lambda x: x * F.col("dz")), dim,
        ).first()
        stats = rows.agg(F.avg(logit_loss(F.col("z"), F.col("label"))).alias("loss"), F.sum("dz").alias("gb")).first()
        gw = list(overall["grad"])
        gp = _sum_vectors(rows, "user", F.transform(F.zip_with("q", wlit, lambda a, c: a * c),
                                                    lambda x: x * F.col("dz")), dim)
        gq = _sum_vectors(rows, "item", F.transform(F.zip_with("p", wlit, lambda a, c: a * c),
                                                    lambda x: x * F.col("dz")), dim)
        users = stage_table(adam_rows(users, gp, "user", lr, t, dim), f"sync-users-{t}")
        items = stage_table(adam_rows(items, gq, "item", lr, t, dim), f"sync-items-{t}")
        w, mw, vw = _adam_list(w, gw, mw, vw, lr, t)
        (b,), mb, vb = _adam_list([b], [stats["gb"]], mb, vb, lr, t)
        history.append((t, float(stats["loss"]), math.sqrt(sum(g * g for g in gw))))
    write_table(users.select("user", "vec"), f"{folder}/users")
    write_table(items.select("item", "vec"), f"{folder}/items")
    spark.createDataFrame([(w, b)], "w array<double>, b double").write.parquet(f"{folder}/output_layer")
    return spark.createDataFrame(history, "round int, loss double, grad_w_norm double")
