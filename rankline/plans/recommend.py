"""Recommendations from the whole catalog: the best-scored items that a user has not met yet.

Users are ranked against the catalog block by block. A block holds a bounded number of item vectors, which every
task gets as a broadcast; each user keeps the best unseen items of a block, and the best of all blocks win. No
user-item pair beyond these is ever a row.

A score is at most the product of both vectors' lengths. So a block's items are tried from the longest vector to the
shortest, and a user drops out once no later item can reach the last place of the user's list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.operators.embeddings import formula_vectors
from rankline.operators.joins import spread_join
from rankline.operators.ordering import with_global_position
from rankline.plans.candidates import GMF_CHECK_BIAS, GMF_CHECK_WEIGHTS, GMF_CHECK_WIDTH
from rankline.session import ship_package, stage_table
from rankline.sources.readers import read_table, split_interactions

BLOCK_ITEMS = 250_000
SCORES_AT_ONCE = 4_000_000
USERS_AT_ONCE = 1024
FIRST_ITEMS = 256  # items that are tried before the first look at who is done


def best_items(users: np.ndarray, seen: list, items: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` highest inner products of every user with unseen items, ties by smaller item, and how many were computed.

    ``items`` are ascending and ``seen`` holds each user's own, or None. Places without an item have a score of -inf.
    """
    lengths = np.sqrt(np.square(vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    reach = np.sqrt(np.square(users).sum(axis=1)) * (1 + 1e-9)  # rounding must not end a search too early
    met = [None if own is None or not len(own) else np.searchsorted(items, own) for own in seen]
    top, chosen = np.full((len(users), k), -np.inf), np.zeros((len(users), k), items.dtype)
    start, width, computed = 0, max(FIRST_ITEMS, k), 0
    active = np.arange(len(users))
    while start < len(order) and len(active):
        width = min(width, max(SCORES_AT_ONCE // len(active), 1))
        places = order[start : start + width]
        scores = np.zeros((len(active), len(places)))
        for j in range(users.shape[1]):
            scores += users[active, j, None] * vectors[None, places, j]
        computed += scores.size
        where = np.full(len(items), -1)
        where[places] = np.arange(len(places))
        for row, user in enumerate(active.tolist()):
            if met[user] is not None:
                own = where[met[user]]
                scores[row, own[own >= 0]] = -np.inf
        for row in np.flatnonzero(scores.max(axis=1) >= top[active, -1]).tolist():
            user = active[row]
            near = np.flatnonzero((scores[row] >= top[user, -1]) & (scores[row] > -np.inf))
            both, ids = np.append(top[user], scores[row, near]), np.append(chosen[user], items[places[near]])
            best = np.lexsort((ids, -both))[:k]
            top[user], chosen[user] = both[best], ids[best]
        start, width = start + len(places), 2 * width
        if start < len(order):
            active = active[reach[active] * lengths[order[start]] >= top[active, -1]]
    return top, chosen, computed


def _rank_block(sent, weights: Sequence[float], bias: float, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, vectors = sent.value
        for batch in batches:
            for start in range(0, len(batch), USERS_AT_ONCE):
                part = batch.iloc[start : start + USERS_AT_ONCE]
                users = np.stack(part["user_vec"].to_numpy()) * np.asarray(weights)
                scores, chosen, _ = best_items(users, part["seen"].tolist(), items, vectors, k)
                found = scores > -np.inf
                yield pd.DataFrame({"user": np.repeat(part["user"].to_numpy(), found.sum(axis=1)), "item": chosen[found], "logit": scores[found] + bias})

    return run


def top_unseen_items(users: DataFrame, items: DataFrame, seen: DataFrame, weights: Sequence[float], bias: float,
                     k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``k`` best items per user that ``seen`` (distinct user, item) does not hold: user, rank, item, logit.

    ``users`` are (user, user_vec) and ``items`` (item, item_vec), one row per id. The score is the weighted sum of
    the vectors' element-wise product, plus ``bias``; ties go to the smaller item.
    """
    spark = users.sparkSession
    ship_package(spark)
    placed = with_global_position(items, ["item"], "_pos", split_ties=False)
    block = F.floor(F.col("_pos") / block_items).cast("int").alias("block")
    catalog = stage_table(placed.select("item", "item_vec", block), "catalog")
    met = stage_table(spread_join(seen, catalog.select("item", "block"), "item", "user").select("user", "item", "block"), "seen-items")
    found = []
    for number in range((catalog.agg(F.max("block")).first()[0] or 0) + 1):
        rows = catalog.filter(F.col("block") == number).orderBy("item").toPandas()  # at most block_items rows
        if not len(rows):
            continue
        sent = spark.sparkContext.broadcast((rows["item"].to_numpy(), np.stack(rows["item_vec"].to_numpy())))
        own = met.filter(F.col("block") == number).groupBy("user").agg(F.collect_list("item").alias("seen"))
        ranked = users.join(own, "user", "left").mapInPandas(_rank_block(sent, weights, bias, k), "user bigint, item bigint, logit double")
        found.append(stage_table(ranked, f"block-{number}"))
        sent.unpersist()
    if not found:
        return spark.createDataFrame([], "user bigint, rank int, item bigint, logit double")
    best = F.array_sort(F.collect_list(F.struct((-F.col("logit")).alias("_down"), "item", "logit")))  # k rows of each block
    lists = reduce(DataFrame.unionByName, found).groupBy("user").agg(F.slice(best, 1, k).alias("best"))
    return lists.select("user", F.posexplode("best").alias("pos", "b")).select("user", (F.col("pos") + 1).cast("int").alias("rank"), "b.item", "b.logit")


def recommend_unseen(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` best-scored items of the catalog for every user of the rating log, without those the user rated.

    Scores come from the fixed matrix-factorisation model of the candidate rankings.
    """
    rated, _ = split_interactions(read_table(spark, base, "ratings"))
    seen = stage_table(rated.select("user", "item").distinct(), "rated")
    users = formula_vectors(seen.select("user").distinct(), "user", GMF_CHECK_WIDTH, "sin")
    items = formula_vectors(seen.select("item").distinct(), "item", GMF_CHECK_WIDTH, "cos")
    return top_unseen_items(users, items, seen, GMF_CHECK_WEIGHTS, GMF_CHECK_BIAS, k)
