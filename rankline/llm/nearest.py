"""Approximate nearest neighbours with one small-world graph per shard.

Distinct vectors are spread over shards of bounded size. Each shard holds a hierarchical navigable small-world
graph: every vector reaches up to a random level, is linked to near neighbours on each level, and a search
walks from the top level down. Neighbours are stored as flat arrays, -1 for none. All queries pass by every
shard, and the shards' finds are merged.

Equal vectors are one point of the graph that carries its smallest ids, as many as an answer can need.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankline.llm.frames import map_batches, read_table, staged

SHARD_ROWS = 4_000
LINKS = 12  # per vector and level; twice as many on the lowest
BUILD_WIDTH = 48
SEARCH_WIDTH = 96
QUERY_BLOCK = 20_000  # queries that are sent to the shards at once


class Graph:
    """A hierarchical navigable small-world graph over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = vectors.astype(np.float32)
        self.norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        self.levels = np.minimum((-np.log(rng.random(n) + 1e-12) / np.log(LINKS)).astype(int), 6)
        self.neighbours = [np.full((n, LINKS * (2 if level == 0 else 1)), -1, np.int32) for level in range(self.levels.max(initial=0) + 1)]
        self.entry = 0
        for node in range(1, n):
            self._insert(node)

    def _distances(self, vector: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances, less the square of ``vector``, which is the same for all."""
        return self.norms[nodes] - 2 * (self.vectors[nodes] @ vector)

    def _walk(self, vector: np.ndarray, entries: list[tuple[float, int]], level: int, width: int) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes that a best-first walk on ``level`` finds, nearest first."""
        seen = np.zeros(len(self.vectors), bool)
        seen[[node for _, node in entries]] = True
        todo = list(entries)
        heapq.heapify(todo)
        found = [(-d, node) for d, node in entries]
        heapq.heapify(found)
        links = self.neighbours[level]
        while todo:
            d, node = heapq.heappop(todo)
            if len(found) >= width and d > -found[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            for e, other in zip(self._distances(vector, near).tolist(), near.tolist()):
                if len(found) < width:
                    heapq.heappush(found, (-e, other))
                elif e < -found[0][0]:
                    heapq.heapreplace(found, (-e, other))
                else:
                    continue
                heapq.heappush(todo, (e, other))
        return sorted((-d, node) for d, node in found)

    def _choose(self, near: list[tuple[float, int]], count: int) -> list[int]:
        """Up to ``count`` of the near nodes, first those that are closer to the new node than to one chosen before."""
        nodes = np.array([node for _, node in near])
        base = self.vectors[nodes]
        between = self.norms[nodes][:, None] + self.norms[nodes][None, :] - 2 * (base @ base.T)
        own = np.array([d for d, _ in near])
        chosen: list[int] = []
        spare: list[int] = []
        for i in range(len(nodes)):
            (chosen if not chosen or between[i, chosen].min() > own[i] else spare).append(i)
            if len(chosen) == count:
                break
        return nodes[(chosen + spare)[:count]].tolist()

    def _insert(self, node: int) -> None:
        vector, level = self.vectors[node], self.levels[node]
        top = self.levels[self.entry]
        near = [(float(self._distances(vector, np.array([self.entry]))[0]), self.entry)]
        for k in range(top, level, -1):
            near = self._walk(vector, near, k, 1)
        for k in range(min(top, level), -1, -1):
            near = self._walk(vector, near, k, BUILD_WIDTH)
            room = self.neighbours[k].shape[1]
            full = [(d + float(self.norms[node]), other) for d, other in near]
            for slot, other in enumerate(self._choose(full, LINKS)):
                self.neighbours[k][node, slot] = other
                row = self.neighbours[k][other]
                free = np.flatnonzero(row < 0)
                if len(free):
                    row[free[0]] = node
                else:
                    nodes = np.append(row, node)
                    gaps = self._distances(self.vectors[other], nodes) + self.norms[other]
                    kept = self._choose(sorted(zip(gaps.tolist(), nodes.tolist())), room)
                    row[:] = -1
                    row[: len(kept)] = kept
        if level > top:
            self.entry = node

    def search(self, vector: np.ndarray, width: int = SEARCH_WIDTH) -> list[int]:
        """Up to ``width`` nodes near ``vector``, nearest first."""
        vector = vector.astype(np.float32)
        near = [(float(self._distances(vector, np.array([self.entry]))[0]), self.entry)]
        for k in range(self.levels[self.entry], 0, -1):
            near = self._walk(vector, near, k, 1)
        return [node for _, node in self._walk(vector, near, 0, width)]


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose vector takes part, as 64-bit floats in one binary value."""
    for batch in batches:
        ids, packed = [], []
        for key, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            if key is None or not vector.is_valid or vector.values.null_count or not len(vector.values):
                continue
            row = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(row).all() and row.any():
                ids.append(key)
                packed.append((row + 0.0).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], names=["id", "vector"])


def _search_shard(queries_sent, k: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids, queries = queries_sent.value
        vectors = np.stack([np.frombuffer(v, np.float64) for v in table["vector"].to_pylist()])
        copies = table["ids"].to_pylist()
        graph = Graph(vectors, seed=zlib.crc32(str(key[0].as_py()).encode()))
        out = []
        for query, vector in zip(ids, queries):
            if len(vector) != vectors.shape[1]:
                continue
            nodes = np.array(graph.search(vector))
            exact = np.sqrt(((vectors[nodes] - vector) ** 2).sum(axis=1))
            finds = sorted((d, i) for d, node in zip(exact.tolist(), nodes.tolist()) for i in copies[node] if i != query)
            out += [(query, i, d) for d, i in finds[:k]]
        columns = list(zip(*out)) or [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    return run


def _first_ids(vectors: DataFrame, count: int) -> DataFrame:
    """(vector, ids): each distinct vector with its ``count`` smallest ids, cut down within parts first."""
    part = vectors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    for keys in (["vector", "part"], ["vector"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
        part = part.withColumn("place", place).where(F.col("place") <= count).drop("place")
    return part.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, without itself.

    The score is the Euclidean distance in double precision; ties go to the smaller id. Vectors that are null,
    empty, all zero, or hold a null or non-finite component take no part, nor do rows with a null id, nor
    vectors of another length than the query's. Repeated ids with equal vectors count once. An empty table
    gives an empty result.
    """
    usable = staged(map_batches(vectors.select(F.col(id_col).cast("long"), vector_col), _usable, "id long, vector binary"), "vectors")
    points = _first_ids(usable, k + 1)
    shards = max(1, round(usable.count() / SHARD_ROWS))
    placed = staged(
        points.withColumn("shard", F.concat_ws("-", F.length("vector"), F.pmod(F.xxhash64("vector"), F.lit(shards)))), "shards"
    )
    asked = map_batches(queries.select(F.col(id_col).cast("long"), vector_col), _usable, "id long, vector binary").distinct()
    found = None
    block: list[tuple[int, np.ndarray]] = []

    def ask(block: list[tuple[int, np.ndarray]]) -> DataFrame:
        sent = vectors.sparkSession.sparkContext.broadcast(([i for i, _ in block], [v for _, v in block]))
        return placed.groupBy("shard").applyInArrow(_search_shard(sent, k), "query_id long, vec_id long, score double")

    for row in asked.toLocalIterator():
        block.append((row.id, np.frombuffer(bytes(row.vector), np.float64)))
        if len(block) == QUERY_BLOCK:
            found, block = ask(block) if found is None else found.union(ask(block)), []
    found = ask(block) if found is None else found.union(ask(block)) if block else found
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors for every embedding whose id is divisible by 100."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)
