"""Ranked lexical search for every item of a query set, with exact integer scores.

A document matters to the items only by the terms it shares with them and by its length. So documents are cut
down to the items' vocabulary, and those with equal bags of terms and equal length factor form a class. A class
is scored once for all items, however many copies it has; the best classes are then opened again, with their
members in order of id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankline.llm.frames import encoded_texts, map_batches, read_table, staged

TOP = 10
# Terms of items that one pass over the documents looks for; a larger query set takes more passes.
BLOCK_TERMS = 500_000
CELLS = 1 << 21  # scores that a task computes at a time
PIECE_BYTES = 1 << 20

# ASCII letters in lower case, digits and all bytes beyond ASCII as they are; everything else parts terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a UTF-8 text in order, in lists of bounded size."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _bags(vocabulary_sent):
    """Documents as (doc, n, terms, counts): all their terms, and how often each term of the vocabulary comes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary_sent.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in encoded_texts(batch.column(1)):
                size, bag = 0, Counter()
                for found in terms_of(text):
                    size += len(found)
                    bag.update(map(number, found))
                bag.pop(None, None)
                sizes.append(size)
                terms.append(sorted(bag))
                counts.append([bag[term] for term in terms[-1]])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "n", "terms", "counts"])

    return run


def class_scores(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, m: np.ndarray, weights: np.ndarray, starts: np.ndarray, items: np.ndarray, n_items: int) -> np.ndarray:
    """Scores of classes (rows) by items (columns).

    Class ``rows[i]`` holds term ``terms[i]`` ``counts[i]`` times; term t stands in ``items[starts[t]:starts[t + 1]]``.
    """
    scores = np.zeros((len(m), n_items), np.int64)
    shares = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * m[rows]))
    widths = starts[terms + 1] - starts[terms]
    edges = np.searchsorted(np.cumsum(widths), np.arange(0, widths.sum() + CELLS, CELLS))
    for a, b in zip(edges[:-1], np.append(edges[1:-1], len(terms))):
        width = widths[a:b]
        place = np.arange(width.sum()) + np.repeat(starts[terms[a:b]] - np.cumsum(width) + width, width)
        np.add.at(scores, (np.repeat(rows[a:b], width), items[place]), np.repeat(shares[a:b], width))
    return scores


def _best(items: np.ndarray, scores: np.ndarray, firsts: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` best rows of each item, equal scores by the smaller first document."""
    order = np.lexsort((firsts, -scores, items))
    ordered = items[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < top]


def _score(postings_sent, top: int):
    """The best classes (item, score, first, bag) of each item among a task's classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weights, starts, owners = postings_sent.value
        kept = [np.zeros(0, np.int64) for _ in range(4)]  # item, score, first, bag
        least = np.ones(len(ids), np.int64)  # the lowest score that can still matter
        for batch in batches:
            step = max(CELLS // max(len(ids), 1), 1)
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                first, bag, m = (part.column(k).to_numpy() for k in range(3))
                sizes = np.diff(part.column(3).offsets.to_numpy())
                terms, counts = part.column(3).flatten().to_numpy(), part.column(4).flatten().to_numpy()
                scores = class_scores(np.repeat(np.arange(len(m)), sizes), terms, counts, m, weights, starts, owners, len(ids))
                rows, items = np.nonzero(scores >= least)
                found = [items, scores[rows, items], first[rows], bag[rows]]
                kept = [np.concatenate(pair) for pair in zip(kept, found)]
                best = _best(*kept[:3], top)
                kept = [column[best] for column in kept]
                full = np.flatnonzero(np.bincount(kept[0], minlength=len(ids)) == top)
                last = np.searchsorted(kept[0], full, side="right") - 1
                least[full] = kept[1][last]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[kept[0]], *kept[1:])], names=["item", "score", "first", "bag"])

    return run


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each item, in blocks of at most BLOCK_TERMS terms (or one item)."""
    block: dict[int, set[bytes]] = {}
    size = 0
    rows = items.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    for key, texts in rows.groupBy(F.col(id_col).cast("long")).agg(F.collect_set(text_col)).toLocalIterator():
        terms = {term for text in texts for found in terms_of(text.encode()) for term in found}
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = {}, 0
        block[key] = terms
        size += len(terms)
    if block:
        yield block


def _search_block(texts: DataFrame, block: dict[int, set[bytes]], top: int) -> DataFrame:
    spark = texts.sparkSession
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*block.values())))}
    bags = staged(map_batches(texts, _bags(spark.sparkContext.broadcast(vocabulary)), "doc long, n long, terms array<int>, counts array<long>"), "bags")
    n_docs, length = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, holders in bags.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # no more rows than the vocabulary has
        frequency[term] = holders
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)
    pairs = np.array(sorted((vocabulary[term], at) for at, terms in enumerate(block.values()) for term in terms), np.int64).reshape(-1, 2)
    starts = np.searchsorted(pairs[:, 0], np.arange(len(vocabulary) + 1))
    postings = spark.sparkContext.broadcast((np.array(list(block), np.int64), weights, starts, pairs[:, 1]))

    factor = F.expr(f"10 + (90 * n * {n_docs}L) div {max(length, 1)}L")
    held = bags.where("size(terms) > 0").select("doc", factor.alias("m"), "terms", "counts").withColumn("bag", F.xxhash64("m", "terms", "counts"))
    # Bags meet by their hash, and are one class only if they are equal.
    same = ["bag", "m", "terms", "counts"]
    classes = held.groupBy(*same).agg(F.min("doc").alias("first")).select("first", "bag", "m", "terms", "counts")
    scored = map_batches(classes, _score(postings, top), "item long, score long, first long, bag long")
    by_item = Window.partitionBy("item")
    best = staged(scored.withColumn("place", F.row_number().over(by_item.orderBy(F.desc("score"), "first"))).where(F.col("place") <= top).drop("place"), "best-classes")
    # At most ``top`` classes for each item of the block, and of each no more members than can be listed.
    chosen = held.join(F.broadcast(best.select(F.col("first").alias("doc"), "bag").distinct()), ["doc", "bag"]).select(F.col("doc").alias("first"), *same).distinct()
    members = held.join(F.broadcast(chosen), same).select("first", "bag", "doc")
    listed = members.withColumn("place", F.row_number().over(Window.partitionBy("first", "bag").orderBy("doc"))).where(F.col("place") <= top).drop("place")
    ranked = best.join(listed, ["first", "bag"]).withColumn("rank", F.row_number().over(by_item.orderBy(F.desc("score"), "doc")))
    return ranked.where(F.col("rank") <= top).select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def search_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", top: int = TOP
) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): each item's ``top`` best documents, equal scores by ascending id.

    Terms are runs of letters and digits, and of any characters beyond ASCII; only A-Z are lower-cased. Each of an
    item's terms adds its weight, which falls with the number of documents that hold it, times a share that grows with
    its occurrences and falls with the document's length; all in whole numbers. Documents without a common term aren't
    listed. Rows with a null id and null texts take no part; texts of a repeated item id are taken together, and
    documents that repeat an id are ranked one by one. Without documents or items the result is empty.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    found = [_search_block(texts, block, top) for block in _blocks(items, item_col, item_text_col)]
    return reduce(DataFrame.union, found, docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long"))


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """For every benchmark item, the documents of the corpus that are most like it."""
    return search_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
