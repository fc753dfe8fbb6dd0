"""Benchmark decontamination by greedy string tiling.

A document is compared with a benchmark item only where both share a seed of five words. The longest common
run of words that overlaps no earlier one is then marked as a tile, again and again, until none of the least
length is left. Because tiles may come in any order, a passage whose sentences were moved around is still
found. The share of the item's words under tiles decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm.frames import map_batches, read_table, text_slices
from rankline.llm.shingles import SHINGLE_WORDS, mix, word_hashes

MIN_COVERAGE = 0.5
# Benchmark words that one pass over the documents compares with; a larger benchmark takes more passes.
BLOCK_WORDS = 2_000_000

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 2**64))


class _Rolling:
    """Karp-Rabin hashes of runs of words: each run's hash comes from two running sums."""

    def __init__(self, words: np.ndarray):
        powers = np.multiply.accumulate(np.concatenate([[_U(1)], np.full(len(words), _BASE, _U)]))
        self.unshift = np.multiply.accumulate(np.concatenate([[_U(1)], np.full(len(words), _INVERSE, _U)]))
        self.sums = np.concatenate([[_U(0)], np.cumsum(words * powers[:-1], dtype=_U)])

    def runs(self, length: int) -> np.ndarray:
        """Hashes of all runs of ``length`` words, by their first word."""
        count = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:count]) * self.unshift[:count])


def _free(marked: np.ndarray, length: int) -> np.ndarray:
    """Whether a run of ``length`` words from each place is unmarked."""
    sums = np.concatenate([[0], np.cumsum(marked)])
    return sums[length:] == sums[: len(sums) - length]


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int = SHINGLE_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs (start in text, start in item, words), longest first, earliest first among equals."""
    tiles: list[tuple[int, int, int]] = []
    in_text, in_item = np.zeros(len(text), bool), np.zeros(len(item), bool)
    hashes, item_hashes = _Rolling(text), _Rolling(item)

    def common(length: int) -> tuple[np.ndarray, np.ndarray]:
        """Free places of the text whose run also stands free in the item, and one such place each."""
        if length > min(len(text), len(item)):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        own = np.flatnonzero(_free(in_item, length))
        values, first = np.unique(item_hashes.runs(length)[own], return_index=True)
        places = np.flatnonzero(_free(in_text, length))
        if not len(values) or not len(places):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        wanted = hashes.runs(length)[places]
        at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
        hit = values[at] == wanted
        return places[hit], own[first[at[hit]]]

    top = min(len(text), len(item))
    while top >= least:
        low, high = least - 1, top  # the longest common free run has between these many words
        while low < high:
            middle = (low + high + 1) // 2
            if len(common(middle)[0]):
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        for start, own in zip(*(x.tolist() for x in common(low))):
            if not in_text[start : start + low].any() and not in_item[own : own + low].any():
                in_text[start : start + low] = True
                in_item[own : own + low] = True
                tiles.append((start, own, low))
        top = low
    return tiles


def _near_seeds(places: np.ndarray, n_words: int, reach: int) -> np.ndarray:
    """Words of a text that lie within ``reach`` words of a seed, in order, as indices; -1 parts separate stretches."""
    near = np.zeros(n_words + 1, np.int64)
    np.add.at(near, np.maximum(places - reach, 0), 1)
    np.add.at(near, np.minimum(places + reach, n_words), -1)
    kept = np.flatnonzero(np.cumsum(near)[:-1] > 0)
    breaks = np.flatnonzero(np.diff(kept) > 1) + 1
    return np.insert(kept, breaks, -1)


def _tile(items_sent, seed_words: int, min_coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, offsets = items_sent.value
        seeds = _Rolling(words).runs(seed_words) if len(words) >= seed_words else np.zeros(0, _U)
        owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
        inside = owner[: len(seeds)] == owner[seed_words - 1 :][: len(seeds)]
        seeds, owners = seeds[inside], owner[: len(seeds)][inside]
        order = np.argsort(seeds, kind="stable")
        seeds, owners = seeds[order], owners[order]
        for batch in batches:
            found = []
            for part in text_slices(batch, 1):
                hashes, starts = word_hashes(part.column(1))
                if len(hashes) < seed_words or not len(seeds):
                    continue
                runs = _Rolling(hashes).runs(seed_words)
                at = np.minimum(np.searchsorted(seeds, runs), len(seeds) - 1)
                hits = np.flatnonzero(seeds[at] == runs)
                rows = np.searchsorted(starts, hits, side="right") - 1
                whole = hits + seed_words <= starts[rows + 1]
                hits, rows = hits[whole], rows[whole]
                for row in np.unique(rows):
                    text = hashes[starts[row] : starts[row + 1]]
                    own = hits[rows == row]
                    first = np.searchsorted(seeds, runs[own], side="left")
                    last = np.searchsorted(seeds, runs[own], side="right")
                    touched = np.repeat(own - starts[row], last - first)
                    which = owners[np.concatenate([np.arange(a, b) for a, b in zip(first, last)])]
                    for item in np.unique(which):
                        wanted = words[offsets[item] : offsets[item + 1]]
                        # Words further from every seed than the item is long can't be part of a tile.
                        near = _near_seeds(touched[which == item], len(text), len(wanted))
                        window = np.where(near < 0, _U(0), text[near])
                        covered = sum(n for _, _, n in greedy_tiles(window, wanted, seed_words))
                        if covered >= min_coverage * len(wanted):
                            found.append((part.column(0)[int(row)].as_py(), ids[item], covered, len(wanted)))
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "covered", "item_words"])

    return run


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """The benchmark in blocks of at most BLOCK_WORDS words (or one item): ids, word hashes and offsets."""
    ids, parts = [], []
    rows = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col)).distinct()
    for key, text in rows.toLocalIterator():
        words = word_hashes(pa.array([text], pa.string()))[0]
        if ids and sum(map(len, parts)) + len(words) > BLOCK_WORDS:
            yield ids, np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            ids, parts = [], []
        if len(words):
            ids.append(key)
            parts.append(words)
    if ids:
        yield ids, np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def benchmark_overlaps(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    seed_words: int = SHINGLE_WORDS, min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Rows (doc_id, item_id, covered, item_words, coverage) for documents that hold enough of an item's words.

    The benchmark is read in blocks of bounded size, and all documents pass by each block. Null ids are left
    out on both sides; null texts, and items with fewer than ``seed_words`` words, match nothing. Repeated rows
    give one row. Without a match the result is empty.
    """
    pairs = "doc_id long, item_id long, covered long, item_words long"
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col))
    found = docs.sparkSession.createDataFrame([], pairs)
    for block in _blocks(items, item_col, item_text_col):
        sent = docs.sparkSession.sparkContext.broadcast(block)
        found = found.union(map_batches(texts, _tile(sent, seed_words, min_coverage), pairs))
    return found.distinct().withColumn("coverage", F.col("covered") / F.col("item_words"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents of the corpus that hold a benchmark item, with the share of the item found."""
    return benchmark_overlaps(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
