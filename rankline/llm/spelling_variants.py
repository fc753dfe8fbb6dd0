"""Spelling variants: words of a corpus grouped under their most frequent spelling.

Two words one edit apart have nearly equal letter counts: the squared distance is 1 after an insertion or deletion
and at most 2 after a replacement. Matrix products of letter counts give these distances for whole blocks of words;
the few pairs that pass are verified letter by letter.

Blocks hold words of one length beside words of the same and the next length. They are cut further without losing
a pair: one edit leaves the first or the last half of the shorter word as it is, so words meet by these halves.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm.frames import map_batches, read_table, staged

MIN_CHARS = 5
MIN_COUNT = 3
DAMAGED = 97  # one in so many words of a document loses a letter
MASS = 2  # a word's form is at least this many times as frequent

TILE_WORDS = 1024  # words of one block that a task compares with as many others
MATRIX_WORDS = 512  # smaller tiles are put together until they have so many words
HELD_WORDS = 200_000  # distinct words that a task counts before it passes them on
PIECE_CHARS = 1 << 20

_WORDS = re.compile("[a-zÀ-ÿ]+")
_OTHER = re.compile("[^A-Za-zÀ-ÿ]")


def word_counts(text: str) -> Counter[str]:
    """All words of a text and how often they come; only A-Z are lower-cased."""
    counts: Counter[str] = Counter()
    start = 0
    while start < len(text):
        end = _OTHER.search(text, start + PIECE_CHARS)
        end = end.start() if end else len(text)
        counts.update(_WORDS.findall(text[start:end].encode("utf-8").lower().decode("utf-8")))
        start = end
    return counts


def damaged(doc: int, word: str) -> str:
    """The word as it counts for the document: one in DAMAGED, by checksum, is without one of its letters."""
    check = zlib.crc32(f"{doc}:{word}".encode())
    if check % DAMAGED:
        return word
    at = check % len(word)
    return word[:at] + word[at + 1 :]


def _count_words(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = [word for word in held if len(word) >= min_chars]
            columns = [pa.array(words, pa.string()), pa.array([held[w] for w in words], pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for word, n in word_counts(text.as_py() or "").items():
                    held[damaged(doc, word)] += n
                if len(held) > HELD_WORDS:
                    yield passed_on()
        yield passed_on()

    return run


def vocabulary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, n): words of at least ``min_chars`` letters that come ``min_count`` times or more in all texts.

    To have misspellings to find in clean text, one in DAMAGED distinct words of a document counts without one of
    its letters. Rows with a null id are left out, null texts have no words, and repeated rows count again.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col))
    counted = map_batches(texts, _count_words(min_chars), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter comes in each word, one row per word, for the letters that come at all."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters, codes = np.unique(codes, return_inverse=True)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(owner * len(letters) + codes, minlength=len(words) * len(letters)).reshape(len(words), -1).astype(np.float32)


def close_pairs(words: list[str], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j), with i from ``first``, of words whose letter counts have a squared distance of at most 2."""
    counts = letter_counts(words)
    norms = np.square(counts).sum(axis=1)
    distances = norms[first, None] + norms - 2 * counts[first] @ counts.T
    i, j = np.nonzero(distances <= 2)
    return first[i], j


def _verified(rows: list[tuple]) -> pa.RecordBatch:
    """Pairs of near words among whole tiles of blocks; each row is (tile, side, length, crossing, part, word, n)."""
    tile, side, length, crossing, part = (np.array([row[k] for row in rows]) for k in range(5))
    words = [row[5] for row in rows]
    i, j = close_pairs(words, np.flatnonzero(length == [len(word) for word in words]))
    # A tile that crosses two parts leaves the pairs within one part to that part's own tile.
    meet = (tile[i] == tile[j]) & (~crossing[i] | (part[i] != part[j]))
    found = []
    for i, j in zip(i[meet].tolist(), j[meet].tolist()):
        a, b = words[i], words[j]
        half = len(a) // 2
        # Each pair once: of equal lengths in order, and by the last half only if the first halves differ.
        if (len(a) < len(b) or a < b) and one_edit(a, b) and not (side[i] and a[:half] == b[:half]):
            found.append((a, rows[i][6], b, rows[j][6]))
    columns = list(zip(*found)) or [[]] * 4
    kinds = (pa.string(), pa.int64()) * 2
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["a", "na", "b", "nb"])


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of rows that come sorted by block and tile; small tiles share one matrix product."""
    last, tile, rows = None, 0, []
    for batch in batches:
        for side, length, half, row, column, *word in zip(*(c.to_pylist() for c in batch.columns)):
            if last != (side, length, half, row, column):
                if len(rows) >= MATRIX_WORDS:
                    yield _verified(rows)
                    rows = []
                last, tile = (side, length, half, row, column), tile + 1
            rows.append((tile, side, length, row != column, *word))
    if rows:
        yield _verified(rows)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, na, b, nb) of words of the table (word, n) that are one edit apart, each pair once.

    A large block is cut into tiles that are dealt out to the tasks; every two of its words meet in one tile.
    """
    length = F.length("word")
    # Side 0 meets by the first half of the shorter word's length, side 1 by the last half.
    blocks = F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), (length - less).alias("length"), half.alias("half"))
        for less in (0, 1)
        for side, half in ((0, F.substring("word", F.lit(1), F.floor((length - less) / 2).cast("int"))), (1, F.right("word", F.ceil((length - less) / 2).cast("int"))))
    ]))
    placed = words.withColumn("at", blocks).select("at.*", "word", "n")
    block = ["side", "length", "half"]
    sizes = placed.groupBy(*block).agg(F.count("*").alias("size"), F.count_if(length == F.col("length")).alias("own"))
    wide = sizes.where("size > 1 AND own > 0").withColumn("parts", F.ceil(F.col("size") / TILE_WORDS)).select(*block, "parts")
    dealt = placed.join(wide, block).withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tiles = dealt.select(*block, F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column"), "part", "word", "n")
    order = [*block, "row", "column"]
    return map_batches(tiles.repartition(*order).sortWithinPartitions(*order), _compare_tiles, "a string, na long, b string, nb long")


def word_forms(words: DataFrame, mass: int = MASS) -> DataFrame:
    """Rows (word, n, n_near, form, form_n, root) for the table (word, n).

    ``form`` is the most frequent of the ``n_near`` words one edit apart, the first in code-point order among equals,
    if it comes at least ``mass`` times as often; ``root`` is where following the forms ends, the word itself without
    a form. An empty table gives an empty result.
    """
    words = staged(words.select("word", "n"), "words")
    pairs = near_words(words)
    both = pairs.select("a", "b", "nb").union(pairs.select("b", "a", "na")).toDF("word", "near", "near_n")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= mass * F.col("n")
    formed = staged(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")
        ),
        "forms",
    )
    # Each round doubles how far a word's root is followed; counts double along the way, which bounds the rounds.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.join(roots.toDF("root", "next"), "root", "left")
        roots = staged(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = roots.where("moved").limit(1).count()
        roots = roots.drop("moved")
        if not moved:
            break
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def corpus_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """The words of the corpus with their usual spelling."""
    return word_forms(vocabulary(read_table(spark, base, "documents"))).select("word", "form", "root", "n", "n_near", "form_n")
