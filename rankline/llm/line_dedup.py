"""Line de-duplication across documents.

Lines are compared by a key: the line without ASCII white space at both ends and with A-Z in lower case.
A key that enough documents share stays only in the largest document id that holds it.

Only 128-bit key hashes travel: they are range-partitioned by hash, document and position, so that one
very common line is spread over many tasks, and each task streams its sorted rows and marks every
occurrence after the first document. Hashes that reach over a partition's edge are settled from at most
three documents per edge. The outcome is one compressed bitmap per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm.frames import encoded_texts, map_batches, read_table, staged

BLANK = b" \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCS = 3

_OCCURRENCES = "h1 long, h2 long, doc long, pos int"
_MARKS = "h1 long, h2 long, doc long, pos int, edge boolean"


def _occurrences(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            hashes, positions, counts = [], [], np.zeros(len(ids), np.int64)
            for i, text in enumerate(encoded_texts(batch.column(1))):
                before = len(positions)
                for pos, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip(BLANK)
                    size = len(key)
                    if size >= min_chars and (size >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars):
                        hashes.append(digest(key))
                        positions.append(pos)
                counts[i] = len(positions) - before
            pair = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(np.repeat(ids, counts).astype(np.int64)), pa.array(np.array(positions, np.int32))],
                names=["h1", "h2", "doc", "pos"],
            )

    return run


def _mark_repeats(min_docs: int):
    """Stream rows sorted by hash, then document (largest first), then position.

    Emits the occurrences to drop (``edge`` false). Other partitions may share the first and the last hash
    of a partition. Of those it also emits (``edge`` true) the occurrences that only all partitions together
    can settle, and up to ``min_docs`` of the documents as evidence, with position -1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key: tuple[int, int] | None = None
        docs: list[int] = []  # the first documents that hold the key
        unsettled: list[tuple[int, int]] = []  # occurrences that stay unless more documents turn up
        marks: list[tuple[int, int, int, int, bool]] = []
        first = True

        def close_edge() -> None:
            marks.extend((*key, doc, pos, True) for doc, pos in unsettled)
            marks.extend((*key, doc, -1, True) for doc in docs)

        def flush() -> pa.RecordBatch:
            columns = list(zip(*marks)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_())
            marks.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["h1", "h2", "doc", "pos", "edge"])

        for batch in batches:
            for h1, h2, doc, pos in zip(*(column.to_pylist() for column in batch.columns)):
                if key != (h1, h2):
                    if key is not None and first:
                        close_edge()
                        first = False
                    key, docs, unsettled, last = (h1, h2), [], [], None
                    n_docs = 0
                if doc != last:
                    last = doc
                    n_docs += 1
                    if n_docs <= min_docs:
                        docs.append(doc)
                    if n_docs == min_docs:
                        marks.extend((*key, d, p, False) for d, p in unsettled if d != docs[0])
                        unsettled = [x for x in unsettled if x[0] == docs[0]]
                if n_docs == 1 or n_docs < min_docs:
                    unsettled.append((doc, pos))
                else:
                    marks.append((h1, h2, doc, pos, False))
            yield flush()
        if key is not None:
            close_edge()
            yield flush()

    return run


def _keep_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for positions in batch.column(1).to_pylist():
            keep = np.ones((max(positions) // 8 + 1) * 8, bool)
            keep[positions] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(maps, pa.binary())], names=["doc", "keep"])


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """One row (doc, keep) for every document that loses lines.

    ``keep`` is a zlib-compressed bit array, most significant bit first: bit i says whether line i stays;
    lines after the last dropped one are not listed and stay. Rows with a null id are left out; null and
    empty texts hold no line that is long enough. Rows that repeat an id count as one document and are
    expected to repeat its text.
    """
    lines = map_batches(
        docs.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(id_col).isNotNull()), _occurrences(min_chars), _OCCURRENCES
    )
    # Written once: finding the range bounds reads the rows a second time.
    lines = staged(lines, "line-hashes")
    order = [F.col("h1"), F.col("h2"), F.col("doc").desc(), F.col("pos")]
    marks = staged(map_batches(lines.repartitionByRange(*order).sortWithinPartitions(*order), _mark_repeats(min_docs), _MARKS), "line-marks")
    edges = marks.where("edge")
    shared = edges.groupBy("h1", "h2").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("largest")).where(F.col("n") >= min_docs)
    settled = edges.where("pos >= 0").join(shared, ["h1", "h2"]).where("doc <> largest")
    dropped = marks.where("NOT edge").select("doc", "pos").union(settled.select("doc", "pos"))
    return map_batches(dropped.groupBy("doc").agg(F.collect_set("pos").alias("dropped")), _keep_bitmaps, "doc long, keep binary")


def _apply_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, total, lost = [], [], []
        for text, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines = (text or "").split("\n")
            total.append(len(lines))
            if packed is None:
                texts.append(text)
                lost.append(0)
                continue
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[: len(lines)]
            kept = [line for line, stays in zip(lines, keep) if stays] + lines[len(keep) :]
            texts.append("\n".join(kept))
            lost.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(lost, pa.int64())],
            names=["row", "text", "n_lines", "n_dropped"],
        )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` as (row, text, n_lines, n_dropped): ``row`` holds the other columns, ``text`` the kept lines.

    The other lines stay in order, joined by a line feed. A null text has one empty line and stays null; a
    document that loses all lines gets an empty text. Rows with a null id are kept whole.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(text_col).alias("text"))
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars, min_docs)
    joined = rows.join(bitmaps, F.col(f"row.`{id_col}`").cast("long") == F.col("doc"), "left").select("row", "text", "keep")
    kind = rows.schema["row"].dataType.simpleString()
    return map_batches(joined, _apply_bitmaps, f"row {kind}, text string, n_lines long, n_dropped long")


def line_dedup_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document of the corpus: its lines, how many repeat elsewhere, and a digest of what stays."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
