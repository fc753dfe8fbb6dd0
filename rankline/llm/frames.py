"""Shared helpers of the corpus operators: Arrow text access, staged tables, column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.session import ship_package, stage_table, table_path

# Bytes of text that one vectorised step works on; keeps work arrays small whatever the batch holds.
SLICE_BYTES = 1 << 20


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so that it is computed once."""
    return stage_table(df, f"llm-{name}")


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def text_slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with at most ``limit`` bytes of text each; a longer text stands alone."""
    offsets = text_offsets(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of each text in the array's value buffer, one more than there are texts."""
    if len(texts) == 0:
        return np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of ``texts`` in one array, and offsets from 0; a null text is empty."""
    offsets = text_offsets(texts)
    data = texts.buffers()[2] if len(texts) else None
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def encoded_texts(texts: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8 bytes; a null text is empty."""
    data, offsets = text_bytes(texts)
    view = memoryview(data)
    for i in range(len(texts)):
        yield view[offsets[i] : offsets[i + 1]].tobytes()


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents whose CRC-32 of the id as text falls in ``fold`` of ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
