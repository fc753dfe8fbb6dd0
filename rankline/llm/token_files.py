"""Token ids of a corpus in compressed files.

Documents are range-partitioned by id, so that files, and the ids in them, follow the order of the documents.
A file holds segments of whole documents. A segment's ids are coded in blocks (see ``range_coder``), each with
its own checksum, next to their frequencies and the ids and lengths of its documents; any segment can be read alone.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm.frames import map_batches, read_table, text_slices
from rankline.llm.range_coder import decode_blocks, encode_blocks
from rankline.session import scratch_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEGMENT_IDS = 2_000_000
MAX_WORDS = 120_000  # words whose ids are remembered; as many older ones are kept while they come again
NEW_WORDS = 2_000  # words that the tokenizer gets at a time

_SEGMENTS = "file int, start long, docs array<long>, lengths array<int>, shares binary, blocks array<binary>, sums array<long>"


# How the tokenizer parts lower-case text of Latin-1 characters, with runs of digits left whole.
_LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]+|[^\t-\r \x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼-¾]+").findall


def split_words(text: str) -> list[str]:
    """Parts of ``text`` that the tokenizer never joins, so that each can be encoded alone."""
    if not text.isascii():
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text.replace("\n", " ").split(" ")
    return _LATIN_WORDS(text.lower())


class _WordIds(dict):
    """Ids by word, as bytes."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.older: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.last[number] = token.endswith("</w>")

    def learn(self, words: set[str]) -> None:
        """Make sure that all ``words`` are known until the next call."""
        if len(self) > MAX_WORDS:
            self.older = dict(self)
            self.clear()
        new = []
        for word in words - self.keys():
            if (ids := self.older.pop(word, None)) is None:
                new.append(word)
            else:
                self[word] = ids
        plain = [word for word in new if word.isalpha()]
        for at in range(0, len(plain), NEW_WORDS):
            self.learn_plain(plain[at : at + NEW_WORDS])
        other = [word for word in new if word not in self]
        for at in range(0, len(other), NEW_WORDS):
            part = other[at : at + NEW_WORDS]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[word] = array("H", found.ids).tobytes()

    def learn_plain(self, words: list[str]) -> None:
        """Encode words of letters as one text, which is faster; the last token of each word shows where it ends."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint16)
        ends = (np.flatnonzero(self.last[ids]) + 1) * 2
        if len(ends) == len(words):
            packed, start = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist()):
                self[word] = packed[start:end]
                start = end


_KNOWN: dict[int, _WordIds] = {}


def _write(definition_sent, key: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _KNOWN:
            _KNOWN.clear()
            _KNOWN[key] = _WordIds(definition_sent.value)
        words, end = _KNOWN[key], np.array([end_id], np.uint16).tobytes()
        file, start = TaskContext.get().partitionId(), 0
        docs: list[int] = []
        parts: list[bytes] = []
        size = 0

        def segment() -> pa.RecordBatch:
            shares, blocks, sums = encode_blocks(np.frombuffer(b"".join(parts), np.uint16))
            row = ([file], [start], [docs], [[len(p) // 2 for p in parts]], [shares], [blocks], [sums])
            kinds = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(row, kinds)], names=["file", "start", "docs", "lengths", "shares", "blocks", "sums"])

        for batch in batches:
            for part in text_slices(batch, 1):
                texts = [split_words(text or "") for text in part.column(1).to_pylist()]
                words.learn(set().union(*texts))
                for doc, text in zip(part.column(0).to_pylist(), texts):
                    docs.append(doc)
                    parts.append(b"".join(map(words.__getitem__, text)) + end)
                    size += len(parts[-1]) // 2
                    if size >= SEGMENT_IDS:
                        yield segment()
                        start, size = start + size, 0
                        docs, parts = [], []
        if docs:
            yield segment()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, add ``end_id``, and write the ids to the new folder ``path`` in the order of the document ids.

    ``tokenizer`` is the definition that the tokenizers library reads. Null and empty texts have the end id
    alone. Rows with a null id come first; repeated ids stay repeated.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = docs.select(F.col(id_col).cast("long"), F.col(text_col)).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    map_batches(ordered, _write(sent, hash(tokenizer), end_id), _SEGMENTS).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, docs, lengths, shares, blocks, sums = (batch.column(k)[row].as_py() for k in range(1, 7))
            ids = decode_blocks(shares, blocks, sums, sum(lengths)).astype("<u4")
            ends = np.cumsum(lengths)
            texts = [ids[stop - n : stop].tobytes() for stop, n in zip(ends.tolist(), lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(0)[row].as_py()] * len(docs), pa.int32()), pa.array(docs, pa.int64()), pa.array(start + ends - lengths), pa.array(texts, pa.binary())],
                names=["file", "doc_id", "start", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, ids): the ids as little-endian 32-bit integers, and how many ids come before them in all files."""
    segments = spark.read.parquet(path)
    # One row per file: as many as there were partitions.
    totals = segments.groupBy("file").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")).orderBy("file").collect()
    before = np.concatenate([[0], np.cumsum([r.n for r in totals])]).tolist()
    files = spark.createDataFrame([(r.file, b) for r, b in zip(totals, before)], "file int, before long")
    ids = map_batches(segments, _read, "file int, doc_id long, start long, ids binary")
    return ids.join(F.broadcast(files), "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def corpus_token_files(spark: SparkSession, base: str, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Write the corpus as token files and report, from the files, where each document's ids lie and their checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    path = path or scratch_table(spark, "llm-token-files")
    write_token_files(read_table(spark, base, "documents"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
