"""Exact token counts of every prefix of a text.

BPE gives each prefix of a piece of text exactly one last token: the one that fits beside the last token of the
text before it. So the count of a prefix is one more than the count where its last token starts, and one pass
over the bytes finds all of them. A text's counts are kept as steps, the change with each character. The number
of tokens is their sum, and the longest prefix within a budget is read from them without encoding again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm.byte_bpe import split_text
from rankline.llm.frames import map_batches, read_table, text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

MAX_PIECES = 200_000  # pieces whose steps are remembered; as many older ones are kept while they come again
MAX_PIECE_CHARS = 48  # longer pieces rarely come again and aren't remembered
MAX_PAIRS = 300_000

# Runs of white space before something else: their last character goes to the next piece.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_INNER_SPACE = re.compile(f"[{_SPACE}]{{2,}}(?=[^{_SPACE}])")
# Endings that are pieces only when they are whole.
_ENDINGS = {"'re", "'ve", "'ll"}


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable bytes for themselves, others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class PrefixCounter(dict):
    """Steps by piece of text, as 16-bit integers: how the token count changes with each character.

    Tokens are numbers: single bytes come first, then the results of the merges in order of rank.
    """

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        letters = byte_letters()
        self.specials = [t["content"] for t in tokenizer["added_tokens"]]
        plain = str.maketrans({letter: chr(byte) for letter, byte in letters.items()})  # bytes as characters of the same number
        numbers = {chr(byte): byte for byte in range(256)}
        self.halves: list[tuple[int, int] | None] = [None] * 256
        self.merges: dict[tuple[int, int], int] = {}
        for pair in tokenizer["model"]["merges"]:
            a, b = (half.translate(plain) for half in (pair if isinstance(pair, list) else pair.split(" ")))
            halves = numbers[a], numbers[b]
            self.merges[halves] = numbers[a + b] = len(self.halves)
            self.halves.append(halves)
        self.edges: tuple[dict, dict] = ({}, {})
        self.fits: dict[int, bool] = {}
        self.older: dict[str, bytes] = {}
        self.tokens = ahocorasick.Automaton()
        for text, token in numbers.items():
            # Merging never makes a token whose halves are torn apart by an earlier merge.
            if not self.halves[token] or not self.merged_over(*self.halves[token], token):
                self.tokens.add_word(text, (len(text), token))
        self.tokens.make_automaton()

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of ``token`` while it is merged, each with the token that it then becomes part of."""
        if (out := self.edges[side].get(token)) is None:
            out = [(token, len(self.halves))]
            while halves := self.halves[out[-1][0]]:
                out.append((halves[side], out[-1][0]))
            self.edges[side][token] = out
        return out

    def merged_over(self, left: int, right: int, before: int) -> bool:
        """Whether a merge joins parts of two neighbours before ``before`` comes up.

        It does if it comes before either side has grown past it; of equal merges the leftmost goes first.
        """
        for a, end_a in self.edge(left, 1):
            for b, end_b in self.edge(right, 0):
                made = self.merges.get((a, b), before)
                if made < before and made < end_a and made <= end_b:
                    return True
        return False

    def counts(self, data: str) -> list[int]:
        """Token counts of all prefixes of one piece, from the empty one to the whole."""
        counts, last, fits = [0] * (len(data) + 1), [-1] * (len(data) + 1), self.fits
        for end, (size, token) in self.tokens.iter(data):
            end += 1
            if last[end] < 0:
                start = end - size
                if start:
                    pair = last[start] << 20 | token
                    if (known := fits.get(pair)) is None:
                        known = fits[pair] = not self.merged_over(last[start], token, len(self.halves))
                    if not known:
                        continue
                last[end] = token
                counts[end] = counts[start] + 1
        return counts

    def __missing__(self, piece: str) -> bytes:
        out = self.older.pop(piece, None) or self.piece_steps(piece)
        if len(piece) <= MAX_PIECE_CHARS:
            if len(self) >= MAX_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = out
        return out

    def piece_steps(self, piece: str) -> bytes:
        data = piece.encode()
        counts = self.counts(data.decode("latin-1"))
        if len(data) > len(piece):
            counts = [n for n, byte in zip(counts, data + b" ") if byte & 0xC0 != 0x80]
        if piece in _ENDINGS:
            counts[2] = 2
        if len(self.fits) > MAX_PAIRS:
            self.fits.clear()
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def total(self, piece: str) -> int:
        return int(np.frombuffer(self[piece], np.int16).sum())

    def plain_steps(self, text: str) -> np.ndarray:
        """Steps of a text in which no special token counts."""
        steps = np.frombuffer(bytearray().join(map(self.__getitem__, split_text(text))), np.int16)
        for found in _INNER_SPACE.finditer(text):
            run, end = found.group(), found.end()
            # A text that ends after the run has all of it in one piece.
            more = self.total(run) - self.total(run[:-1]) - self.total(run[-1])
            steps[end - 1] += more
            steps[end] -= more
        return steps

    def steps(self, text: str) -> np.ndarray:
        """How the token count of the text up to each character differs from the one before it."""
        special = min((s for s in self.specials if s in text), key=text.index, default=None)
        if special is None:
            return self.plain_steps(text)
        before, after = text.split(special, 1)
        steps = self.plain_steps(before + special[:-1])  # until its last character, a special token is ordinary text
        last = steps[: len(before)].sum() + 1 - steps.sum()
        return np.concatenate([steps, np.array([last], np.int16), self.steps(after)])


def longest_prefix(steps: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    counts = np.cumsum(steps, dtype=np.int64)
    return int(np.append(0, np.flatnonzero(counts <= budget) + 1)[-1])


_COUNTERS: dict[int, PrefixCounter] = {}


def _count(definition_sent, key: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _COUNTERS:  # kept for the tasks that this worker runs later
            _COUNTERS.clear()
            _COUNTERS[key] = PrefixCounter(definition_sent.value)
        counter = _COUNTERS[key]
        for batch in batches:
            for part in text_slices(batch, 1):
                steps = [counter.steps(text or "") for text in part.column(1).to_pylist()]
                totals = pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64())
                packed = pa.array([zlib.compress(s.tobytes(), 1) for s in steps], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), totals, packed], names=["row", "n_tokens", "steps"])

    return run


def prefix_token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` as (row, n_tokens, steps): the other columns, the tokens of the whole text, and the count at every prefix.

    ``tokenizer`` is the definition of a byte-level BPE vocabulary as the tokenizers library stores it; its special
    tokens count as one where their strings stand in a text. ``steps`` is a zlib-compressed array of 16-bit integers,
    one per character, whose running sum is the count. Null and empty texts have 0 tokens; repeated rows stay.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_batches(rows, _count(sent, hash(tokenizer)), f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, steps binary")


def prefix_within(steps: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens, from the ``steps`` of ``prefix_token_counts``."""

    @F.pandas_udf("long")
    def cut(packed):
        return packed.map(lambda p: longest_prefix(np.frombuffer(zlib.decompress(p), np.int16), budget))

    return cut(steps)


def corpus_token_counts(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and token count of every document, and how much of it fits the limit; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return prefix_token_counts(docs, tokenizer).select(
        "row.doc_id", "row.n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), prefix_within(F.col("steps"), TOKEN_LIMIT).alias("chars_within_limit")
    )
