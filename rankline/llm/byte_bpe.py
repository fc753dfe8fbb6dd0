"""Byte-level BPE encoding and decoding.

The merge ranks are compiled into a finite-state transducer. It reads a piece of text byte by byte and
emits token ids as soon as no continuation can change them, which takes at most the longest token's length.

It rests on one property of BPE: every prefix of a piece has exactly one last token, and a sequence of
tokens is what BPE makes of their bytes if and only if that holds for every two neighbours. A state is
therefore the bytes whose tokens are still open, plus the token before them. States and transitions are
made when a text first needs them, and dropped together when there are too many.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm.frames import map_batches, read_table, text_slices

# How the vocabulary splits text into pieces that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of Latin-1 characters only, which the standard library splits faster.
LATIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+| ?[0-9²³¹¼-¾]+| ?[^\t-\r \x85\xa0A-Za-zªµºÀ-ÖØ-öø-ÿ0-9²³¹¼-¾]+|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

MAX_TRANSITIONS = 400_000
MAX_PIECES = 400_000
MAX_FOLLOWING = 16  # tokens that are tried when two states might be one
MAX_PIECE_CHARS = 48  # longer pieces rarely come again and aren't remembered


class _State(dict):
    """Transitions by byte: (next state, ids emitted, as little-endian 32-bit integers)."""

    __slots__ = ("machine", "before", "open", "last", "live", "final")

    def __init__(self, machine: Transducer, before: bytes | None, open_: bytes, last: dict[int, bytes], live: tuple[int, ...]):
        self.machine = machine
        self.before = before  # the token before the open bytes
        self.open = open_
        self.last = last  # for places in the open bytes, the token that ends there
        self.live = live  # places where a token that reaches beyond the open bytes may start
        self.final = machine.ids(self.path(len(open_)))

    def path(self, end: int) -> list[bytes]:
        """The tokens from the start of the open bytes up to ``end``."""
        out = []
        while end:
            out.append(self.last[end])
            end -= len(self.last[end])
        return out[::-1]

    def __missing__(self, byte: int) -> tuple[_State, bytes]:
        self[byte] = step = self.machine.advance(self, byte)
        return step


class Transducer:
    """A BPE vocabulary as a transducer; ``encode`` gives the ids of one piece of text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.following: dict[bytes, list[bytes]] = {}  # by prefix, the tokens that start with it and are longer
        for token in ranks:
            for n in range(1, len(token)):
                self.following.setdefault(token[:n], []).append(token)
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple[bytes | None, bytes], _State] = {}
        self.transitions = 0
        self.start = _State(self, None, b"", {}, (0,))

    def ids(self, tokens: Iterable[bytes]) -> bytes:
        return b"".join(self.ranks[t].to_bytes(4, "little") for t in tokens)

    def split(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that merge into ``token``; None for a single byte or a token that merging never makes."""
        if token not in self.halves:
            parts, rank = [token[i : i + 1] for i in range(len(token))], self.ranks[token]
            while len(parts) > 2:
                best, at = min((self.ranks.get(parts[i] + parts[i + 1], rank), i) for i in range(len(parts) - 1))
                if best >= rank:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float, float]]:
        """What stands at one edge of ``token`` while it is merged: (token, rank that makes it, rank that ends it)."""
        if (out := self.edges[side].get(token)) is None:
            halves = self.split(token)
            made = self.ranks[token] if halves else -1
            out = [(token, made, float("inf"))]
            if halves:
                (inner, born, _), *rest = self.edge(halves[side], side)
                out += [(inner, born, made), *rest]
            self.edges[side][token] = out
        return out

    def neighbours(self, left: bytes | None, right: bytes) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when they stand side by side."""
        if len(right) > 1 and self.split(right) is None:
            return False
        if left is None:
            return True
        if (left, right) not in self.fits:
            if len(self.fits) > 4 * MAX_TRANSITIONS:
                self.fits.clear()
            # A merge across the border happens if its rank comes while both of its parts stand there. Of equal
            # ranks the leftmost goes first: before one inside the right token, after one inside the left.
            self.fits[left, right] = not self.merged_over(left, right)
        return self.fits[left, right]

    def merged_over(self, left: bytes, right: bytes) -> bool:
        inner = self.edge(right, 0)
        for a, made_a, end_a in self.edge(left, 1):
            for b, made_b, end_b in inner:
                rank = self.ranks.get(a + b)
                if rank is not None and made_a < rank < end_a and made_b < rank <= end_b:
                    return True
        return False

    def advance(self, state: _State, byte: int) -> tuple[_State, bytes]:
        text = state.open + bytes([byte])
        end = len(text)
        last = dict(state.last)
        for at in state.live:
            token = text[at:]
            if token in self.ranks and self.neighbours(last[at] if at else state.before, token):
                last[end] = token
                break
        live = tuple(at for at in state.live if text[at:] in self.following) + (end,)
        # Walk back from the live places until their paths meet: tokens up to there can't change any more.
        heads, places = set(live), {}
        while len(heads) > 1:
            at = max(heads)
            heads.remove(at)
            places[at] = last[at]
            heads.add(at - len(last[at]))
        at = done = heads.pop()
        emitted = []
        while at:
            emitted.append(last[at])
            at -= len(last[at])
        before = emitted[0] if emitted else state.before
        rest = text[done:]
        following = self.following.get(rest, ())
        if live[0] != done or len(following) <= MAX_FOLLOWING and all(self.neighbours(before, t) for t in following):
            before = None  # whatever starts at the border fits what stands before it
        key = (before, rest)
        target = self.states.get(key)
        if target is None:
            places = {at - done: token for at, token in places.items()}
            self.states[key] = target = _State(self, before, rest, places, tuple(at - done for at in live))
        self.transitions += 1
        return target, self.ids(reversed(emitted))

    def encode(self, piece: bytes) -> bytes:
        """Ids of one piece as little-endian 32-bit integers."""
        if piece in self.ranks:
            return self.ranks[piece].to_bytes(4, "little")
        if self.transitions > MAX_TRANSITIONS:
            self.reset()
        state, out = self.start, []
        for byte in piece:
            state, ids = state[byte]
            if ids:
                out.append(ids)
        out.append(state.final)
        return b"".join(out)


class _Pieces(dict):
    """Ids by piece of text; encodes a piece when it is first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.machine = Transducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        ids = self.machine.encode(piece.encode())
        if len(piece) <= MAX_PIECE_CHARS:
            self[piece] = ids
        return ids


def read_ranks(folder: str, name: str = RANKS_FILE) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(os.path.join(folder, name), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


_LATIN_PIECES, _ALL_PIECES = re.compile(LATIN_PATTERN).findall, regex.compile(SPLIT_PATTERN).findall


def split_text(text: str) -> list[str]:
    """The pieces of ``text`` that are encoded on their own."""
    if not text.isascii():
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return _ALL_PIECES(text)
    return _LATIN_PIECES(text)


_ENCODERS: dict[int, _Pieces] = {}


def _encode(ranks_sent, key: int, decode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ENCODERS:  # kept for the tasks that this worker runs later
            _ENCODERS.clear()
            _ENCODERS[key] = _Pieces(ranks_sent.value)
        known = _ENCODERS[key]
        tokens = token_table(ranks_sent.value) if decode else None
        for batch in batches:
            for part in text_slices(batch, 1):
                ids = []
                for text in part.column(1).to_pylist():
                    ids.append(b"".join(map(known.__getitem__, split_text(text or ""))))
                    if len(known) > MAX_PIECES:
                        known.clear()
                columns = [part.column(0), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([decode_packed(packed, tokens) for packed in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["row", "ids", "text"][: len(columns)])

    return run


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` as (row, ids): the other columns, and the ids of the whole text as little-endian 32-bit integers.

    A null or empty text has no ids. Strings that name special tokens are ordinary text. With ``decode``, the
    column ``text`` holds what the ids decode to, as ``decode_ids`` would add it, without a second pass.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    key = hash(frozenset(ranks.items()))
    kind = f"row {rows.schema['row'].dataType.simpleString()}, ids binary" + ", text string" * decode
    return map_batches(rows, _encode(sent, key, decode), kind)


def decode_stream(chunks: Iterable[np.ndarray], tokens: np.ndarray) -> Iterator[str]:
    """Text of a stream of id arrays, as it comes; ``tokens`` is an object array of bytes by id.

    An incremental UTF-8 decoder holds back the bytes of a character that a chunk ends within. Bytes that
    are no UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield decoder.decode(b"".join(tokens[ids]))
    yield decoder.decode(b"", True)


def token_table(ranks: dict[bytes, int]) -> np.ndarray:
    """Token bytes by id."""
    tokens = np.full(max(ranks.values()) + 1, b"", object)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decode_packed(packed: bytes | None, tokens: np.ndarray, chunk: int = 1 << 16) -> str:
    """Text of ids stored as little-endian 32-bit integers."""
    ids = np.frombuffer(packed or b"", "<u4")
    return "".join(decode_stream((ids[i : i + chunk] for i in range(0, len(ids), chunk)), tokens))


def _decode(ranks_sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_table(ranks_sent.value)
        for batch in batches:
            for part in text_slices(batch, 1):
                texts = [decode_packed(packed, tokens) for packed in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["row", "ids", "text"])

    return run


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The result of ``encode_texts`` with the decoded ``text`` added; null ids give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)
    kind = encoded.schema["row"].dataType.simpleString()
    return map_batches(encoded.select("row", "ids"), _decode(sent), f"row {kind}, ids binary, text string")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: number of tokens, digest of the ids, and digest of the text decoded from them."""
    return encode_texts(docs.select("doc_id", "text"), ranks, decode=True).select(
        "row.doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def corpus_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document of the corpus; the folder defaults to TOKENIZER_DIR."""
    return token_digests(read_table(spark, base, "documents"), read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
