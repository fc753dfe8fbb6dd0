r"""Chat formatting with Spark expressions only.

Conversations arrive as one row per turn. The turns of a conversation are collected as structs and sorted,
adjacent turns of one role are merged, and everything is joined into one string:

    <|turn|>user<|text|>first text<|more|>next text of the same role<|end|><|turn|>assistant<|text|>...<|end|>

A text may hold control strings, these or the common ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``. Each gets
a backslash after its bracket, as does one that already has backslashes there, so no text can open or close
a turn, and removing one backslash restores every text exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
TRAINED_ROLE = "assistant"

_CONTROL = r"(?=\||/?s>|/?INST\])"
_PLAIN = r"([<\[])(\\*)" + _CONTROL
_ESCAPED = r"([<\[])\\(\\*)" + _CONTROL


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, F.lit(_PLAIN), F.lit(r"$1\\$2"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2"))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _merged(turns: Column) -> Column:
    """Adjacent turns of one role as one (role, body); the bodies are escaped and joined."""

    def runs(turns: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))

        def merge(starts: Column) -> Column:
            def run(start: Column, k: Column) -> Column:
                length = F.coalesce(F.get(starts, k + 1), F.size(turns)) - start
                texts = F.transform(F.slice(turns, start + 1, length), lambda t: escape(t["text"]))
                return F.struct(F.get(turns, start)["role"].alias("role"), F.array_join(texts, MORE).alias("body"))

            return F.transform(starts, run)

        return _bind(starts, merge)

    return _bind(turns, runs)


def _loss_spans(merged: Column) -> Column:
    """Code-point ranges [start, stop) of the trained role's bodies in the formatted string."""
    span = "array<struct<start:int,stop:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(acc: Column, turn: Column) -> Column:
        begins = acc["at"] + F.length(turn["role"]) + len(TURN + TEXT)
        ends = begins + F.length(turn["body"])
        own = F.array(F.struct(begins.alias("start"), ends.alias("stop")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(acc["spans"], own)).otherwise(acc["spans"])
        return F.struct((ends + len(END)).alias("at"), spans.alias("spans"))

    return F.aggregate(merged, start, step, lambda acc: acc["spans"])


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row (conv_id, formatted, loss_spans) per conversation.

    Turns are ordered by ``turn``, then role and text where numbers repeat; null numbers come first.
    Repeated rows stay repeated turns. Null roles and texts count as empty. Rows with a null conversation id
    form one conversation. An empty table gives an empty table.
    """
    one = F.struct(F.col(turn).alias("turn"), escape(F.coalesce(role, F.lit(""))).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    merged = (
        turns.groupBy(F.col(conv).alias("conv_id")).agg(F.collect_list(one).alias("turns")).select("conv_id", _merged(F.array_sort("turns")).alias("merged"))
    )
    whole = F.transform("merged", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["body"], F.lit(END)))
    return merged.select("conv_id", F.array_join(whole, "").alias("formatted"), _loss_spans(F.col("merged")).alias("loss_spans"))


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"), -1)


def parse_turns(formatted: Column) -> Column:
    """The array of (role, text) that a formatted string was made of, before merging."""

    def one(piece: Column) -> Column:
        return _bind(
            _split(_split(piece, END)[0], TEXT),
            lambda p: F.transform(_split(p[1], MORE), lambda t: F.struct(unescape(p[0]).alias("role"), unescape(t).alias("text"))),
        )

    return F.flatten(F.transform(_bind(_split(formatted, TURN), lambda p: F.slice(p, 2, F.size(p))), one))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    bodies = F.transform(spans, lambda s: formatted.substr(s["start"] + 1, s["stop"] - s["start"]))
    return F.array_join(F.flatten(F.transform(bodies, lambda b: F.transform(_split(b, MORE), unescape))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the formatted strings, and digest turns and trained text."""
    formatted = format_conversations(turns)
    read = formatted.select(
        "conv_id", parse_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars")
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
