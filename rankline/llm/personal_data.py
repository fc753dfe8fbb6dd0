"""Personal data by boosted trees over proposed spans.

Exact rules find e-mail addresses, IP addresses, payment cards and phone numbers. Looser generators propose
more spans, which may overlap: disguised addresses, numbers without the usual marks. Boosted trees judge each
proposal by its form and its surroundings. They learn from the rules' own finds, written in other ways, and
from the proposals in texts that hold none. A threshold per kind, set on rows kept aside, selects the spans;
the rules' spans always stay, and of overlapping proposals the likeliest wins.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm.frames import map_batches, read_table, text_slices

KINDS = ("email", "ip", "card", "phone")
MAX_TRAINING_DOCS = 4_000
MIN_PRECISION = 0.98
N_TREES, TREE_DEPTH, SHRINKAGE = 40, 3, 0.3

LOCAL = "A-Za-z0-9._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_BACK = re.compile(f"[{LOCAL}]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# What the loose generators propose: spelled-out addresses, and numbers of 7 digits or more in any grouping.
_AT = ("(at)", "[at]", "{at}", " at ")
_AT_HOST = re.compile(r"(?:\(at\)|\[at\]|\{at\}| at ) ?[\w-]{1,64}(?: ?(?:\(dot\)|\[dot\]|\.| dot ) ?[\w-]{2,24}){1,4}", re.I)
_NAME_BEFORE = re.compile(r"[\w.+-]{1,64} ?\Z")
_NUMBER = re.compile(r"(?<![\w.])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,18}(?!\w)")
_CUE = re.compile(r"(e-?mail|mail|contact|write)|(ip|host|server|addr)|(card|visa|pay|credit|iban)|(phone|call|tel|fax|mobile|cell)", re.I)


class Span(NamedTuple):
    start: int
    stop: int
    kind: str


def luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans of the exact rules, by start, then kind: leftmost and non-overlapping within each kind."""
    out = []
    at = text.find("@")
    end = 0
    while at >= 0:
        start = at
        while start > end and _LOCAL_BACK.fullmatch(text, start - 1, start):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            out.append(Span(start, end, "email"))
        at = text.find("@", at + 1)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                out.append(Span(*m.span(), "ip"))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    out.append(Span(*m.span(), "card"))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                    out.append(Span(*m.span(), "phone"))
    return sorted(out, key=lambda s: (s.start, KINDS.index(s.kind)))


def spelled_addresses(text: str) -> Iterator[Span]:
    """Spans like ``name at host.com``, leftmost and non-overlapping; the rare part, mark and host, is sought first."""
    end, host = 0, _AT_HOST.search(text)
    while host:
        low = max(end, host.start() - 65)
        name = _NAME_BEFORE.search(text[low : host.start()])
        if name:
            end = host.end()
            yield Span(low + name.start(), end, "email")
        host = _AT_HOST.search(text, end if name else host.start() + 1)


def proposals(text: str) -> list[Span]:
    """Spans of the loose generators; a number is proposed as every kind that its length allows."""
    out = []
    lower = text.lower()
    if any(mark in lower for mark in _AT):
        out += spelled_addresses(text)
    if _DIGIT.search(text):
        for m in _NUMBER.finditer(text):
            n = len(_DIGIT.findall(m[0]))
            out += [Span(*m.span(), kind) for kind, low, high in (("card", 13, 19), ("phone", 7, 15)) if low <= n <= high]
    return out


def span_features(text: str, span: Span) -> list[float]:
    """Form of the span and cue words in the 40 characters before it."""
    own = text[span.start : span.stop]
    digits = "".join(_DIGIT.findall(own))
    groups = re.findall("[0-9]+", own)
    before = text[max(0, span.start - 40) : span.start]
    cues = {m.lastindex for m in _CUE.finditer(before)}
    return [
        KINDS.index(span.kind), len(own), len(digits), len(groups), max(map(len, groups), default=0), len(set(digits)), own.count("("), own.count("-"),
        own.count("."), own.count("/"), float(own[0] == "+"), float(bool(digits) and luhn(digits)), float("@" in own), float(KINDS.index(span.kind) + 1 in cues),
        float(bool(cues)), float(len(digits) > 1 and len(set(digits)) == 1),
        own.count(" "), float(". " in own), float("[" in own or "{" in own),
    ]


class Trees:
    """Gradient-boosted regression trees for yes-or-no answers, as flat arrays."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.trees: list[list[tuple[int, float, float]]] = []  # by node: feature or -1, cut, value
        margin = np.full(len(y), self.base)
        for _ in range(N_TREES):
            p = 1 / (1 + np.exp(-margin))
            nodes = [(-1, 0.0, 0.0)] * (2 ** (TREE_DEPTH + 1) - 1)
            self._grow(nodes, 0, x, y - p, p * (1 - p), np.arange(len(y)), TREE_DEPTH)
            self.trees.append(nodes)
            margin += self._one(nodes, x)

    def _grow(self, nodes, at, x, slope, bend, rows, depth) -> None:
        total, weight = slope[rows].sum(), bend[rows].sum() + 1
        nodes[at] = (-1, 0.0, SHRINKAGE * total / weight)
        best = (1e-6, None, None)
        for feature in range(x.shape[1] if depth else 0):
            order = rows[np.argsort(x[rows, feature], kind="stable")]
            values = x[order, feature]
            left, left_weight = np.cumsum(slope[order])[:-1], np.cumsum(bend[order])[:-1] + 1
            gain = left**2 / left_weight + (total - left) ** 2 / (weight + 1 - left_weight) - total**2 / weight
            gain[values[1:] == values[:-1]] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], feature, (values[k] + values[k + 1]) / 2)
        if best[1] is not None:
            nodes[at] = (best[1], best[2], 0.0)
            below = x[rows, best[1]] <= best[2]
            self._grow(nodes, 2 * at + 1, x, slope, bend, rows[below], depth - 1)
            self._grow(nodes, 2 * at + 2, x, slope, bend, rows[~below], depth - 1)

    @staticmethod
    def _one(nodes, x: np.ndarray) -> np.ndarray:
        feature, cut, value = (np.array(c) for c in zip(*nodes))
        at = np.zeros(len(x), np.int64)
        for _ in range(TREE_DEPTH):
            inner = feature[at] >= 0
            right = x[np.arange(len(x)), np.maximum(feature[at], 0)] > cut[at]
            at = np.where(inner, 2 * at + 1 + right, at)
        return value[at]

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Chance of a yes for each row."""
        return 1 / (1 + np.exp(-(self.base + sum(self._one(nodes, x) for nodes in self.trees))))


def _rewritten(text: str, span: Span, rng: random.Random) -> str:
    """A find of the exact rules, written in a way that they don't match."""
    own = text[span.start : span.stop]
    if span.kind == "email":
        at, dot = rng.choice([(" at ", " dot "), ("(at)", "."), (" [at] ", "[dot]"), (" at ", "."), ("{at}", ".")])
        name, host = own.split("@")
        return name + at + host.replace(".", dot)
    if span.kind == "phone":
        digits = "".join(_DIGIT.findall(own))[-10:]
        return rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(digits[:3], digits[3:6], digits[6:])
    digits = "".join(_DIGIT.findall(own))
    return rng.choice(["/", ". ", " - "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))


def training_spans(texts: list[str], seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels: rewritten finds are personal data, proposals that overlap no find are not."""
    rng, x, y = random.Random(seed), [], []
    for text in texts:
        finds = rule_spans(text)
        for span in proposals(text):
            if not any(span.start < f.stop and f.start < span.stop for f in finds):
                x.append(span_features(text, span))
                y.append(0)
        for find in finds:
            if find.kind != "ip":
                new = _rewritten(text, find, rng)
                changed = text[max(0, find.start - 60) : find.start] + new + text[find.stop : find.stop + 20]
                start = min(60, find.start)
                for span in proposals(changed):
                    if span.start < start + len(new) and start < span.stop:
                        x.append(span_features(changed, span))
                        y.append(int(span.kind == find.kind and span.stop - span.start >= 0.8 * len(new)))
    return np.array(x, float).reshape(len(x), -1), np.array(y, float)


def fit_spans(texts: list[str]) -> tuple[Trees | None, dict[str, float]]:
    """The trees, and for each kind the lowest threshold that keeps MIN_PRECISION on rows kept aside (above 1: none does)."""
    x, y = training_spans(texts)
    if not 0 < y.sum() < len(y):
        return None, {}
    aside = np.arange(len(y)) % 4 == 0
    trees = Trees(x[~aside], y[~aside])
    chance, limits = trees.chance(x[aside]), {}
    for k, kind in enumerate(KINDS):
        own = x[aside, 0] == k
        order = np.argsort(-chance[own], kind="stable")
        right = np.cumsum(y[aside][own][order]) / (np.arange(own.sum()) + 1)
        good = np.flatnonzero(right >= MIN_PRECISION)
        limits[kind] = max(0.5, float(chance[own][order][good[-1]])) if len(good) else 2.0
    return trees, limits


def find_spans(text: str, model: tuple[Trees | None, dict[str, float]]) -> tuple[list[Span], list[Span]]:
    """Spans of the exact rules, and all selected spans."""
    base = rule_spans(text)
    trees, limits = model
    offered = proposals(text) if trees else []
    if not offered:
        return base, base
    chance = trees.chance(np.array([span_features(text, s) for s in offered]))
    likely = sorted((-c, s) for c, s in zip(chance.tolist(), offered) if c >= limits[s.kind])
    taken = sorted((s.start, s.stop) for s in base)
    chosen = list(base)
    for _, span in likely:
        at = int(np.searchsorted([t[0] for t in taken], span.start))
        if (at < len(taken) and taken[at][0] < span.stop) or any(stop > span.start for _, stop in taken[max(0, at - 4) : at]):
            continue
        taken.insert(at, (span.start, span.stop))
        chosen.append(span)
    return base, sorted(chosen, key=lambda s: (s.start, KINDS.index(s.kind)))


def _find(model_sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_sent.value
        for batch in batches:
            for part in text_slices(batch, 1):
                found = [find_spans(text or "", model) for text in part.column(1).to_pylist()]
                lists = [[[f"{s.kind}:{s.start}:{s.stop}" for s in spans] for spans in side] for side in zip(*found)]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.list_(pa.string())) for c in lists)], names=["row", "base", "spans"])

    return run


def personal_spans(docs: DataFrame, model: tuple[Trees | None, dict[str, float]], text_col: str = "text") -> DataFrame:
    """``docs`` as (row, base, spans): its other columns, the exact rules' spans and all selected spans.

    A span reads ``kind:start:stop`` in code points, the end exclusive. Null and empty texts have none.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(rows, _find(sent), f"row {rows.schema['row'].dataType.simpleString()}, base array<string>, spans array<string>")


def training_texts(docs: DataFrame, limit: int = MAX_TRAINING_DOCS) -> list[str]:
    """Texts of at most ``limit`` documents, chosen by a hash of the id."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL").collect()
    return [r.text for r in sorted(rows)]


def corpus_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document of the corpus: counts by kind, a digest of the exact finds, and all spans."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = personal_spans(docs, fit_spans(training_texts(docs)))
    kinds = F.transform("base", lambda span: F.substring_index(span, ":", 1))
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "row.doc_id", *counts, F.sha2(F.array_join("base", ",").cast("binary"), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans")
    )
