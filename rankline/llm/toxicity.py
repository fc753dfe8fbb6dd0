"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned: words that labelled toxic documents share and others don't. It is stored as a trie.
Levenshtein automata run along the trie, so a word costs as many steps as it shares with some term, give or
take the allowed edits. Each hit is weighed by what stands around it: terms between quotation marks, or near
words that report speech, speak of abuse rather than commit it. A logistic model turns the weighed hits of
the whole text into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm.frames import held_out, map_batches, read_table, text_slices

MAX_TRAINING_DOCS = 6_000  # labelled documents that the lexicon and the weights are learned from
MIN_TERM_DOCS = 3
MIN_TERM_SHARE = 0.8  # of the training documents that hold a term, at least this share is toxic
MIN_FUZZY_CHARS = 5  # shorter terms only match exactly
WINDOW_WORDS = 6
MAX_WORDS_KNOWN = 300_000

WORD = re.compile(r"[^\W_]+")
QUOTES = "\"'“”„«»‘’"
# Words that report speech, in the corpus languages.
REPORTING = frozenset(
    "said says say called calling quote quoted quoting wrote writes word term sagte sagt nannte schrieb wort zitat "
    "dit disait appelle mot citation dijo dice llamó palabra cita".split()
)
_NAMES = ("own", "quoted", "reported", "dense", "distinct")


class Lexicon:
    """Terms in a trie, each with its weight and that of its misspellings; ``find`` gives a word's best term."""

    def __init__(self, terms: dict[str, tuple[float, float]]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in sorted(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        # A state of the automata on the trie is the set of (node, edits so far); its steps are made when first needed.
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._with_skips({(0, 0)})

    def _with_skips(self, places: set[tuple[int, int]]) -> frozenset:
        """``places`` and those that one left-out letter of a term leads to."""
        out = set(places)
        out |= {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        return frozenset((node, edits) for node, edits in out if not edits or (node, 0) not in out)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        out: set[tuple[int, int]] = set()
        for node, edits in state:
            child = self.children[node].get(letter)
            if child is not None:
                out.add((child, edits))
            if not edits:
                out.add((node, 1))  # a letter too many
                out |= {(other, 1) for other in self.children[node].values()}  # a wrong letter
        self.steps[state, letter] = found = self._with_skips(out)
        return found

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` is, or else the heaviest one an edit away, and the edits; None if there is none."""
        state = self.start
        for letter in word:
            known = self.steps.get((state, letter))
            state = self._step(state, letter) if known is None else known
            if not state:
                return None
        hits = [(edits, -self.terms[term][edits], term) for node, edits in state if (term := self.ends.get(node)) and (not edits or len(term) >= MIN_FUZZY_CHARS)]
        return (min(hits)[2], min(hits)[0]) if hits else None


class _Words(dict):
    """Lexicon hits by lower-case word."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> tuple[str, int] | None:
        hit = self.lexicon.find(word)
        if len(word) <= 40:
            self[word] = hit
        return hit


def learn_terms(docs: list[tuple[str, int]]) -> dict[str, tuple[float, float]]:
    """Words that mark toxic documents, from (text, toxic) pairs, with log-odds for the word and its misspellings.

    A misspelling is taken to say as much as the term itself, unless the documents show that words so close to
    the term are common elsewhere.
    """
    toxic, clean = Counter(), Counter()
    for text, label in docs:
        (toxic if label else clean).update(set(WORD.findall(text.lower())))
    n_toxic = max(sum(label for _, label in docs), 1)
    n_clean = max(len(docs) - n_toxic, 1)
    terms = {}
    for word, n in toxic.items():
        rate, other = (n + 0.5) / n_toxic, (clean[word] + 0.5) / n_clean
        if n >= MIN_TERM_DOCS and len(word) >= 3 and rate / (rate + other) >= 0.9 and n / (n + clean[word]) >= MIN_TERM_SHARE:
            terms[word] = float(np.log(rate / other))
    known = _Words(Lexicon({term: (weight, weight) for term, weight in terms.items()}))
    close = (Counter(), Counter())
    for text, label in docs:
        close[label].update({hit[0] for hit in map(known.__getitem__, set(WORD.findall(text.lower()))) if hit and hit[1]})
        if len(known) > MAX_WORDS_KNOWN:
            known.clear()
    one = 1 / n_toxic
    return {
        term: (weight, max(0.0, float(np.log((close[1][term] / n_toxic + one) / (close[0][term] / n_clean + one * np.exp(-weight))))))
        for term, weight in terms.items()
    }


def features(text: str, words: _Words) -> np.ndarray:
    """Weighed hits of the whole text, in the order of _NAMES."""
    lower = text.lower()
    found = list(map(words.__getitem__, WORD.findall(lower)))
    out = np.zeros(len(_NAMES))
    if not any(found):
        return out
    spans = [m.span() for m in WORD.finditer(lower)]
    terms = set()
    for at, hit in enumerate(found):
        if hit is None:
            continue
        term, edits = hit
        weight = words.lexicon.terms[term][edits]
        start, stop = spans[at]
        around = {lower[a:b] for a, b in spans[max(0, at - WINDOW_WORDS) : at + WINDOW_WORDS + 1]}
        if lower[start - 1 : start] in QUOTES and start and lower[stop : stop + 1] in QUOTES and stop < len(lower):
            out[1] += weight
        elif around & REPORTING:
            out[2] += weight
        else:
            out[0] += weight
            if weight > 1:
                terms.add(term)
    out[3] = out[0] / (len(found) + 20) * 20
    out[4] = len(terms)
    out[:4] = np.log1p(out[:4])
    return out


def fit_weights(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return weights


def fit_toxicity(texts: list[str | None], labels: list[int]) -> tuple[dict[str, tuple[float, float]], np.ndarray]:
    """Lexicon and weights. The terms of one half are tried on the other, so that the weights know what chance terms are worth."""
    docs = [(text or "", int(label)) for text, label in zip(texts, labels)]
    x, y = [], []
    for half in (0, 1):
        words = _Words(Lexicon(learn_terms(docs[half::2])))
        x += [features(text, words) for text, _ in docs[1 - half :: 2]]
        y += [label for _, label in docs[1 - half :: 2]]
    return learn_terms(docs), fit_weights(np.array(x).reshape(-1, len(_NAMES)), np.array(y, float))


def _score(model_sent, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights = model_sent.value
        words = _Words(Lexicon(terms))
        for batch in batches:
            rows = batch.column(0)
            texts = pa.RecordBatch.from_arrays([rows, pc.struct_field(rows, text_col)], names=["row", "text"])
            for part in text_slices(texts, 1):
                scores = []
                for text in part.column(1).to_pylist():
                    z = features(text or "", words) @ weights[:-1] + weights[-1]
                    scores.append(float(1 / (1 + np.exp(-np.clip(z, -30, 30)))))
                    if len(words) > MAX_WORDS_KNOWN:
                        words.clear()
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=["row", "score"])

    return run


def score_toxicity(docs: DataFrame, model: tuple[dict[str, tuple[float, float]], np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` as (row, score): all its columns, and the chance from 0 to 1 that the whole text is toxic.

    Null and empty texts get the score of a text without any hit.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(rows, _score(sent, text_col), f"row {rows.schema['row'].dataType.simpleString()}, score double")


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCS) -> tuple[list[str | None], list[int]]:
    """Texts and labels of at most ``limit`` labelled documents outside the held-out fold, chosen by a hash of the id."""
    chosen = (
        labels.where(~held_out(F.col("doc_id"), 5, 0) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return [r.text for r in rows], [r.toxic for r in rows]


def corpus_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score and decision for every document of the corpus, learned from its labelled documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = fit_toxicity(*training_rows(docs, read_table(spark, base, "labels")))
    return score_toxicity(docs, model).select(
        "row.doc_id", held_out(F.col("row.doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
