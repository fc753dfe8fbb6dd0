"""Lexical search, token counts and spelling variants against brute force and the tokenizers library, on small rows made here."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rankline.llm import lexical_search, spelling_variants, token_counts

DOCS = "doc_id long, text string, m long, bag string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, long and repeated texts, and columns whose names the operators also use."""
    rng = random.Random(5)
    syllables = ["ka", "lo", "mi", "ré", "stu", "Ñ", "A", "ß", "7"]

    def words(n: int) -> str:
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5))) for _ in range(n))

    texts = [None, "", " \n", words(30_000), "x" * 50_000, "日本語の文。 kalomi", "<|endoftext|>kalomi  <|endoftext|>", "it's we'll \n\n  x"]
    texts += [words(rng.randrange(1, 40)) for _ in range(150)]
    texts += [texts[20]] * 40 + [texts[21]] * 15 + [texts[22] + "!"] * 3
    return spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], DOCS).repartition(6)


@pytest.fixture(scope="module")
def empty_docs(spark):
    return spark.createDataFrame([], DOCS)


def brute_search(docs: dict[int, str | None], items: dict[int, str | None], top: int) -> set[tuple]:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    bags = {i: Counter(pattern.findall((t or "").translate(lower))) for i, t in docs.items()}
    n_docs, length = sum(1 for b in bags.values() if b), sum(b.total() for b in bags.values())
    df = Counter(term for b in bags.values() for term in b)
    out = set()
    for item, text in items.items():
        terms = set(pattern.findall((text or "").translate(lower)))
        scores = []
        for doc, bag in bags.items():
            m = 10 + 90 * bag.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms if bag[t])
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


def test_search_equals_brute_force(spark, odd_docs, monkeypatch):
    docs = {r.doc_id: r.text for r in odd_docs.collect()}
    items = {k: docs[k] for k in (0, 1, 5, 6, 7, 20, 21, 22, 40, 41, 42)} | {900: "kalo mika RÉ ré", 901: "nothing shared here"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    table = table.union(table.limit(3)).union(spark.createDataFrame([(None, "kalo")], table.schema))
    expected = brute_search(docs, items, 10)
    assert {tuple(r) for r in lexical_search.search_items(odd_docs, table).collect()} == expected
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 40)  # several passes
    monkeypatch.setattr(lexical_search, "CELLS", 50)
    assert {tuple(r) for r in lexical_search.search_items(odd_docs, table).collect()} == expected


def test_search_without_rows(spark, odd_docs, empty_docs):
    items = spark.createDataFrame([(1, "kalo")], "item_id long, text string")
    assert lexical_search.search_items(empty_docs, items).count() == 0
    assert lexical_search.search_items(odd_docs, items.limit(0)).count() == 0


def test_class_scores_in_slices(monkeypatch):
    args = [np.array(x) for x in ([0, 0, 1], [0, 1, 1], [2, 1, 3], [10, 20], [5, 7], [0, 2, 4], [0, 1, 1, 2])]
    whole = lexical_search.class_scores(*args, 3)
    monkeypatch.setattr(lexical_search, "CELLS", 1)
    assert (lexical_search.class_scores(*args, 3) == whole).all() and (whole > 0).sum() == 5


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def test_prefix_counts_equal_the_library(definition, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_PIECES", 50)
    library = pytest.importorskip("tokenizers").Tokenizer.from_str(definition)
    counter, rng = token_counts.PrefixCounter(definition), random.Random(1)
    parts = ["aab", "theinr", "0123", " \n\t\x85\x1c\u3000", "éüñ²", "=-'s", "日本語", ["'re", "'ll", "  "], ["<|endoftext|>", "<|endof"]]
    for _ in range(1500):
        text = "".join(rng.choice(rng.choice(parts)) for _ in range(rng.randrange(25)))
        expected = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        steps = counter.steps(text)
        assert np.append(0, np.cumsum(steps)).tolist() == expected
        for budget in (0, 1, 5):
            assert token_counts.longest_prefix(steps, budget) == max(n for n, count in enumerate(expected) if count <= budget)


def test_token_counts_of_odd_texts(odd_docs, empty_docs, definition):
    library = pytest.importorskip("tokenizers").Tokenizer.from_str(definition)
    counted = token_counts.prefix_token_counts(odd_docs, definition)
    rows = counted.select("row.doc_id", "n_tokens", token_counts.prefix_within(counted.steps, 5).alias("fits")).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert all(len(library.encode(texts[r.doc_id][: r.fits], add_special_tokens=False).ids) <= 5 for r in rows)
    assert token_counts.prefix_token_counts(empty_docs, definition).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_forms(counts: dict[str, int]) -> set[tuple]:
    found = {w: sorted((-counts[x], x) for x in counts if near(w, x)) for w in counts}
    form = {w: x[0][1] if x and -x[0][0] >= 2 * counts[w] else None for w, x in found.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, n, len(found[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize("tile", [1024, 7])
def test_forms_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling_variants, "TILE_WORDS", tile)
    monkeypatch.setattr(spelling_variants, "MATRIX_WORDS", 3 * tile)
    rng = random.Random(9)
    words = {"".join(rng.choice("abñ") for _ in range(rng.randrange(5, 9))) for _ in range(900)}
    words |= {"commonly" + "".join(rng.choice("xyz") for _ in range(4)) for _ in range(60)}  # many words with one first half
    counts = {w: int(rng.paretovariate(0.6)) + 3 for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling_variants.word_forms(table).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert {tuple(r) for r in got} == brute_forms(counts) and len(got) == len(counts)


def test_vocabulary_of_odd_texts(odd_docs, empty_docs, monkeypatch):
    monkeypatch.setattr(spelling_variants, "HELD_WORDS", 10)
    monkeypatch.setattr(spelling_variants, "PIECE_CHARS", 100)
    counts: Counter[str] = Counter()
    for r in odd_docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            check = zlib.crc32(f"{r.doc_id}:{run}".encode())
            counts[run if check % 97 else run[: check % len(run)] + run[check % len(run) + 1 :]] += 1
    expected = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {r.word: r.n for r in spelling_variants.vocabulary(odd_docs).collect()} == expected and expected
    assert spelling_variants.word_forms(spelling_variants.vocabulary(empty_docs)).count() == 0
