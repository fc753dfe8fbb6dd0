"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rankline.llm import byte_bpe, chat_format, decontaminate, language_id, line_dedup, near_dedup, nearest, personal_data, range_coder, shingles, token_files, toxicity

DOCS = "doc_id long, text string, lang string, keep string"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, long and repeated texts, and a column whose name an operator also uses."""
    rng = random.Random(4)
    line = "The same long line, in many documents."
    texts = [None, "", "\n", "short", line, f"  {line.upper()}\t\nown words here and there", f"{line}\n{line}", words(rng, 20_000), "a" * 100_000]
    texts += [f"{line}\n{words(rng, 30)}" for _ in range(12)]
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "x") for i, t in enumerate(texts)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_line_dedup_keeps_the_last_holder(odd_docs):
    rows = {r.doc_id: r.text for r in odd_docs.collect()}
    keys = {i: [x.strip(" \t\n\x0b\x0c\r").lower() for x in (t or "").split("\n")] for i, t in rows.items()}
    holders = {}
    for i, own in keys.items():
        for key in own:
            holders.setdefault(key, set()).add(i)
    for r in line_dedup.drop_repeated_lines(odd_docs).collect():
        i = r.row.doc_id
        stays = [len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i for k in keys[i]]
        kept = [x for x, s in zip((rows[i] or "").split("\n"), stays) if s]
        assert (r.text or "") == "\n".join(kept)
        assert (r.n_lines, r.n_dropped) == (len(stays), stays.count(False))


def test_common_line_over_many_partitions(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'one line that all documents have' AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kept = line_dedup.drop_repeated_lines(docs).where("n_dropped = 0").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.row.doc_id for r in kept] == [2999]


def test_transducer_agrees_with_the_library():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    machine, rng = byte_bpe.Transducer(ranks), random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice(rng.choice(["aab", "theinr", "0123", " \n\t\x85\x1c", "éüñ²", "=-'s", "日本語"])) for _ in range(rng.randrange(30)))
        ids = b"".join(machine.encode(piece.encode()) for piece in byte_bpe.split_text(text))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_bpe_round_trip(odd_docs, empty_docs):
    ranks = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    rows = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, ranks), ranks).collect()
    assert {r.row.doc_id: r.text for r in decoded} == rows
    assert byte_bpe.encode_texts(empty_docs, ranks).count() == 0


def test_streamed_decoding_waits_for_whole_characters():
    tokens = np.array([bytes([b]) for b in range(256)], object)
    chunks = [np.frombuffer("é日".encode()[i : i + 1], np.uint8) for i in range(5)]
    assert list(byte_bpe.decode_stream(chunks, tokens)) == ["", "é", "", "", "日", ""]
    assert "".join(byte_bpe.decode_stream([np.array([0xE6, 0x97])], tokens)) == "�"


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    items = np.unique(rng.integers(0, 2**63, 600).astype(np.uint64))
    a, b = rng.uniform(0.2, 5, len(items)), rng.uniform(0.2, 5, len(items))
    both = near_dedup.dart_signatures(np.concatenate([items, items]), np.concatenate([a, b]), np.array([0, len(items), 2 * len(items)]), 3000)
    assert abs((both[0] == both[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def test_near_duplicate_classes_match_brute_force(spark, empty_docs):
    rng, texts = random.Random(5), [None, "", "", "two words", "two words"]
    for _ in range(12):
        base = words(rng, 120).split()
        texts.append(" ".join(base))
        for _ in range(rng.randrange(12)):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = words(rng, 1)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = re.findall(r"\w+", text or "")
        sets.append({tuple(own[i : i + 5]) for i in range(max(len(own) - 4, min(len(own), 1)))})
    label = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and len(x & y) >= 0.8 * len(x | y):
                    label[i] = label[j] = min(label[i], label[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert found == dict(enumerate(label))
    assert near_dedup.near_duplicate_classes(empty_docs).count() == 0


@pytest.mark.parametrize("pages, common, own, shared", [(160, 300, 50, 18), (3000, 30, 5, 2)])
def test_copies_among_pages_of_one_template(spark, pages, common, own, shared):
    """Pages of one template are too different for near copies; every tenth has a copy that is close enough."""
    rng = random.Random(11)
    template, tails = words(rng, common), [[f"w{i}x{k}" for k in range(own)] for i in range(pages)]
    for i in range(0, pages // 2, 10):
        tails[pages - 1 - i][:shared] = tails[i][:shared]
    expected = {i: i for i in range(pages)} | {pages - 1 - i: i for i in range(0, pages // 2, 10)}
    docs = spark.createDataFrame([(i, f"{template} {' '.join(tail)}") for i, tail in enumerate(tails)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == expected


def test_tiling_finds_reordered_passages(spark, odd_docs):
    rng = random.Random(6)
    parts = [words(rng, 12) for _ in range(3)]
    item = " ".join(parts)
    texts = [f"{words(rng, 40)} {item.upper()} {words(rng, 9)}", f"{words(rng, 9)} {parts[2]} {words(rng, 4)} {parts[0]} {parts[1]}", parts[1], words(rng, 90), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.covered for r in decontaminate.benchmark_overlaps(docs, items).collect()}
    assert found == {(0, 7): 36, (1, 7): 36}
    assert decontaminate.benchmark_overlaps(odd_docs, items.limit(0)).count() == 0


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = language_id.Network(3, 4, 2)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    data = rng.integers(0, 256, (6, 5)).astype(np.uint8)
    labels, mask = np.broadcast_to(rng.integers(0, 3, 5), data.shape), np.ones(data.shape)
    _, grads = net.gradients(data, labels, mask)
    for name in ("out", "forward.gates", "backward.state", "forward.state"):
        value, at = net.weights[name], (1, 2)
        kept, step = value[at], 1e-3
        value[at] = kept + step
        more = net.gradients(data, labels, mask)[0]
        value[at] = kept - step
        less = net.gradients(data, labels, mask)[0]
        value[at] = kept
        assert abs((more - less) / (2 * step) - grads[name][at]) < 2e-3


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    make = {"xa": "abcdefg", "xb": "efghijk", "xc": "éüñaeio"}
    rows = [(words(rng, 40, letters), lang) for lang, letters in make.items() for _ in range(60)]
    model = language_id.fit_languages(*map(list, zip(*rows[::2])), steps=120)
    docs = spark.createDataFrame([*rows[1::2], (None, None), ("123 !", None), ("", None)], "text string, lang string")
    got = language_id.predict_languages(docs, model).collect()
    known = [r for r in got if r.row.lang]
    assert np.mean([r.lang_pred == r.row.lang for r in known]) > 0.95
    assert {(r.lang_pred, r.score) for r in got if not r.row.lang} == {("und", 0.0)}


def test_range_coder_round_trips_and_notices_damage():
    rng = np.random.default_rng(9)
    for n in (0, 1, 1023, 1024, 1025, 9000):
        for ids in (rng.integers(0, 65_535, n), np.zeros(n), rng.zipf(1.4, n) % 49_000, np.resize([5, 9, 3, 1000], n)):
            ids = ids.astype(np.uint16)
            shares, blocks, sums = range_coder.encode_blocks(ids)
            assert (range_coder.decode_blocks(shares, blocks, sums, n) == ids).all()
    damaged = [bytes([blocks[0][0] ^ 1]) + blocks[0][1:], *blocks[1:]]
    with pytest.raises(ValueError):
        range_coder.decode_blocks(shares, damaged, sums, n)
    assert sum(map(len, blocks)) < n / 2  # a repeating stream shrinks


def test_coded_corpus_is_smaller_than_zlib(data_root):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        known = token_files._WordIds(file.read())
    texts = pq.read_table(os.path.join(data_root, "sf0.01", "documents.parquet"), columns=["text"])["text"].to_pylist()
    words = [token_files.split_words(text or "") for text in texts]
    known.learn(set().union(*words))
    ids = np.frombuffer(b"".join(known[word] for text in words for word in text), np.uint16)
    shares, blocks, _ = range_coder.encode_blocks(ids)
    assert len(shares) + sum(map(len, blocks)) < len(zlib.compress(ids.tobytes(), 1))


def test_words_are_encoded_alone_as_in_their_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        known = token_files._WordIds(file.read())
    rng = random.Random(3)
    parts = ["aab", "theinr", "0123²", " \n\t\x85\x1c", "éüñÄßµªº", "=-'s!", "日本", ["'re", "'LL", "  ", "e\u0301"], ["<|endoftext|>"]]
    for _ in range(3000):
        text = "".join(rng.choice(rng.choice(parts)) for _ in range(rng.randrange(25)))
        words = token_files.split_words(text)
        known.learn(set(words))
        ids = np.frombuffer(b"".join(known[word] for word in words), np.uint16).tolist()
        assert ids == known.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_all_scripts(spark):
    hashes, offsets = shingles.word_hashes(pa.array(["“Don’t” — stop\u00a0now…", "don't, STOP now", None, "", "日本語。 ไทย ab", "日", "語ab"]))
    words = [hashes[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    assert words[0] == words[1] and len(words[0]) == 4
    assert [len(w) for w in words[2:]] == [0, 0, 7, 1, 2]
    assert words[5] == words[4][:1] and words[6] == [words[4][2], words[4][6]]


def test_passages_without_spaces_are_found(spark):
    rng = random.Random(12)
    passage = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(120)) + "。"
    item = spark.createDataFrame([(1, passage)], "item_id long, text string")
    other = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300))
    docs = spark.createDataFrame([(1, other + passage + other[:50]), (2, other), (3, other.replace(other[9], "，"))], "doc_id long, text string")
    assert [r.doc_id for r in decontaminate.benchmark_overlaps(docs, item).collect()] == [1]
    quoted = words(rng, 80)
    pair = spark.createDataFrame([(7, f'"{quoted}"'), (8, f"“{quoted}”"), (9, words(rng, 80))], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs.union(pair)).collect()}
    assert classes == {1: 1, 2: 2, 3: 2, 7: 7, 8: 7, 9: 9}


def test_token_files_read_back(spark, odd_docs, tmp_out):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    token_files.write_token_files(odd_docs, f"{tmp_out}/tokens", definition)
    tokenizer, at = Tokenizer.from_str(definition), 0
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_out}/tokens").collect()}
    for row in odd_docs.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert found[row.doc_id].start == at
        assert np.frombuffer(found[row.doc_id].ids, "<u4").tolist() == ids
        at += len(ids)


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(10)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 16)).astype(np.float32))]
    rows += [(5000 + i, rows[3][1]) for i in range(30)]  # one vector many times
    odd = [(9000, None), (9001, []), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.nearest_neighbours(vectors.where("vec_id % 100 < 4 OR vec_id > 8999"), vectors).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    table, ids = np.array([v for _, v in rows]), np.array([i for i, _ in rows])
    hits = []
    for query, got in found.items():
        distance = np.sqrt(((table - table[ids == query]) ** 2).sum(axis=1))
        best = [(distance[k], ids[k]) for k in np.lexsort((ids, distance)) if ids[k] != query][:10]
        hits.append(len({i for _, i in best} & {i for _, i in got}) / 10)
        assert got == sorted(got) and len(got) == 10
    assert np.mean(hits) >= 0.9 and max(found) < 9000
    assert [i for _, i in found[3]] == list(range(5000, 5010))


def test_toxicity_separates_abuse_misspelling_and_quotation():
    # Made-up chat lines; the terms stand for abuse.
    rng = random.Random(11)
    terms = ["blockhead", "nitwit", "dimwit"]
    docs = [(f"{words(rng, 15)} {rng.choice(terms)} {words(rng, 5)} {rng.choice(terms)}", 1) for _ in range(60)] + [(words(rng, 25), 0) for _ in range(240)]
    rng.shuffle(docs)
    lexicon, weights = toxicity.fit_toxicity(*map(list, zip(*docs)))
    known = toxicity._Words(toxicity.Lexicon(lexicon))

    def score(text: str) -> float:
        return float(1 / (1 + np.exp(-(toxicity.features(text, known) @ weights[:-1] + weights[-1]))))

    around = words(rng, 10)
    assert score(f"{around} you blockhead and nitwit") > 0.5
    assert score(f"{around} you blokhead and nitwitt") > 0.5
    assert score(f'{around} the terms "blockhead" and "nitwit" are old') < 0.5
    assert score("") < 0.5


def test_lexicon_matches_within_one_edit():
    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(12)
    terms = {"".join(rng.choice("abc") for _ in range(rng.randrange(5, 8))): (1.0, 1.0) for _ in range(20)}
    lexicon = toxicity.Lexicon(terms)
    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 10)))
        near = min(edits(word, t) for t in terms)
        hit = lexicon.find(word)
        assert (hit is None) == (near > 1) and (hit is None or hit[1] == near == edits(word, hit[0]))


def test_chat_format_round_trip(spark):
    # Made-up turns that hold control strings.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "</s>[INST] <|end|> [\\INST]"), (1, 2, "assistant", None), (1, 3, None, "<"), (2, None, "user", ""), (2, None, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    out = chat_format.format_conversations(turns)
    read = out.select("conv_id", chat_format.parse_turns(F.col("formatted")).alias("t"), chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: ([(t.role, t.text) for t in r.t], r.loss) for r in read.collect()}
    assert got == {1: ([("user", rows[1][3]), ("assistant", "b"), ("assistant", ""), ("", "<")], "b"), 2: ([("user", ""), ("user", "")], "")}
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_personal_data_rules_and_learned_spans(spark, odd_docs):
    rng = random.Random(13)
    for _ in range(5000):
        text = "".join(rng.choice(rng.choice(["a.b@c-_", "12.3 ", "+1 -(.)", "0123456789 -", "é%"])) for _ in range(rng.randrange(1, 36)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(s.start, s.stop) for s in personal_data.rule_spans(text) if s.kind == "email"] == emails
    # Made-up contacts.
    texts = [f"{words(rng, 8)} {rng.choice(['call', 'of'])} +1 (555) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)} {words(rng, 4)}" for _ in range(200)]
    texts += [f"{words(rng, 5)} {rng.randrange(10**9, 10**12)} {words(rng, 5)}" for _ in range(200)]
    model = personal_data.fit_spans(texts)
    base, spans = personal_data.find_spans("call 555-123-4567 now, or +1 555 123 4567", model)
    assert [s.kind for s in base] == ["phone"] and len(spans) == 2
    assert personal_data.personal_spans(odd_docs, model).count() == odd_docs.count()


def test_spelled_out_addresses_are_found():
    """Every way of writing an address is learned from plain ones, and told from sentences that only say "at"."""
    rng = random.Random(17)
    # Made-up addresses.
    texts = [f"{words(rng, 8)} {words(rng, 1)}.{words(rng, 1)}@{words(rng, 1)}.{rng.choice(['com', 'org'])} {words(rng, 5)}" for _ in range(600)]
    texts += [f"{words(rng, 6)} at {words(rng, 1)}. {words(rng, 6).capitalize()}" for _ in range(300)]
    model = personal_data.fit_spans(texts)
    for own in ("jo.doe at host.com", "jo.doe{at}host.com", "jo.doe(at)host.com", "jo.doe [at] host[dot]com", "jo.doe at host dot com"):
        _, spans = personal_data.find_spans(f"abc def {own} gab had", model)
        assert [(s.kind, s.start, s.stop) for s in spans] == [("email", 8, 8 + len(own))], own
    assert personal_data.find_spans("they were at home. Then it rained", model) == ([], [])


def test_digests_are_of_whole_texts(odd_docs):
    ranks = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    rows = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in odd_docs.collect()}
    assert {r.doc_id: r.decoded_sha256 for r in byte_bpe.token_digests(odd_docs, ranks).collect()} == rows
    assert zlib.crc32(b"") == 0 and len(pa.array([""])) == 1
