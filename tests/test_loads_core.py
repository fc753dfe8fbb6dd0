"""Loading raw deliveries, the dense core of the review log, and recommendations from the whole catalog."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from rankline.plans import loads, recommend, reviews
from rankline.plans.sql import reference_sql
from rankline.sources import readers, schemas
from tests.compare import assert_same, duck


@pytest.mark.parametrize(
    "job, sql",
    [
        (recommend.recommend_unseen, "recommend_unseen"),
    ],
)
def test_matches_reference_sql(spark, base, job, sql):
    assert_same(job(spark, base), duck(base), reference_sql(sql))


def test_five_core_by_peeling(spark, base):
    valid = readers.valid_reviews(spark.read.parquet(f"{base}/reviews.parquet")).select("reviewerID", "asin").collect()
    n_reviews = Counter(map(tuple, valid))
    for k in (3, 5):
        core = set(n_reviews)
        while True:
            users, items = Counter(u for u, _ in core), Counter(i for _, i in core)
            kept = {(u, i) for u, i in core if users[u] >= k and items[i] >= k}
            if kept == core:
                break
            core = kept
        want = sorted((u, i, n_reviews[u, i], users[u], items[i]) for u, i in core)
        assert sorted(map(tuple, reviews.five_core(spark, base, k=k).collect())) == want


def test_catalog_blocks_change_nothing(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "user long, user_vec array<double>")
    items = spark.createDataFrame([(i, [float(i % 4), float(i % 3)]) for i in range(20)], "item long, item_vec array<double>")
    seen = spark.createDataFrame([(1, 3), (1, 7)] + [(3, i) for i in range(18)], "user long, item long")
    one, many = (
        sorted(map(tuple, recommend.top_unseen_items(users, items, seen, [1.0, 1.0], 0.0, 4, size).collect())) for size in (100, 3)
    )
    assert one == many
    assert [r[2] for r in one if r[0] == 1] == [11, 15, 19, 2]  # ties go to the smaller item
    assert [r[2] for r in one if r[0] == 3] == [19, 18]  # only two are unseen


def test_feedback_files_keep_line_numbers_when_divided(spark, tmp_path):
    lines = ["(1, 5)\t7\t8", "(2,5\t7", "( 3 ,6)\t9\t \r", ""] + [f"({n},1)\t2" for n in range(4, 300)]
    (tmp_path / "lists").write_text("\n".join(lines) + "\n", newline="")
    (tmp_path / "ratings").write_text("1\t2\t5\t99\n1\t2\t5\t99\n3\tx\t\t\n4\t5\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    results = []
    for size in (old, "200b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            out = str(tmp_path / f"out-{size}")
            results.append(loads.load_feedback(spark, str(tmp_path / "ratings"), str(tmp_path / "lists"), out).collect())
            bad = {(r.source, r.line_no, r.line) for r in spark.read.parquet(f"{out}/quarantine").collect()}
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        assert bad == {("train", None, "3\tx\t\t"), ("test", 1, "(2,5\t7"), ("test", 3, "")}
    first, second = (Counter(map(tuple, rows)) for rows in results)
    assert first == second
    assert first["train", None, None, 1, 2, 1] == 2 and first["test", 0, 1, 1, 7, 0] == 1
    assert {r.line_no: r.user for r in results[0] if r.pos == 0} == {0: 1, 2: 3, **{n: n for n in range(4, 300)}}


def test_review_literals_come_back_whole(spark, tmp_path):
    # Made-up reviews with characters that need escapes.
    texts = ["it's \"fine\"", "a\\b\nc\td", "  lead", "", "naïve 😀   end", "None", "{'x': 1}"]
    lines = [repr({"reviewText": t, "reviewerID": f"R{n}", "helpful": [n, None], "summary": None, "overall": 4.0}) for n, t in enumerate(texts)]
    lines += ["{'reviewerID': 'R9', 'overall': nan}", "__import__('os').getcwd()", "{'reviewerID': ", "[1]"]
    (tmp_path / "reviews").write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = {r.reviewerID: r for r in loads.load_review_records(spark, str(tmp_path / "reviews"), str(tmp_path / "out")).collect()}
    assert [got[f"R{n}"].reviewText for n in range(len(texts))] == texts
    assert got["R3"].helpful == [3, None] and got["R3"].summary is None and got["R9"].overall is None
    assert {r.line for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()} == set(lines[-3:])


def test_click_files_by_header_name(spark, tmp_path):
    names = [n for n in schemas.CTR_TRAIN.names if n not in ("Id", "Label")]
    values = {"I1": "1.5", "I2": "NaN", "C1": "00012345", "C2": "1234e567", "C3": '"a,""b"" "'}
    row = [values.get(n, "") for n in names]
    train = tmp_path / "train"
    train.write_text(",".join([*names, "Label", "Id"]) + "\n" + ",".join([*row, "1", "7"]) + "\n" + ",".join([*row, "yes", "8"]) + "\n")
    test = tmp_path / "test"
    test.write_text(",".join(["Id", *names]) + "\n" + ",".join(["9", *row]) + "\n")
    got = {r.Id: r for r in loads.load_click_logs(spark, str(train), str(test), str(tmp_path / "out")).collect()}
    assert set(got) == {7, 9} and (got[7].Label, got[9].Label) == (1, None)
    for r in got.values():
        assert (r.I1, r.I2, r.I3, r.C1, r.C2, r.C3, r.C4) == (1.5, None, None, "00012345", "1234e567", 'a,"b" ', None)
    assert [r.line[-5:] for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == ["yes,8"]
    test.write_text("Id,I1\n9,1\n")
    with pytest.raises(ValueError, match="no column I2"):
        loads.load_click_logs(spark, str(train), str(test))


def test_pruned_search_equals_full_scan():
    rng = np.random.default_rng(4)
    items = np.sort(rng.choice(10_000, 5000, replace=False))
    vectors = rng.normal(size=(5000, 8)) * rng.lognormal(0, 1, (5000, 1))
    vectors[1:40] = vectors[0]  # ties
    users = np.concatenate([rng.normal(size=(30, 8)), np.zeros((1, 8))])
    seen = [None, items[:60], items, *(rng.choice(items, 50, replace=False) for _ in range(28))]
    scores, chosen, computed = recommend.best_items(users, seen, items, vectors, 10)
    full = sum(users[:, j, None] * vectors[None, :, j] for j in range(8))
    for row, own in enumerate(seen):
        left = np.isin(items, [] if own is None else own, invert=True)
        best = np.lexsort((items[left], -full[row, left]))[:10]
        assert chosen[row][: len(best)].tolist() == items[left][best].tolist()
        assert (scores[row] > -np.inf).sum() == len(best)
    assert computed < full.size / 3


def test_movie_samples_from_text(spark, tmp_path):
    lines = ["1\t2\t25.0\t5, 6,0,5,0\t3\t9\t4\t1", "2\t1\tNaN\t\t0\t9\t\t0", "3\t1\t\t7,x\t1\t9\t4\t1", "4\t1\t18\t7\t1\t9\t4", "", "5\t1\t18\t7\t1\t9.5\t4\t1"]
    (tmp_path / "samples.tsv").write_text("\n".join(lines) + "\n")
    rows = loads.load_movie_samples(spark, str(tmp_path / "samples.tsv"), str(tmp_path / "out")).orderBy("user_id").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 25.0, [5, 6, 5], 3, 9, 4, 1), (2, 1, None, [], 0, 9, None, 0)]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted(r.line for r in bad) == sorted(lines[2:])
