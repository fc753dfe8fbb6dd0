"""Readers of the raw formats: round trips through files written in each format."""

from __future__ import annotations

from rankline.operators.features import select_features
from rankline.sources import schemas
from rankline.sources.readers import read_ctr_csv, read_interactions_tsv, read_records, read_sequence_samples_tsv
from tests.compare import rows_of_spark


def test_interactions_tsv_round_trip(spark, base, tmp_path):
    src = spark.read.parquet(f"{base}/ratings.parquet").filter("user IS NOT NULL AND item IS NOT NULL")
    path = str(tmp_path / "ratings_tsv")
    src.select("user", "item", "rating", "ts").write.option("sep", "\t").csv(path)
    got = read_interactions_tsv(spark, path)
    assert rows_of_spark(got) == rows_of_spark(src.select("user", "item"))


def test_ctr_csv_round_trip(spark, base, tmp_path):
    src = spark.read.parquet(f"{base}/ctr_train.parquet")
    path = str(tmp_path / "ctr_csv")
    src.write.option("header", "true").csv(path)
    assert rows_of_spark(read_ctr_csv(spark, path)) == rows_of_spark(src)


def test_sequence_samples_tsv_round_trip(spark, base, tmp_path):
    src = spark.read.parquet(f"{base}/movie_samples.parquet")
    path = str(tmp_path / "samples_tsv")
    src.write.option("sep", "\t").csv(path)
    assert rows_of_spark(read_sequence_samples_tsv(spark, path)) == rows_of_spark(src)


def test_records_json_and_python_literals(spark, tmp_path):
    # made-up review records: JSON, a Python literal with True/None, and an unreadable line
    lines = [
        '{"reviewerID": "A1", "asin": "B001", "overall": 5.0, "unixReviewTime": 100}',
        "{'reviewerID': 'A2', 'asin': 'B002', 'overall': 4.0, 'unixReviewTime': 200, 'verified': True, 'summary': None}",
        "not a record",
    ]
    path = str(tmp_path / "records.json")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = read_records(spark, path, schemas.REVIEWS).collect()
    parsed = sorted((r.reviewerID, r.asin, r.overall, r.unixReviewTime) for r in got if r.reviewerID)
    assert parsed == [("A1", "B001", 5.0, 100), ("A2", "B002", 4.0, 200)]
    assert [r._corrupt_record for r in got if r._corrupt_record] == ["not a record"]
    assert len(read_records(spark, path, schemas.REVIEWS, limit=2).collect()) == 2


def test_select_features_excludes_key_from_prefix(spark, base):
    df = spark.read.parquet(f"{base}/ctr_train.parquet")
    out = select_features(df, "I", "C", label="Label", key="Id")
    assert out.columns == ["Id", *[f"I{i}" for i in range(1, 14)], *[f"C{i}" for i in range(1, 27)], "Label"]
