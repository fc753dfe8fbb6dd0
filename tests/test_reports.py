"""Summary reports against plain Python over the same rows."""

from __future__ import annotations

import math

import pytest

from rankline.plans import reports


def test_batch_auc_by_pairs(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = sorted((r.Id, r.Label, r.I5) for r in spark.read.parquet(f"{base}/ctr_train.parquet").select("Id", "Label", "I5").collect())
    aucs, skipped = [], 0
    for at in range(0, len(rows), 16):
        values = [(label, 0.0 if x is None or math.isnan(x) else x) for _, label, x in rows[at : at + 16]]
        pairs = [(p > n) + (p == n) / 2 for a, p in values for b, n in values if a and not b]
        if pairs:
            aucs.append(sum(pairs) / len(pairs))
        else:
            skipped += 1
    got = {r.field: r for r in reports.batch_auc(spark, base).collect()}
    assert len(got) == 13 and (got["I5"].n_batches, got["I5"].n_skipped) == (len(aucs), skipped)
    assert got["I5"].batch_auc == pytest.approx(sum(aucs) / len(aucs))


def test_unseen_values_by_sets(spark, base):
    train, test = (spark.read.parquet(f"{base}/{t}.parquet").toPandas() for t in ("ctr_train", "ctr_test"))
    got = {r.field: r for r in reports.unseen_report(spark, base).collect()}
    assert len(got) == 39
    for field, row in got.items():
        assert row.null_share_train == pytest.approx(train[field].isna().mean())
        assert row.null_share_test == pytest.approx(test[field].isna().mean())
        known = test[field].dropna()
        if field[0] == "C":
            new = ~known.isin(set(train[field].dropna()))
            assert row.n_unseen == known[new].nunique()
        else:
            new = (known < train[field].min()) | (known > train[field].max())
            assert row.n_unseen is None
        assert row.outside_share == pytest.approx(new.sum() / len(test))
