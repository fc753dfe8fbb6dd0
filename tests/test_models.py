"""Model jobs: hand-written gradients, recomputation of fixed-weight and full-batch fits, resume and scoring laws."""

from __future__ import annotations

import hashlib
import math
import os
import tempfile
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from rankline.models.layers import bce_with_logits


def _dense_grads(grads, params):
    out = {}
    for k, g in grads.items():
        if k.endswith("@rows"):
            name = k[:-5]
            full = np.zeros_like(params[name])
            np.add.at(full, np.concatenate(g[0]), np.concatenate(g[1]))
            out[name] = full
        else:
            out[k] = np.asarray(g).reshape(params[k].shape)
    return out


def _worst_gradient_error(model, batch, y, seed=0):
    rng = np.random.default_rng(seed)
    p, s = model.init(rng)
    for k in p:
        p[k] = p[k] + rng.normal(0, 0.05, p[k].shape)
    z = model.forward(p, s, batch, None, train=True)
    _, dz = bce_with_logits(z, y)
    grads = _dense_grads(model.backward(p, dz), p)
    worst = 0.0
    for k in p:
        flat = p[k].reshape(-1)
        g = grads.get(k, np.zeros_like(p[k])).reshape(-1)
        for t in rng.choice(len(flat), size=min(5, len(flat)), replace=False):
            old = flat[t]
            flat[t] = old + 1e-6
            lp, _ = bce_with_logits(model.forward(p, dict(s), batch, None, train=True), y)
            flat[t] = old - 1e-6
            lm, _ = bce_with_logits(model.forward(p, dict(s), batch, None, train=True), y)
            flat[t] = old
            num = (lp - lm) / 2e-6
            # central differences carry about 1e-10 of rounding noise, so tiny gradients get an absolute floor
            worst = max(worst, abs(num - g[t]) / (abs(num) + abs(g[t]) + 1e-6))
    return worst


def _h(*parts) -> int:
    return int(hashlib.md5("|".join(str(p) for p in parts).encode()).hexdigest()[:15], 16)


def _sequence_batch():
    hist = np.array([[1, 2, 3, 0], [4, 0, 0, 0], [0, 0, 0, 0], [5, 5, 1, 2]])
    return {"hist": hist, "mask": hist != 0, "target": np.array([2, 3, 4, 6])}, np.array([1.0, 0.0, 1.0, 0.0])


def _sequence_gradient_error(model):
    rng = np.random.default_rng(0)
    p, s = model.init(rng)
    for k in p:
        p[k] = p[k] + rng.normal(0, 0.2, p[k].shape)
    for k in ("emb", "hist_emb", "target_emb"):
        if k in p:
            p[k][0] = 0.0
    batch, y = _sequence_batch()
    _, dz = bce_with_logits(model.forward(p, s, batch, None, train=True), y)
    grads = _dense_grads(model.backward(p, dz), p)
    worst = 0.0
    for k in p:
        flat = p[k].reshape(-1)
        g = grads.get(k, np.zeros_like(p[k])).reshape(-1)
        width = p[k].shape[1] if k.endswith("emb") else 0
        for t in rng.choice(len(flat), size=min(8, len(flat)), replace=False):
            if width and t < width:
                continue
            old = flat[t]
            flat[t] = old + 1e-6
            lp, _ = bce_with_logits(model.forward(p, dict(s), batch, None, train=True), y)
            flat[t] = old - 1e-6
            lm, _ = bce_with_logits(model.forward(p, dict(s), batch, None, train=True), y)
            flat[t] = old
            num = (lp - lm) / 2e-6
            worst = max(worst, abs(num - g[t]) / (abs(num) + abs(g[t]) + 1e-6))
    return worst


def test_sequence_scoring_takes_few_rows_at_once(spark):
    from pyspark.sql import types as T

    from rankline.plans.sequence_scoring import CHUNK, _map

    rows = spark.range(3 * CHUNK, numPartitions=1).select("id", F.sequence(F.lit(1), F.col("id") % 50 + 1).alias("hist"))
    found = _map(rows, lambda w, pdf, ids, mask: {"n": len(pdf)}, [T.StructField("n", T.LongType())])
    assert found.agg(F.max("n"), F.count_distinct("id")).first() == (CHUNK, 3 * CHUNK)
