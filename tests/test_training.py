"""Training over a parameter table against the same rule with all parameters in one place."""

from __future__ import annotations

import threading
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from rankline.models.layers import Adam, bce_with_logits
from rankline.models.training import FitSettings, TableModel, run_epochs
from rankline.plans.ctr import prepared_clicks
from rankline.session import FREE_SHUFFLES, discard_scratch, shuffles_freed
from rankline.sources.schemas import DENSE, SPARSE

SETTINGS = FitSettings(batch_size=8, local_steps=3, lr=0.01)
N_IDS = 30


def click_rows(rng, n):
    return [(k, int(rng.integers(2)), rng.random(13).tolist(), rng.integers(0, N_IDS, 26).tolist()) for k in range(n)], "id long, label int, dense array<double>, sparse array<long>"


def pair_rows(rng, n):
    return [(k, int(rng.integers(2)), int(rng.integers(N_IDS)), int(rng.integers(N_IDS))) for k in range(n)], "id long, label int, user long, item long"


def central(fit: TableModel, frame, order: dict[int, int], epochs: int):
    """All tables whole: each group starts from the same parameters; changes are averaged over the groups that used them."""
    layout, model, settings = fit.layout, fit.model, fit.settings
    n = len(layout.spaces)
    params = {k: v for k, v in layout.start.items() if not k.startswith("state ") and k not in ("steps", "rows", "loss")}
    for space, (_, tables) in enumerate(layout.spaces):
        first, at = layout.first_vectors(np.arange(N_IDS) * n + space), 0
        for name, width in tables:
            params[name] = first[:, at : at + width]
            at += width
    state = {k[6:]: v for k, v in layout.start.items() if k.startswith("state ")}
    opt = {f"{k}.{m}": np.zeros_like(v) for k, v in params.items() for m in "mv"}
    steps, groups = 0.0, -(-len(frame) // (settings.batch_size * settings.local_steps))
    tables = {name: fields for fields, own in layout.spaces for name, _ in own}
    for epoch in range(1, epochs + 1):
        key = {i: order[epoch][i] for i in frame["id"]}
        ends = []
        for g in range(groups):
            part = frame[[key[i] % groups == g for i in frame["id"]]]
            if not len(part):
                continue
            part = part.iloc[np.argsort([key[i] for i in part["id"]])]
            p, s, o = ({k: v.copy() for k, v in x.items()} for x in (params, state, opt))
            o["t"] = steps
            for at in range(0, len(part), settings.batch_size):
                rows = part.iloc[at : at + settings.batch_size]
                _, slope = bce_with_logits(model.forward(p, s, fit.batch(rows), None, train=True), rows["label"].to_numpy(float))
                Adam(settings.lr).step(p, model.backward(p, slope), o)
            inputs = fit.batch(part)
            used = {name: np.isin(np.arange(N_IDS), np.concatenate([inputs[f].ravel() for f in fields])) for name, fields in tables.items()}
            ends.append((p, s, o, used))

        def merged(name, old, pick):
            table = name.rsplit(".", 1)[0] if name.endswith((".m", ".v")) else name
            if table not in tables:
                return old + np.mean([pick(e)[name] - old for e in ends], axis=0)
            hits = np.sum([e[3][table] for e in ends], axis=0)
            return old + np.sum([pick(e)[name] - old for e in ends], axis=0) / np.maximum(hits, 1)[:, None]

        params, state, opt, steps = (
            {k: merged(k, v, lambda e: e[0]) for k, v in params.items()}, {k: merged(k, v, lambda e: e[1]) for k, v in state.items()},
            {k: merged(k, v, lambda e: e[2]) for k, v in opt.items()}, float(np.mean([e[2]["t"] for e in ends])),
        )
    return params, state


def test_only_own_scratch_folders_are_deleted(spark, tmp_path):
    with pytest.raises(ValueError):
        discard_scratch(spark, str(tmp_path))
    assert tmp_path.exists()


def test_clicks_in_one_file_are_prepared_by_all_cores(spark, tmp_path):
    values = [F.col("Id").cast("double").alias(c) for c in DENSE] + [F.col("Id").cast("string").alias(c) for c in SPARSE]
    rows = spark.range(0, 400, 1, 1).select(F.col("id").alias("Id"), (F.col("id") % 2).cast("int").alias("Label"))
    rows.select("Id", "Label", *values).write.parquet(f"{tmp_path}/ctr_train.parquet")
    prepared, _ = prepared_clicks(spark, str(tmp_path), with_test=False)
    assert prepared.select(F.spark_partition_id()).distinct().count() >= spark.sparkContext.defaultParallelism


def test_shuffle_files_end_with_their_query(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> int:
        return sum(block.isShuffle() for block in (blocks.getAllBlocks().apply(k) for k in range(blocks.getAllBlocks().size())))

    before, setting = shuffled(), spark.conf.get(FREE_SHUFFLES)
    with shuffles_freed(spark):
        assert spark.range(1000).repartition(3, "id").groupBy((F.col("id") % 7).alias("k")).count().count() == 7
    assert shuffled() <= before and spark.conf.get(FREE_SHUFFLES) == setting


def test_an_epoch_is_reported_while_the_next_one_trains(spark):
    begun = threading.Event()

    def train(fit, epoch):
        assert epoch == 1 or begun.wait(30)
        return fit + epoch

    def report(fit, epoch):
        begun.set()
        return epoch, fit

    assert run_epochs(spark, 0, range(1, 4), train, report) == [(1, 1), (2, 3), (3, 6)]
