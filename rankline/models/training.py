"""Distributed fitting and scoring of the NumPy models on Spark.

All parameters of a model are rows ``(key, values)`` of one table that stays on the executors. ``values`` holds
a vector and its two Adam moments. An embedding's key comes from its id; the dense layers, cut into vectors of
the same width, have negative keys. One epoch takes these steps, whatever the size of the data:

1. Rows are dealt by a seeded hash into groups of ``local_steps`` mini-batches.
2. Each group goes through its mini-batches with Adam, on its own. The groups of one task share a copy of the
   vectors that their rows name, so that copies don't grow with the number of groups.
3. Every parameter moves by the mean of its changes in the groups that used it. The sums are made on the
   executors, first in each task, and the next version of the table is written, which is also the epoch's checkpoint.

Groups, their order and their dropout depend on the rows' keys, the seed and the epoch alone. So the number of
partitions or executors changes no result beyond rounding, and a resumed fit goes on as if it had never stopped.
The driver and the broadcasts only see the dense layers, whose size the model fixes.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankline.functions.hashing import HASH_BITS, seeded_hash
from rankline.models.layers import Adam, bce_with_logits, sigmoid
from rankline.operators.metrics import bce_terms, roc_auc
from rankline.session import materialize, ship_package, shuffles_freed

BatchFn = Callable[[pd.DataFrame], dict]

INIT_RANGE = 0.017  # uniform values of this range have a standard deviation of 0.01
SCORE_ROWS = 4096, 32768  # least and most rows that are scored together
SCORE_BATCH = 512
TASKS = 2, 4096  # groups are shared out to about so many tasks a core, and to no more than the second number in all
MOST_GROUPS = 32  # groups of one task, which bounds the vectors that it holds
CHANGED_ROWS = 65536  # changes that a task hands over at once
VECTORS = -1  # stands for a group's number where a row is a vector
PARAMETERS = "key long, values array<double>"
CHANGES = "key long, source int, values array<double>, weight double"


@dataclass(frozen=True)
class FitSettings:
    """Training settings; a group of rows trains alone for ``local_steps`` mini-batches of ``batch_size`` rows."""

    epochs: int = 10
    batch_size: int = 16
    lr: float = 0.001
    seed: int = 42
    local_steps: int = 512


@dataclass
class FitState:
    """Parameters and frozen statistics of a model that one machine holds."""

    params: dict
    state: dict
    opt: dict = field(default_factory=dict)


class ParameterLayout:
    """How a model's parameters lie in the table.

    ``model.SPACES`` lists (input fields, embedding tables) whose ids are the same. The vectors that an id has in
    the tables of its space stand side by side. Key ``id * spaces + space`` belongs to an embedding.
    """

    def __init__(self, model, seed: int):
        layers, state = model.init(np.random.default_rng(seed))
        self.seed = seed
        self.spaces = [(fields, [(t, layers.pop(t).shape[1]) for t in tables if t in layers]) for fields, tables in model.SPACES]
        self.width = max(sum(width for _, width in tables) for _, tables in self.spaces)
        # Running figures take part like parameters without moments.
        self.start = layers | {f"state {k}": v for k, v in state.items()} | {k: np.zeros(1) for k in ("steps", "rows", "loss")}
        self.shapes = {k: v.shape for k, v in self.start.items()}

    def first_vectors(self, keys: np.ndarray) -> np.ndarray:
        """The values that embeddings start with, by their keys alone."""
        numbers = (keys[:, None] * self.width + np.arange(self.width)).astype(np.uint64) + np.uint64(self.seed * 0x9E3779B97F4A7C15 % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
            numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(factor)
        values = (numbers >> np.uint64(11)).astype(float) / 2.0**52 - 1
        return np.concatenate([values * INIT_RANGE, np.zeros((len(keys), 2 * self.width))], axis=1)

    def rows_of(self, layers: dict[str, np.ndarray]) -> np.ndarray:
        """Dense parameters one after another in rows of the table's width, with zeros at the end."""
        flat = np.concatenate([np.ravel(layers[k]) for k in self.shapes])
        return np.pad(flat, (0, -len(flat) % self.width)).reshape(-1, self.width)

    def layers_of(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        flat, at, out = rows.ravel(), 0, {}
        for name, shape in self.shapes.items():
            size = int(np.prod(shape))
            out[name] = flat[at : at + size].reshape(shape).copy()
            at += size
        return out

    def keys(self, df: DataFrame) -> Column:
        """The keys of all vectors that a row names; they may repeat, and are null where an id is."""
        single, lists = [], []
        for space, (fields, _) in enumerate(self.spaces):
            for name in fields:
                if not isinstance(df.schema[name].dataType, T.ArrayType):
                    single.append(F.col(name).cast("long") * len(self.spaces) + space)
                elif len(self.spaces) == 1:
                    lists.append(F.col(name).cast("array<long>"))
                else:
                    lists.append(F.transform(name, lambda x, space=space: x.cast("long") * len(self.spaces) + space))
        return F.concat(*([F.array(*single)] if single else []), *lists)


@dataclass
class TableModel:
    """A model whose parameters are the table at ``path``; without a path they have their first values.

    ``model`` describes the layers; its own embedding tables stay as small as its class allows.
    """

    model: object
    batch: BatchFn
    settings: FitSettings = FitSettings()
    path: str | None = None

    def __post_init__(self):
        self.layout = ParameterLayout(self.model, self.settings.seed)
        self._dense = None

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PARAMETERS).parquet(self.path) if self.path else spark.createDataFrame([], PARAMETERS)

    def dense(self, spark: SparkSession) -> tuple[dict, dict, dict]:
        """Dense parameters and both their moments; read once."""
        layout = self.layout
        if not self.path:
            zeros = {k: np.zeros(v.shape) for k, v in layout.start.items()}
            return layout.start, zeros, zeros
        if self._dense is None:
            rows = self.table(spark).where("key < 0").toPandas().sort_values("key", ascending=False)
            values = np.stack(rows["values"].to_numpy())
            self._dense = tuple(layout.layers_of(values[:, k * layout.width : (k + 1) * layout.width]) for k in range(3))
        return self._dense

    def training_loss(self, spark: SparkSession) -> float:
        """Mean loss of the last epoch's mini-batches."""
        layers = self.dense(spark)[0]
        return float(layers["loss"][0] / max(layers["rows"][0], 1e-9))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_dense": None}


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each group, from rows sorted by ``group``."""
    last, held = None, []
    for batch in batches:
        groups = batch.column(batch.schema.get_field_index("group")).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        for start, stop in zip(edges, edges[1:]):
            if start == stop:
                continue
            if held and groups[start] != last:
                yield last, pa.Table.from_batches(held)
                held = []
            last = int(groups[start])
            held.append(batch.slice(start, stop - start))
    if held:
        yield last, pa.Table.from_batches(held)


class _Vectors:
    """The vectors that came for the groups of one task, by key."""

    def __init__(self, table: pa.Table | None, width: int):
        self.keys, self.values = np.empty(0, np.int64), np.empty((0, width))
        if table is not None:
            keys = table["key"].to_numpy()
            order = np.argsort(keys)
            self.keys, self.values = keys[order], table["values"].combine_chunks().flatten().to_numpy().reshape(-1, width)[order]

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ``keys`` have a vector, and these vectors."""
        places = np.searchsorted(self.keys, keys)
        found = np.flatnonzero(np.append(self.keys, -1)[places] == keys)
        return found, self.values[places[found]]


def _groups(batches: Iterator[pa.RecordBatch], fit: TableModel, parts: int = 3) -> Iterator[tuple[int, pa.Table, _Group]]:
    """Number, rows and model inputs of each group of one task, whose vectors come first.

    ``parts`` is 3 if the vectors came with their moments, else 1.
    """
    vectors = _Vectors(None, parts * fit.layout.width)
    for number, table in _by_group(batches):
        if number == VECTORS:
            vectors = _Vectors(table, parts * fit.layout.width)
        else:
            yield number, table, _Group(table, fit, vectors)


class _Group:
    """One group's rows as model inputs, whose ids point into the vectors that they name."""

    def __init__(self, table: pa.Table, fit: TableModel, vectors: _Vectors):
        layout = self.layout = fit.layout
        self.rows = table.drop_columns(["group", "key", "values"]).to_pandas()
        n, named = len(layout.spaces), [np.empty(0, np.int64)]
        for space, (fields, _) in enumerate(layout.spaces):
            for name in fields:
                ids = table[name]
                ids = pc.list_flatten(ids) if pa.types.is_list(ids.type) else ids
                named.append(np.unique(ids.drop_null().to_numpy()).astype(np.int64) * n + space)
        self.keys = np.unique(np.concatenate(named))
        self.values, fresh = np.empty((len(self.keys), vectors.values.shape[1])), np.ones(len(self.keys), bool)
        found, values = vectors.of(self.keys)
        self.values[found], fresh[found] = values, False
        self.values[fresh] = layout.first_vectors(self.keys[fresh])[:, : self.values.shape[1]]
        self.inputs = fit.batch(self.rows)
        self.places = []
        for space, (fields, _) in enumerate(layout.spaces):
            places = np.flatnonzero(self.keys % n == space)
            self.places.append(places)
            for name in fields:
                # Padding has no vector of its own; the models leave it out by their masks.
                self.inputs[name] = np.minimum(np.searchsorted(self.keys[places] // n, self.inputs[name]), max(len(places) - 1, 0))

    def tables(self, part: int = 0) -> dict[str, np.ndarray]:
        """Embedding tables of the named vectors (part 0) or of their moments (1 and 2)."""
        out, width = {}, self.layout.width
        for places, (_, tables) in zip(self.places, self.layout.spaces):
            at = part * width
            for name, size in tables:
                out[name] = self.values[places, at : at + size] if len(places) else np.zeros((1, size))
                at += size
        return out

    def by_length(self) -> np.ndarray:
        """All rows' places; rows with histories of similar length stand together."""
        if "mask" not in self.inputs:
            return np.arange(len(self.rows))
        return np.argsort(self.inputs["mask"].sum(axis=1), kind="stable")

    def take(self, places: np.ndarray) -> dict:
        """The inputs of some rows; padded histories are cut to the longest of them."""
        out = {k: v[places] for k, v in self.inputs.items()}
        if "mask" in out:
            longest = max(int(out["mask"].sum(axis=1).max(initial=0)), 1)
            out |= {k: out[k][:, :longest] for k in ("hist", "mask")}
        return out

    def changed(self, tables: dict[str, np.ndarray], first: dict[str, np.ndarray], second: dict[str, np.ndarray]) -> np.ndarray:
        """By how much the named vectors and moments now differ from what came."""
        new = self.values.copy()
        for part, source in enumerate((tables, first, second)):
            for places, (_, own) in zip(self.places, self.layout.spaces):
                at = part * self.layout.width
                for name, size in own:
                    if len(places):
                        new[places, at : at + size] = source[name]
                    at += size
        return new - self.values


def _train_group(group: _Group, fit: TableModel, dense: tuple[dict, dict, dict], label: str, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Changes of the group's vectors and of the dense rows after one pass over the group."""
    settings, layout = fit.settings, fit.layout
    layers = {k: v.copy() for k, v in dense[0].items()}
    state = {k[6:]: v for k, v in layers.items() if k.startswith("state ")}
    names = [k for k in layers if k not in ("steps", "rows", "loss") and not k.startswith("state ")]
    # The dense layers lie one after another, so that a step updates them at once.
    flat = [np.concatenate([np.ravel(part[k]) for k in names]) for part in dense]

    def parts_of(whole: np.ndarray) -> dict[str, np.ndarray]:
        ends = np.cumsum([layers[k].size for k in names])
        return {k: whole[end - layers[k].size : end].reshape(layers[k].shape) for k, end in zip(names, ends)}

    tables, first, second = (group.tables(part) for part in range(3))
    params = parts_of(flat[0]) | tables
    moving = {"layers": flat[0]} | tables
    opt = {"t": float(layers["steps"][0]), "layers.m": flat[1], "layers.v": flat[2]}
    opt |= {f"{k}.m": v for k, v in first.items()} | {f"{k}.v": v for k, v in second.items()}
    labels = group.rows[label].to_numpy(float)
    order = group.by_length()
    batches = [order[at : at + settings.batch_size] for at in range(0, len(order), settings.batch_size)]
    rule, loss = Adam(settings.lr), 0.0
    for at in rng.permutation(len(batches)) if "mask" in group.inputs else range(len(batches)):
        rows = batches[at]
        logits = fit.model.forward(params, state, group.take(rows), rng, train=True)
        mean, slope = bce_with_logits(logits, labels[rows])
        grads = fit.model.backward(params, slope)
        grads["layers"] = np.concatenate([np.ravel(grads.pop(k)) for k in names])
        rule.step(moving, grads, opt)
        loss += mean * len(rows)
    after = parts_of(flat[0]) | {f"state {k}": v for k, v in state.items()}
    after |= {"steps": np.array([opt["t"]]), "rows": np.array([len(labels)]), "loss": np.array([loss])}
    blank = {k: np.zeros(v.shape) for k, v in layers.items()}
    parts = [after, blank | parts_of(flat[1]), blank | parts_of(flat[2])]
    moved = group.changed(tables, first, second)
    return moved, np.concatenate([layout.rows_of(new) - layout.rows_of(old) for new, old in zip(parts, dense)], axis=1)


def _rows(keys: np.ndarray, values: np.ndarray, **more) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * values.shape[1], values.ravel())
    columns = {"key": pa.array(keys, pa.int64()), **more, "values": lists}
    order = ["key", "source", "values", "weight"] if more else ["key", "values"]
    return pa.RecordBatch.from_arrays([columns[name] for name in order], names=order)


def _with_vectors(rows: DataFrame, fit: TableModel, groups: int, order: Column, parts: int = 3, known: dict | None = None) -> DataFrame:
    """``rows`` by groups, and before them the vectors that they name; each group is whole in one partition.

    With ``parts`` 1 the vectors come without their moments. ``known`` keeps which vectors each task needs, for the next
    time that the same rows come in the same order.
    """
    each, most = TASKS
    cores = rows.sparkSession.sparkContext.defaultParallelism
    # Whole rounds of tasks keep all cores busy to the end; fewer tasks need fewer copies of the vectors that all rows name.
    tasks = min(groups, max(each, -(-groups // (MOST_GROUPS * cores))) * cores, most)
    rows = rows.withColumn("_order", order).withColumns({"group": F.pmod("_order", F.lit(groups)).cast("int"), "keys": fit.layout.keys(rows)})
    # By group, then by order, as one number, which Spark sorts much faster than two.
    place = F.col("group") * F.lit((1 << HASH_BITS) // groups + 1) + F.expr(f"_order div {groups}L")
    rows = rows.withColumns({"_task": F.pmod("group", F.lit(tasks)), "_place": place}).drop("_order")
    # Missing lists are empty, not null: writing a run of null lists for Python takes time with the square of its length.
    both = rows.withColumns({"key": F.lit(None).cast("long"), "values": F.array().cast("array<double>")})
    if fit.path:
        named = (known or {}).get((groups, tasks))
        if named is None:
            named = rows.select("_task", F.explode("keys").alias("key")).distinct()
            if known is not None:
                named = known[groups, tasks] = materialize(named)
        vectors = fit.table(rows.sparkSession)
        if parts == 1:
            vectors = vectors.select("key", F.slice("values", 1, fit.layout.width).alias("values"))
        lists = {f.name: F.array().cast(f.dataType) for f in rows.schema if isinstance(f.dataType, T.ArrayType)}
        both = both.unionByName(named.join(vectors, "key").withColumns({"group": F.lit(VECTORS), "_place": F.lit(-1).cast("long"), **lists}), allowMissingColumns=True)
    return both.repartitionById(tasks, F.col("_task")).sortWithinPartitions("_place").drop("_place", "_task")


class _Changes:
    """Sums of the changes that the groups of one task made, and how many groups made them, by key."""

    def __init__(self, width: int):
        self.keys, self.sums, self.weights = np.empty(0, np.int64), np.empty((0, width)), np.empty(0)

    def add(self, keys: np.ndarray, moved: np.ndarray) -> None:
        both = np.union1d(self.keys, keys)
        sums, weights = np.zeros((len(both), moved.shape[1])), np.zeros(len(both))
        before, now = np.searchsorted(both, self.keys), np.searchsorted(both, keys)
        sums[before], weights[before] = self.sums, self.weights
        sums[now] += moved
        weights[now] += 1
        self.keys, self.sums, self.weights = both, sums, weights


def _merge(layout: ParameterLayout):
    """Old values and changes, sorted by key, to new values."""
    width = 3 * layout.width

    def finished(keys: np.ndarray, old: np.ndarray, known: np.ndarray, moved: np.ndarray, weight: np.ndarray) -> pa.RecordBatch:
        fresh = np.flatnonzero(~known & (keys >= 0))
        old[fresh] = layout.first_vectors(keys[fresh])
        return _rows(keys, old + moved / np.maximum(weight, 1)[:, None])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # sums of the last key, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, weights = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            values = batch.column(2).flatten().to_numpy().reshape(-1, width)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            is_old = weights == 0
            sums = [keys[starts], np.add.reduceat(values * is_old[:, None], starts), np.logical_or.reduceat(is_old, starts),
                    np.add.reduceat(values * ~is_old[:, None], starts), np.add.reduceat(weights, starts)]
            if held is not None:
                if held[0][0] == keys[0]:
                    for mine, before in zip(sums[1:], held[1:]):
                        mine[0] = mine[0] | before[0] if mine.dtype == bool else before[0] + mine[0]
                else:
                    yield finished(*held)
            yield finished(*(part[:-1] for part in sums))
            held = [part[-1:] for part in sums]
        if held is not None:
            yield finished(*held)

    return run


def in_order(train: DataFrame, key: Sequence[str], settings: FitSettings, epoch: int) -> DataFrame:
    """``train`` with the place ``_order`` that each row, named by its ``key``, has in an epoch.

    A table of an epoch's rows that keeps this column spares their training from hashing them again.
    """
    return train.withColumn("_order", seeded_hash(settings.seed, f"order-{epoch}", *[F.col(k) for k in key]))


def train_epoch(train: DataFrame, key: Sequence[str], label: str, fit: TableModel, epoch: int, n_rows: int, path: str) -> TableModel:
    """One pass over the ``n_rows`` rows of ``train``; the new parameters are written to the new folder ``path``.

    Rows go by their ``key``, or as ``in_order`` placed them already.
    """
    spark, settings, layout = train.sparkSession, fit.settings, fit.layout
    ship_package(spark)
    groups = max(-(-n_rows // (settings.batch_size * settings.local_steps)), 1)
    dense = fit.dense(spark)
    sent = spark.sparkContext.broadcast(pickle.dumps((fit, dense)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, dense = pickle.loads(sent.value)
        changes, first = _Changes(3 * fit.layout.width), None
        for number, _, group in _groups(batches, fit):
            moved, layers = _train_group(group, fit, dense, label, np.random.default_rng([settings.seed, epoch, number]))
            first = number if first is None else first
            changes.add(np.concatenate([-1 - np.arange(len(layers)), group.keys]), np.concatenate([layers, moved]))
        for at in range(0, len(changes.keys), CHANGED_ROWS):
            part = slice(at, at + CHANGED_ROWS)
            keys = changes.keys[part]
            yield _rows(keys, changes.sums[part], source=pa.array(np.full(len(keys), first, np.int32)), weight=pa.array(changes.weights[part]))

    rows = train if "_order" in train.columns else in_order(train, key, settings, epoch)
    columns = [c for c in train.columns if c in {label, "dense"} or any(c in fields for fields, _ in layout.spaces)]
    changes = _with_vectors(rows.select("_order", *columns), fit, groups, F.col("_order")).drop("keys").mapInArrow(run, CHANGES)
    if fit.path:
        old = fit.table(spark)
    else:
        start = np.concatenate([layout.rows_of(part) for part in dense], axis=1)
        old = spark.createDataFrame([(-1 - n, row.tolist()) for n, row in enumerate(start)], PARAMETERS)
    both = old.select("key", F.lit(-1).alias("source"), "values", F.lit(0.0).alias("weight")).unionByName(changes)
    both.repartition("key").sortWithinPartitions("key", "source").mapInArrow(_merge(layout), PARAMETERS).write.parquet(path)
    return TableModel(fit.model, fit.batch, settings, path)


def run_epochs(spark: SparkSession, fit: TableModel, epochs: Sequence[int], train: Callable[[TableModel, int], TableModel],
               report: Callable[[TableModel, int], tuple]) -> list[tuple]:
    """Train epoch after epoch; what ``report`` makes of each one's model.

    An epoch is reported while the next one trains. Reports end in order, and training waits if one is behind.
    What an epoch shuffles leaves the disks with it.
    """
    reports = []
    with shuffles_freed(spark), ThreadPoolExecutor(1) as pool:
        for epoch in epochs:
            fit = train(fit, epoch)
            if reports:
                reports[-1].result()
            reports.append(pool.submit(inheritable_thread_target(spark)(report), fit, epoch))
    return [done.result() for done in reports]


def with_vectors(named: DataFrame, fit: TableModel) -> DataFrame:
    """``named`` (key and other columns) with each key's embedding as ``vector``; keys that no epoch changed have their first values."""
    layout, others = fit.layout, [c for c in named.columns if c != "key"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = batch.column(0).to_numpy(), batch.column(1)
            out = layout.first_vectors(keys)
            found = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
            out[found] = values.drop_null().flatten().to_numpy().reshape(len(found), 3 * layout.width)
            vectors = _rows(keys, np.ascontiguousarray(out[:, : layout.width])).column(1)
            yield pa.RecordBatch.from_arrays([vectors, *batch.columns[2:]], names=["vector", *others])

    ship_package(named.sparkSession)
    schema = T.StructType([T.StructField("vector", T.ArrayType(T.DoubleType())), *(named.schema[c] for c in others)])
    return named.join(fit.table(named.sparkSession), "key", "left").select("key", "values", *others).mapInArrow(run, schema)


def score_by_table(df: DataFrame, fit: TableModel, key: Sequence[str], keep: Sequence[str], n_rows: int | None = None,
                   known: dict | None = None) -> DataFrame:
    """The columns ``keep`` of every row with its ``logit`` and ``prob``, with dropout off and frozen statistics.

    Rows are scored in groups by their ``key``, each with the vectors that it names. Whoever scores the same rows after
    every epoch passes the same ``known``, at first empty, so that what the groups name is found only once.
    """
    spark = df.sparkSession
    ship_package(spark)
    n_rows = df.count() if n_rows is None else n_rows
    least, most = (-(-n_rows // size) for size in reversed(SCORE_ROWS))
    groups = max(least, min(most, 2 * spark.sparkContext.defaultParallelism), 1)
    sent = spark.sparkContext.broadcast(pickle.dumps((fit, fit.dense(spark)[0])))
    schema = T.StructType([*(df.schema[c] for c in keep), T.StructField("logit", T.DoubleType()), T.StructField("prob", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, layers = pickle.loads(sent.value)
        state = {k[6:]: v for k, v in layers.items() if k.startswith("state ")}
        for _, table, group in _groups(batches, fit, parts=1):
            params, both = layers | group.tables(), np.zeros(len(group.rows))
            order = group.by_length()
            for at in range(0, len(order), SCORE_BATCH):
                places = order[at : at + SCORE_BATCH]
                both[places] = fit.model.forward(params, state, group.take(places), None, train=False)
            rows = table.select(list(keep))
            for column, values in (("logit", both), ("prob", sigmoid(both))):
                rows = rows.append_column(column, pa.array(values, pa.float64()))
            yield from rows.to_batches()

    inputs = [c for c in df.columns if c == "dense" or any(c in fields for fields, _ in fit.layout.spaces)]
    rows = df.select(*dict.fromkeys([*key, *keep, *inputs]))
    dealt = _with_vectors(rows, fit, groups, seeded_hash(fit.settings.seed, "score", *[F.col(k) for k in key]), parts=1, known=known)
    return dealt.drop("keys", *[k for k in key if k not in {*keep, *inputs}]).mapInArrow(run, schema)


def log_loss_column(p, y):
    """Mean binary cross-entropy of probabilities, logs floored at -100, as an aggregate column."""
    return F.avg(bce_terms(p, y)[0])


def score(df: DataFrame, model, fit: FitState, batch_fn: BatchFn, keep: Sequence[str],
          chunk: int = 4096) -> DataFrame:
    """Add ``logit`` and ``prob`` to every row with the parameters of ``fit``, which every executor gets whole."""
    spark = df.sparkSession
    ship_package(spark)
    payload = spark.sparkContext.broadcast(pickle.dumps((model, fit)))
    fields = [df.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField("logit", T.DoubleType()), T.StructField("prob", T.DoubleType())])

    def run(batches):
        mdl, state = pickle.loads(payload.value)
        for pdf in batches:
            for start in range(0, len(pdf), chunk):
                part = pdf.iloc[start:start + chunk]
                if not len(part):
                    continue
                z = mdl.forward(state.params, state.state, batch_fn(part), None, train=False)
                out = part[list(keep)].copy()
                out["logit"] = z.astype(float)
                out["prob"] = sigmoid(z).astype(float)
                yield out

    return df.mapInPandas(run, schema)


def evaluate(scored: DataFrame, label: str, group: str | None = None) -> dict:
    """Whole-table log loss (logs floored at -100) and exact AUC of scored rows, per ``group`` value."""
    keys = [group] if group else []
    scored = scored.persist()  # both figures come from one forward pass
    aucs = {tuple(r[k] for k in keys): r["auc"] for r in roc_auc(scored, "prob", label, keys).collect()}
    losses = scored.groupBy(*keys).agg(log_loss_column(F.col("prob"), F.col(label)).alias("loss")).collect()
    scored.unpersist()
    out = {}
    for r in losses:
        k = tuple(r[c] for c in keys)
        auc = aucs.get(k)
        out[k[0] if group else None] = (float(r["loss"]), float(auc) if auc is not None else float("nan"))
    return out


# ------------------------------------------------------------------ checkpoints

COMPLETE = "_COMPLETE"


def save_checkpoint(spark: SparkSession, folder: str, fit: TableModel, meta: dict) -> None:
    """Store what describes the model beside its parameters (already in ``folder``), then mark the checkpoint complete."""
    config = {"model": fit.model.config(), "settings": asdict(fit.settings), **meta}
    spark.createDataFrame([(json.dumps(config),)], "config string").write.parquet(f"{folder}/config")
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMPLETE}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def checkpoint_complete(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMPLETE}")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def load_checkpoint(spark: SparkSession, folder: str, make: Callable[[dict], object], batch: BatchFn) -> tuple[dict, TableModel]:
    """Config and model of a complete checkpoint, with ``make`` building the model from its config; a partial one is refused."""
    if not checkpoint_complete(spark, folder):
        raise RuntimeError(f"checkpoint {folder} is missing or partial")
    config = json.loads(spark.read.parquet(f"{folder}/config").first()["config"])
    return config, TableModel(make(config["model"]), batch, FitSettings(**config["settings"]), f"{folder}/parameters")


def epoch_folder(folder: str, epoch: int) -> str:
    return f"{folder}/checkpoints/epoch={epoch:04d}"
