"""Session helpers: table paths, lineage cutting and small-table size checks."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Largest row count of a side table that jobs broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any.

    ``SparkContext.setCheckpointDir`` wins; otherwise ``spark.checkpoint.dir``
    from the session configuration is applied and returned. A local-mode
    session without either (a single machine, as in tests) gets a fresh
    folder of its own; a cluster session without one gets None.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rankline-checkpoints-"))
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` so that later actions reuse one computation.

    Uses a reliable checkpoint in the shared checkpoint folder, which survives
    the loss of executors. Without a configured folder the frame is persisted
    to memory and disk instead (recomputed from lineage if an executor dies).
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    log.warning("spark.checkpoint.dir is not set; persisting instead of checkpointing")
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` so that every core gets a share of its rows.

    A table in one file of few row groups is otherwise worked on by as few tasks, however many rows it has.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *keys)


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, every query's shuffle files are deleted as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage, and an iterative job fills the disks.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


# Folders that this run named.
_SCRATCH: set[str] = set()


def scratch_table(spark: SparkSession, name: str) -> str:
    """A fresh folder for an intermediate table under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
    path = f"{base.rstrip('/')}/rankline-{name}-{uuid.uuid4().hex}"
    _SCRATCH.add(path)
    return path


def discard_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_table`` named in this run; any other path is an error."""
    if path not in _SCRATCH:
        raise ValueError(f"{path} is no scratch folder of this run")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _SCRATCH.remove(path)


def small_enough_to_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows; counts at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def join_side(df: DataFrame, side: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``df`` to a side table, broadcasting the side only when its row count is within ``limit``.

    Above the limit the join is left to a shuffle join, where adaptive
    execution splits skewed key partitions.
    """
    if small_enough_to_broadcast(side, limit):
        from pyspark.sql import functions as F

        side = F.broadcast(side)
    return df.join(side, on, how)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``rankline`` package importable by Python workers that run its task code.

    A cluster normally installs the package on every executor (or passes it
    with ``--py-files``); then nothing is done. Otherwise a zip of the
    package is added to the session with ``addPyFile`` once per application.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return

    def probe(_):
        import importlib

        try:
            importlib.import_module("rankline")
            return [True]
        except ImportError:
            return [False]

    if all(sc.parallelize([0], 1).mapPartitions(probe).collect()):
        _SHIPPED.add(app)
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="rankline-pyfiles-")
    path = os.path.join(folder, "rankline.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    _SHIPPED.add(app)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Cuts lineage like a checkpoint, and the re-read frame has fresh column
    identities, which iterative jobs that join a table to its own previous
    version rely on.
    """
    path = scratch_table(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
