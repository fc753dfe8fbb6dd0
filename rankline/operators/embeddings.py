"""Embedding tables as DataFrames and their lookups.

A table is ``(field, id, vec)`` or ``(<key>, vec)``. Lookups join on the key;
a table is broadcast only after its row count has been checked against the
session limit, and otherwise the rows are unpivoted, joined by shuffle and
regrouped per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankline.session import small_enough_to_broadcast


def formula_vectors(ids: DataFrame, key: str, width: int, fn: str = "sin", shift: Column | None = None,
                    out: str | None = None) -> DataFrame:
    """A fixed embedding table: ``vec[k] = fn(key + shift + k)`` for k = 0..width-1.

    Used for stand-in tables whose values are a formula of the id, such as
    the fixed weights of recomputation checks.
    """
    base = F.col(key).cast("double") + (shift.cast("double") if shift is not None else F.lit(0.0))
    f = {"sin": F.sin, "cos": F.cos}[fn]
    vec = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: f(base + k))
    return ids.select("*", vec.alias(out or f"{key}_vec"))


def lookup_field_embeddings(
    df: DataFrame, table: DataFrame, row_key: str, fields: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Attach one vector per field to each row, in ``fields`` order, as ``fields`` and ``flat``.

    ``table`` has columns ``field``, ``value`` and ``vec``. A missing vector
    makes the row's result NULL rather than silently shorter.

    A table whose row count is within the broadcast limit is joined once per
    field as a broadcast hash join, all in one stage and without moving the
    rows. A larger table is joined through one unpivoted shuffle join, after
    which each row's vectors are regrouped by ``row_key``.
    """
    tbl = table.select("field", F.col(value_col).cast("string").alias(value_col), "vec")
    if small_enough_to_broadcast(tbl):
        out = df.select(row_key, *[F.col(f).cast("string").alias(f) for f in fields])
        for i, f in enumerate(fields):
            side = tbl.filter(F.col("field") == f).select(F.col(value_col).alias(f), F.col("vec").alias(f"_v{i}"))
            out = out.join(F.broadcast(side), f, "left")
        vec_cols = [F.col(f"_v{i}") for i in range(len(fields))]
        complete = F.lit(True)
        for v in vec_cols:
            complete = complete & v.isNotNull()
        vecs = F.array(*vec_cols)
        return out.select(
            row_key,
            F.when(complete, vecs).alias("fields"),
            F.when(complete, F.flatten(vecs)).alias("flat"),
        )
    order = {f: i for i, f in enumerate(fields)}
    field_idx = F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))])
    long = df.select(
        row_key,
        F.posexplode(F.array(*[F.col(f).cast("string") for f in fields])).alias("_fi", value_col),
    )
    keyed = tbl.select(field_idx[F.col("field")].alias("_fi"), value_col, "vec")
    joined = long.join(keyed, ["_fi", value_col], "left")
    grouped = joined.groupBy(row_key).agg(
        F.array_sort(F.collect_list(F.struct("_fi", "vec"))).alias("_vs"),
        F.count(F.lit(1)).alias("_n"),
        F.count("vec").alias("_found"),
    )
    vecs = F.transform("_vs", lambda s: s["vec"])
    complete = (F.col("_n") == len(fields)) & (F.col("_found") == len(fields))
    return grouped.select(
        row_key,
        F.when(complete, vecs).alias("fields"),
        F.when(complete, F.flatten(vecs)).alias("flat"),
    )


def lookup_sequence_embeddings(
    df: DataFrame, table: DataFrame, row_key: str, ids_col: str, width: int
) -> DataFrame:
    """Attach a vector to each position of an id list, in order; id 0 (padding) maps to zeros.

    ``table`` has ``id`` and ``vec``. Returns ``row_key`` and ``vecs``.
    """
    long = df.select(row_key, F.posexplode(ids_col).alias("_pos", "id"))
    tbl = table.select("id", "vec")
    if small_enough_to_broadcast(tbl):
        tbl = F.broadcast(tbl)
    zeros = F.array_repeat(F.lit(0.0), width)
    joined = long.join(tbl, "id", "left").withColumn(
        "vec", F.when(F.col("id") == 0, zeros).otherwise(F.col("vec"))
    )
    grouped = joined.groupBy(row_key).agg(F.array_sort(F.collect_list(F.struct("_pos", "vec"))).alias("_vs"))
    return grouped.select(row_key, F.transform("_vs", lambda s: s["vec"]).alias("vecs"))
