"""Global positions and running totals without a single-partition window.

An unpartitioned ``Window.orderBy`` moves every row into one task. Here the
rows are range-partitioned on the order keys instead, each range is sorted and
numbered locally, and a small table of per-range counts (one row per
partition, never per data row) supplies the offsets. Ties on the order keys
may be split across ranges by a row tag, so one hot key never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankline.session import materialize, ship_package

# monotonically_increasing_id() puts the partition index above bit 33 and
# the record number within the partition below it.
_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _columns(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _prefix_offsets(totals: list[tuple[int, int | float]], n_parts: int) -> list:
    per_part = [0] * n_parts
    for part, value in totals:
        per_part[int(part)] = value
    offsets, run = [], 0
    for value in per_part:
        offsets.append(run)
        run += value
    return offsets


def with_global_position(
    df: DataFrame,
    order: Sequence,
    out: str = "row_no",
    num_partitions: int | None = None,
    split_ties: bool = True,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` over the whole table.

    Rows equal on all order keys get consecutive positions in an unspecified
    order, so callers order by keys that make the output columns unique or
    identical among ties.
    """
    n_parts = _partitions(df, num_partitions)
    keys = _columns(order)
    if split_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        keys = keys + [F.col("_tie")]
    ranged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = ranged.groupBy(part.alias("_part")).count().collect()
    offsets = _prefix_offsets([(r["_part"], r["count"]) for r in counts], n_parts)
    offset_col = F.element_at(F.array(*[F.lit(int(o)) for o in offsets]), (part + 1).cast("int"))
    result = ranged.withColumn(out, offset_col + F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
    return result.drop("_mid", "_tie")


def with_running_sums(
    df: DataFrame,
    order: Sequence,
    weights: Sequence[str],
    prefix: str = "before_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``before_<w>``: the sum of non-null weight ``w`` over all rows earlier in ``order``.

    Order keys should be unique (pre-aggregate first); ties are summed in an
    unspecified order. Runs one range shuffle and an Arrow pass per range.
    """
    n_parts = _partitions(df, num_partitions)
    keys = _columns(order)
    ship_package(df.sparkSession)
    ranged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
    )
    out_fields = list(ranged.schema.fields)
    for w in weights:
        out_fields.append(T.StructField(prefix + w, ranged.schema[w].dataType))
    out_schema = T.StructType(out_fields)
    names = list(weights)

    def running(batches):
        carry = {w: 0 for w in names}
        for pdf in batches:
            for w in names:
                vals = pdf[w].fillna(0)
                pdf[prefix + w] = (vals.cumsum() - vals + carry[w]).astype(vals.dtype)
                carry[w] = carry[w] + vals.sum()
            yield pdf

    local = materialize(ranged.mapInPandas(running, out_schema))
    aggs = [F.sum(F.coalesce(F.col(w), F.lit(0))).alias(w) for w in names]
    totals = local.groupBy("_part").agg(*aggs).collect()
    result = local
    for w in names:
        offsets = _prefix_offsets([(r["_part"], r[w]) for r in totals], n_parts)
        dtype = ranged.schema[w].dataType
        lits = F.array(*[F.lit(o).cast(dtype) for o in offsets])
        result = result.withColumn(
            prefix + w, F.col(prefix + w) + F.element_at(lits, (F.col("_part") + 1).cast("int"))
        )
    return result.drop("_part")


def dense_ids(
    df: DataFrame,
    group: str | None,
    value: str,
    start: int = 0,
    out: str = "id",
    num_partitions: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Number the distinct values of ``value`` (within each ``group``) from ``start`` without gaps.

    Numbering follows the column type's ascending order (code points for strings).
    Returns one row per distinct (group, value). ``few_groups`` declares that the
    groups are a fixed, small set (such as the columns of a table), so their
    start positions are broadcast.
    """
    cols = ([group] if group else []) + [value]
    distinct = df.select(*cols).filter(F.col(value).isNotNull()).distinct()
    numbered = with_global_position(distinct, cols, "_pos", num_partitions, split_ties=False)
    if group is None:
        return numbered.select(*cols, (F.col("_pos") + start).alias(out))
    firsts = numbered.groupBy(group).agg(F.min("_pos").alias("_first"))
    firsts = F.broadcast(firsts) if few_groups else firsts
    return numbered.join(firsts, group).select(
        *cols, (F.col("_pos") - F.col("_first") + start).alias(out)
    )


def kth_row(df: DataFrame, order: Sequence[str], k: int) -> dict | None:
    """The row at 0-based position ``k`` in ``order`` (order columns only), or None past the end.

    Only the order columns are ranked, so the full rows are never sorted or
    stored; callers compare against the returned values to select the first
    ``k + 1`` rows with a plain filter.
    """
    narrow = df.select(*order)
    ranked = with_global_position(narrow, list(order), "_pos", split_ties=False)
    row = ranked.filter(F.col("_pos") == k).select(*order).first()
    return row.asDict() if row else None


def before_or_at(cut: dict, order: Sequence[str]) -> Column:
    """True for rows ordered at or before the ``cut`` row (lexicographic over ``order``)."""
    cond = F.lit(True)
    for col in reversed(order):
        value = F.lit(cut[col])
        cond = (F.col(col) < value) | ((F.col(col) == value) & cond)
    return cond


def number_within_groups(df: DataFrame, group: str, order: Sequence[str], t: str = "t", m: str = "m") -> DataFrame:
    """Add ``t``, each row's 1-based position within its group in ``order``, and ``m``, the group's size.

    Rows are numbered by one global range-partitioned ranking, so a group
    holding a large share of all rows is spread over many tasks instead of
    one window partition; each group's first position and size come from a
    small per-group aggregate joined back (broadcast when its size allows,
    otherwise a shuffle join whose skewed keys adaptive execution splits).
    Rows tied on every order key are numbered in an unspecified order.
    """
    from rankline.session import join_side

    ranked = with_global_position(df, [group, *order], "_gpos")
    starts = ranked.groupBy(group).agg(F.min("_gpos").alias("_gstart"), F.count(F.lit(1)).alias(m))
    joined = join_side(ranked, starts, group)
    return joined.withColumn(t, (F.col("_gpos") - F.col("_gstart") + 1).cast("int")).withColumn(
        m, F.col(m).cast("int")
    ).drop("_gpos", "_gstart")
