"""Near-duplicate documents by weighted MinHash with darts.

Every element of a weighted set owns a strip of the plane, as wide as its weight. Hashed darts fall on the
plane at rate one, at the same places for every set that holds the element. Each dart belongs to one of the
signature's coordinates, and a coordinate keeps its earliest dart. Two sets agree in a coordinate with a
probability equal to their weighted Jaccard similarity, and a set costs about as many darts as the signature
needs, however many elements it has.

Documents are sets of five-word shingles. Equal sets are merged first. Signatures are cut into bands; rows
that share a band lie side by side after a range partitioning, and runs of them are joined by their strongest
links first. Every link is then checked on the whole shingle sets. That gathers most copies at the cost of a few
links each. Rows that share a band but are still in different groups are then compared on the whole shingle sets,
each with each, so that no pair with a common band is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm.components import component_labels
from rankline.llm.frames import map_batches, read_table, staged, text_slices
from rankline.llm.shingles import SHINGLE_WORDS, distinct_by_text, mix, shingle_hashes

SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 4
# Signatures this far below the wanted similarity are still checked: four standard deviations at 80 coordinates.
SLACK = 0.18
RUN_ROWS = 1024  # rows of one band value among which the strongest links are sought
BLOCK_ROWS = 256  # rows of one band value that a task compares with as many others at a time

_U = np.uint64


def _darts(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Darts (owner, rank, hash) in the elements' regions with a rank below their owner's ``reach``.

    The weight axis is cut at 1, 2, 4, ...; in each part an element's darts come one after another in rank.
    """
    low, width = 0.0, 1.0
    while len(elements):
        seeds, rows = mix(elements, int(low) + 11), np.arange(len(elements))
        rank = np.zeros(len(rows))
        step, stride = 0, 1
        while len(rows):
            numbers = (np.arange(step, step + stride, dtype=_U) * _U(0xD1342543DE82EF95))[None, :]
            hashes = mix(seeds[rows][:, None] + numbers, 3)
            gaps = -np.log(((hashes >> _U(11)).astype(np.float64) + 0.5) / 2.0**53) / width
            ranks = rank[:, None] + np.cumsum(gaps, axis=1)
            hit = ranks < reach[owner[rows]][:, None]
            height = low + width * ((mix(hashes, 5) >> _U(11)).astype(np.float64) / 2.0**53)
            inside = hit & (height < weights[rows][:, None])
            at = np.nonzero(inside)
            yield owner[rows[at[0]]], ranks[at], hashes[at]
            going = hit[:, -1]
            rows, rank = rows[going], ranks[going, -1]
            step, stride = step + stride, min(2 * stride, 64)
        low, width = low + width, low + width
        more = weights > low
        elements, weights, owner = elements[more], weights[more], owner[more]


def dart_signatures(elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Signatures of weighted sets, one row of ``size`` 64-bit values each.

    Set i has the distinct ``elements[offsets[i]:offsets[i + 1]]`` with positive ``weights``. An empty set's
    row is all zero.
    """
    n = len(offsets) - 1
    signature = np.zeros((n, size), _U)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    total = np.bincount(owner, weights, n)
    todo = total > 0
    throws = size * np.log(size) + 2 * size
    while todo.any():
        chosen = todo[owner]
        reach = np.divide(throws, total, out=np.zeros(n), where=todo)
        parts = list(_darts(elements[chosen], weights[chosen], owner[chosen], reach))
        who, ranks, hashes = (np.concatenate([p[k] for p in parts]) for k in range(3))
        cell = who * size + (mix(hashes, 7) % _U(size)).astype(np.int64)
        order = np.lexsort((ranks, cell))
        cells, first = np.unique(cell[order], return_index=True)
        signature.ravel()[cells] = hashes[order][first] | _U(1)
        todo &= (signature == 0).any(axis=1)
        throws *= 2  # the few sets with an empty coordinate throw again, further
    return signature


def band_keys(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per set: a hash of each band, the coordinate after each band, and one byte of every coordinate.

    Rows of one band value are ordered by the coordinate after it, so that closer documents lie closer.
    """
    keys = np.zeros((len(signature), BANDS), _U)
    for column in range(signature.shape[1]):
        band = column // BAND_ROWS
        keys[:, band] = mix(keys[:, band] + signature[:, column], 31 + band)
    near = (np.roll(signature, -BAND_ROWS, axis=1)[:, ::BAND_ROWS] >> _U(32)).astype(np.uint32)
    return keys, near, (signature >> _U(40)).astype(np.uint8)


def _describe(words: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                hashes, _, offsets = distinct_by_text(*shingle_hashes(part.column(1), words))
                signature = dart_signatures(hashes, np.ones(len(hashes)), offsets, size)
                full = np.diff(offsets) > 0
                sums = np.stack([np.bincount(np.repeat(np.arange(len(full)), np.diff(offsets)), minlength=len(full)).astype(_U)] * 2)
                for k in (0, 1):
                    if full.any():
                        sums[k, full] += np.add.reduceat(mix(hashes, 21 + k), offsets[:-1][full])
                keys, near, marks = band_keys(signature)
                short = (hashes >> _U(32)).astype(np.uint32)
                sets = [short[offsets[i] : offsets[i + 1]].tobytes() for i in range(len(full))]
                columns = [part.column(0), *(pa.array(s.view(np.int64)) for s in sums)]
                columns += [pa.array(sets, pa.binary()), *(pa.array([row.tobytes() for row in table], pa.binary()) for table in (keys, near, marks))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "k1", "k2", "shingles", "keys", "near", "short"]).filter(pa.array(full))

    return run


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and band."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, near = (np.frombuffer(b"".join(batch.column(k).to_pylist()), kind).reshape(batch.num_rows, -1) for k, kind in ((1, np.int64), (2, np.int32)))
        for band in range(keys.shape[1]):
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, band]), pa.array(near[:, band]), batch.column(0), batch.column(3)], names=["key", "near", "doc", "short"])


def _strongest_links(short: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """The maximum spanning forest of one run of rows, by share of equal coordinates, above ``least``."""
    n = len(short)
    best, parent, left = np.full(n, -1.0), np.zeros(n, np.int64), np.ones(n, bool)
    at = 0
    for _ in range(n - 1):
        left[at] = False
        same = (short == short[at]).mean(axis=1)
        closer = left & (same > best)
        best[closer], parent[closer] = same[closer], at
        at = int(np.argmax(np.where(left, best, -2.0)))
        if best[at] >= least:
            yield int(parent[at]), at


def _link_runs(least: float):
    """Links (a, b) between rows of one band value, and the members (key, a) of all values with several rows.

    Rows come sorted by band value. A run overlaps the next one by half. The first and the last row are always
    listed as members, since their value may go on in another partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def link(docs: list[int], short: list[bytes]) -> None:
            if len(docs) > 1:
                table = np.frombuffer(b"".join(short), np.uint8).reshape(len(docs), -1)
                for a, b in _strongest_links(table, least):
                    found.add((min(docs[a], docs[b]), max(docs[a], docs[b])))

        def rows() -> Iterator[pa.RecordBatch]:
            pairs, own = list(found), list(members)
            found.clear()
            members.clear()
            columns = [[None] * len(pairs) + [m[0] for m in own], [p[0] for p in pairs] + [m[1] for m in own], [p[1] for p in pairs] + [None] * len(own)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "a", "b"])

        found: set[tuple[int, int]] = set()
        members: list[tuple[int, int]] = []
        last, docs, short, fresh, listed = None, [], [], False, True
        for batch in batches:
            for key, doc, row in zip(*(batch.column(name).to_pylist() for name in ("key", "doc", "short"))):
                if key != last:
                    if fresh:
                        link(docs, short)
                    listed = last is None
                    last, docs, short = key, [], []
                    if listed:
                        members.append((key, doc))
                else:
                    if not listed:
                        members.append((key, docs[-1]))
                    members.append((key, doc))
                    listed = True
                docs.append(doc)
                short.append(row)
                fresh = True
                if len(docs) == RUN_ROWS:
                    link(docs, short)
                    docs, short, fresh = docs[RUN_ROWS // 2 :], short[RUN_ROWS // 2 :], False
            yield from rows()
        if fresh:
            link(docs, short)
        if not listed:
            members.append((last, docs[-1]))
        yield from rows()

    return run


def _check_links(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= similarity * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def joined_groups(groups: np.ndarray, left: np.ndarray, right: np.ndarray, sets: list[bytes], similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of groups to join, since a ``left`` row of one and a ``right`` row of the other are similar enough.

    Pairs that earlier ones already connect are left out.
    """
    groups, sizes = groups.copy(), np.array([len(s) // 4 for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, items = np.unique(np.frombuffer(b"".join(sets), np.uint32), return_inverse=True)
    marks = np.zeros(items.max() + 1, np.int32)
    for i in np.flatnonzero(left):
        others = right & (groups != groups[i])
        if others.any():
            own = items[starts[i] : starts[i] + sizes[i]]
            marks[own] = 1
            both = np.add.reduceat(marks[items], starts)
            marks[own] = 0
            near = np.unique(groups[others & (both >= similarity * (sizes + sizes[i] - both))])
            yield from ((int(group), int(groups[i])) for group in near)
            groups[np.isin(groups, near)] = groups[i]


def _join_blocks(similarity: float):
    """Links between groups; rows come sorted by band value and block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            groups, left, right, sets = zip(*rows)
            found = list(joined_groups(np.array(groups), np.array(left), np.array(right), sets, similarity))
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        last, rows = None, []
        for batch in batches:
            for key, block, *row in zip(*(batch.column(k).to_pylist() for k in range(6))):
                if (key, block) != last and rows:
                    yield links()
                    rows = []
                last = key, block
                rows.append(row)
        if rows:
            yield links()

    return run


def _missed_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the groups of ``members`` (key, doc, group) that have similar rows with a common key.

    The rows outside a key's largest group are compared with all its rows, in blocks that are dealt out to the
    tasks. Keys with the same members are compared once.
    """
    prints = [F.bit_xor(F.xxhash64("doc", F.lit(k))).alias(f"p{k}") for k in (0, 1)]
    parts = members.groupBy("key", "group").agg(F.count("*").alias("n"), *prints)
    keys = parts.groupBy("key").agg(
        F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("groups"), *(F.bit_xor(f"p{k}").alias(f"p{k}") for k in (0, 1))
    )
    once = keys.where("groups > 1").groupBy("n", "p0", "p1").agg(F.min("key").alias("key"), F.max("top").alias("top"))
    sizes = once.select("key", F.col("top.group").alias("most"), F.ceil((F.col("n") - F.col("top.n")) / BLOCK_ROWS).alias("high"), F.ceil(F.col("n") / BLOCK_ROWS).alias("wide"))
    placed = members.join(sizes, "key").withColumns({
        "outside": F.col("group") != F.col("most"), "row": F.pmod(F.xxhash64("doc", F.lit(2)), "high"), "column": F.pmod(F.xxhash64("doc", F.lit(3)), "wide")
    })
    # Block number row * wide + column: a row on the left goes to all columns, one on the right to all rows.
    blocks = F.expr("""array_union(
        transform(sequence(0L, high - 1), r -> r * wide + column),
        if(outside, transform(sequence(0L, wide - 1), c -> row * wide + c), array()))""")
    dealt = placed.withColumn("block", F.explode(blocks)).select(
        "key", "block", "group", F.expr("outside AND block div wide = row").alias("left"), F.expr("block % wide = column").alias("right"), "doc"
    )
    full = dealt.join(sets, "doc").select("key", "block", "group", "left", "right", "shingles")
    return map_batches(full.repartition("key", "block").sortWithinPartitions("key", "block"), _join_blocks(similarity), "a long, b long")


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """One row (doc_id, class_id) per document id; the class id is the smallest id of the class.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``similarity``; classes are the connected groups. A link is only overlooked if its signatures have no band in
    common: 3 in 100,000 at a similarity of 0.8, fewer above. Documents without any word are alone in their class.
    Rows with a null id are left out; repeated ids count once.
    """
    ids = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    described = staged(map_batches(ids, _describe(words, BANDS * BAND_ROWS), "doc long, k1 long, k2 long, shingles binary, keys binary, near binary, short binary"), "signatures")
    copies = staged(described.groupBy("k1", "k2").agg(F.min("doc").alias("first")), "copies")
    one_each = described.join(copies, (F.col("doc") == F.col("first")) & (described.k1 == copies.k1) & (described.k2 == copies.k2), "left_semi")
    bands = map_batches(one_each.select("doc", "keys", "near", "short"), _band_rows, "key long, near int, doc long, short binary")
    order = ["key", "near", "doc"]
    runs = bands.repartitionByRange(*order).sortWithinPartitions(*order)
    linked = staged(map_batches(runs, _link_runs(similarity - SLACK), "key long, a long, b long"), "runs")
    members = linked.where("b IS NULL").select("key", F.col("a").alias("doc"))
    sets = staged(described.select("doc", "shingles").join(members.select("doc").distinct(), "doc", "left_semi"), "sets")
    left = linked.where("b IS NOT NULL").select("a", "b").distinct().join(sets.toDF("a", "x"), "a")
    full = left.join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    links = staged(map_batches(full, _check_links(similarity), "a long, b long"), "links")
    groups = component_labels(links)
    grouped = staged(members.join(groups, F.col("doc") == F.col("node"), "left").select("key", "doc", F.coalesce("label", "doc").alias("group")), "groups")
    joined = component_labels(staged(_missed_links(grouped, sets, similarity), "joined")).toDF("group", "joined")
    first = described.select("doc", "k1", "k2").join(copies, ["k1", "k2"]).select("doc", "first")
    classed = first.join(groups, F.col("first") == F.col("node"), "left").select("doc", F.coalesce("label", "first").alias("group"))
    classed = classed.join(joined, "group", "left").select("doc", F.coalesce("joined", "group").alias("class_id"))
    return (
        ids.select("doc").distinct().join(classed.groupBy("doc").agg(F.min("class_id").alias("class_id")), "doc", "left")
        .select(F.col("doc").alias("doc_id"), F.coalesce("class_id", "doc").alias("class_id"))
    )


def near_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(read_table(spark, base, "documents"))
