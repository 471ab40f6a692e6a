"""Link all pairs of vectors whose cosine reaches a threshold, and group them.

Unit vectors with a cosine of at least ``c`` lie within a squared distance of 2 * (1 - c).  A
rotation spreads that distance evenly over the dimensions, which are then split into blocks.
Some block must hold no more than its share of the squared distance, so a range join within
each block, under that share as its budget, finds every pair; all pairs found are verified
exactly.  A pair belongs to the block in which it is closest, so it counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.llm import words
from ledgerstar.llm.components import connected_components
from ledgerstar.session import materialize

BLOCKS = 4

#: Vectors in one tile's side: what a task holds at once, 16 MB at 64 dimensions.  A cell with more
#: is split, and each of its vectors is sent to every part: larger tiles send less.
TILE_ROWS = 32768

#: Rows and columns of the distances computed at once.
STEP = 512, 8192

#: Pairs verified at once.
PAIRS = 100_000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares neither vanish nor overflow
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def rotated(units: np.ndarray) -> np.ndarray:
    """Random signs and a Hadamard transform: distances stay and spread over all dimensions.

    Each row's result depends on that row alone to the last bit, wherever it is computed.
    """
    n, d = units.shape
    size = max(BLOCKS, 1 << (d - 1).bit_length())
    out = np.zeros((n, size))
    out[:, :d] = units * np.random.default_rng(29).choice([-1.0, 1.0], d)
    half = 1
    while half < size:
        pairs = out.reshape(n, -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return out / np.sqrt(size)


def matrix(column: pa.Array, dimensions: int, kind: type = np.float64) -> np.ndarray:
    """Vectors in double precision from the bytes of numbers of a ``kind``."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, dimensions).astype(np.float64)


def cells(turned: np.ndarray, reach: float) -> np.ndarray:
    """For each vector and block, the interval of the block's first dimension it lies in."""
    width = turned.shape[1] // BLOCKS
    return np.floor(turned[:, ::width] / reach).astype(np.int64)


def find_links(left: np.ndarray, right: np.ndarray, same: bool, block: int, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of linked vectors that are closest in ``block``; ``same``: sides are one."""
    units = [unit_rows(side) for side in (left, right)]
    turned = [rotated(u) for u in units]
    width = turned[0].shape[1] // BLOCKS
    own = [t[:, block * width : (block + 1) * width] for t in turned]
    squares = [(o * o).sum(axis=1) for o in own]
    budget = 2 * (1 - threshold) / BLOCKS + 1e-9
    for at, to in product(range(0, len(left), STEP[0]), range(0, len(right), STEP[1])):
        if same and at >= to + STEP[1]:
            continue  # all of these pairs were met the other way round
        some_left, some_right = slice(at, at + STEP[0]), slice(to, to + STEP[1])
        distance = squares[0][some_left, None] + squares[1][None, some_right] - 2 * own[0][some_left] @ own[1][some_right].T
        i, j = np.nonzero(distance <= budget)
        i, j = i + at, j + to
        if same:
            i, j = i[i < j], j[i < j]
        for some in range(0, len(i), PAIRS):
            a, b = i[some : some + PAIRS], j[some : some + PAIRS]
            cosine = (units[0][a] * units[1][b]).sum(axis=1)
            a, b = a[cosine >= threshold], b[cosine >= threshold]
            apart = ((turned[0][a] - turned[1][b]) ** 2).reshape(len(a), BLOCKS, width).sum(axis=2)
            mine = apart.argmin(axis=1) == block
            yield a[mine], b[mine]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the trees of ``a`` and ``b``; ``root`` is flat before and after."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def near_vector_groups(
    spark: SparkSession,
    embeddings: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``, computed in
    double precision; ``component_id`` is the smallest id reachable by links, and ``kept``
    tells whether that is the vector itself.  Equal vectors are compared as one and counted as
    often as they occur.  Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, nor do vectors of different lengths with each other.  Ids
    are unique integers.  Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    valid = rows.where(F.coalesce(usable, F.lit(False)))
    keys = (F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"))
    distinct = materialize(
        spark,
        valid.select("id", "vector", *keys).groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")),
        "distinct-vectors",
    )
    kind = np.float32 if embeddings.schema[vector_col].dataType.elementType == T.FloatType() else np.float64
    found = None
    for (dimensions,) in distinct.select(F.size("vector")).distinct().collect():
        own = distinct.where(F.size("vector") == dimensions)
        links = materialize(spark, _linked(own, dimensions, threshold, kind), "vector-links")
        found = links if found is None else found.unionByName(links)
    if found is None:
        found = spark.createDataFrame([], "id long, near long, links long")
    groups = connected_components(spark, found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    per_text = (
        distinct.select("h1", "h2", "first", "copies")
        .join(found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    )
    of = valid.select("id", *keys).join(per_text, ["h1", "h2"]).select("id", "n_links", "component")
    component = F.coalesce("component", "id")
    return rows.select("id").join(of, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def dealt_to_tiles(vectors: DataFrame, dimensions: int, threshold: float, kind: type) -> DataFrame:
    """Every vector once for each tile it is compared in, as bytes of numbers of a ``kind`` that
    holds every component exactly."""
    reach = float(np.sqrt(2 * (1 - threshold) / BLOCKS)) + 1e-9
    packed = vectors.select("first", "copies", "vector")

    def blocks_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
        return values, cells(rotated(unit_rows(values)), reach)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, cell = blocks_of(batch)
                block = np.broadcast_to(np.arange(BLOCKS), cell.shape)
                pairs, n = np.unique(np.stack([block.ravel(), cell.ravel()], axis=1), axis=0, return_counts=True)
                yield pa.record_batch([pairs[:, 0], pairs[:, 1], n], ["block", "cell", "n"])

    # A coordinate of a unit vector lies in [-1, 1], so there are at most 2 / reach + 2 cells a block.
    sizes = {(r.block, r.cell): r.n for r in packed.mapInArrow(count, "block long, cell long, n long").groupBy("block", "cell").agg(F.sum("n").alias("n")).collect()}
    parts = {key: -(-n // TILE_ROWS) for key, n in sizes.items()}
    nodes = {node: i for i, node in enumerate(sorted((*key, part) for key, n in parts.items() for part in range(n)))}
    # Parts of one cell and of neighbouring cells meet, each two of them in one tile.
    partners = {
        node: [nodes[node[0], cell, part] for cell in range(node[1] - 1, node[1] + 2) for part in range(parts.get((node[0], cell), 0))]
        for node in nodes
    }

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values, cell = blocks_of(batch)
            spread = words.mix(batch.column("first").to_numpy().astype(np.uint64))  # ids may share a divisor
            data = pa.array([v.tobytes() for v in values.astype(kind)], pa.binary())
            for node, own in nodes.items():
                block, at, part = node
                mine = np.flatnonzero((cell[:, block] == at) & (spread % np.uint64(parts[block, at]) == part))
                if len(mine):
                    columns = [batch.column("first").take(pa.array(mine)), batch.column("copies").take(pa.array(mine)), data.take(pa.array(mine))]
                    for other in partners[node]:
                        low, high = min(own, other), max(own, other)
                        fixed = [pa.array(np.full(len(mine), x, np.int64)) for x in (low, high, own, block)]
                        yield pa.record_batch([*fixed, *columns], ["low", "high", "node", "block", "id", "copies", "data"])

    return packed.mapInArrow(deal, "low long, high long, node long, block long, id long, copies long, data binary")


def _linked(vectors: DataFrame, dimensions: int, threshold: float, kind: type) -> DataFrame:
    """``id``, ``near`` (an id of the same component) and ``links``, a row per vector and tile."""

    def tile(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, low, high = (table.column(c)[0].as_py() for c in ("block", "low", "high"))
        ids, copies, node = (table.column(c).to_numpy() for c in ("id", "copies", "node"))
        values = matrix(table.column("data"), dimensions, kind)
        sides = [np.flatnonzero(node == n) for n in (low, high)]
        root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        if all(map(len, sides)):
            for a, b in find_links(values[sides[0]], values[sides[1]], low == high, block, threshold):
                a, b = sides[0][a], sides[1][b]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                root = join_roots(root, a, b)
        some = links > 0
        return pa.table({"id": ids[some], "near": ids[root[some]], "links": links[some]})

    dealt = dealt_to_tiles(vectors, dimensions, threshold, kind)
    return dealt.groupBy("low", "high").applyInArrow(tile, "id long, near long, links long")
