"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for a sequence of first turns.  Its key is made of running sums of turn hashes, so
every turn finds its node without its conversation being put together.  Totals over subtrees are
rolled up in bands of equal height: the nodes of a band are exploded to their ancestors within
it, and the finished totals of its topmost nodes are handed to the band above.  So a node makes
no more rows than a band is high, and there are as many rounds as bands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.session import materialize

#: Bands are at least so high, and as high as the longest conversation has square root turns.
LEAST_HEIGHT = 8

#: Words of a turn, whose repetition counts.
WORD = r"[^\x20\x09-\x0D]+"

_NODE = "struct<depth:int,a:bigint,b:bigint,c:bigint>"


def turn_rows(turns: DataFrame, ids: DataFrame, height: int) -> DataFrame:
    """A row for each conversation and depth: its node, that node's parent and path within the band."""
    in_order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.select(
        "id",
        "role",
        "text",
        F.row_number().over(in_order).alias("depth"),
        F.lead("id").over(in_order).isNull().alias("last"),
        "turn",
    )
    # Sums of 40-bit hashes of turn and place: three together tell sequences apart.
    part = lambda i: F.sum(F.shiftrightunsigned(F.xxhash64(F.lit(i), "depth", "role", "text"), 24)).over(in_order)
    node = F.struct("depth", part(1).alias("a"), part(2).alias("b"), part(3).alias("c"))
    with_node = placed.select("id", node.alias("node"), F.regexp_count("text", F.lit(WORD)).alias("words"), "last")
    root = F.struct(*[F.lit(0).cast(t).alias(n) for n, t in (("depth", "int"), ("a", "bigint"), ("b", "bigint"), ("c", "bigint"))])
    # Every conversation starts at the root, and ends there if it has no turn.
    has_turns = turns.select("id").distinct().withColumn("some", F.lit(True))
    starts = ids.join(has_turns, "id", "left").select("id", root.alias("node"), F.lit(0).alias("words"), F.col("some").isNull().alias("last"))
    by_depth = Window.partitionBy("id").orderBy("node.depth")
    by_band = Window.partitionBy("id", "band").orderBy("node.depth")
    return (
        starts.unionByName(with_node)
        .withColumn("band", F.floor(F.col("node.depth") / height).cast("int"))
        .withColumn("parent", F.lag("node").over(by_depth))
        .withColumn("path", F.collect_list("node").over(by_band))
    )


def trie_nodes(rows: DataFrame) -> DataFrame:
    """A row for each node, with its members counted."""
    of_last = F.when(F.col("last"), F.col("id"))
    return rows.groupBy("node", "band").agg(
        F.min("id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("words").alias("words"),
        F.count(of_last).alias("n_ends"),
        F.min(of_last).alias("first_end"),
        F.any_value("parent").alias("parent"),
        F.any_value("path").alias("path"),
    )


def roll_up(spark: SparkSession, nodes: DataFrame, bands: int) -> DataFrame:
    """``node``, ``n_leaves`` and ``saved_tokens`` over each node's subtree, itself included."""
    done, handed = None, None
    for band in reversed(range(bands)):
        own = nodes.where(F.col("band") == band)
        leaves, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
        if handed is not None:
            own = own.join(handed, "node", "left")
            leaves, saved = leaves + F.coalesce("leaves_below", F.lit(0)), saved + F.coalesce("saved_below", F.lit(0))
        spread = own.select(F.explode("path").alias("node"), leaves.alias("n_leaves"), saved.alias("saved_tokens"))
        totals = materialize(spark, spread.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")), "subtree-totals")
        done = totals if done is None else done.unionByName(totals)
        tops = own.where(F.size("path") == 1).select("node", "parent").join(totals, "node")
        handed = tops.groupBy(F.col("parent").alias("node")).agg(F.sum("n_leaves").alias("leaves_below"), F.sum("saved_tokens").alias("saved_below"))
    return done


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joined ids of each node, a row for each batch it stands in."""
    for batch in batches:
        rows = zip(batch.column("node").to_pylist(), batch.column("id").to_pylist())
        found = [(node, ids[0], ",".join(map(str, ids))) for node, own in groupby(rows, key=lambda r: r[0]) for ids in [[i for _, i in own]]]
        columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((batch.column("node").type, pa.int64(), pa.string()))]
        yield pa.record_batch(columns, ["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which arrive in order; only one piece is held at a time."""
    pieces = ((node, ids, batch.column("node").type) for batch in batches for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()))
    for node, own in groupby(pieces, key=lambda p: p[0]):
        sha = hashlib.sha256()
        for i, (_, ids, kind) in enumerate(own):
            sha.update(b"," * (i > 0) + ids.encode())
        yield pa.record_batch([pa.array([node], kind), pa.array([sha.hexdigest()])], ["node", "digest"])


def end_digests(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``digest`` for nodes where several conversations end.

    Such a node may hold a large part of all conversations.  Their ids are sorted and joined by
    many tasks; only the digest, which needs them in order, is one task's work.
    """
    several = nodes.where("n_ends > 1").select("node")
    ends = rows.where("last").select("node", "id").join(several, "node", "left_semi")
    pieces = ends.repartitionByRange("node", "id").sortWithinPartitions("node", "id").mapInArrow(_pieces, f"node {_NODE}, first long, ids string")
    ordered = pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
    return ordered.mapInArrow(_digests, f"node {_NODE}, digest string")


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``.  A conversation's turns are ordered
    by ``turn``, nulls first, then by role and text; a repeated row is one more turn.  Null roles and
    texts count as empty, and rows without an id take no part.  ``conversations`` may list ids in
    ``id_col`` that have no turns.  Other columns are ignored.  No conversations give no nodes.

    ``conv_id`` is a node's smallest member and, with ``depth``, names it; ``parent_conv_id`` is null
    for the root.  ``n_convs`` counts members, ``n_children`` and ``n_leaves`` the nodes below.
    ``saved_tokens`` tells how many words need not be processed again if each node of the subtree
    is processed once.  ``ends_sha256`` digests the ids of the conversations that end at the node.
    """
    of = turns.select(F.col(id_col).cast("long").alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).where("id is not null")
    ids = of.select("id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(id_col).cast("long").alias("id")).where("id is not null"))
    longest = of.groupBy("id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    height = max(LEAST_HEIGHT, isqrt(longest))
    rows = materialize(spark, turn_rows(of, ids.distinct(), height), "conversation-prefixes")
    nodes = materialize(spark, trie_nodes(rows), "prefix-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = materialize(spark, nodes, "prefix-nodes")
    totals = roll_up(spark, nodes, longest // height + 1)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    digest = F.coalesce("digest", F.sha2(F.coalesce(F.col("first_end").cast("string"), F.lit("")).cast("binary"), 256))
    return (
        nodes.drop("path")
        .join(totals, "node")
        .join(above, "parent", "left")
        .join(end_digests(rows, nodes), "node", "left")
        .select(
            "conv_id",
            F.col("node.depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            F.col("n_children").cast("long").alias("n_children"),
            "n_leaves",
            "saved_tokens",
            digest.alias("ends_sha256"),
        )
    )
