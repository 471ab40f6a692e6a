"""Find hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of whole numbers, so they are exact wherever they are computed.  Each
row is stored with its angles to a few reference directions.  By the triangle inequality these
bound the angle between an anchor and a row, and with both norms the score.  Rows lie sorted by
their nearest reference and their angle to it; a window of neighbouring rows is scored against an
anchor only if its bounds reach the scores that the anchor still looks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.session import materialize, scratch_path

#: Reference directions, and the rows they are chosen from.  They affect speed, never results.
REFERENCES, SAMPLE_ROWS = 12, 4096

#: Anchors that one scan of all rows serves: about 5 MB at 64 dimensions.
BLOCK_ANCHORS = 8192

#: Neighbouring rows whose bounds are taken together, and anchors scored against them at once.
WINDOW_ROWS, SCORED_ANCHORS = 1024, 1024

#: Components are kept within this range, so that up to 8192 products add up exactly in a double.
LARGEST = 1 << 20

#: Angles are stored in single precision; bounds give way by this much.
ANGLE_ERROR = 1e-5


def matrix(lists: pa.Array) -> np.ndarray:
    """Number lists as rows of doubles; shorter ones end in zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def angles_to(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(products(vectors, references) / np.maximum(norms, 1e-300)[:, None], -1, 1))


def choose_references(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors far apart: each is the row farthest from those chosen before it, or all rows if few."""
    norms = np.sqrt((vectors**2).sum(axis=1))
    units = vectors[norms > 0] / norms[norms > 0][:, None]
    if not len(units):
        return np.ones((1, 1))
    chosen = [0]
    nearest = products(units, units[:1])[:, 0]
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, products(units, units[chosen[-1:]])[:, 0])
    return units[chosen]


class Rows(NamedTuple):
    id: np.ndarray
    label: np.ndarray
    norm: np.ndarray
    angles: np.ndarray
    vector: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch | pa.Table) -> Rows:
        get = lambda name: batch.column(name).combine_chunks() if isinstance(batch, pa.Table) else batch.column(name)
        return Rows(*(get(c).to_numpy(zero_copy_only=False) for c in ("id", "label", "norm")), matrix(get("angles")), matrix(get("vector")))

    def take(self, which: np.ndarray | slice) -> Rows:
        return Rows(*(part[which] for part in self))


class Wanted(NamedTuple):
    """What each anchor looks for: in each of its places, the best rows that score from ``low`` to ``high``."""

    anchors: Rows
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    count: int


def score_bounds(anchors: Rows, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor: bounds of its scores with all ``rows``."""
    least, most = rows.angles.min(axis=0), rows.angles.max(axis=0)
    near = np.maximum(anchors.angles - most, least - anchors.angles).max(axis=1)
    far = np.minimum(anchors.angles + most, 2 * np.pi - anchors.angles - least).min(axis=1)
    top, bottom = np.cos(np.clip(near - ANGLE_ERROR, 0, np.pi)), np.cos(np.clip(far + ANGLE_ERROR, 0, np.pi))
    small, large = rows.norm.min(), rows.norm.max()
    slack = 1 + 1e-9 * anchors.norm * large
    return anchors.norm * np.where(bottom > 0, small, large) * bottom - slack, anchors.norm * np.where(top > 0, large, small) * top + slack


def best_of(place: np.ndarray, score: np.ndarray, row_id: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` best in each place, in order: higher scores first, then smaller ids."""
    order = np.lexsort((row_id, -score, place))
    place, score, row_id = place[order], score[order], row_id[order]
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
    rank = np.arange(len(place)) - np.repeat(first, np.diff(np.r_[first, len(place)]))
    return place[rank < count], score[rank < count], row_id[rank < count]


def search(batches: Iterator[pa.RecordBatch], wanted: Wanted) -> tuple[np.ndarray, ...]:
    """Place (anchor times places plus number), score and id of the best rows among all batches."""
    anchors, places = wanted.anchors, wanted.low.shape[1]
    low, ceiling = wanted.low.astype(float), wanted.high.max(axis=1, initial=-np.inf)
    best = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))
    for batch in batches:
        everything = Rows.of(batch)
        for at in range(0, len(batch), WINDOW_ROWS):
            rows = everything.take(slice(at, at + WINDOW_ROWS))
            bottom, top = score_bounds(anchors, rows)
            live = np.flatnonzero((top >= low.min(axis=1, initial=np.inf)) & (bottom <= ceiling))
            for some in (live[i : i + SCORED_ANCHORS] for i in range(0, len(live), SCORED_ANCHORS)):
                score = products(anchors.vector[some], rows.vector)
                fits = (score >= low[some].min(axis=1)[:, None]) & (score <= ceiling[some][:, None])
                fits &= (anchors.label[some][:, None] == rows.label) == wanted.same_label
                i, j = np.nonzero(fits & (anchors.id[some][:, None] != rows.id))
                own, found = some[i], score[i, j]
                inside = (found[:, None] >= low[own]) & (found[:, None] <= wanted.high[own])
                k, place = np.nonzero(inside)
                if len(k):
                    new = (own[k] * places + place, found[k], rows.id[j[k]])
                    best = best_of(*(np.concatenate(pair) for pair in zip(best, new)), wanted.count)
                    # A full place looks for nothing below its last row any more.
                    last = np.flatnonzero(np.r_[best[0][1:] != best[0][:-1], True])
                    full = last[np.diff(np.r_[-1, last]) == wanted.count]
                    low.flat[best[0][full]] = best[1][full]
    return best


def find_best(rows: DataFrame, wanted: Wanted) -> DataFrame:
    """``place``, ``score``, ``id`` and ``rank`` from 1: the best rows of the whole table for each place."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)  # at most BLOCK_ANCHORS anchors

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, score, row_id = search(batches, shared.value)
        yield pa.record_batch([place, score.astype(np.int64), row_id], ["place", "score", "id"])

    found = rows.mapInArrow(scan, "place long, score long, id long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.count)


def stored_rows(spark: SparkSession, embeddings: DataFrame, scale: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """All rows that take part, with norm and angles, sorted so that neighbours point the same way."""
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    rows = (
        embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
        .withColumn("vector", F.transform("vector", whole))
    )
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow().combine_chunks()
    references = choose_references(matrix(sample.column("vector").combine_chunks()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            norms = np.sqrt((vectors**2).sum(axis=1))
            angles = angles_to(vectors, norms, references).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(0, angles.size + 1, len(references), dtype=np.int32), pa.array(angles.ravel()))
            near = angles.argmin(axis=1) if len(angles) else np.empty(0, np.int64)
            columns = [*batch.columns, pa.array(norms), lists, pa.array(near.astype(np.int32)), pa.array(angles[np.arange(len(near)), near])]
            yield pa.record_batch(columns, [*batch.schema.names, "norm", "angles", "near", "angle"])

    measured = rows.mapInArrow(measure, "id long, label long, vector array<int>, norm double, angles array<float>, near int, angle float")
    measured = materialize(spark, measured, "measured-vectors")
    order = ["near", "angle", "id"]  # with the id, rows that are equal are still dealt to many tasks
    return materialize(spark, measured.repartitionByRange(*order).sortWithinPartitions(*order).drop("near", "angle"), "sorted-vectors")


def mine_hard_negatives(
    spark: SparkSession,
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per anchor, positive and hard negative, ``rank`` 1 being the hardest.

    Components are multiplied by ``scale`` and rounded down, and a score is the inner product of
    two rows.  An anchor's positives are the ``positives`` best other rows of its label.  The
    negatives of a positive are the ``negatives`` best rows of other labels that score at least
    ``least_percent`` of what it scores, and not more.  Of equal scores, smaller ids come first.

    ``is_anchor`` is a condition on a column ``id``.  Anchors are taken in blocks of bounded size,
    each against all rows.  Rows with a null id or label, or with a vector that is null or holds a
    null or non-finite component, take no part.  Shorter vectors count as ending in zeros, and
    scaled components beyond 2**20 as 2**20.  Rows that share an id all count as candidates, never
    for an anchor of that id; as an anchor, the first of them by label and vector stands for all.
    """
    rows = stored_rows(spark, embeddings, scale, id_col, label_col, vector_col)
    anchors = rows.where(is_anchor)
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    out = scratch_path(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id", "label", "vector").toArrow()
        own = Rows.of(own)
        own = own.take(np.unique(own.id, return_index=True)[1])
        everywhere = np.full((len(own.id), 1), np.inf)
        found = find_best(rows, Wanted(own, -everywhere, everywhere, True, positives)).toArrow()  # a few rows an anchor
        at = found.column("place").to_numpy(), found.column("rank").to_numpy() - 1
        score, positive = np.zeros((2, len(own.id), positives), dtype=np.int64)
        score[at], positive[at] = found.column("score").to_numpy(), found.column("id").to_numpy()
        low, high = np.full((2, len(own.id), positives), np.inf)
        high = -high  # a place without a positive accepts nothing
        low[at], high[at] = -(-score[at] * least_percent // 100), score[at]
        pairs = spark.createDataFrame(
            pa.table(
                {
                    "place": np.arange(score.size),
                    "anchor_id": np.repeat(own.id, positives),
                    "positive_id": positive.ravel(),
                    "positive_score": score.ravel(),
                }
            )
        )
        hard = find_best(rows, Wanted(own, low, high, False, negatives)).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        hard.join(pairs, "place").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)
