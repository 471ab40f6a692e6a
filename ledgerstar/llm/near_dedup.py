"""Near-duplicate documents by order MinHash.

A document's k-mers are its runs of five words, each labelled with its occurrence number.  A
sketch holds the few k-mers whose hashes are smallest, in the order in which they stand in the
text, so two documents share it only if they share those k-mers and their order: it is
sensitive to edit similarity, not to common vocabulary.  Documents that share any sketch are
aligned within a band, and count as near duplicates if enough of their k-mers match in order.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.components import connected_components
from ledgerstar.llm.words import mix, steps, word_hashes
from ledgerstar.session import materialize

#: K-mers hashed at once, so a very long text needs no more memory than others.
BLOCK = 1 << 15

#: Up to this many texts that share a sketch are all compared with each other.
SMALL = 16

#: Texts of fewer k-mers are found through their rarest ones, as a finer sketch would take in
#: most of such a text and so miss a copy with one more word.
SHORT = 40

#: Counters of k-mers, from which the rarest of a text are chosen.
COUNTERS = 1 << 18

#: Sketches that tell apart texts which share passages only, and how many k-mers each samples.
FINER_SKETCHES, FINER_SAMPLE = 48, 8

#: 64-bit words of parities, which rule out most pairs of texts that only share passages.
PARITY_WORDS = 16

#: K-mers that one task looks through for those of several components, about 24 bytes each.
SEGMENT_KMERS = 1 << 20

#: Texts of one sketch that a task compares with all others of that sketch.
BLOCK_TEXTS = 512


def kmers(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words, equal ones told apart by their occurrence number."""
    if len(words) == 0:
        return words
    k = min(k, len(words))  # a shorter text is one k-mer
    n = len(words) - k + 1
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    runs = mix(runs + np.uint64(k))
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if same.any():
        place = np.arange(n)
        first = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), place, 0))
        runs[order] = mix(runs[order] + (place - first).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return runs


def sketch(labelled: np.ndarray, seeds: np.ndarray, sample: int) -> np.ndarray:
    """For each seed, one hash of the ``sample`` smallest k-mers in text order."""
    least, places = np.empty((len(seeds), 0), np.uint64), np.empty((len(seeds), 0), np.int64)
    for at in range(0, len(labelled), BLOCK):
        hashed = labelled[None, at : at + BLOCK] * seeds[:, None]
        hashed ^= hashed >> np.uint64(32)
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        if hashed.shape[1] > sample:
            some = np.argpartition(hashed, sample - 1, axis=1)[:, :sample]
            hashed = np.take_along_axis(hashed, some, axis=1)
        else:
            some = np.broadcast_to(np.arange(hashed.shape[1]), hashed.shape)
        least, places = np.hstack([least, hashed]), np.hstack([places, some + at])
        if least.shape[1] > sample:
            some = np.argpartition(least, sample - 1, axis=1)[:, :sample]
            least, places = np.take_along_axis(least, some, axis=1), np.take_along_axis(places, some, axis=1)
    chosen = labelled[np.sort(places, axis=1)]
    out = np.arange(len(seeds), dtype=np.uint64)
    for column in chosen.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """K-mers of ``a`` and ``b`` that match in order, as a share of all distinct ones.

    The band leaves out places further apart than a similarity of ``threshold`` allows, which
    changes no similarity of that much or more.
    """
    if len(a) == 0 or len(b) == 0:
        return 0.0
    order = np.argsort(a)
    at = np.minimum(np.searchsorted(a, b, sorter=order), len(a) - 1)
    place = order[at]
    band = int((1 - threshold) * (len(a) + len(b))) + 1
    match = (a[place] == b) & (np.abs(place - np.arange(len(b))) <= band)
    path = place[match]
    if len(path) < threshold * max(len(a), len(b)):
        return 0.0
    if (path[1:] > path[:-1]).all():
        length = len(path)
    else:  # the longest rising chain of places is the best alignment
        ends: list[int] = []
        for p in path.tolist():
            i = bisect_left(ends, p)
            ends[i : i + 1] = [p]
        length = len(ends)
    return length / (len(a) + len(b) - length)


def parities(labelled: np.ndarray) -> np.ndarray:
    """K-mers counted into ``64 * PARITY_WORDS`` bins, of which only odd or even is kept."""
    bins = np.bincount((labelled >> np.uint64(20)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return np.packbits((bins & 1).astype(np.uint8)).view(np.int64)


def may_be_near(threshold: float) -> Column:
    """False only for pairs whose similarity is surely below ``threshold``.

    Each k-mer that just one of two texts holds changes one bin, so the bins that differ are
    never more than these k-mers.
    """
    differ = sum(F.bit_count(F.col("parities")[i].bitwiseXOR(F.col("parities_end")[i])) for i in range(PARITY_WORDS))
    return differ <= (1 - threshold) / (1 + threshold) * (F.col("n") + F.col("n_end")) + 1e-6


def sketch_texts(texts: DataFrame, k: int, sketches: int, sample: int, seed: int) -> DataFrame:
    """``id``, ``n`` k-mers, two hashes of all words, ``sketches`` and ``parities`` of every text."""
    seeds = np.random.default_rng(seed).integers(0, 1 << 63, sketches, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            words, starts = word_hashes(batch.column("text"))
            own = [kmers(words[a:b], k) for a, b in zip(starts, starts[1:])]
            whole = np.array([_digest(words[a:b]) for a, b in zip(starts, starts[1:])], dtype=np.int64).reshape(-1, 2)
            values = [sketch(x, seeds, sample).view(np.int64) if len(x) else [] for x in own]
            yield pa.record_batch(
                [batch.column("id"), pa.array([len(x) for x in own], pa.int64()), pa.array(whole[:, 0]), pa.array(whole[:, 1]), pa.array(values, pa.list_(pa.int64())), pa.array([parities(x) for x in own], pa.list_(pa.int64()))],
                ["id", "n", "w1", "w2", "sketches", "parities"],
            )

    return texts.mapInArrow(run, "id long, n long, w1 long, w2 long, sketches array<long>, parities array<long>")


def least_shared(n: int, other: int, threshold: float) -> int:
    """K-mers that texts of ``n`` and ``other`` ones share at least if they are near duplicates."""
    return math.ceil(threshold / (1 + threshold) * (n + other) - 1e-6)


def count_kmers(spark: SparkSession, texts: DataFrame, k: int) -> np.ndarray:
    """How many k-mers of all ``texts`` fall to each of ``COUNTERS`` counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in steps(batches, "text"):
            words, starts = word_hashes(batch.column("text"))
            for a, b in zip(starts, starts[1:]):
                total[(kmers(words[a:b], k) % np.uint64(COUNTERS)).astype(np.int64)] += 1
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["counter", "n"])

    found = texts.mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_kmers(spark: SparkSession, texts: DataFrame, k: int, threshold: float) -> DataFrame:
    """``id``, ``n``, ``parities`` and the rarest k-mers of texts, ``as_shorter`` and ``as_longer``.

    If two texts must share ``s`` k-mers, and all k-mers are put in one order, the first
    ``n - s + 1`` of each have one in common.  Each k-mer is hashed with the length of the
    shorter text, as ``s`` depends on it.  So any two near duplicates of which the shorter has
    fewer than ``SHORT`` k-mers share a value, one ``as_shorter`` and the other ``as_longer``.
    The order decides only how many other texts share one; with rare k-mers first, few do.
    """
    counts = spark.sparkContext.broadcast(count_kmers(spark, texts, k))

    def values(ordered: np.ndarray, other: int, shorter: int) -> np.ndarray:
        first = ordered[: max(len(ordered) - least_shared(len(ordered), other, threshold) + 1, 0)]
        return mix(first + np.uint64(shorter) * np.uint64(0x9E3779B97F4A7C15 >> 8)).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            words, starts = word_hashes(batch.column("text"))
            own = [kmers(words[a:b], k) for a, b in zip(starts, starts[1:])]
            shorter, longer = [], []
            for x in own:
                n = len(x)
                x = x[np.lexsort((x, counts.value[(x % np.uint64(COUNTERS)).astype(np.int64)]))]
                shorter.append(values(x, n, n) if n < SHORT else [])
                lengths = range(math.ceil(threshold * n - 1e-6), min(n, SHORT - 1) + 1)
                longer.append(np.concatenate([np.empty(0, np.int64), *(values(x, m, m) for m in lengths)]))
            yield pa.record_batch(
                [batch.column("id"), pa.array([len(x) for x in own], pa.int64()), pa.array([parities(x) for x in own], pa.list_(pa.int64())), pa.array(shorter, pa.list_(pa.int64())), pa.array(longer, pa.list_(pa.int64()))],
                ["id", "n", "parities", "as_shorter", "as_longer"],
            )

    return texts.mapInArrow(run, "id long, n long, parities array<long>, as_shorter array<long>, as_longer array<long>")


def with_shared_kmers(spark: SparkSession, texts: DataFrame, k: int, threshold: float, total: int) -> DataFrame:
    """``id`` of those texts that may have a near duplicate in another ``component``.

    Two near duplicates share at least ``threshold`` of the k-mers of each.  So a text is left out if
    fewer of its k-mers occur in any other component, as with texts that share one passage.  All
    ``total`` k-mers are dealt to tasks by their hash, packed together and not as rows.
    """
    segments = max(16, -(-total // SEGMENT_KMERS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            words, starts = word_hashes(batch.column("text"))
            own = [kmers(words[a:b], k) for a, b in zip(starts, starts[1:])]
            sizes = [len(x) for x in own]
            found = np.concatenate([np.empty(0, np.uint64), *own])
            text, component = (np.repeat(batch.column(c).to_numpy(), sizes) for c in ("id", "component"))
            segment = (mix(found) % np.uint64(segments)).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            borders = np.searchsorted(segment[order], np.arange(segments + 1))
            parts = [[x[order[a:b]].tobytes() for a, b in zip(borders, borders[1:])] for x in (found, text, component)]
            yield pa.record_batch([pa.array(np.arange(segments)), *map(pa.array, parts)], ["segment", "kmers", "texts", "components"])

    def count(table: pa.Table) -> pa.Table:
        found, text, component = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("kmers", "texts", "components"))
        order = np.lexsort((component, found))
        found, text, component = found[order], text[order], component[order]
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][: len(found)])
        last = np.r_[first[1:], len(found)] - 1
        several = np.repeat(component[first] != component[last], last - first + 1)
        ids, n = np.unique(text[several], return_counts=True)
        return pa.table({"id": ids, "shared": n})

    dealt = texts.select("id", "component", "text").mapInArrow(deal, "segment long, kmers binary, texts binary, components binary")
    shared = dealt.groupBy("segment").applyInArrow(count, "id long, shared long").groupBy("id").agg(F.sum("shared").alias("shared"))
    enough = F.col("shared") >= threshold * F.col("n") - 1e-6
    return materialize(spark, texts.select("id", "n").join(shared, "id").where(enough).select("id"), "texts-with-shared-kmers")


def _digest(words: np.ndarray) -> tuple[int, int]:
    place = np.arange(1, len(words) + 1, dtype=np.uint64)
    return tuple(int(mix(words ^ mix(place * np.uint64(s))).sum(dtype=np.uint64).view(np.int64)) for s in (3, 5))


def verified(pairs: DataFrame, texts: DataFrame, k: int, threshold: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose aligned similarity reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None  # rows of one a mostly follow each other
        for batch in batches:
            keep = []
            for at in range(len(batch)):
                a, text, other = (batch.column(c)[at] for c in (0, 2, 3))
                if a.as_py() != last:
                    last, left = a.as_py(), kmers(word_hashes(pa.array([text.as_py()]))[0], k)
                right = kmers(word_hashes(pa.array([other.as_py()]))[0], k)
                keep.append(aligned_similarity(left, right, threshold) >= threshold)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(run, "a long, b long")


def groups_so_far(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """``texts`` with the ``component`` of each ``first``; one without links is its own."""
    found = groups.select(F.col("id").alias("first"), "component")
    return texts.join(found, "first", "left").withColumn("component", F.coalesce("component", "first"))


def mixed(members: DataFrame) -> DataFrame:
    """Those members whose value is shared by texts of several components, and its ``size``."""
    value = members.groupBy("which", "value").agg(F.count("*").alias("size"), F.min("component").alias("_low"), F.max("component").alias("_high"))
    return members.join(value.where("_low < _high").drop("_low", "_high"), ["which", "value"])


def other_side() -> list[Column]:
    """The columns of a member as those of the other text of a pair."""
    names = {"first": "end", "n": "n_end", "parities": "parities_end", "component": "other"}
    return [F.col(c).alias(to) for c, to in names.items()]


def pairs_with_ends(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``first``, ``end`` of each ``longer`` member with two of the ``shorter`` ones that share its value.

    These are the ones of the smallest and the largest id, so there are at most two pairs for each member."""
    member = F.struct("first", "n", "parities", "component")
    ends = members.where("shorter").groupBy("which", "value").agg(F.min(member).alias("low"), F.max(member).alias("high"))
    ends = ends.select("which", "value", F.explode(F.array_distinct(F.array("low", "high"))).alias("e")).select("which", "value", "e.*")
    right = ends.select("which", "value", *other_side())
    near = members.where("longer").join(right, ["which", "value"]).where("component != other").where(may_be_near(threshold))
    return near.select("first", "n", "end", "n_end")


def pairs_between_components(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``first``, ``end`` that share a value but no component, and may reach the threshold.

    Members marked ``longer`` meet those marked ``shorter`` that have no more k-mers.  Each
    value's texts are split into blocks, so that one task compares a block with the rest.  Texts
    that share several sketches are a pair only at the first of them: ``earlier`` holds a text's
    sketches before that value.
    """
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS).cast("int")
    left = members.where("longer").withColumn("block", F.pmod(F.xxhash64("first"), blocks).cast("int"))
    right = members.where("shorter").select("which", "value", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.col("earlier").alias("earlier_end"), *other_side())
    once = "component != other and (n > n_end or n = n_end and component < other)"
    first_shared = ~F.arrays_overlap("earlier", "earlier_end")
    near = left.join(right, ["which", "value", "block"]).where(once).where(may_be_near(threshold)).where(first_shared)
    return near.select("first", "n", "end", "n_end")


def near_duplicate_groups(
    spark: SparkSession,
    docs: DataFrame,
    k: int = 5,
    threshold: float = 0.8,
    sketches: int = 16,
    sample: int = 3,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col``, ``group_id`` (the smallest id of its group), ``kept``.

    Groups are joined by links between documents of which at least ``threshold`` of all their
    runs of ``k`` words match in order; ``kept`` marks one document of each group.  Texts with
    equal words are one text from the start.

    Up to ``SMALL`` texts that share a sketch are all compared; of more, each is first compared
    with the one of the smallest id and the one of the largest, which joins thousands of copies
    with little work.  Texts that share such a sketch and are still in different groups, and whose
    runs mostly occur in other groups too, get finer sketches.  Those that share one are again compared with two of them first,
    and then all across the groups that are left, but for pairs that a bound on their differing runs rules out.  Where the shorter text has fewer than
    ``SHORT`` runs, shared rare runs take the place of the finer sketches and miss no pair.
    Two texts at exactly the threshold share one of 16 sketches with a probability of 0.9999,
    and one of the finer ones with 0.999.  A text of fewer than ``k`` words is a single run.

    Null, empty and wordless texts belong to no group but their own.  Ids are unique integers.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = materialize(spark, sketch_texts(texts, k, sketches, sample, seed).drop("parities"), "sketches")
    copies = known.where("n > 0").groupBy("w1", "w2", "n").agg(F.min("id").alias("first"), F.first("sketches").alias("sketches"))
    copies = materialize(spark, copies, "distinct-texts")
    shared = copies.select("first", "n", F.posexplode("sketches").alias("which", "value"))
    buckets = (
        shared.groupBy("which", "value")
        .agg(F.count("*").alias("size"), F.min("first").alias("low"), F.max("first").alias("high"))
        .where("size > 1")
    )
    # Stored, as both sides of the next joins read it: texts that share a sketch with another.
    shared = materialize(spark, shared.join(buckets, ["which", "value"]), "shared-sketches")
    small = shared.where(F.col("size") <= SMALL).select("which", "value", "first", "n")
    others = small.select("which", "value", F.col("first").alias("end"), F.col("n").alias("n_end"))
    large = shared.where(F.col("size") > SMALL)
    sizes = copies.select(F.col("first").alias("end"), F.col("n").alias("n_end"))
    to_ends = large.select("first", "n", F.explode(F.array("low", "high")).alias("end")).distinct().join(sizes, "end")

    def links(candidates: DataFrame) -> DataFrame:
        pairs = (
            candidates.where(F.least("n", "n_end") >= threshold * F.greatest("n", "n_end"))
            .select(F.least("first", "end").alias("a"), F.greatest("first", "end").alias("b"))
            .distinct()
        )
        return verified(materialize(spark, pairs, "pairs"), texts, k, threshold)

    near = small.join(others, ["which", "value"]).where("first < end").select("first", "n", "end", "n_end")
    groups = connected_components(spark, links(near.unionByName(to_ends.where("first != end"))))

    apart = mixed(groups_so_far(large.select("which", "value", "first", "n"), groups)).select("first", "n", "component").distinct()
    apart = materialize(spark, apart, "apart")
    components = apart.select(F.col("first").alias("id"), "component")
    again = texts.join(apart.select(F.col("first").alias("id"), "n", "component"), "id")
    total = apart.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    again = again.drop("component").join(with_shared_kmers(spark, again, k, threshold, total), "id")
    # Stored, as they are read twice.
    long = sketch_texts(again.where(F.col("n") >= SHORT).drop("n"), k, FINER_SKETCHES, FINER_SAMPLE, seed + 1)
    long = materialize(spark, long.join(components, "id"), "finer-sketches")
    short = materialize(spark, again.where(F.col("n") * threshold < SHORT).drop("n"), "short-texts")
    short = materialize(spark, rarest_kmers(spark, short, k, threshold).join(components, "id"), "rarest-kmers")

    def spread(some: DataFrame, values: Column, shorter: bool, longer: bool) -> DataFrame:
        own = some.select("*", values).withColumnRenamed("id", "first")
        return own.withColumns({"shorter": F.lit(shorter), "longer": F.lit(longer)})

    by_kmers = spread(short, F.explode("as_shorter").alias("value"), True, False).unionByName(spread(short, F.explode("as_longer").alias("value"), False, True))
    by_kmers = by_kmers.withColumns({"which": F.lit(-1), "earlier": F.array().cast("array<long>")})
    by_sketch = spread(long, F.posexplode("sketches").alias("which", "value"), True, True).withColumn("earlier", F.slice("sketches", F.lit(1), F.col("which")))
    member = ["which", "value", "first", "n", "parities", "component", "shorter", "longer", "earlier"]
    finer = materialize(spark, mixed(by_sketch.select(member).unionByName(by_kmers.select(member))), "shared-finer-values")

    def joined_by(pairs: DataFrame) -> DataFrame:
        return connected_components(spark, groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(links(pairs)))

    # Near copies join through two texts of each value first, so that few pairs are left to compare.
    groups = joined_by(pairs_with_ends(finer, threshold))
    finer = mixed(groups_so_far(finer.drop("component", "size"), groups))
    groups = joined_by(pairs_between_components(finer, threshold))

    groups = groups.select(F.col("id").alias("first"), "component")
    member = known.join(copies.select("w1", "w2", "n", "first"), ["w1", "w2", "n"], "left").join(groups, "first", "left")
    group = F.coalesce("component", "first", "id")
    return member.select(F.col("id").alias(id_col), group.alias("group_id"), (group == F.col("id")).alias("kept"))
