"""Remove text that repeats anywhere: every byte inside a long string that starts twice.

A string of ``length`` bytes that occurs twice holds the same smallest hashed run of
``ANCHOR`` bytes both times.  Neighbouring strings mostly share that run, their anchor, and are
kept as one segment.  Segments with a repeated anchor are the only candidates, and equal ones
are one candidate.  They are dealt into shards by anchor, so equal strings always meet; a
suffix array of each shard, with its common prefixes, then shows which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.suffixes import permuted_common_prefixes, suffix_array
from ledgerstar.llm.words import byte_sums, mix, sum_hash, text_bytes
from ledgerstar.session import materialize

#: Bytes of an anchor.  Longer ones make fewer chance candidates, shorter ones longer segments.
ANCHOR = 64

#: Bytes of text that one step over documents, and one suffix array, works on.
SCAN_BYTES = 256 << 10
SHARD_BYTES = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes in each."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, text, start, size and sightings of all segments of the texts in ``data``.

    A segment covers all strings of ``length`` bytes that start in a row and share an anchor.
    ``offsets`` tells where texts start.  ``sightings`` is 2 if the anchor may occur again
    within the segment, as it does where a text repeats itself at once.
    """
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none, none
    sums = byte_sums(data)
    place = np.arange(len(data) + 1)
    hashed = mix(sum_hash(sums, place[:-ANCHOR], place[ANCHOR:]))
    least, width, reach = hashed, length - ANCHOR + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    place = place[: len(least)]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
    run = np.flatnonzero(new)
    since = place - np.repeat(run, np.diff(np.append(run, len(least))))
    first = np.flatnonzero(since % width == 0)  # where an anchor goes on repeating, cut evenly
    stop = np.minimum(np.append(first[1:], len(least)), offsets[text[first] + 1] - length + 1)
    first, stop = first[stop > first], stop[stop > first]  # else the text ends too soon
    anchor, text, end = least[first], text[first], stop - 1 + length
    # Anchors are small numbers; those above the line are taken as repeated without a look.
    line = np.uint64(1 << 60)
    values, times = np.unique(hashed[hashed < line], return_counts=True)
    repeated = np.append(values[times > 1], line)
    twice = repeated[np.searchsorted(repeated[:-1], anchor)] == anchor
    twice |= anchor >= line
    return anchor, mix(sum_hash(sums, first, end) + (end - first).astype(np.uint64)), text, first - offsets[text], end - first, twice + 1


def find_segments(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SCAN_BYTES):
            anchor, hashed, text, start, size, sightings = segments(*text_bytes(batch.column("text")), length)
            yield pa.record_batch(
                [pa.array(anchor.view(np.int64)), pa.array(hashed.view(np.int64)), batch.column("id").take(pa.array(text)), pa.array(start), pa.array(size.astype(np.int32)), pa.array(sightings.astype(np.int32))],
                ["anchor", "hash", "id", "start", "size", "sightings"],
            )

    return texts.mapInArrow(run, "anchor long, hash long, id long, start long, size int, sightings int")


def cut_segments(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``anchor``, ``hash``, ``copies`` and ``data``: the bytes of one copy of each segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text, own = (batch.column("text")[i].as_py() or "").encode(), batch.column("wanted")[i].values
                data = [text[a : a + n] for a, n in zip(own.field("start").to_pylist(), own.field("size").to_pylist())]
                yield pa.record_batch([own.field("anchor"), own.field("hash"), own.field("copies"), pa.array(data, pa.binary())], ["anchor", "hash", "copies", "data"])

    per_text = wanted.groupBy("id").agg(F.collect_list(F.struct("anchor", "hash", "copies", "start", "size")).alias("wanted"))
    return texts.join(per_text, "id").select("text", "wanted").mapInArrow(run, "anchor long, hash long, copies long, data binary")


def repeated_starts(data: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment and offset of every string that starts at least twice, counting copies."""
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    text = np.frombuffer(b"".join(data), np.uint8)
    order = suffix_array(text)
    shared = permuted_common_prefixes(text, order)[order]
    segment = np.repeat(np.arange(len(data)), sizes)
    begin = np.cumsum(sizes) - sizes
    offset = np.arange(len(text)) - begin[segment]
    whole = (offset + length <= sizes[segment])[order]  # a string that runs on into the next segment is none
    group = np.cumsum(shared < length)
    times = np.bincount(group, np.where(whole, copies[segment[order]], 0))
    found = np.sort(order[whole & (times[group] >= 2)])
    return segment[found], offset[found]


def search_shards(cut: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``hash`` and ``spans``: the parts of each segment that repeat."""

    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        segment, offset = repeated_starts(table.column("data").to_pylist(), table.column("copies").to_numpy(), length)
        new = np.concatenate([[True], (segment[1:] != segment[:-1]) | (offset[1:] > offset[:-1] + length)])[: len(segment)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(segment)) - 1 if len(first) else first
        own = pa.array(segment[first])
        return pa.record_batch(
            [table.column("anchor").take(own).combine_chunks(), table.column("hash").take(own).combine_chunks(), pa.array(offset[first].astype(np.int32)), pa.array((offset[last] + length).astype(np.int32))] if len(first) else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32())],
            ["anchor", "hash", "first", "end"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            borders = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            ends = np.cumsum([len(x) for x in batch.column("data").to_pylist()])
            at = 0
            if held and len(batch) and size >= SHARD_BYTES and held[-1].column("anchor")[-1].as_py() != anchor[0]:
                yield search(held)
                held, size = [], 0
            for border in borders.tolist():  # an array ends only between anchors
                if size + ends[border - 1] - (ends[at - 1] if at else 0) >= SHARD_BYTES:
                    yield search([*held, batch.slice(at, border - at)])
                    held, size, at = [], 0, border
            if at < len(batch):
                held.append(batch.slice(at))
                size += ends[-1] - (ends[at - 1] if at else 0)
        if held:
            yield search(held)

    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "anchor long, hash long, first int, end int")


def remove_repeated_text(
    spark: SparkSession, docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``removed``, ``kept``.

    Texts are UTF-8 bytes; null is empty.  ``removed`` lists the parts (``first`` up to ``end``)
    covered by strings of ``length`` bytes that also start elsewhere, in the same text or
    another; ``kept`` holds the remaining bytes, which may split a character.  Both copies of a
    repeated string go.  Ids are unique integers.  Other columns are ignored.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = find_segments(texts, length)
    again = materialize(
        spark,
        found.repartition("anchor").selectExpr("*", "sum(sightings) over (partition by anchor) as times").where("times > 1").drop("times", "sightings"),
        "repeated-anchors",
    )
    wanted = again.groupBy("anchor", "hash").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "size")).alias("at"))
    spans = materialize(spark, search_shards(cut_segments(wanted.select("anchor", "hash", "copies", "at.*"), texts), length), "repeated-spans")
    parts = (
        again.join(spans, ["anchor", "hash"])
        .groupBy("id")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end")).alias("end"))).alias("parts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SCAN_BYTES):
            rows = [_without(text, parts) for text, parts in zip(batch.column("text").to_pylist(), batch.column("parts"))]
            yield pa.record_batch(
                [batch.column("id"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), pa.array([r[2] for r in rows], pa.binary())],
                ["id", "n_bytes", "removed", "kept"],
            )

    schema = "id long, n_bytes long, removed array<struct<first:long,end:long>>, kept binary"
    return texts.join(parts, "id", "left").select("id", "text", "parts").mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def _without(text: str | None, parts: pa.ListScalar) -> tuple[int, list[dict], bytes]:
    data = (text or "").encode()
    if not parts.is_valid:
        return len(data), [], data
    first, end = (parts.values.field(k).to_numpy() for k in ("first", "end"))
    order = np.argsort(first)
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], first[1:] > end[:-1]])
    first, end = first[new], end[np.append(np.flatnonzero(new)[1:], len(end)) - 1]
    kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*first.tolist(), len(data)]))
    return len(data), [{"first": a, "end": b} for a, b in zip(first.tolist(), end.tolist())], kept
