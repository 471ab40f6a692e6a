"""Batch fingerprints: SHA-256 over the delivered bytes, and replay detection.

A delivery's bytes are rebuilt from its lines: the header line, then each data line by line
number, each followed by the file's line end.  A data line is its non-null fields in the
header's column order (names matched ignoring case) joined by commas.  The batch hash is the
hex SHA-256 of the sales bytes, one zero byte, and the change bytes (empty without a change
file).  File names play no part.

SHA-256 takes bytes in order, so one task works through a delivery, one batch of lines after the
other: its memory does not grow with the files.  Deliveries are hashed side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar import schemas

#: Order of the parts of a delivery's bytes.
SALES, SEPARATOR, CHANGES = 0, 1, 2


def _line_end(col: Column) -> Column:
    return F.when(col == "CRLF", F.lit("\r\n")).when(col == "LF", F.lit("\n"))


def _data_line(header: Column, fields: list[str]) -> Column:
    """The delivered text of one line: its non-null fields, in the header's order."""
    names = F.split(F.lower(header), ",", -1)

    def pick(name: Column) -> Column:
        return F.coalesce(*[F.when(name == F.lit(f), F.col(f)) for f in fields])

    values = F.filter(F.transform(names, pick), lambda v: v.isNotNull())
    return F.array_join(values, ",")


def _file_bytes(deliveries: DataFrame, kind: str, part: int, lines: DataFrame, fields: list[str]) -> DataFrame:
    """The header and the lines of every delivery's file of one kind, each with its line end."""
    files = deliveries.where(F.col(f"{kind}_header").isNotNull()).select(
        "delivery_id",
        F.lit(part).alias("part"),
        F.col(f"{kind}_file").alias("file_name"),
        F.col(f"{kind}_header").alias("header"),
        _line_end(F.col(f"{kind}_line_end")).alias("end"),
    )
    head = files.withColumns({"at": F.lit(1), "text": F.col("header")})
    body = files.join(lines, "file_name").withColumns({"at": F.col("line_no"), "text": _data_line(F.col("header"), fields)})
    columns = ["delivery_id", "part", "file_name", "at", F.concat("text", "end").cast("binary").alias("data")]
    return head.select(columns).unionByName(body.select(columns))


def delivered_bytes(deliveries: DataFrame, order_feed: DataFrame, change_feed: DataFrame) -> DataFrame:
    """All ``data`` of each delivery, line by line, in the order of ``part`` and ``at``."""
    between = deliveries.select(
        "delivery_id", F.lit(SEPARATOR).alias("part"), F.lit(None).cast("string").alias("file_name"), F.lit(0).alias("at"), F.unhex(F.lit("00")).alias("data")
    )
    sales = _file_bytes(deliveries, "sales", SALES, order_feed, schemas.SALES_FIELDS)
    return sales.unionByName(between).unionByName(_file_bytes(deliveries, "changes", CHANGES, change_feed, schemas.CHANGE_FIELDS))


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for delivery, own in groupby(pieces, key=lambda row: row[0]):
        sha = hashlib.sha256()
        for _, data in own:
            sha.update(data)
        yield pa.record_batch([pa.array([delivery], pa.int64()), pa.array([sha.hexdigest()])], ["delivery_id", "batch_hash"])


def digest(pieces: DataFrame) -> DataFrame:
    """``delivery_id`` and ``batch_hash``, the digest of its ``data`` in the order of ``part`` and ``at``."""
    ordered = pieces.repartition("delivery_id").sortWithinPartitions("delivery_id", "part", "at", "data")
    return ordered.select("delivery_id", "data").mapInArrow(_running_digests, "delivery_id long, batch_hash string")


def batch_fingerprint(deliveries: DataFrame, order_feed: DataFrame, change_feed: DataFrame) -> DataFrame:
    """One row per delivery: its batch_hash."""
    return digest(delivered_bytes(deliveries, order_feed, change_feed))


def replay_detection(deliveries: DataFrame, fingerprints: DataFrame, batch_ledger: DataFrame) -> DataFrame:
    """Per delivery: whether its hash is committed, and the first delivery (by arrival) with it."""
    ledger = batch_ledger.select("batch_hash").distinct().withColumn("in_ledger", F.lit(True))
    d = deliveries.select("delivery_id", "arrived_at").join(fingerprints, "delivery_id")
    first = d.groupBy("batch_hash").agg(
        F.min_by("delivery_id", F.struct("arrived_at", "delivery_id")).alias("first_delivery_id")
    )
    return (
        d.join(first, "batch_hash")
        .join(ledger, "batch_hash", "left")
        .select(
            "delivery_id",
            "batch_hash",
            F.coalesce(F.col("in_ledger"), F.lit(False)).alias("in_ledger"),
            "first_delivery_id",
        )
    )
