"""Order versions: the latest version of every order and audits of the raw layer.

An order version is identified by ``(order_id, updated_at)``.  The raw layer keeps every
version ever loaded, tagged with the batch that wrote it; the current version of an order is
the one with the latest ``updated_at``, ties broken by the greater ``batch_hash``.  Arrival
order decides nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.functions.keys import as_bigint, exact_sum, revenue_cents

_STAGING = schemas.STAGING_SALES.fieldNames()


def latest_versions(raw: DataFrame, *, keep_batch_hash: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Current version of every order in ``raw`` (raw sales rows with ``batch_hash``).

    Written as one aggregate, ``max(struct(updated_at, batch_hash, payload...))`` per
    order: partial aggregation collapses repeated copies and stale versions on the map side,
    so the shuffle carries at most one row per order and partition.  Identical copies compare equal, so repeats count once.  ``columns`` limits the
    carried payload, so a report that needs few columns reads only those from the scan.
    """
    carried = [c for c in _STAGING if c not in ("order_id", "updated_at") and (columns is None or c in columns)]
    ordered = ["updated_at", "batch_hash"] + carried
    best = raw.groupBy("order_id").agg(F.max(F.struct(*ordered)).alias("v"))
    cols = [F.col("order_id")] + [F.col(f"v.{c}").alias(c) for c in _STAGING[1:] if c == "updated_at" or c in carried]
    if keep_batch_hash:
        cols.append(F.col("v.batch_hash").alias("batch_hash"))
    return best.select(*cols)


def latest_order_version(raw_committed: DataFrame) -> DataFrame:
    """Staging view: one row per order, its current version, without ``batch_hash``."""
    return latest_versions(raw_committed)


def order_version_audit(raw_committed: DataFrame) -> DataFrame:
    """One row per stored version ``(order_id, updated_at)``: copies, batches carrying it,
    whether it is the order's current stamp, and how many different payloads its copies hold."""
    payload = F.struct(*schemas.PAYLOAD_FIELDS)
    per_version = raw_committed.groupBy("order_id", "updated_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("batch_hash").alias("batches"),
        F.count_distinct(payload).alias("payload_variants"),
    )
    latest = raw_committed.groupBy("order_id").agg(F.max("updated_at").alias("latest"))
    return per_version.join(latest, "order_id").select(
        "order_id",
        "updated_at",
        "copies",
        "batches",
        (F.col("updated_at") == F.col("latest")).alias("is_current"),
        "payload_variants",
    )


def batch_delta_summary(raw_committed: DataFrame, batch_ledger: DataFrame) -> DataFrame:
    """Profile of every committed batch: rows, distinct versions, in-batch repeats and how
    many of its versions are still current (a stamp tie counts for the greater hash only)."""
    current = latest_versions(raw_committed, keep_batch_hash=True).select(
        "order_id", "updated_at", F.col("batch_hash").alias("current_hash")
    )
    per_version = raw_committed.groupBy("batch_hash", "order_id", "updated_at").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_version.join(current, ["order_id", "updated_at"], "left").withColumn(
        "is_current", F.coalesce(F.col("current_hash") == F.col("batch_hash"), F.lit(False))
    )
    per_batch = flagged.groupBy("batch_hash").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if("is_current").alias("current_versions"),
    )
    out = batch_ledger.select("batch_hash").join(per_batch, "batch_hash", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    versions = F.coalesce(F.col("versions"), F.lit(0)).cast("bigint")
    cur = F.coalesce(F.col("current_versions"), F.lit(0)).cast("bigint")
    return out.select(
        "batch_hash",
        rows.alias("rows"),
        versions.alias("versions"),
        (rows - versions).alias("repeats"),
        cur.alias("current_versions"),
        (versions - cur).alias("superseded_versions"),
    )


def orphan_batch_rows(order_history: DataFrame, batch_ledger: DataFrame) -> DataFrame:
    """Raw rows of batches that were written but never committed, profiled per batch."""
    orphans = order_history.join(batch_ledger.select("batch_hash"), "batch_hash", "left_anti")
    return orphans.groupBy("batch_hash").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.min("updated_at").alias("first_stamp"),
        F.max("updated_at").alias("last_stamp"),
    )


def ledger_consistency(order_history: DataFrame, batch_ledger: DataFrame) -> DataFrame:
    """Compare each committed batch's stored raw rows with its recorded input line count."""
    stored = order_history.groupBy("batch_hash").agg(F.count(F.lit(1)).alias("stored_rows"))
    out = batch_ledger.join(stored, "batch_hash", "left")
    stored_rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    difference = stored_rows - F.col("row_count").cast("bigint")
    return out.select(
        "batch_hash",
        "source_name",
        "row_count",
        stored_rows.alias("stored_rows"),
        difference.alias("difference"),
        (difference == 0).alias("consistent"),
    )


_LAG_BUCKETS = [
    ("negative", None, -1),
    ("same_day", 0, 0),
    ("1-6", 1, 6),
    ("7-30", 7, 30),
    ("31-90", 31, 90),
    ("91-365", 91, 365),
    ("over_365", 366, None),
]


def late_order_profile(raw_committed: DataFrame) -> DataFrame:
    """Orders and revenue by the days between order date and the order's first stamp."""
    first = raw_committed.groupBy("order_id").agg(F.min("updated_at").alias("first_stamp"))
    current = latest_versions(raw_committed)
    lag = F.datediff(F.to_date(F.col("first_stamp")), F.col("order_date"))
    bucket = None
    for name, lo, hi in _LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    joined = current.join(first, "order_id").withColumn("bucket", bucket)
    return joined.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("orders"),
        as_bigint(exact_sum(revenue_cents(F.col("quantity"), F.col("unit_price_cents")))).alias("revenue_cents"),
    )
