"""Queries over delivered files that have not been loaded yet.

Each public function takes ``(spark, folder)`` and reads the delivery feeds (and, where a
comparison with the stored state is needed, the committed tables) from ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.operators import dimensions, fingerprint, validation
from ledgerstar.session import materialize
from ledgerstar.sources.tables import read_feeds, read_state


def validated_sales_lines(spark: SparkSession, order_feed: DataFrame) -> DataFrame:
    """Every sales line typed or quarantined with its reason, written once and read back."""
    return materialize(spark, validation.sales_line_validation(order_feed), "validated-sales-lines")


def validated_change_lines(spark: SparkSession, change_feed: DataFrame) -> DataFrame:
    """Every change line typed or quarantined with its reason, written once and read back."""
    return materialize(spark, validation.change_line_validation(change_feed), "validated-change-lines")


def sales_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line typed, or the first rule it breaks."""
    return validation.sales_line_validation(read_feeds(spark, folder).order_feed)


def sales_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: whether its sales file parses, with the first bad line and reason."""
    feeds = read_feeds(spark, folder)
    return validation.sales_file_scan(feeds.deliveries, validated_sales_lines(spark, feeds.order_feed))


def change_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer-change line typed, or why it is invalid."""
    return validation.change_line_validation(read_feeds(spark, folder).change_feed)


def change_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: whether its optional change file is usable."""
    feeds = read_feeds(spark, folder)
    return validation.change_file_scan(feeds.deliveries, validated_change_lines(spark, feeds.change_feed))


def validation_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bad sales lines per file and reason, with the first offending line."""
    feeds = read_feeds(spark, folder)
    return validation.validation_error_summary(validated_sales_lines(spark, feeds.order_feed), feeds.order_feed)


def in_batch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Versions that one sales file gives twice with different contents."""
    return validation.in_batch_conflicts(validated_sales_lines(spark, read_feeds(spark, folder).order_feed))


def batch_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 fingerprint of every delivery's bytes."""
    feeds = read_feeds(spark, folder)
    return fingerprint.batch_fingerprint(feeds.deliveries, feeds.order_feed, feeds.change_feed)


def replay_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that repeat a committed batch or an earlier delivery, by fingerprint."""
    feeds = read_feeds(spark, folder)
    prints = fingerprint.batch_fingerprint(feeds.deliveries, feeds.order_feed, feeds.change_feed)
    return fingerprint.replay_detection(feeds.deliveries, prints, read_state(spark, folder).batch_ledger)


def _valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return validation.valid_sales_lines(validated_sales_lines(spark, read_feeds(spark, folder).order_feed))


def stored_version_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every committed version of the orders each sales file names (valid lines only)."""
    named = _valid_lines(spark, folder).select("file_name", "order_id").distinct()
    raw = read_state(spark, folder).raw_sales
    return named.join(raw, "order_id").select("file_name", *schemas.RAW_SALES.fieldNames())




def conflicts_with_stored(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Valid lines restating a stored version (same order and stamp) with other contents,
    with the number of differing stored rows."""
    payload_cols = schemas.PAYLOAD_FIELDS
    named = lines.select("order_id").distinct()
    stored = raw.join(named, "order_id", "left_semi").select(
        "order_id", "updated_at", F.struct(*payload_cols).alias("_sp")
    ).groupBy("order_id", "updated_at", "_sp").agg(F.count(F.lit(1)).alias("_n"))
    incoming = lines.select("file_name", "line_no", "order_id", "updated_at", F.struct(*payload_cols).alias("_lp"))
    return (
        incoming.join(stored, ["order_id", "updated_at"])
        .filter(~F.col("_lp").eqNullSafe(F.col("_sp")))
        .groupBy("file_name", "line_no", "order_id", "updated_at")
        .agg(F.sum("_n").cast("bigint").alias("stored_rows"))
    )


def cross_batch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming lines that restate a committed version with different contents."""
    return conflicts_with_stored(_valid_lines(spark, folder), read_state(spark, folder).raw_sales).select(
        "file_name", "line_no", "order_id", "updated_at", "stored_rows"
    )


def feed_line_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid incoming line against stored versions: new order, conflict, resend,
    correction or stale."""
    lines = _valid_lines(spark, folder)
    raw = read_state(spark, folder).raw_sales.join(lines.select("order_id").distinct(), "order_id", "left_semi")
    latest = raw.groupBy("order_id").agg(F.max("updated_at").alias("_latest"))
    same_version = (
        raw.select("order_id", "updated_at", F.struct(*schemas.PAYLOAD_FIELDS).alias("_sp"))
        .distinct()
        .groupBy("order_id", "updated_at")
        .agg(F.collect_set("_sp").alias("_payloads"))
    )
    j = lines.join(latest, "order_id", "left").join(same_version, ["order_id", "updated_at"], "left")
    payload = F.struct(*schemas.PAYLOAD_FIELDS)
    differs = F.exists("_payloads", lambda p: ~p.eqNullSafe(payload))
    cls = (
        F.when(F.col("_latest").isNull(), "new_order")
        .when(F.col("_payloads").isNotNull() & differs, "conflict")
        .when(F.col("_payloads").isNotNull(), "resend")
        .when(F.col("updated_at") > F.col("_latest"), "correction")
        .otherwise("stale")
    )
    return j.select("file_name", "line_no", "order_id", cls.alias("line_class"))


def _valid_changes(spark: SparkSession, folder: str) -> DataFrame:
    return (
        validated_change_lines(spark, read_feeds(spark, folder).change_feed)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def change_line_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid change line against stored history."""
    return dimensions.change_line_classification(_valid_changes(spark, folder), read_state(spark, folder).customer_history)


def duplicate_history_guard(spark: SparkSession, folder: str) -> DataFrame:
    """History keys that would repeat if a (valid) change file were appended."""
    validated = validated_change_lines(spark, read_feeds(spark, folder).change_feed)
    bad_files = validated.filter(F.col("reason").isNotNull()).select("file_name").distinct()
    good = validated.join(bad_files, "file_name", "left_anti")
    return dimensions.duplicate_history_guard(read_state(spark, folder).customer_history, good)
