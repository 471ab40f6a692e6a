"""Validation of delivered sales and customer-change lines, and whole-file scans.

Every line is parsed once into typed fields or a reason naming the first rule it breaks.
A file is rejected by its header or by its first bad line; one bad line rejects the whole
batch before anything is written.  All rules are column expressions (no Python UDFs), so a
feed of any size is validated in one parallel pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.functions.iso import with_iso_date, with_iso_timestamp, with_python_int

QUANTITY_RANGE = (1, 1_000_000)
PRICE_RANGE = (0, 1_000_000_000)

_TYPED = [
    ("order_id", "string"),
    ("order_date", "date"),
    ("customer_id", "string"),
    ("product_id", "string"),
    ("store_id", "string"),
    ("quantity", "int"),
    ("unit_price_cents", "int"),
    ("updated_at", "timestamp_ntz"),
]


def _missing(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull() | (F.col(c) == "")
    return cond


def sales_line_validation(order_feed: DataFrame) -> DataFrame:
    """One row per sales line: typed fields, or all-null fields and the first failing rule.

    Rules in order: missing_field, bad_date, bad_timestamp, zoned_timestamp, bad_integer,
    out_of_range.
    """
    parsed = order_feed.select(
        "file_name", "line_no", *[F.col(c).alias(f"_t_{c}") for c in schemas.SALES_FIELDS]
    )
    parsed = with_iso_date(parsed, "_t_order_date", "_day")
    parsed = with_iso_timestamp(parsed, "_t_updated_at", "_stamp", "_zoned")
    parsed = with_python_int(parsed, "_t_quantity", "_q", "_q_ok")
    parsed = with_python_int(parsed, "_t_unit_price_cents", "_p", "_p_ok")
    q = F.col("_q")
    p = F.col("_p")
    q_ok = F.coalesce((q >= QUANTITY_RANGE[0]) & (q <= QUANTITY_RANGE[1]), F.lit(False))
    p_ok = F.coalesce((p >= PRICE_RANGE[0]) & (p <= PRICE_RANGE[1]), F.lit(False))
    reason = (
        F.when(_missing(*[f"_t_{c}" for c in schemas.SALES_FIELDS]), "missing_field")
        .when(F.col("_day").isNull(), "bad_date")
        .when(F.col("_stamp").isNull(), "bad_timestamp")
        .when(F.col("_zoned"), "zoned_timestamp")
        .when(~F.col("_q_ok") | ~F.col("_p_ok"), "bad_integer")
        .when(~(q_ok & p_ok), "out_of_range")
    )
    with_reason = parsed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    typed = {
        "order_id": F.col("_t_order_id"),
        "order_date": F.col("_day"),
        "customer_id": F.col("_t_customer_id"),
        "product_id": F.col("_t_product_id"),
        "store_id": F.col("_t_store_id"),
        "quantity": q.cast("int"),
        "unit_price_cents": p.cast("int"),
        "updated_at": F.col("_stamp"),
    }
    return with_reason.select(
        "file_name",
        "line_no",
        *[F.when(ok, typed[c]).cast(t).alias(c) for c, t in _TYPED],
        "reason",
    )


def valid_sales_lines(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def in_batch_conflicts(validated: DataFrame) -> DataFrame:
    """Versions that one file gives twice with different parsed contents."""
    payload = F.struct(*schemas.PAYLOAD_FIELDS)
    return (
        valid_sales_lines(validated)
        .groupBy("file_name", "order_id", "updated_at")
        .agg(F.count_distinct(payload).alias("payloads"), F.count(F.lit(1)).alias("lines"))
        .filter(F.col("payloads") > 1)
    )


def first_conflict_lines(validated: DataFrame) -> DataFrame:
    """Per file, the first valid line that disagrees with an earlier valid line of the same
    version.  Within one version every line before the first disagreeing one carries the
    payload of the version's first line, so that line is the first whose payload differs
    from the first line's."""
    payload = F.struct(*schemas.PAYLOAD_FIELDS)
    lines = valid_sales_lines(validated).select("file_name", "line_no", "order_id", "updated_at", payload.alias("_p"))
    first = lines.groupBy("file_name", "order_id", "updated_at").agg(F.min_by("_p", "line_no").alias("_first"))
    return (
        lines.join(first, ["file_name", "order_id", "updated_at"])
        .filter(F.col("_p") != F.col("_first"))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("conflict_line_no"))
    )


def sales_file_scan(deliveries: DataFrame, validated: DataFrame) -> DataFrame:
    """Per delivery: line count and the reason (with line) the sales file is rejected, if any."""
    per_file = validated.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min_by(F.struct("line_no", "reason"), F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("_bad"),
    )
    conflicts = first_conflict_lines(validated)
    files = per_file.join(conflicts, "file_name", "left")
    bad_line = F.col("_bad.line_no")
    use_conflict = F.col("conflict_line_no").isNotNull() & (bad_line.isNull() | (F.col("conflict_line_no") < bad_line))
    files = files.select(
        F.col("file_name").alias("sales_file"),
        "lines",
        F.when(use_conflict, F.lit("in_batch_conflict")).otherwise(F.col("_bad.reason")).alias("_line_reason"),
        F.when(use_conflict, F.col("conflict_line_no")).otherwise(bad_line).alias("_line_no"),
    )
    d = deliveries.select("delivery_id", "sales_file", "sales_header").join(files, "sales_file", "left")
    header_ok = F.coalesce(F.col("sales_header") == F.lit(schemas.SALES_HEADER), F.lit(False))
    return d.select(
        "delivery_id",
        "sales_file",
        F.coalesce(F.col("lines"), F.lit(0)).cast("int").alias("lines"),
        F.when(~header_ok, F.lit("header")).otherwise(F.col("_line_reason")).alias("reason"),
        F.when(header_ok, F.col("_line_no")).cast("int").alias("bad_line_no"),
    )


def validation_error_summary(validated: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Bad lines per file and reason, with the first offending line and its order id text."""
    bad = validated.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    raw_ids = order_feed.select("file_name", "line_no", F.col("order_id").alias("_raw_id"))
    return (
        bad.join(raw_ids, ["file_name", "line_no"])
        .groupBy("file_name", "reason")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.min_by("_raw_id", "line_no").alias("sample_order_id"),
        )
    )


def change_line_validation(change_feed: DataFrame) -> DataFrame:
    """One row per change line: id and region as given, parsed valid_from, or a reason."""
    parsed = with_iso_date(change_feed, "valid_from", "_day")
    reason = F.when(_missing("customer_id", "region"), "missing_field").when(F.col("_day").isNull(), "bad_date")
    return parsed.select(
        "file_name",
        "line_no",
        "customer_id",
        "region",
        F.when(reason.isNull(), F.col("_day")).alias("valid_from"),
        reason.alias("reason"),
    )


def change_file_scan(deliveries: DataFrame, validated_changes: DataFrame) -> DataFrame:
    """Per delivery: whether its optional change file is usable."""
    per_file = validated_changes.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("bad_line_no"),
    )
    d = deliveries.select("delivery_id", "changes_file").join(
        per_file.withColumnRenamed("file_name", "changes_file"), "changes_file", "left"
    )
    has_file = F.col("changes_file").isNotNull()
    return d.select(
        "delivery_id",
        "changes_file",
        F.when(has_file, F.coalesce(F.col("lines"), F.lit(0))).otherwise(0).cast("int").alias("lines"),
        F.when(has_file & F.col("bad_line_no").isNotNull(), F.lit("bad_change")).alias("reason"),
        F.when(has_file, F.col("bad_line_no")).cast("int").alias("bad_line_no"),
    )
