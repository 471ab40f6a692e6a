"""Per-delivery queries: every delivery judged alone against the committed state.

The delivery feeds are validated and fingerprinted once; each delivery's valid lines and
change lines are then tagged with its ``delivery_id`` and fingerprint, and all deliveries
are evaluated side by side (see :mod:`ledgerstar.operators.candidates`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.functions.keys import as_bigint, exact_sum, revenue_cents
from ledgerstar.operators import candidates, fingerprint, merge, quality, validation
from ledgerstar.operators.dimensions import scd2_customer_dimension
from ledgerstar.operators.facts import fact_rows
from ledgerstar.plans.intake import validated_change_lines, validated_sales_lines
from ledgerstar.session import materialize
from ledgerstar.sources.tables import Feeds, WarehouseState, read_feeds, read_state


@dataclass
class Intake:
    """Validated, fingerprinted deliveries, computed once and shared by later steps."""

    spark: SparkSession
    feeds: Feeds

    @cached_property
    def sales_validated(self) -> DataFrame:
        return validated_sales_lines(self.spark, self.feeds.order_feed)

    @cached_property
    def changes_validated(self) -> DataFrame:
        return validated_change_lines(self.spark, self.feeds.change_feed)

    @cached_property
    def summary(self) -> DataFrame:
        """One row per delivery: arrival, files, fingerprint, scan reasons and line count."""
        d = self.feeds.deliveries
        prints = self.feeds.fingerprints
        if prints is None:
            prints = fingerprint.batch_fingerprint(d, self.feeds.order_feed, self.feeds.change_feed)
        scan = validation.sales_file_scan(d, self.sales_validated).select(
            "delivery_id", "lines", F.col("reason").alias("sales_reason")
        )
        cscan = validation.change_file_scan(d, self.changes_validated).select(
            "delivery_id", F.col("reason").alias("change_reason")
        )
        out = d.select("delivery_id", "arrived_at", "sales_file", "changes_file").join(prints, "delivery_id")
        out = out.join(scan, "delivery_id").join(cscan, "delivery_id")
        return materialize(self.spark, out, "delivery-summary")

    @cached_property
    def lines(self) -> DataFrame:
        """Valid typed sales lines of every delivery, tagged with delivery_id and batch_hash."""
        valid = validation.valid_sales_lines(self.sales_validated)
        d = self.summary.select("delivery_id", F.col("sales_file").alias("file_name"), "batch_hash")
        return valid.join(d, "file_name")

    @cached_property
    def changes(self) -> DataFrame:
        """Parsed change lines of every delivery with a change file."""
        valid = self.changes_validated.filter(F.col("reason").isNull()).drop("reason")
        d = self.summary.filter(F.col("changes_file").isNotNull()).select(
            "delivery_id", F.col("changes_file").alias("file_name")
        )
        return valid.join(d, "file_name")

    @cached_property
    def passing_scans(self) -> DataFrame:
        return self.summary.filter(F.col("sales_reason").isNull() & F.col("change_reason").isNull())


def base_of(state: WarehouseState) -> candidates.Base:
    """The committed state.  Its customer versions and its current orders, with what they resolve
    to, are stored, as every check and delivery reads them again."""
    spark = state.order_history.sparkSession
    orders = merge.current_orders(state.raw_sales, state.customer_history, state.dim_product, state.dim_store)
    orders = materialize(spark, orders, "resolved-orders")
    return candidates.Base(
        orders=orders,
        history=state.customer_history,
        dim_customer=materialize(spark, scd2_customer_dimension(state.customer_history), "customer-versions"),
        facts=fact_rows(orders.where(F.col("customer_key").isNotNull())),
        dim_product=state.dim_product,
        dim_store=state.dim_store,
    )


def _candidate_report(spark: SparkSession, folder: str) -> DataFrame:
    intake = Intake(spark, read_feeds(spark, folder))
    base = base_of(read_state(spark, folder))
    considered = intake.passing_scans.select("delivery_id")
    lines = intake.lines.join(considered, "delivery_id", "left_semi")
    changes = intake.changes.join(considered, "delivery_id", "left_semi")
    ev = candidates.evaluate(base, lines, changes)
    measures = candidates.candidate_measures(candidates.base_measures(base), ev.deltas, considered)
    return quality.checks_from_measures(measures, "delivery_id")


def _one_check(spark: SparkSession, folder: str, name: str) -> DataFrame:
    report = _candidate_report(spark, folder)
    return report.filter(F.col("check_name") == name).select("delivery_id", "failures")


def missing_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate batch: current orders with no customer version covering their date."""
    return _one_check(spark, folder, "missing_customer")


def missing_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate batch: current orders whose product is unknown."""
    return _one_check(spark, folder, "missing_product")


def missing_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate batch: current orders whose store is unknown."""
    return _one_check(spark, folder, "missing_store")


def fact_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate batch: |current orders - facts|."""
    return _one_check(spark, folder, "fact_count")


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate batch: |recomputed current revenue - fact revenue| in cents."""
    return _one_check(spark, folder, "revenue_reconciliation")


def duplicate_fact_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate batch: order ids held by more than one fact."""
    return _one_check(spark, folder, "duplicate_fact")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate batch: the six checks, always six rows."""
    return _candidate_report(spark, folder)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate batch: whether it may be committed, naming the failing checks."""
    return quality.quality_gate(_candidate_report(spark, folder), "delivery_id")


def stored_conflict_deliveries(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """delivery_ids with a valid line restating a stored version with other contents."""
    named = lines.select("order_id").distinct()
    stored = (
        raw.join(named, "order_id", "left_semi")
        .select("order_id", "updated_at", F.struct(*schemas.PAYLOAD_FIELDS).alias("_sp"))
        .distinct()
    )
    incoming = lines.select("delivery_id", "order_id", "updated_at", F.struct(*schemas.PAYLOAD_FIELDS).alias("_lp"))
    return (
        incoming.join(stored, ["order_id", "updated_at"])
        .filter(~F.col("_lp").eqNullSafe(F.col("_sp")))
        .select("delivery_id")
        .distinct()
    )


def duplicate_history_deliveries(changes: DataFrame, history: DataFrame) -> DataFrame:
    """delivery_ids whose change lines repeat a history key (stored or within the file)."""
    incoming = changes.groupBy("delivery_id", "customer_id", "valid_from").agg(F.count(F.lit(1)).alias("_n"))
    stored = history.select("customer_id", "valid_from").distinct().withColumn("_stored", F.lit(1))
    return (
        incoming.join(stored.hint("merge"), ["customer_id", "valid_from"], "left")
        .filter(F.col("_n") + F.coalesce(F.col("_stored"), F.lit(0)) > 1)
        .select("delivery_id")
        .distinct()
    )


def outcome_reasons(
    summary: DataFrame, in_ledger: DataFrame, conflicts: DataFrame, duplicates: DataFrame, gate: DataFrame
) -> DataFrame:
    """Combine the checks of each delivery, in load order, into its outcome row."""
    d = (
        summary.join(in_ledger.withColumn("_replay", F.lit(True)), "delivery_id", "left")
        .join(conflicts.withColumn("_conflict", F.lit(True)), "delivery_id", "left")
        .join(duplicates.withColumn("_dup", F.lit(True)), "delivery_id", "left")
        .join(gate.select("delivery_id", F.col("passed").alias("_passed")), "delivery_id", "left")
    )
    reason = (
        F.when(F.col("sales_reason").isNotNull(), F.col("sales_reason"))
        .when(F.col("change_reason").isNotNull(), F.col("change_reason"))
        .when(F.col("_replay").isNotNull(), F.lit(None))
        .when(F.col("_conflict").isNotNull(), F.lit("stored_conflict"))
        .when(F.col("_dup").isNotNull(), F.lit("duplicate_history"))
        .when(~F.coalesce(F.col("_passed"), F.lit(False)), F.lit("quality_gate"))
    )
    scans_ok = F.col("sales_reason").isNull() & F.col("change_reason").isNull()
    status = F.when(scans_ok & F.col("_replay").isNotNull(), "replayed").when(reason.isNotNull(), "rejected").otherwise(
        "loaded"
    )
    return d.select(
        "delivery_id",
        "batch_hash",
        status.alias("status"),
        reason.alias("reason"),
        F.when(status == "loaded", F.col("lines")).otherwise(0).cast("int").alias("rows"),
    )


def delivery_load_alone(spark: SparkSession, folder: str, intake: Intake | None = None) -> DataFrame:
    """The outcome of loading each delivery alone into the committed state (no writes).

    ``intake`` may hold the deliveries of ``folder`` if they were validated before."""
    intake = intake or Intake(spark, read_feeds(spark, folder))
    state = read_state(spark, folder)
    base = base_of(state)
    summary = intake.summary
    considered = intake.passing_scans.select("delivery_id")
    lines = intake.lines.join(considered, "delivery_id", "left_semi")
    changes = intake.changes.join(considered, "delivery_id", "left_semi")
    in_ledger = summary.join(state.batch_ledger.select("batch_hash"), "batch_hash", "left_semi").select("delivery_id")
    ev = candidates.evaluate(base, lines, changes)
    measures = candidates.candidate_measures(candidates.base_measures(base), ev.deltas, considered)
    gate = quality.quality_gate(quality.checks_from_measures(measures, "delivery_id"), "delivery_id")
    conflicts = stored_conflict_deliveries(lines, state.raw_sales)
    dups = duplicate_history_deliveries(changes, state.customer_history)
    return outcome_reasons(summary, in_ledger, conflicts, dups, gate)


def _first_delivery(summary: DataFrame, condition) -> int | None:
    """delivery_id of the first delivery in arrival order meeting ``condition`` (a bounded
    lookup on the delivery list, which holds one row per delivered file pair)."""
    row = summary.filter(condition).orderBy("arrived_at", "delivery_id").select("delivery_id").first()
    return None if row is None else int(row[0])


def fact_merge(spark: SparkSession, folder: str, delivery_id: int | None = None) -> DataFrame:
    """Facts after upserting one delivery's candidate facts into the committed facts.

    By default the delivery is the first, in arrival order, whose files pass their scans
    and whose fingerprint is not yet committed: the next batch a load would merge.
    """
    intake = Intake(spark, read_feeds(spark, folder))
    state = read_state(spark, folder)
    base = base_of(state)
    if delivery_id is None:
        fresh = intake.passing_scans.join(state.batch_ledger.select("batch_hash"), "batch_hash", "left_anti")
        delivery_id = _first_delivery(fresh, F.lit(True))
    if delivery_id is None:
        return base.facts
    lines = intake.lines.filter(F.col("delivery_id") == delivery_id)
    changes = intake.changes.filter(F.col("delivery_id") == delivery_id)
    new_facts = materialize(spark, candidates.evaluate(base, lines, changes).new_facts, "new-facts")
    return materialize(spark, candidates.merged_facts(base, new_facts, delivery_id), "merged-facts")


def affected_key_load(spark: SparkSession, folder: str, delivery_id: int | None = None) -> DataFrame:
    """Facts after a batch, recomputing only its own orders and the orders of customers whose
    history it changes; equal to a full re-merge (the merge is computed exactly that way)."""
    return fact_merge(spark, folder, delivery_id)


def _restatement_rows(spark: SparkSession, folder: str, delivery_id: int | None) -> DataFrame:
    """The restated orders of a delivery, with their current version and both regions."""
    intake = Intake(spark, read_feeds(spark, folder))
    state = read_state(spark, folder)
    usable = intake.summary.filter(F.col("changes_file").isNotNull() & F.col("change_reason").isNull()).join(
        duplicate_history_deliveries(intake.changes, state.customer_history), "delivery_id", "left_anti"
    )
    if delivery_id is not None:
        usable = usable.filter(F.col("delivery_id") == delivery_id)
    changes = intake.changes.join(usable.select("delivery_id"), "delivery_id", "left_semi")
    base = base_of(state)
    ev = candidates.evaluate(base, intake.lines.filter(F.lit(False)), changes)
    moved = materialize(spark, ev.rows.filter("b_customer_key != customer_key"), "restated-orders")
    if delivery_id is None:
        delivery_id = _first_delivery(usable.join(moved.select("delivery_id"), "delivery_id", "left_semi"), F.lit(True))
    old = base.dim_customer.select(F.col("customer_key").alias("b_customer_key"), F.col("region").alias("old_region"))
    moved = moved.filter(F.col("delivery_id") == F.lit(delivery_id)).withColumnRenamed("region", "new_region")
    return moved.join(old.hint("merge"), "b_customer_key")


def fact_restatement(spark: SparkSession, folder: str, delivery_id: int | None = None) -> DataFrame:
    """Existing orders whose customer version changes when a delivery's back-dated customer
    changes apply.  The delivery's sales lines play no part.

    By default the delivery is the first, in arrival order, with a valid change file that
    adds no repeated history key and restates any order.
    """
    return _restatement_rows(spark, folder, delivery_id).select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("b_customer_key").alias("old_customer_key"),
        F.col("customer_key").alias("new_customer_key"),
        "old_region",
        "new_region",
    )


def restatement_impact(spark: SparkSession, folder: str, delivery_id: int | None = None) -> DataFrame:
    """Revenue that a delivery's back-dated customer changes move between regions."""
    return (
        _restatement_rows(spark, folder, delivery_id)
        .groupBy("old_region", "new_region")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            as_bigint(exact_sum(revenue_cents(F.col("quantity"), F.col("unit_price_cents")))).alias("revenue_cents"),
        )
    )
