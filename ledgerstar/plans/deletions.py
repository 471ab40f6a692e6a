"""Orders that their source deleted leave the facts, in whatever order events and versions arrive.

Deletions are stored beside the order versions and never change them.  Whether an order is deleted
follows from its latest deletion and its current version each time the facts are read, so neither
needs to arrive first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.functions.keys import revenue_cents
from ledgerstar.session import materialize
from ledgerstar.sources.warehouse import Warehouse, fact_rows


def latest_deletions(wh: Warehouse) -> DataFrame:
    """The latest stored deletion of each order."""
    return wh.read("deletions", schemas.DELETION).groupBy("order_id").agg(F.max("deleted_at").alias("deleted_at"))


def judge_deletions(deletions: DataFrame, orders: DataFrame) -> DataFrame:
    """What each order's latest deletion means for the current orders.

    ``outcome`` is ``deleted`` if it is later than the order's current version, ``outdated`` if earlier,
    ``conflict`` if both bear the same time, and ``unknown`` if no version is known.  ``revenue_cents``
    is what the facts lose."""
    known = orders.select("order_id", "updated_at", F.when(F.col("customer_key").isNotNull(), revenue_cents(F.col("quantity"), F.col("unit_price_cents"))).alias("cents"))
    outcome = (
        F.when(F.col("updated_at").isNull(), "unknown")
        .when(F.col("deleted_at") > F.col("updated_at"), "deleted")
        .when(F.col("deleted_at") < F.col("updated_at"), "outdated")
        .otherwise("conflict")
    )
    lost = F.when(F.col("outcome") == "deleted", F.coalesce("cents", F.lit(0))).otherwise(0).cast("bigint")
    return deletions.join(known, "order_id", "left").withColumn("outcome", outcome).select("order_id", "deleted_at", "outcome", lost.alias("revenue_cents"))


def facts_without_deleted(wh: Warehouse) -> DataFrame:
    """The facts of all current orders but those deleted after their current version."""
    gone = latest_deletions(wh).withColumnRenamed("order_id", "_id")
    orders = wh.orders()
    return fact_rows(orders.join(gone, (F.col("order_id") == F.col("_id")) & (F.col("deleted_at") > F.col("updated_at")), "left_anti"))


def load_deletions(wh: Warehouse, events: DataFrame) -> DataFrame:
    """Store deletion events (``order_id``, ``deleted_at``) and write the facts that remain.

    Returns one row for each order that ``events`` names, judged by all deletions stored so far.
    Conflicts are also written to ``deletion_conflicts`` in the warehouse, for someone to decide.  Events
    may repeat: a call that stopped is simply made again.  Events without an id or a time are ignored."""
    latest = events.where("order_id is not null").groupBy("order_id").agg(F.max("deleted_at").alias("deleted_at")).where("deleted_at is not null")
    latest = materialize(wh.spark, latest, "deletions")
    latest.write.mode("append").parquet(f"{wh.root}/deletions")
    judged = judge_deletions(latest_deletions(wh).join(latest.select("order_id"), "order_id", "left_semi"), wh.orders())
    judged = materialize(wh.spark, judged, "judged-deletions")
    place = wh.new_place()
    wh.write(judged.where("outcome = 'conflict'").select("order_id", "deleted_at"), "deletion_conflicts", place)
    wh.write(facts_without_deleted(wh), "remaining_facts", place)
    return judged
