"""The sales fact table: build, merge (upsert), restatement and the historical-region join.

Committed facts equal ``fact_rows(point_in_time(latest versions, customer versions))``: one
row per current order that resolves to a customer version, keyed to that version, with exact
64-bit revenue.  Products and stores are not checked here; the quality checks do that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.functions.keys import revenue_cents
from ledgerstar.operators.dimensions import point_in_time, scd2_customer_dimension
from ledgerstar.operators.versions import latest_versions


def fact_rows(resolved: DataFrame) -> DataFrame:
    """Shape resolved current orders into fact rows (order_date becomes date_key)."""
    return resolved.select(
        "order_id",
        F.col("order_date").alias("date_key"),
        "customer_key",
        "product_id",
        "store_id",
        "quantity",
        "unit_price_cents",
        revenue_cents(F.col("quantity"), F.col("unit_price_cents")).alias("revenue_cents"),
        "updated_at",
    )


def facts_from(staging: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return fact_rows(point_in_time(staging, dim_customer))


def fact_rebuild(raw_committed: DataFrame, history: DataFrame) -> DataFrame:
    """Facts from scratch over a committed state."""
    return facts_from(latest_versions(raw_committed), scd2_customer_dimension(history))


def fact_merge(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert on order_id: every source row, plus target rows whose order is not in the
    source.  Matched rows take all source values unconditionally (a restatement keeps its
    stamp); nothing is deleted."""
    kept = target.join(source.select("order_id"), "order_id", "left_anti")
    return source.select(*schemas.FACT_COLUMNS).unionByName(kept.select(*schemas.FACT_COLUMNS))


def fact_customer_join(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Facts with the customer version they are keyed to: each order's historical region."""
    return facts.join(dim_customer.select("customer_key", "customer_id", "region").hint("merge"), "customer_key").select(
        "order_id",
        "customer_key",
        "customer_id",
        "region",
        F.col("date_key").alias("order_date"),
        "revenue_cents",
    )
