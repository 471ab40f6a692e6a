"""The derived relations of a warehouse state: staging, customer versions, facts.

``build_model`` declares them lazily over a :class:`~ledgerstar.sources.tables.WarehouseState`;
nothing runs until a report asks for rows.  Relations that several reports read are
declared once so Spark can reuse their exchanges within a query.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.keys import revenue_cents
from ledgerstar.operators import dimensions, facts, versions
from ledgerstar.sources.tables import WarehouseState


@dataclass
class Model:
    state: WarehouseState

    @cached_property
    def raw_sales(self) -> DataFrame:
        """Committed raw rows (batch_hash in the ledger), repeats and stale versions kept."""
        return self.state.raw_sales

    @cached_property
    def staging(self) -> DataFrame:
        return versions.latest_order_version(self.raw_sales)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.scd2_customer_dimension(self.state.customer_history)

    @cached_property
    def facts(self) -> DataFrame:
        return facts.facts_from(self.staging, self.dim_customer)

    @cached_property
    def fact_regions(self) -> DataFrame:
        """Facts with their historical region (order_id, customer_key, customer_id, region,
        order_date, revenue_cents).  Built from versions carrying only the columns these
        reports use, so the raw scan skips product and store ids."""
        lean = versions.latest_versions(
            self.raw_sales, columns=["order_date", "customer_id", "quantity", "unit_price_cents"]
        )
        resolved = dimensions.point_in_time(lean, self.dim_customer)
        return resolved.select(
            "order_id",
            "customer_key",
            "customer_id",
            "region",
            "order_date",
            revenue_cents(F.col("quantity"), F.col("unit_price_cents")).alias("revenue_cents"),
        )


def build_model(state: WarehouseState) -> Model:
    return Model(state)
