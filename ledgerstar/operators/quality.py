"""The six reconciliation checks, the quality gate and state metrics.

The checks, in report order:

* ``missing_customer``: current orders with no customer version covering their date;
* ``missing_product`` / ``missing_store``: current orders whose id is unknown (exact match);
* ``fact_count``: |current orders - facts|;
* ``revenue_reconciliation``: |recomputed current revenue - fact revenue|, in cents;
* ``duplicate_fact``: order ids held by more than one fact.

A batch may be committed only when all six are exactly zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.keys import as_bigint, exact_sum, revenue_cents
from ledgerstar.operators.dimensions import point_in_time
from ledgerstar.operators.merge import MISSING, with_known

CHECK_NAMES = [
    "missing_customer",
    "missing_product",
    "missing_store",
    "fact_count",
    "revenue_reconciliation",
    "duplicate_fact",
]


def staging_measures(orders: DataFrame) -> DataFrame:
    """One row: current-order count, revenue and the three resolution failure counts.

    ``orders`` holds every current order with the ``customer_key`` of its version (null if none
    covers its date), ``known_product`` and ``known_store``."""
    return orders.agg(
        F.count(F.lit(1)).alias("staging_rows"),
        F.coalesce(exact_sum(revenue_cents(F.col("quantity"), F.col("unit_price_cents"))), F.lit(0)).alias("staging_revenue"),
        *[F.count_if(F.expr(rule)).alias(name) for name, rule in MISSING.items()],
    )


def fact_measures(facts: DataFrame) -> DataFrame:
    """One row: fact count, fact revenue and the number of duplicated order ids."""
    per_order = facts.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum(F.col("revenue_cents")).alias("_rev")
    )
    return per_order.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum("_rev"), F.lit(0)).alias("fact_revenue"),
        F.count_if(F.col("_n") > 1).alias("duplicate_fact"),
    )


def checks_from_measures(measures: DataFrame, *keys: str) -> DataFrame:
    """Turn one row of measures (per key) into the six (check_name, failures) rows."""
    values = {
        "missing_customer": F.col("missing_customer").cast("bigint"),
        "missing_product": F.col("missing_product").cast("bigint"),
        "missing_store": F.col("missing_store").cast("bigint"),
        "fact_count": F.abs(F.col("staging_rows").cast("bigint") - F.col("fact_rows").cast("bigint")),
        "revenue_reconciliation": as_bigint(F.abs(F.col("staging_revenue") - F.col("fact_revenue"))),
        "duplicate_fact": F.col("duplicate_fact").cast("bigint"),
    }
    stacked = F.array(
        *[F.struct(F.lit(name).alias("check_name"), values[name].alias("failures")) for name in CHECK_NAMES]
    )
    return measures.select(*keys, F.inline(stacked))


def state_checks(
    staging: DataFrame, facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """The six checks over a whole state: always six rows (check_name, failures)."""
    return resolved_checks(with_known(point_in_time(staging, dim_customer, how="left"), dim_product, dim_store), facts)


def resolved_checks(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """The same, from current orders that were looked up already (see :func:`staging_measures`)."""
    s = staging_measures(orders).withColumn("_k", F.lit(1))
    f = fact_measures(facts).withColumn("_k", F.lit(1))
    return checks_from_measures(s.join(f, "_k"))


def quality_gate(report: DataFrame, *keys: str) -> DataFrame:
    """Per key: passed when all six failures are zero; failing checks and values sorted by name."""
    failing = F.array_sort(
        F.filter(F.collect_list(F.struct("check_name", "failures")), lambda x: x["failures"] != 0)
    )
    return (
        report.groupBy(*keys)
        .agg(failing.alias("_f"))
        .select(
            *keys,
            (F.size("_f") == 0).alias("passed"),
            F.transform("_f", lambda x: x["check_name"]).alias("failing_checks"),
            F.transform("_f", lambda x: x["failures"]).alias("failing_values"),
        )
    )


def table_counts(raw_sales: DataFrame, customer_history: DataFrame, batch_ledger: DataFrame) -> DataFrame:
    """Row counts of raw sales (committed rows), customer history and the ledger."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")

    return (
        count(raw_sales, "raw_sales")
        .unionByName(count(customer_history, "customer_history"))
        .unionByName(count(batch_ledger, "batches"))
    )


def ledger_expectations(staging: DataFrame, customer_history: DataFrame, batch_ledger: DataFrame) -> DataFrame:
    """Expected state metrics derived from the inputs: every current order should become a
    fact with its current revenue, every history key a version, and the raw layer should
    hold exactly the line counts the ledger recorded."""
    s = staging.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        as_bigint(exact_sum(revenue_cents(F.col("quantity"), F.col("unit_price_cents")))).alias("revenue_cents"),
    )
    h = customer_history.select("customer_id", "valid_from").distinct().agg(F.count(F.lit(1)).alias("customer_versions"))
    b = batch_ledger.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("raw_sales_rows"),
        F.count(F.lit(1)).alias("committed_batches"),
    )
    wide = s.withColumn("_k", F.lit(1)).join(h.withColumn("_k", F.lit(1)), "_k").join(b.withColumn("_k", F.lit(1)), "_k")
    names = ["fact_rows", "revenue_cents", "customer_versions", "raw_sales_rows", "committed_batches"]
    stacked = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("expected_value")) for n in names])
    return wide.select(F.inline(stacked))


def expectation_report(
    facts: DataFrame,
    customer_history: DataFrame,
    raw_sales: DataFrame,
    batch_ledger: DataFrame,
    checks: DataFrame,
    expected: DataFrame,
) -> DataFrame:
    """Eleven rows: five state metrics against ``expected`` (check_name, expected_value) and
    the six checks against zero.  With no facts, revenue is null and so is ``passed``."""
    metrics = (
        facts.agg(F.count(F.lit(1)).alias("v")).select(F.lit("fact_rows").alias("check_name"), "v")
        .unionByName(facts.agg(as_bigint(exact_sum(F.col("revenue_cents"))).alias("v")).select(F.lit("revenue_cents").alias("check_name"), "v"))
        .unionByName(customer_history.agg(F.count(F.lit(1)).alias("v")).select(F.lit("customer_versions").alias("check_name"), "v"))
        .unionByName(raw_sales.agg(F.count(F.lit(1)).alias("v")).select(F.lit("raw_sales_rows").alias("check_name"), "v"))
        .unionByName(batch_ledger.agg(F.count(F.lit(1)).alias("v")).select(F.lit("committed_batches").alias("check_name"), "v"))
    )
    first = metrics.join(expected, "check_name", "left").select(
        "check_name",
        F.col("v").cast("bigint").alias("actual_value"),
        F.col("expected_value").cast("bigint").alias("expected_value"),
    )
    second = checks.select(
        "check_name", F.col("failures").cast("bigint").alias("actual_value"), F.lit(0).cast("bigint").alias("expected_value")
    )
    both = first.unionByName(second)
    return both.withColumn("passed", F.col("actual_value") == F.col("expected_value"))
