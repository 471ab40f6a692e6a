"""What deliveries change in the current orders, from the few orders they can touch.

A delivery touches the orders its lines name, and the orders of customers whose history it
changes, dated from the first change on.  All other orders keep their row.  The stored row holds
what an order resolved to, so only touched orders are resolved again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.operators.dimensions import point_in_time, scd2_customer_dimension
from ledgerstar.operators.versions import latest_versions

_STATE = schemas.ORDER_STATE.fieldNames()
_VERSION = schemas.RAW_SALES.fieldNames()
#: Columns that make up a fact; its revenue follows from them.
_FACT = ["order_date", "customer_key", "product_id", "store_id", "quantity", "unit_price_cents", "updated_at"]

MISSING = {"missing_customer": "customer_key IS NULL", "missing_product": "NOT known_product", "missing_store": "NOT known_store"}


def with_known(orders: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Tell whether each order's product and store are in the seeds."""
    for dim, key in ((dim_product, "product"), (dim_store, "store")):
        ids = dim.select(f"{key}_id").distinct().withColumn(f"_{key}", F.lit(True))
        orders = orders.join(ids, f"{key}_id", "left").withColumn(f"known_{key}", F.col(f"_{key}").isNotNull()).drop(f"_{key}")
    return orders


def current_orders(raw_sales: DataFrame, history: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Every current order with what it resolves to, from the whole raw layer."""
    resolved = point_in_time(latest_versions(raw_sales, keep_batch_hash=True), scd2_customer_dimension(history), how="left")
    return with_known(resolved, dim_product, dim_store).select(_STATE)


def reached_orders(states: DataFrame, lines: DataFrame, changes: DataFrame) -> DataFrame:
    """``order_id`` of every order that deliveries can touch: those their lines name, and those of
    customers they change, dated from the first change on.

    ``states`` may hold several states of an order; one that fits is enough."""
    since = changes.groupBy("customer_id").agg(F.min("valid_from").alias("_since"))
    moved = states.join(since, "customer_id").where(F.col("order_date") >= F.col("_since"))
    return lines.select("order_id").union(moved.select("order_id")).distinct()


def touched_orders(orders: DataFrame, history: DataFrame, lines: DataFrame, changes: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per delivery and touched order, its row after and before (``old``), and the ``change`` of its fact.

    Deliveries must not share an order in their lines, nor a customer in their changes.  Each is
    judged by itself: ``lines`` and ``changes`` of the others play no part in its rows.
    """
    payload = [c for c in _VERSION if c not in ("order_id", "updated_at", "batch_hash")]
    best = lines.groupBy("delivery_id", "order_id").agg(F.max(F.struct("updated_at", "batch_hash", "line_no", *payload)).alias("line"))
    named = best.select("order_id", F.col("delivery_id").alias("_by_line"))
    changed = changes.groupBy("customer_id").agg(F.min("valid_from").alias("_since"), F.min("delivery_id").alias("_by_change"))
    moved_by = F.when(F.col("order_date") >= F.col("_since"), F.col("_by_change"))
    stored = (
        orders.join(named, "order_id", "left")
        .join(changed, "customer_id", "left")
        .select(
            "order_id",
            F.struct(*_STATE).alias("old"),
            moved_by.alias("_moved_by"),
            F.explode(F.array_distinct(F.array_compact(F.array("_by_line", moved_by)))).alias("delivery_id"),
        )
    )
    both = best.join(stored, ["delivery_id", "order_id"], "full")
    newer = F.col("old").isNull() | (F.struct("line.updated_at", "line.batch_hash") > F.struct("old.updated_at", "old.batch_hash"))
    wins = F.col("line").isNotNull() & newer
    rows = both.select(
        "delivery_id",
        "order_id",
        *[F.when(wins, F.col(f"line.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in _VERSION[1:]],
        (wins | F.coalesce(F.col("_moved_by") == F.col("delivery_id"), F.lit(False))).alias("_resolve"),
        "old",
    )
    # Customers that need resolving are named by the delivery itself, so few versions are read.
    needed = lines.select("delivery_id", "customer_id").union(changes.select("delivery_id", "customer_id")).distinct()
    versions = ["delivery_id", "customer_id", "region", "valid_from"]
    own_history = history.join(needed, "customer_id").select(versions).unionByName(changes.select(versions))
    resolved = point_in_time(rows, scd2_customer_dimension(own_history, keys=("delivery_id",)), keys=("delivery_id",), how="left")
    resolved = resolved.withColumn("customer_key", F.when(F.col("_resolve"), F.col("customer_key")).otherwise(F.col("old.customer_key")))
    same = F.struct(*_FACT).eqNullSafe(F.struct(*[F.col(f"old.{c}").alias(c) for c in _FACT]))
    change = (
        F.when(F.col("customer_key").isNull() | (same & F.col("old").isNotNull()), None)
        .when(F.col("old.customer_key").isNull(), "new")
        .when(F.col("updated_at") != F.col("old.updated_at"), "correction")
        .otherwise("restatement")
    )
    return with_known(resolved, dim_product, dim_store).withColumn("change", change).select(schemas.ORDER_CHANGE.fieldNames())


def changed_only(touched: DataFrame) -> DataFrame:
    """Touched orders whose row is another than before.

    Where deliveries side by side touch one order, the one whose line won counts: the others
    only resolved the version that it replaced.
    """
    differs = touched.where(~F.struct(*_STATE).eqNullSafe(F.col("old")))
    line_won = F.col("old").isNull() | (F.struct("updated_at", "batch_hash") != F.struct("old.updated_at", "old.batch_hash"))
    rest = [c for c in schemas.ORDER_CHANGE.fieldNames() if c != "order_id"]
    return differs.groupBy("order_id").agg(F.max_by(F.struct(*rest), line_won).alias("r")).select("order_id", "r.*")


def missing_counts(orders: DataFrame) -> DataFrame:
    """One row: how many current orders lack a customer version, a product and a store."""
    return orders.agg(*[F.count_if(F.expr(rule)).alias(name) for name, rule in MISSING.items()])


def missing_deltas(touched: DataFrame) -> DataFrame:
    """Per delivery: by how much it changes each of these counts."""
    def before(rule: str) -> str:
        return f"(old IS NOT NULL AND {rule.replace('customer_key', 'old.customer_key').replace('known_', 'old.known_')})"

    return touched.groupBy("delivery_id").agg(*[(F.count_if(F.expr(rule)) - F.count_if(F.expr(before(rule)))).alias(name) for name, rule in MISSING.items()])
