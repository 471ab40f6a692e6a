"""Fixed schemas of every stored relation.  Nothing is ever inferred or evolved."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight sales fields, in the order a sales file's header must list them.
SALES_FIELDS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
    "unit_price_cents",
    "updated_at",
]
SALES_HEADER = ",".join(SALES_FIELDS)

# The fields of a customer-change file; its header may list them in any order.
CHANGE_FIELDS = ["customer_id", "region", "valid_from"]

# Payload of an order version: everything but the version key (order_id, updated_at).
PAYLOAD_FIELDS = ["order_date", "customer_id", "product_id", "store_id", "quantity", "unit_price_cents"]

# Open end of a customer version's validity interval.
OPEN_END = "9999-12-31"

S = T.StringType()

RAW_SALES = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", S),
        T.StructField("product_id", S),
        T.StructField("store_id", S),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price_cents", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("batch_hash", S),
    ]
)
STAGING_SALES = T.StructType(RAW_SALES.fields[:8])

CUSTOMER_HISTORY = T.StructType(
    [T.StructField("customer_id", S), T.StructField("region", S), T.StructField("valid_from", T.DateType())]
)
BATCH_LEDGER = T.StructType(
    [T.StructField("batch_hash", S), T.StructField("source_name", S), T.StructField("row_count", T.IntegerType())]
)
DIM_PRODUCT = T.StructType([T.StructField("product_id", S), T.StructField("category", S)])
DIM_STORE = T.StructType([T.StructField("store_id", S), T.StructField("store_name", S)])
DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_key", S),
        T.StructField("customer_id", S),
        T.StructField("region", S),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)
DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.DateType()),
        T.StructField("calendar_year", T.IntegerType()),
        T.StructField("calendar_month", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
    ]
)
FACT_SALES = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("date_key", T.DateType()),
        T.StructField("customer_key", S),
        T.StructField("product_id", S),
        T.StructField("store_id", S),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price_cents", T.IntegerType()),
        T.StructField("revenue_cents", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SALES.fields]

DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("sales_file", S),
        T.StructField("sales_header", S),
        T.StructField("sales_line_end", S),
        T.StructField("changes_file", S),
        T.StructField("changes_header", S),
        T.StructField("changes_line_end", S),
    ]
)
ORDER_FEED = T.StructType(
    [T.StructField("file_name", S), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(name, S) for name in SALES_FIELDS]
)
CHANGE_FEED = T.StructType(
    [T.StructField("file_name", S), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(name, S) for name in CHANGE_FIELDS]
)

LOAD_OUTCOME = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("batch_hash", S),
        T.StructField("status", S),
        T.StructField("reason", S),
        T.StructField("rows", T.IntegerType()),
    ]
)

# A current order as the warehouse stores it: its version, what it resolves to, and whether its
# product and store are known.  Its fact follows from this row alone.
ORDER_STATE = T.StructType(
    RAW_SALES.fields
    + [T.StructField("customer_key", S), T.StructField("known_product", T.BooleanType()), T.StructField("known_store", T.BooleanType())]
)
# An order that a delivery changed: the row after it, and before it (null for a new order).
# ``change`` tells what happened to its fact; null if only the batch that carries it is another.
ORDER_CHANGE = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("change", S)] + ORDER_STATE.fields + [T.StructField("old", ORDER_STATE)]
)

# A decision on a delivery.  ``place`` holds what the delivery wrote, if it was loaded; ``wave`` is
# null unless it was judged side by side with others.
DECISION = T.StructType(
    [T.StructField("seq", T.LongType())]
    + LOAD_OUTCOME.fields
    + [T.StructField("source_name", S), T.StructField("place", S), T.StructField("changed_orders", T.LongType()), T.StructField("wave", T.IntegerType())]
)

# An order that its source deleted; later versions of the order bring it back.
DELETION = T.StructType([T.StructField("order_id", S), T.StructField("deleted_at", T.TimestampNTZType())])

TABLE_SCHEMAS = {
    "order_history": RAW_SALES,
    "customer_history": CUSTOMER_HISTORY,
    "batch_ledger": BATCH_LEDGER,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "deliveries": DELIVERIES,
    "order_feed": ORDER_FEED,
    "change_feed": CHANGE_FEED,
}
