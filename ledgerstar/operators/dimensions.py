"""Customer versions (SCD Type 2), the point-in-time join and the date dimension.

Customer history holds effective-dated change records ``(customer_id, region, valid_from)``.
A version is valid from its ``valid_from`` up to (not including) the customer's next later
``valid_from``, or open-ended (9999-12-31).  An order belongs to the version valid on its
order date, not to the customer's current one.

One customer may hold a large share of all orders, so the join must not compare every order of
a customer with every version.  Orders first meet the customer's latest version; only older ones
go on to the closed versions of their calendar month.  Both are merge joins: customer history
compresses so well that Spark would take millions of versions for a table small enough to broadcast.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.functions.keys import customer_key

OPEN_END = dt.date(9999, 12, 31)

def scd2_customer_dimension(history: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Half-open validity intervals and surrogate keys for every customer-history row.

    Consecutive versions with the same region are kept apart; the region plays no part in
    the key.  Columns: [keys...,] customer_key, customer_id, region, valid_from, valid_to.
    Extra ``keys`` (a delivery id, say) derive separate histories side by side.
    """
    part = list(keys) + ["customer_id"]
    following = Window.partitionBy(*part).orderBy("valid_from")  # one row per customer and day at most
    return history.select(
        *keys,
        customer_key(F.col("customer_id"), F.col("valid_from")).alias("customer_key"),
        "customer_id",
        "region",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(following), F.lit(OPEN_END)).alias("valid_to"),
    )


def _month_index(col: Column) -> Column:
    return F.year(col) * 12 + F.month(col) - 1


def point_in_time(
    rows: DataFrame,
    versions: DataFrame,
    *,
    date_col: str = "order_date",
    how: str = "inner",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Attach to each row the customer version valid on ``date_col``.

    ``rows`` needs ``customer_id`` and ``date_col``; ``versions`` is a dimension with
    customer_id, customer_key, region, valid_from, valid_to.  Extra equality ``keys`` (for
    example a delivery id) must be present on both sides.  ``how`` is ``inner``, ``left`` or
    ``left_anti``.  Version columns come back as customer_key, region, valid_from, valid_to.
    """
    on_keys = list(keys) + ["customer_id"]
    columns = ["customer_key", "region", "valid_from", "valid_to"]
    d = F.col(date_col)

    def renamed(side: DataFrame, mark: str) -> DataFrame:
        return side.select(*[F.col(c).alias(f"_{mark}_{c}") for c in on_keys + columns])

    def same(mark: str) -> Column:
        return reduce(Column.__and__, [F.col(k) == F.col(f"_{mark}_{k}") for k in on_keys])

    # Most rows take their customer's latest version: one row per customer, a plain join.
    latest = renamed(versions.where(F.col("valid_to") == OPEN_END), "l")
    # Older rows meet the closed versions of their month only.
    closed = renamed(versions.where(F.col("valid_to") < OPEN_END), "c").withColumn(
        "_c_month", F.explode(F.sequence(_month_index(F.col("_c_valid_from")), _month_index(F.date_sub("_c_valid_to", 1))))
    )
    older = F.col("_l_valid_from").isNull() | (d < F.col("_l_valid_from"))
    joined = (
        rows.join(latest.hint("merge"), same("l") & (d < F.col("_l_valid_to")), "left")
        .withColumn("_month", F.when(older, _month_index(d)))
        .join(
            closed.hint("merge"),
            same("c") & (F.col("_month") == F.col("_c_month")) & (d >= F.col("_c_valid_from")) & (d < F.col("_c_valid_to")),
            "left",
        )
        .select(
            *rows.columns,
            *[F.when(F.col("_month").isNull(), F.col(f"_l_{c}")).otherwise(F.col(f"_c_{c}")).alias(f"_v_{c}") for c in columns],
        )
    )
    if how == "left_anti":
        return joined.where(F.col("_v_valid_from").isNull()).select(*rows.columns)
    if how == "inner":
        joined = joined.where(F.col("_v_valid_from").isNotNull())
    return joined.select(*rows.columns, *[F.col(f"_v_{c}").alias(c) for c in columns])


def point_in_time_join(staging: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every current order that resolves, with the customer version valid on its date."""
    return point_in_time(staging.select("order_id", "order_date", "customer_id"), dim_customer).select(
        "order_id", "order_date", "customer_id", "customer_key", "region", "valid_from", "valid_to"
    )


def dim_date(staging: DataFrame) -> DataFrame:
    """Distinct order dates of current orders with their calendar parts (not dense)."""
    return (
        staging.select(F.col("order_date").alias("date_key"))
        .distinct()
        .select(
            "date_key",
            F.year("date_key").alias("calendar_year"),
            F.month("date_key").alias("calendar_month"),
            F.dayofmonth("date_key").alias("day_of_month"),
        )
    )


def customer_current_region(history: DataFrame) -> DataFrame:
    """Each customer's current region (its latest version) and the size of its history."""
    return history.groupBy("customer_id").agg(
        F.max_by("region", "valid_from").alias("region"),
        F.max("valid_from").alias("current_valid_from"),
        F.min("valid_from").alias("first_valid_from"),
        F.count(F.lit(1)).alias("versions"),
    )


def customer_region_as_of(dim_customer: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's version valid on ``as_of`` (a change dated ``as_of`` applies)."""
    day = F.lit(as_of)
    return dim_customer.filter((F.col("valid_from") <= day) & (day < F.col("valid_to"))).select(
        "customer_id", "customer_key", "region", "valid_from"
    )


def orders_on_change_date(staging: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Current orders dated exactly on a customer's (non-first) change date, with the new
    region and the region of the version just before it."""
    versions = dim_customer.select("customer_id", "region", "valid_from", "valid_to")
    # The previous version of a change is the one whose interval ends on its valid_from.
    previous = versions.select(
        "customer_id", F.col("valid_to").alias("valid_from"), F.col("region").alias("previous_region")
    )
    changes = versions.join(previous, ["customer_id", "valid_from"])
    return staging.join(
        changes.withColumnRenamed("valid_from", "order_date"), ["customer_id", "order_date"]
    ).select("order_id", "customer_id", "order_date", "region", "previous_region")


def change_line_classification(valid_changes: DataFrame, history: DataFrame) -> DataFrame:
    """Classify valid change lines against stored history: duplicate key, new customer,
    back-dated (earlier than the customer's latest stored change) or forward."""
    per_customer = history.groupBy("customer_id").agg(F.max("valid_from").alias("_latest"))
    keys = history.select("customer_id", "valid_from").distinct().withColumn("_dup", F.lit(True))
    c = valid_changes.join(keys.hint("merge"), ["customer_id", "valid_from"], "left").join(per_customer.hint("merge"), "customer_id", "left")
    cls = (
        F.when(F.col("_dup"), "duplicate_key")
        .when(F.col("_latest").isNull(), "new_customer")
        .when(F.col("valid_from") < F.col("_latest"), "back_dated")
        .otherwise("forward")
    )
    return c.select("file_name", "line_no", "customer_id", "valid_from", cls.alias("change_class"))


def duplicate_history_guard(history: DataFrame, file_changes: DataFrame) -> DataFrame:
    """History keys that would occur twice if each change file were appended.

    ``file_changes`` holds the parsed lines of valid change files with ``file_name``.  Only
    stored keys that some file names are brought in (semi-join), so the stored history is
    not replicated per file.  Stored keys are unique (the loader never commits a repeated
    key, and :func:`seed_key_check` reports any in the seeds), so a key can only repeat
    through a file.
    """
    incoming = file_changes.select("file_name", "customer_id", "valid_from")
    named = incoming.select("customer_id", "valid_from").distinct()
    stored = history.join(named, ["customer_id", "valid_from"], "left_semi").groupBy("customer_id", "valid_from").agg(F.count(F.lit(1)).alias("_stored"))
    in_file = incoming.groupBy("file_name", "customer_id", "valid_from").agg(F.count(F.lit(1)).alias("_in_file"))
    combined = in_file.join(stored, ["customer_id", "valid_from"], "left").select(
        "file_name",
        "customer_id",
        "valid_from",
        (F.col("_in_file") + F.coalesce(F.col("_stored"), F.lit(0))).alias("occurrences"),
    )
    return combined.filter(F.col("occurrences") > 1).select(
        "file_name", "customer_id", "valid_from", F.col("occurrences").cast("bigint")
    )


def seed_key_check(dim_product: DataFrame, dim_store: DataFrame, history: DataFrame) -> DataFrame:
    """Seed keys that occur more than once (compared exactly)."""
    def repeated(df: DataFrame, table: str, key: Column) -> DataFrame:
        return (
            df.groupBy(key.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
        )

    return (
        repeated(dim_product, "dim_product", F.col("product_id"))
        .unionByName(repeated(dim_store, "dim_store", F.col("store_id")))
        .unionByName(
            repeated(
                history,
                "customer_history",
                F.concat(F.col("customer_id"), F.lit("|"), F.date_format("valid_from", "yyyy-MM-dd")),
            )
        )
    )
