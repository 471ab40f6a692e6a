"""Orders find their customer's version without any table being sent whole to every task."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerstar.functions import iso
from ledgerstar.operators.dimensions import change_line_classification, point_in_time, scd2_customer_dimension


def test_versions_are_merged_not_broadcast(spark):
    day = dt.date
    history = spark.createDataFrame(
        [("a", "north", day(2024, 1, 1)), ("a", "south", day(2024, 3, 5)), ("b", "west", day(2024, 2, 1))],
        "customer_id string, region string, valid_from date",
    )
    orders = spark.createDataFrame(
        [(1, "a", day(2024, 3, 4)), (2, "a", day(2024, 3, 5)), (3, "b", day(2024, 1, 31)), (4, "c", day(2024, 5, 1)), (5, "b", day(2025, 1, 1))],
        "order_id long, customer_id string, order_date date",
    )
    found = point_in_time(orders, scd2_customer_dimension(history), how="left").select("order_id", "region")
    assert {tuple(r) for r in found.collect()} == {(1, "north"), (2, "south"), (3, None), (4, None), (5, "west")}
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_changes_are_merged_with_history(spark):
    day = dt.date
    history = spark.createDataFrame([("a", "north", day(2024, 1, 1)), ("a", "south", day(2024, 3, 5))], "customer_id string, region string, valid_from date")
    changes = spark.createDataFrame(
        [("f", 2, "a", "east", day(2024, 3, 5)), ("f", 3, "a", "east", day(2024, 2, 1)), ("f", 4, "a", "east", day(2024, 4, 1)), ("f", 5, "b", "east", day(2024, 4, 1))],
        "file_name string, line_no int, customer_id string, region string, valid_from date",
    )
    classes = change_line_classification(changes, history)
    assert {r.line_no: r.change_class for r in classes.collect()} == {2: "duplicate_key", 3: "back_dated", 4: "forward", 5: "new_customer"}
    assert "BroadcastHashJoin" not in classes._jdf.queryExecution().executedPlan().toString()


def test_usual_and_other_forms_of_a_time_agree(spark):
    texts = ["2024-02-29T10:00:00", "20240229T100000", "2024-02-29 10:00:00Z", "2024-02-30T10:00:00", "2024-02-29T24:00:00", "0000-01-01T00:00:00"]
    parsed = iso.with_iso_timestamp(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "at", "zoned")
    ten = "2024-02-29 10:00:00"
    assert [tuple(r) for r in parsed.select(F.col("at").cast("string"), "zoned").collect()] == [(ten, False), (ten, False), (ten, True), *[(None, None)] * 3]
