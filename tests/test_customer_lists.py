"""Changes found between full customer lists."""

from __future__ import annotations

import datetime as dt

from ledgerstar.operators.customer_lists import changes_between_lists
from ledgerstar.operators.dimensions import point_in_time, scd2_customer_dimension

D1, D2, D3, D4 = (dt.date(2025, m, 1) for m in (1, 2, 3, 4))
SCHEMA = "list_day date, customer_id string, region string"


def test_changes_give_back_every_list(spark):
    regions = {"A": ["North", "North", "South", "North"], "b": ["", None, None, "x"], "B": [None, "x ", "x", "X"]}
    rows = [(d, c, r) for c, rs in regions.items() for d, r in zip((D1, D2, D3, D4), rs)] + [(D3, "late", "North"), (D4, "late", "North")]
    lists = spark.createDataFrame(rows + rows[:5], SCHEMA)  # some lines are repeated
    changes = changes_between_lists(lists)
    found = {(r.customer_id, r.valid_from): (r.region, r.previous_region) for r in changes.collect()}
    assert len(found) == changes.count() == 11
    assert found["A", D3] == ("South", "North") and found["b", D2] == (None, "") and ("b", D3) not in found
    assert found["late", D3] == ("North", None) and found["B", D1] == (None, None)
    back = point_in_time(lists.select("list_day", "customer_id").distinct(), scd2_customer_dimension(changes.drop("previous_region")), date_col="list_day")
    assert {(r.list_day, r.customer_id, r.region) for r in back.collect()} == set(rows)


def test_no_lists(spark):
    assert changes_between_lists(spark.createDataFrame([], SCHEMA)).collect() == []
