"""Checks of delivered lines against each other and against stored rows; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib

import pyarrow.parquet as pq
import pytest

from ledgerstar import schemas
from ledgerstar.plans import intake

D, T = dt.date, dt.datetime
STAMP = "2026-07-01T10:00:00"


def line(order, quantity, stamp=STAMP):
    return (order, "2026-06-01", "C1", "P1", "S1", quantity, "100", stamp)


FILES = {
    "twice.csv": [line("O1", "1"), line("O1", "2", "2026-07-01 10:00"), line("O1", " 1"), line("O2", "1"), line("O2", "1"), line("O3", "x")],
    "restated.csv": [line("O1", "5", "2024-02-01T00:00:00"), line("O4", "1")],
    "renamed.csv": [line("O1", "5", "2024-02-01T00:00:00"), line("O4", "1")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    text = "".join(f"{x}\n" for x in [schemas.SALES_HEADER, *map(",".join, FILES["twice.csv"])])
    known = hashlib.sha256(text.encode() + b"\0").hexdigest()
    stored = lambda order, stamp, batch: (order, D(2024, 2, 1), "C1", "P1", "S1", 1, 100, stamp, batch)
    tables = {
        "order_history": [stored("O1", T(2024, 2, 1), known), stored("O1", T(2024, 3, 1), known), stored("O4", T(2024, 2, 1), "b" * 64)],
        "batch_ledger": [(known, "first.csv", 2)],  # so O4 was never committed
        "customer_history": [("C1", "North", D(2024, 1, 1))],
        "deliveries": [
            (i, T(2026, 7, 9 - i), f, schemas.SALES_HEADER, "LF", None, None, None) for i, f in enumerate(FILES)  # the last arrives first
        ],
        "order_feed": [(f, k + 2, *x) for f, lines in FILES.items() for k, x in enumerate(lines)],
        "change_feed": [
            ("stored.csv", 2, "C1", "West", "2024-01-01"), ("stored.csv", 3, "c1", "West", "2024-01-01"),
            ("itself.csv", 2, "C2", "West", "2026-05-01"), ("itself.csv", 3, "C2", "West", "2026-05-01"),
            ("invalid.csv", 2, "C1", "West", "2024-01-01"), ("invalid.csv", 3, "C1", "West", "soon"),
        ],
    }
    out = tmp_path_factory.mktemp("checks")
    for name, rows in tables.items():
        pq.write_table(spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).toArrow(), f"{out}/{name}.parquet")
    return str(out)


def found(df):
    return sorted(map(tuple, df.collect()))


def test_versions_given_twice_with_other_contents(spark, folder):
    assert found(intake.in_batch_conflicts(spark, folder)) == [("twice.csv", "O1", T(2026, 7, 1, 10), 2, 3)]


def test_stored_versions_of_named_orders_are_committed_ones(spark, folder):
    rows = found(intake.stored_version_lookup(spark, folder).select("file_name", "order_id", "updated_at"))
    assert rows == [(f, "O1", T(2024, m, 1)) for f in sorted(FILES) for m in (2, 3)]


def test_lines_that_restate_a_stored_version(spark, folder):
    rows = found(intake.cross_batch_conflicts(spark, folder))
    assert rows == [(f, 2, "O1", T(2024, 2, 1), 1) for f in ("renamed.csv", "restated.csv")]


def test_replays_by_content_in_order_of_arrival(spark, folder):
    rows = found(intake.replay_detection(spark, folder).select("delivery_id", "in_ledger", "first_delivery_id"))
    assert rows == [(0, True, 0), (1, False, 2), (2, False, 2)]


def test_history_keys_that_would_repeat(spark, folder):
    rows = found(intake.duplicate_history_guard(spark, folder))
    assert rows == [("itself.csv", "C2", D(2026, 5, 1), 2), ("stored.csv", "C1", D(2024, 1, 1), 2)]


def test_first_bad_line_of_each_file(spark, folder):
    rows = found(intake.sales_file_scan(spark, folder).select("delivery_id", "lines", "reason", "bad_line_no"))
    assert rows == [(0, 6, "in_batch_conflict", 3), (1, 2, None, None), (2, 2, None, None)]


def test_bad_lines_are_counted_with_an_example(spark, folder):
    assert found(intake.validation_error_summary(spark, folder)) == [("twice.csv", "bad_integer", 1, 7, "O3")]


def test_lines_against_committed_versions(spark, folder):
    rows = found(intake.feed_line_classification(spark, folder).select("file_name", "line_no", "line_class"))
    again = [(f, n, c) for f in ("renamed.csv", "restated.csv") for n, c in ((2, "conflict"), (3, "new_order"))]
    assert rows == again + [("twice.csv", n, "correction" if n < 5 else "new_order") for n in range(2, 7)]


def test_change_lines_by_rule_and_class(spark, folder):
    reasons = intake.change_line_validation(spark, folder).where("reason is not null")
    assert found(reasons.select("file_name", "line_no", "reason", "valid_from")) == [("invalid.csv", 3, "bad_date", None)]
    classes = found(intake.change_line_classification(spark, folder).select("file_name", "line_no", "change_class"))
    assert classes == [
        ("invalid.csv", 2, "duplicate_key"), ("itself.csv", 2, "new_customer"), ("itself.csv", 3, "new_customer"),
        ("stored.csv", 2, "duplicate_key"), ("stored.csv", 3, "new_customer"),
    ]
