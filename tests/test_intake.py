"""Line validation and fingerprints against plain-Python restatements of the rules."""

from __future__ import annotations

import os

import duckdb
import pytest

import brute
from ledgerstar import schemas
from ledgerstar.operators import fingerprint, validation
from ledgerstar.plans import intake


def _feed_rows(folder, table):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sales_line_validation_matches_rules(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    got = {(r.file_name, r.line_no): r for r in intake.sales_line_validation(spark, folder).collect()}
    for row in _feed_rows(folder, "order_feed"):
        reason, typed = brute.validate_sales_line(row)
        g = got[(row["file_name"], row["line_no"])]
        assert g.reason == reason, (row, g)
        if typed:
            for k in schemas.SALES_FIELDS:
                assert getattr(g, k) == typed[k], (row, k)


# Made-up lines for the test: each exercises one parsing rule.
ODD_LINES = [
    ("2026-07-01", "2026-07-01T10:00:00", "7", "1999", None),
    ("20260701", "2026-07-01 10:00:00.1234567", " +7 ", "1_999", None),
    ("2026-W27-3", "2026W273T1000", "7", "0", None),
    ("2026-W53", "2026-07-01", "7", "5", None),
    ("2025-W53", "2026-07-01T10", "7", "5", "bad_date"),
    ("2026-7-05", "2026-07-01T10:00", "7", "5", "bad_date"),
    ("2026-02-30", "2026-07-01T10:00", "7", "5", "bad_date"),
    ("2026-07-01", "2026-07-01T24:00", "7", "5", "bad_timestamp"),
    ("2026-07-01", "2026-07-01T10:00:00Z", "7", "5", "zoned_timestamp"),
    ("2026-07-01", "2026-07-01T10:00:00+02:00", "7", "5", "zoned_timestamp"),
    ("2026-07-01", "2026-07-01T10:00:00+25:00", "7", "5", "bad_timestamp"),
    ("2026-07-01", "2026-07-01T10:00", "1.0", "5", "bad_integer"),
    ("2026-07-01", "2026-07-01T10:00", "1__0", "5", "bad_integer"),
    ("2026-07-01", "2026-07-01T10:00", "0", "5", "out_of_range"),
    ("2026-07-01", "2026-07-01T10:00", "1000001", "5", "out_of_range"),
    ("2026-07-01", "2026-07-01T10:00", "7", "-1", "out_of_range"),
    ("2026-07-01", "2026-07-01T10:00", "7", "99999999999999999999999", "out_of_range"),
    ("2026-07-01", "2026-07-01T10:00", "", "5", "missing_field"),
    ("2026-07-01\n", "2026-07-01T10:00", "7", "5", "bad_date"),
    ("2026-W27-3\n", "2026-07-01T10:00", "7", "5", "bad_date"),
    ("2026-07-01", "2026-07-01T10:00:00\n", "7", "5", "bad_timestamp"),
    ("2026-07-01", "2026-W27-10:00", "7", "5", None),
    ("2026-07-01", "2026-W27-3T10:00", "7", "5", None),
]


def test_odd_lines(spark):
    rows = [
        ("f.csv", i + 2, "O1", d, "C1", "P1", "S1", q, p, t) for i, (d, t, q, p, _) in enumerate(ODD_LINES)
    ]
    df = spark.createDataFrame(rows, schemas.ORDER_FEED)
    got = {r.line_no: r.reason for r in validation.sales_line_validation(df).collect()}
    for i, (d, t, q, p, reason) in enumerate(ODD_LINES):
        fields = dict(zip(schemas.SALES_FIELDS, ["O1", d, "C1", "P1", "S1", q, p, t]))
        assert brute.validate_sales_line(fields)[0] == reason, (d, t, q, p)
        assert got[i + 2] == reason, (d, t, q, p, got[i + 2])


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_fingerprints_match_bytes(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    prints = {r.delivery_id: r.batch_hash for r in intake.batch_fingerprint(spark, folder).collect()}
    feed = _feed_rows(folder, "order_feed")
    changes = _feed_rows(folder, "change_feed")
    for d in _feed_rows(folder, "deliveries"):
        sales = [(r["line_no"], r) for r in feed if r["file_name"] == d["sales_file"]]
        sb = brute.file_bytes(d["sales_header"], d["sales_line_end"], sales, schemas.SALES_FIELDS)
        cb = b""
        if d["changes_file"]:
            cl = [(r["line_no"], r) for r in changes if r["file_name"] == d["changes_file"]]
            cb = brute.file_bytes(d["changes_header"], d["changes_line_end"], cl, schemas.CHANGE_FIELDS)
        assert prints[d["delivery_id"]] == brute.batch_hash(sb, cb)


def test_fingerprint_ignores_names_and_sees_line_ends(spark):
    lines = spark.createDataFrame(
        [("a.csv", 2, "O1", "2026-01-01", "C1", "P1", "S1", "1", "5", "2026-01-01T00:00:00"),
         ("b.csv", 2, "O1", "2026-01-01", "C1", "P1", "S1", "1", "5", "2026-01-01T00:00:00")],
        schemas.ORDER_FEED,
    )
    deliveries = spark.createDataFrame(
        [(1, None, "a.csv", schemas.SALES_HEADER, "LF", None, None, None),
         (2, None, "b.csv", schemas.SALES_HEADER, "LF", None, None, None),
         (3, None, "b.csv", schemas.SALES_HEADER, "CRLF", None, None, None)],
        schemas.DELIVERIES,
    )
    empty = spark.createDataFrame([], schemas.CHANGE_FEED)
    got = {r.delivery_id: r.batch_hash for r in fingerprint.batch_fingerprint(deliveries, lines, empty).collect()}
    assert got[1] == got[2] != got[3]
