"""Made-up stored tables and deliveries, small enough to tell every outcome by hand."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from ledgerstar import schemas

D, T = dt.date, dt.datetime


def write_feed(spark, folder):
    """Made-up stored tables and ten deliveries, of which each outcome follows from its file name."""
    hashes = ["a" * 64, "b" * 64]
    tables = {
        "dim_product": [("P1", "Toys")],
        "dim_store": [("S1", "Main street")],
        "customer_history": [("C1", "North", D(2024, 1, 1)), ("C2", "South", D(2024, 1, 1))],
        "order_history": [
            ("O1", D(2024, 2, 1), "C1", "P1", "S1", 1, 100, T(2024, 2, 1), hashes[0]),
            ("O8", D(2024, 2, 1), "C1", "P1", "S1", 1, 100, T(2024, 2, 1), hashes[1]),  # never committed
        ],
        "batch_ledger": [(hashes[0], "first.csv", 1)],
    }
    line = lambda order, quantity, customer="C1", product="P1", store="S1", stamp="2026-07-01T10:00:00": (
        order, "2026-06-01", customer, product, store, str(quantity), "100", stamp
    )
    files = {
        "new.csv": [line("O2", 1), line("O1", 5)],
        "conflict.csv": [line("O2", 2)],
        "again.csv": [line("O2", 1), line("O1", 5)],
        "unknown_product.csv": [line("O3", 1, product="P9")],
        "unknown_store.csv": [line("O3", 1, store="S9")],
        "unknown_customer.csv": [line("O3", 1, customer="C9")],
        "moved.csv": [line("O4", 1)],
        "moved_again.csv": [line("O5", 1)],
        "last.csv": [line("O3", 7, "C2")],
        "new_customer.csv": [line("O6", 1, "C9")],  # too late for unknown_customer.csv
    }
    changes = {"moved.csv": "move1.csv", "moved_again.csv": "move2.csv", "new_customer.csv": "new1.csv"}
    names = "order_id,order_date,customer_id,product_id,store_id,quantity,unit_price_cents,updated_at"
    change_names = "customer_id,region,valid_from"
    tables["deliveries"] = [
        (i, T(2026, 7, 1 + i), f, names, "LF", changes.get(f), change_names if f in changes else None, "LF" if f in changes else None)
        for i, f in enumerate(files)
    ]
    tables["order_feed"] = [(f, k + 2, *x) for f, xs in files.items() for k, x in enumerate(xs)]
    tables["change_feed"] = [("move1.csv", 2, "C1", "West", "2026-05-01"), ("move2.csv", 2, "C1", "East", "2026-05-01"), ("new1.csv", 2, "C9", "East", "2026-05-01")]
    for name, data in tables.items():
        store(spark, data, name, folder)


def store(spark, data, name, folder):
    pq.write_table(spark.createDataFrame(data, schemas.TABLE_SCHEMAS[name]).toArrow(), f"{folder}/{name}.parquet")
